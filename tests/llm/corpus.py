"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

from kerbside.sources.files import from_records

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "size",
    "report",
    "kept",
    "cut",
    "spans",
    "matches",
    "score",
    "part",
    "count",
)
COMMON_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that")


def words(count, seed):
    """Generate random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def prose(count, seed, common_words=COMMON_WORDS):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(common_words) if rng.random() < 0.35 else word
        for word in words(count, seed)
    )


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang[0] if lang else "en",
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, *lang in rows
    ]
    return from_records(spark, records, DOCUMENT_COLUMNS).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def to_string_array(values):
    return pa.array(values, pa.string())


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r ", None),
    (4, "one"),
    (5, "ONE "),
    (
        6,
        "Ünï ÇÖDÉ İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂 a\u00a0b\u2003c e\u0301 \x00nul \x1cfile <s> <|endoftext|>",
    ),
    (7, prose(400_000, "longer than a slice")),
    (8, "ab" * 3000),
    (9, "again " * 300),
    (10, "same line\n\nsame line\n \n \nsame line \nsame line"),
    (11, prose(80, "repeated row")),
    (11, prose(80, "repeated row")),
    (12, prose(70, "first text of an id")),
    (12, prose(70, "second text of an id")),
    (None, prose(60, "no id")),
    (None, None, None),
    (-(2**63), "it's  1,234.50$ & <b>more</b>\r\n\ttabs   "),
    (2**63 - 1, prose(80, "repeated row")),
]
