"""Remove passages that already appear in an earlier document, using a sparse suffix array.

The first pass counts anchors (minimisers) across all texts. The second extracts the suffixes at anchors shared by
multiple documents, along with their context words, and shuffles them into buckets by anchor (the ``cell`` column)
to be sorted and compared.

Frequent anchors are salted across many buckets to limit skew. Each bucket resolves its local duplicates and emits
the hash of each window's first occurrence to a global aggregation. The result matches that of a single suffix
array, regardless of the number of buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
    list_lengths,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    runs,
    window_hashes,
)
from kerbside.llm.runtime import (
    select_id_and_text,
    map_arrow_slices,
    row_key,
    store,
    make_text_udf,
)
from kerbside.llm.suffixes import match_windows, find_minimisers
from kerbside.llm.words import TokenizedTexts
from kerbside.operators.bloom import split_by_bloom_filter
from kerbside.operators.broadcast import MAX_BROADCAST_BYTES

SUFFIXES_PER_CELL = 1000

# `starts` lists every position of the context in the document, so a context repeated within a text is shuffled once.
SUFFIX_SCHEMA = "cell long, split boolean, doc_id long, key long, offset long, text binary, starts array<long>"
MATCH_SCHEMA = "doc_id long, key long, starts array<long>, offset long, length long, later boolean, digest long"
CUT_TYPE = """
    text string, n_words long, n_shared_words long, n_removed_words long,
    removed array<struct<start: long, end: long>>
"""


def find_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, word counts and the ``removed`` spans for each row.

    A word is removed if it is part of a sequence of ``min_words`` words that also appears in a document with a lower
    id, so the first document containing a passage keeps it. ``n_words`` is the original word count, and
    ``n_shared_words`` also counts passages in the document that keeps them. Words are split on ASCII whitespace and
    matched exactly, and are removed together with their trailing whitespace. Spans are zero-based, end-exclusive
    word offsets. ``anchor_words`` affects only performance.

    Null, empty and short texts are unchanged, as are passages repeated only within one text. Null ids sort last, and
    ties on id are broken by a hash of the text. Rows with the same id and text are treated as one document, and each
    of them gets the same result.
    """
    return _deduplicate_passages(
        select_id_and_text(docs), min_words, anchor_words
    ).select("row.doc_id", "cut.*")


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages`` and drop rows whose words were all removed."""
    all_removed = (F.col("cut.n_words") > 0) & (
        F.col("cut.n_removed_words") == F.col("cut.n_words")
    )
    row = F.col("row").withField("text", F.col("cut.text"))
    return (
        _deduplicate_passages(docs, min_words, anchor_words)
        .filter(~all_removed)
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_passages(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    if not 0 < anchor <= window:
        raise ValueError(f"anchor_words must lie between 1 and min_words, not {anchor}")
    keyed_docs = select_id_and_text(docs)
    keyed_docs = keyed_docs.withColumn("key", row_key(keyed_docs))
    anchors = _find_shared_anchors(keyed_docs, window, anchor)
    candidate_docs, _ = _split_candidate_docs(keyed_docs, anchors)
    suffixes = map_arrow_slices(
        candidate_docs.dropDuplicates(["key"]).join(anchors, "key"),
        partial(_extract_suffixes, window=window, anchor=anchor),
        SUFFIX_SCHEMA,
    )
    buckets = suffixes.repartition("cell").sortWithinPartitions("cell")
    spans = _collect_duplicate_spans(
        store(
            map_arrow_slices(
                buckets, partial(_match_buckets, window=window), MATCH_SCHEMA
            )
        )
    )

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice per text.
    remove_spans_udf = make_text_udf(
        docs.sparkSession, _remove_spans, CUT_TYPE
    ).asNondeterministic()
    maybe_matched, unmatched = _split_candidate_docs(
        docs.select(F.struct("*").alias("row"), row_key(docs).alias("key")), spans
    )
    docs_with_spans = maybe_matched.join(spans, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return docs_with_spans.select(
        "row", remove_spans_udf(F.col("row.text").cast("string"), "spans").alias("cut")
    )


def _split_candidate_docs(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose key may be in ``lookup`` and the rest, which can skip the shuffle."""
    return split_by_bloom_filter(
        docs, lookup, ["key"], lookup.count(), MAX_BROADCAST_BYTES
    )


def _find_shared_anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the anchors each document shares with another, with their bucket counts. Omit documents with none."""
    anchors_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_anchor_hashes, window=window, anchor=anchor),
        "array<long>",
    )
    anchors = store(docs.select("key", anchors_udf("text").alias("anchors")))
    anchor_stats = (
        anchors.select("key", F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .agg(
            F.ceil(F.count("*") / SUFFIXES_PER_CELL).alias("cells"),
            (F.min("key") < F.max("key")).alias("shared"),
        )
    )
    shared_anchors = store(anchor_stats.filter("shared").drop("shared"))
    doc_anchors = anchors.select(
        "key", F.explode(F.array_distinct("anchors")).alias("anchor")
    ).join(shared_anchors, "anchor")
    return store(
        doc_anchors.groupBy("key").agg(
            F.collect_set(F.struct("anchor", "cells")).alias("shared")
        )
    )


def _collect_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Resolve duplicate windows across salted buckets, then collect all spans per document."""
    doc_order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    unresolved = matches.filter(F.col("digest").isNotNull())
    doc_ranges = unresolved.groupBy("digest").agg(
        F.min(doc_order).alias("first"), F.max(doc_order).alias("last")
    )
    duplicates = doc_ranges.filter(F.col("first") != F.col("last")).select(
        "digest", F.col("first.key").alias("keeper")
    )
    resolved = unresolved.join(store(duplicates), "digest").withColumn(
        "later", F.col("key") != F.col("keeper")
    )

    all_matches = matches.filter(F.col("digest").isNull()).unionByName(
        resolved.drop("keeper")
    )
    occurrences = all_matches.withColumn("start", F.explode("starts"))
    span = F.struct(
        (F.col("start") + F.col("offset")).alias("start"), "length", "later"
    )
    return store(occurrences.groupBy("key").agg(F.collect_set(span).alias("spans")))


def _compute_anchor_hashes(texts: pa.Array, window: int, anchor: int) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes, positions, _, _ = find_minimisers(words, window, anchor)
    return to_list_array(hashes.view(np.int64), words.count_per_text(positions))


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = TokenizedTexts(batch["text"])
        minimisers = find_minimisers(words, window, anchor)
        shared_anchors, bucket_counts = batch["shared"].flatten().flatten()
        n_buckets = (
            bucket_counts.take(
                pc.index_in(minimisers[0].view(np.int64), shared_anchors)
            )
            .fill_null(0)
            .to_numpy()
        )
        hashes, positions, starts, ends, n_buckets = (
            values[n_buckets > 0] for values in (*minimisers, n_buckets)
        )

        doc_indices = words.owners[positions]
        keys = batch["key"].to_numpy()[doc_indices]
        # Salt on the context's first and last word too, so the contexts of one long text also spread across buckets.
        salts = mix64(
            keys.view(np.uint64) + words.hashes[starts] + mix64(words.hashes[ends - 1])
        ) % n_buckets.view(np.uint64)
        byte_lengths = words.ends[ends - 1] - words.starts[starts]
        suffixes = pa.table(
            {
                "cell": (hashes + salts).view(np.int64),
                "split": n_buckets > 1,
                "doc_id": batch["doc_id"].take(doc_indices),
                "key": keys,
                "offset": positions - starts,
                "text": _slice_bytes(words.data, words.starts[starts], byte_lengths),
                "start": starts - words.bounds[doc_indices],
            }
        )
        group_cols = suffixes.column_names[:-1]
        distinct_suffixes = suffixes.group_by(group_cols, use_threads=False).aggregate(
            [("start", "list")]
        )
        yield from distinct_suffixes.rename_columns(
            [*group_cols, "starts"]
        ).to_batches()


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _match_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Match suffixes in many buckets at once, buffering the last bucket of each batch until it is complete."""
    pending = []
    for batch in batches:
        last_bucket_start = runs(batch["cell"].to_numpy())[0][-1]
        if last_bucket_start:
            yield from _match_suffixes(
                pa.concat_batches([*pending, batch[:last_bucket_start]]), window
            )
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield from _match_suffixes(pa.concat_batches(pending), window)


def _match_suffixes(suffixes: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    contexts = TokenizedTexts(suffixes["text"])
    order = pc.sort_indices(
        suffixes, [("doc_id", "ascending"), ("key", "ascending")]
    ).to_numpy()
    doc_ranks = np.empty(len(order), np.int64)
    doc_ranks[order] = lengths_to_parent_indices(
        runs(suffixes["key"].to_numpy()[order])[1]
    )
    is_later, is_earlier = match_windows(
        contexts, suffixes["offset"].to_numpy(), doc_ranks, window
    )

    def build_match_batch(starts, window_counts, digests):
        row_indices = contexts.owners[starts]
        doc_cols = {
            name: suffixes[name].take(row_indices)
            for name in ("doc_id", "key", "starts")
        }
        span_cols = {
            "offset": starts - contexts.bounds[row_indices],
            "length": window_counts - 1 + window,
        }
        return pa.record_batch(
            {**doc_cols, **span_cols, "later": is_later[starts], "digest": digests}
        )

    starts, window_counts = runs(
        3 * contexts.owners + np.where(is_later, 2, is_earlier)
    )
    is_shared = (is_later | is_earlier)[starts]
    yield build_match_batch(
        starts[is_shared],
        window_counts[is_shared],
        pa.nulls(is_shared.sum(), pa.int64()),
    )

    is_salted = suffixes["split"].to_numpy(zero_copy_only=False)
    if is_salted.any():
        starts = contexts.window_starts(window)
        starts = starts[is_salted[contexts.owners[starts]] & ~is_later[starts]]
        yield build_match_batch(
            starts,
            np.ones_like(starts),
            window_hashes(contexts.hashes, window)[starts].view(np.int64),
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    starts, lengths, is_later = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    starts = starts + np.repeat(words.bounds[:-1], list_lengths(spans))
    is_removed = spans_to_mask(
        starts[is_later], (starts + lengths)[is_later], len(words)
    )

    run_starts, run_lengths = runs(2 * words.owners + is_removed)
    run_starts, run_ends = (
        run_starts[is_removed[run_starts]],
        (run_starts + run_lengths)[is_removed[run_starts]],
    )
    doc_indices = words.owners[run_starts]
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends],
        words.text_bounds[doc_indices + 1],
    )
    n_removed_bytes = np.bincount(
        doc_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    data = np.delete(words.data, concat_ranges(byte_starts, byte_ends - byte_starts))
    deduped_texts = to_binary_array(
        data, words.text_bounds - lengths_to_offsets(n_removed_bytes)
    ).view(pa.string())
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_shared_words=words.count_per_text(
            spans_to_mask(starts, starts + lengths, len(words))
        ),
        n_removed_words=words.count_per_text(is_removed),
        removed=to_list_array(
            to_struct_array(
                start=run_starts - words.bounds[doc_indices],
                end=run_ends - words.bounds[doc_indices],
            ),
            words.count_per_text(run_starts),
        ),
    )
