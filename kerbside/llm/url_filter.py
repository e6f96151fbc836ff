"""Allow or block URLs using host and path rules.

Each URL is expanded into lookup keys, one per combination of host suffix and directory prefix. The keys are
equi-joined to the rules on a SHA-256 digest prefix. Matches are verified against the full digest, and the longest
rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.broadcast import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` per row of ``pages`` (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. Host
    matching is ASCII case-insensitive. Ties between rules of equal length are broken by the longer host, then by
    block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Null ids and duplicate rows
    are evaluated normally, and extra columns are ignored. Rules without a host or a verdict are ignored, a null
    path matches every path, and rules are deduplicated.
    """
    rules = _index_rules(rules, prefix_bytes)
    # Keys deeper than the deepest rule cannot match, so cap the depth to limit the fan-out of long URLs.
    max_host_depth, max_path_depth = rules.agg(
        F.zeroifnull(F.max(_count("rule_host", ".") + 1)),
        F.zeroifnull(F.max(_count("rule_path", "/"))),
    ).first()

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    lookup_keys = parsed_urls.select(
        "*",
        F.posexplode(_build_lookup_keys(max_host_depth, max_path_depth)).alias(
            "place", "expression"
        ),
    )
    hashed_keys = lookup_keys.withColumn("digest", _digest(F.col("expression")))
    candidates = hashed_keys.join(
        rules, F.substring("digest", 1, prefix_bytes) == F.col("prefix"), "left"
    )

    is_match = (F.col("digest") == F.col("rule_digest")) & F.startswith(
        "path", "rule_path"
    )
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule),
        F.length("rule_host"),
        F.col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    best_matches = candidates.groupBy("page_id", "host", "path").agg(
        F.max(F.when(is_match, precedence)).alias("winner"),
        F.count_if(F.col("place") == 0).alias("copies"),
    )
    return _replicate_rows(best_matches, F.col("copies")).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Key each rule by a digest of its host and path up to the last slash. The full path is checked after the join."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        _ascii_lower(F.col("host")).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        "verdict",
    )
    digest = _digest(
        F.concat("rule_host", _path_prefix("rule_path", _count("rule_path", "/")))
    )
    indexed_rules = valid_rules.distinct().withColumn("rule_digest", digest)
    return broadcast_if_small(
        indexed_rules.withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes))
    )


def _build_lookup_keys(max_host_depth: int, max_path_depth: int) -> Column:
    host_labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(
            F.lit(1), F.least(F.size(host_labels), F.lit(max(max_host_depth, 1)))
        ),
        lambda depth: F.array_join(F.slice(host_labels, -depth, depth), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(_count("path", "/"), F.lit(max_path_depth))),
        lambda depth: _path_prefix("path", depth),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda host: F.transform(prefixes, lambda path: F.concat(host, path)),
        )
    )


def _path_prefix(path_col: str, depth: Column) -> Column:
    """Return the path up to and including its ``depth``-th slash."""
    return F.array_join(
        F.array_append(F.slice(F.split(path_col, "/"), 1, depth), ""), "/"
    )


def _replicate_rows(
    df: DataFrame, num_copies: Column, chunk_size: int = 2**16
) -> DataFrame:
    """Repeat each row ``num_copies`` times, using a two-level explode to keep the intermediate arrays small."""
    chunks = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(F.lit(1), F.least(num_copies - F.col("done"), F.lit(chunk_size)))
        ),
    )


def _count(text_col: str, character: str) -> Column:
    return F.length(text_col) - F.length(F.replace(text_col, F.lit(character)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))
