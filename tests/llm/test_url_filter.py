"""Tests for URL filtering rules. All hostnames are fictitious."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from kerbside.llm.url_filter import apply_url_rules
from tests.compare import row_multiset
from tests.llm.corpus import with_conflicting_columns

RULE_COLUMNS = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = with_conflicting_columns(pages).selectExpr("*", "1 AS host", "2 AS verdict")
    verdicts = apply_url_rules(
        pages, spark.createDataFrame(rules, RULE_COLUMNS), **options
    )
    return [tuple(row[1:]) for row in sorted(verdicts.collect())]


def test_host_and_path_matching_and_rule_precedence(spark):
    rules = [
        ("Shop.test", "/", "block"),
        ("shop.test", "/help", "allow"),
        ("shop.test", "/tie/", "allow"),
        ("shop.test", "/tie/", "block"),
        ("shop.test", "/x/", "block"),
        ("a.shop.test", "/", "allow"),
        ("open.test", None, "allow"),
        (None, "/", "block"),
        ("", "/", "block"),
        ("other.test", "/", None),
    ]
    expected = {
        "HTTP://WWW.SHOP.test/Cart?x=/help": (
            "www.shop.test",
            "/Cart",
            "shop.test/",
            "block",
        ),
        "http://shop.test/helpdesk/a#b": (
            "shop.test",
            "/helpdesk/a",
            "shop.test/help",
            "allow",
        ),
        "http://shop.test/tie/": ("shop.test", "/tie/", "shop.test/tie/", "block"),
        "http://a.shop.test/x/": ("a.shop.test", "/x/", "a.shop.test/", "allow"),
        "http://workshop.test/": ("workshop.test", "/", None, "ask"),
        "http://shop.test?to=http://open.test/": ("shop.test", "", None, "ask"),
        "http://open.test": ("open.test", "", "open.test", "allow"),
        "http://É.other.test/\n": ("É.other.test", "/\n", None, "ask"),
        "file:///etc": ("", "/etc", None, "ask"),
        "shop.test/": ("", "", None, "ask"),
        "": ("", "", None, "ask"),
        None: ("", "", None, "ask"),
    }
    assert collect_url_verdicts(spark, expected, rules + rules, default="ask") == list(
        expected.values()
    )


def test_full_digests_resolve_hash_prefix_collisions(spark):
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in itertools.product("abcd", repeat=depth)
    ]
    paths = ["", "/", "/a", "/a/", "/ab/", "/a/b", "/a//b/"]
    host_path_pairs = list(itertools.product(hosts, paths))
    rules = [
        (host, path, "block" if i % 2 else "allow")
        for i, (host, path) in enumerate(host_path_pairs[3::5])
    ]

    def brute_force_verdict(host, path):
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])

    verdicts = collect_url_verdicts(
        spark,
        [f"https://{host}{path}" for host, path in host_path_pairs],
        rules,
        prefix_bytes=1,
    )
    assert verdicts == [brute_force_verdict(*pair) for pair in host_path_pairs]


def test_handles_very_long_url_and_empty_rules(spark):
    host, path = "a." * 20_000 + "test", "/b" * 20_000
    assert collect_url_verdicts(
        spark, [f"http://{host}{path}"], [("test", "/b/", "block")]
    ) == [(host, path, "test/b/", "block")]
    assert collect_url_verdicts(spark, ["http://a.test/"], []) == [
        ("a.test", "/", None, "allow")
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages = spark.range(70_000).select(
        F.when(F.col("id") < 2, 7).alias("page_id"), F.lit("x://a.test/").alias("url")
    )
    verdicts = apply_url_rules(
        pages, spark.createDataFrame([("test", "/", "block")], RULE_COLUMNS)
    )
    assert row_multiset(verdicts.select("page_id", "verdict")) == Counter(
        {(7, "block"): 2, (None, "block"): 69_998}
    )
