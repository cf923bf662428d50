"""Test that the Bloom filter cascade is exact over its key universe and the longest matching URL rule applies."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from freshet.llm.bloom_cascade import BloomCascade
from freshet.llm.queries import URL_RULES, load_reference_sql, url_verdicts
from freshet.llm.url_filter import RULE_COLUMNS, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    get_executed_plan,
)

PAGES_SCHEMA = "page_id bigint, url string"


def test_multi_level_cascade_has_no_false_positives_or_negatives(spark):
    universe_df = spark.range(20_000).selectExpr("id", "concat('host', id) AS key")
    cascade = BloomCascade.build(universe_df.filter("id % 9 = 0"), universe_df, 20_000)
    assert len(cascade.levels) > 3
    assert sum(len(level.words) for level in cascade.levels) * 64 < 16 * 20_000 / 9
    assert (
        universe_df.filter(cascade.contains(col("key")) != expr("id % 9 = 0")).count()
        == 0
    )


def test_cascade_exceeding_max_bytes_raises(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(keys_df, keys_df, 10**9, max_bytes=1000)


def test_classifies_known_urls_without_joins_shuffles_or_udfs(table):
    cases = [
        (
            "https://WWW.Example.COM/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("ftp://net/fr/\n://x", "net", "/fr/\n://x", "net/fr/", "block"),
        (
            "://É.net/es/" + "x" * 100_000,
            "É.net",
            "/es/" + "x" * 100_000,
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            table([(None, url) for url, *_ in cases], PAGES_SCHEMA)
        ),
        table(URL_RULES, RULE_COLUMNS),
    )
    assert_rows_equal(classified_df, [(None, *expected) for _, *expected in cases])
    assert not any(
        node in get_executed_plan(classified_df)
        for node in ("Join", "Exchange", "Python")
    )


def test_handles_ties_and_incomplete_rules(table):
    rules = [
        ("a.org", "/x", "allow"),
        ("org", "/x/y", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
    ]
    pages_df = table(
        [(1, "http://a.org/x/y"), (2, "http://b.org"), (3, "http://c.org/")],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, table([*rules, (None, "/", "allow")], RULE_COLUMNS), default="block"
    )
    expected = [(1, "a.org/x", "allow"), (2, "b.org", "block"), (3, None, "block")]
    assert_rows_equal(classified_df.select("page_id", "rule", "verdict"), expected)


def test_selects_longest_match_across_rule_shards(table):
    hosts = [
        f"{subdomain}{domain}.org"
        for domain in "abc"
        for subdomain in ("", "x.", "y.x.")
    ]
    paths = ["", "/", "/p/", "/p/q/"]
    rng = random.Random(0)
    rules = [
        (*host_and_path, rng.choice(["allow", "block"]))
        for host_and_path in rng.sample(list(product(hosts, paths)), 14)
    ]
    urls = list(product([*hosts, "d.org"], [*paths, "/other"]))

    def get_expected_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            (longest_rule[0] + longest_rule[1], longest_rule[2])
            if longest_rule
            else (None, "allow")
        )

    pages_df = table(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGES_SCHEMA,
    )
    classified_df = classify_urls(pages_df, table(rules, RULE_COLUMNS), max_rules=5)
    assert_rows_equal(
        classified_df,
        [(n, *url, *get_expected_match(*url)) for n, url in enumerate(urls)],
    )


def test_handles_empty_pages_or_rules(table):
    assert (
        classify_urls(table([], PAGES_SCHEMA), table(URL_RULES, RULE_COLUMNS)).count()
        == 0
    )
    unmatched_df = classify_urls(
        table([(1, "http://a.com/")], PAGES_SCHEMA), table([], RULE_COLUMNS)
    )
    assert_rows_equal(unmatched_df, [(1, "a.com", "/", None, "allow")])


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        url_verdicts(spark, input_dir).toArrow(),
        load_reference_sql("url_verdicts"),
        input_dir,
    )
