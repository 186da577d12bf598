"""Tests for URL rule matching against a brute-force reference. All hosts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from clickloom.llm import prefix_join, queries, queries_sql
from clickloom.llm.expressions import range_bucket_index
from clickloom.llm.url_filter import apply_url_rules, create_rules_df
from tests.building import table
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.llm.brute_force import ascii_lower
from tests.llm.samples import assert_built_in_only, with_clashing_columns, write_tables

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://NET/",
    "http://internet/",
    "http://a.net?q=/en/",
    "http://a.net#/",
    "http://a.net:80/",
    "http://a.net./",
    "http://.net/",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://myexample.net/en/",
    "http://İK.é.org/fr/\nnext line",
    "a://example.com/de/://b.org/fr/",
    "http://" + "sub." * 5_000 + "example.com/de/" + "p" * 50_000,
]


def match_rules_brute_force(
    url: str, rules: list[tuple], default_verdict: str
) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{ascii_lower(host)}".endswith(f".{rule_host}")
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matches, default=(default_verdict, None))
    return ascii_lower(host), path, rule, verdict


def test_nested_and_tied_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(["/", *rng.choices("/x!é", k=4)])[: rng.randrange(6)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(400)
    ]
    rules = [rule for rule in rules if rule[1] != "é"]
    pages = list(
        enumerate(
            f"http://{generate_host().upper()}{generate_path()}?q" for _ in range(3_000)
        )
    )
    verdicts_df = apply_url_rules(
        with_clashing_columns(table(spark, pages, PAGES_SCHEMA)),
        with_clashing_columns(table(spark, rules, RULES_SCHEMA)),
        "block",
    )
    assert_rows_equal(
        verdicts_df,
        [(*page, *match_rules_brute_force(page[1], rules, "block")) for page in pages],
    )


def test_handles_duplicate_pages_and_malformed_rules(spark):
    pages = [
        (1, "x://a/b"),
        (1, "x://a/b"),
        (1, "x://c"),
        (None, "x://d/"),
        (None, None),
    ]
    rules = [
        ("block", "A", None),
        ("block", None, "/"),
        (None, "c", ""),
        ("block", "d", "/#"),
    ]
    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), table(spark, rules * 2, RULES_SCHEMA)
    )
    expected = [
        (1, "a", "block"),
        (1, None, "allow"),
        (None, None, "allow"),
        (None, None, "allow"),
    ]
    assert_rows_equal(verdicts_df.select("page_id", "rule", "verdict"), expected)


@pytest.mark.parametrize(
    "pages, rules", [([], queries.URL_RULES), ([(1, "x://a.net/")], [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    verdicts_df = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), create_rules_df(spark, rules)
    )
    assert_rows_equal(
        verdicts_df.select("rule", "verdict"), [(None, "allow")] * len(pages)
    )


def test_hot_host_keys_are_spread_across_range_buckets(spark):
    key = F.expr(
        "binary(concat(if(id % 3 = 0, 'net.hot.', hex(id)), '#', hex(xxhash64(id))))"
    )
    keys_df = spark.range(30_000).select(key.alias("key"))
    bucket_counts_df = keys_df.groupBy(
        range_bucket_index(F.col("key"), prefix_join._sample_range_bounds(keys_df))
    ).count()
    assert max(count for _, count in collect_tuples(bucket_counts_df)) < 2_000


def test_query_matches_sql_and_uses_only_built_in_functions(spark, data_dir, tmp_path):
    for input_dir in (
        data_dir,
        write_tables(tmp_path, pages=enumerate(EDGE_CASE_URLS)),
    ):
        verdicts_df = queries.url_verdicts(spark, input_dir)
        assert_built_in_only(verdicts_df)
        assert_matches_sql(verdicts_df, queries_sql.URL_VERDICTS, input_dir)
