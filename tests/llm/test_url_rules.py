"""Test the URL rule index against brute-force matching. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, make_df
from tillwork.llm.url_rules import (
    CRAWL_RULES,
    RULES_SCHEMA,
    index_rules,
    apply_url_rules,
    url_verdicts,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING"


def test_matches_sql_on_sample_pages(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(url_verdicts(spark, data_dir), url_verdicts, data_dir)


def test_handles_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = {
        "HTTP://A.Example.ORG/en/17?/es/": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.test/x.com/de/": ("É.test", "/x.com/de/", None, "allow"),
        "http://a.test?to=http://com/de/": ("a.test", "", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, "allow")),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "http://example.org/")]
    rules_df = make_df(
        spark, [*CRAWL_RULES * 2, (None, "block"), ("test/", None)], RULES_SCHEMA
    )
    result = apply_url_rules(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), rules_df
    )
    assert_rows_equal(
        result, [(page_id, *row) for page_id, row in enumerate(cases.values())]
    )


def test_rule_index_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def generate_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    def matches_url(pattern, host, path):
        host_regex, slash, path_regex = (
            re.escape(pattern).replace(r"\*", ".*").partition("/")
        )
        return re.fullmatch(rf"(.*\.)?{host_regex}", host) and re.match(
            slash + path_regex, path
        )

    host_parts = ["a", "b", "ab", ".", "-"]
    path_parts = ["a", "B", "1", "/", ".", "+(", "\\E"]
    urls = [
        (generate_string(host_parts, 5), "/" + generate_string(path_parts, 6))
        for _ in range(600)
    ]
    patterns = [
        f"{generate_string([*host_parts, '*'], 3)}/{generate_string([*path_parts, '*'], 4)}"
        for _ in range(300)
    ]
    rules = [
        (pattern, rng.choice(["allow", "block"]))
        for pattern in [*patterns, "ab", "b.a"]
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = [
            (len(rule), verdict, rule)
            for rule, verdict in rules
            if matches_url(rule, *url)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "ask", None))
        expected.append((page_id, *url, rule, verdict))
    pages_df = make_df(
        spark,
        [(n, "http://" + "".join(url)) for n, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    assert len({row[3] for row in expected}) > 30
    assert_rows_equal(
        apply_url_rules(pages_df, make_df(spark, rules, RULES_SCHEMA), default="ask"),
        expected,
    )


def test_indexes_rule_by_rarest_required_token(spark):
    rules = [
        (pattern, "block") for pattern in ("ads.test/img/1", "test/a*b", "*/banner")
    ]
    tokens_df = make_df(
        spark, [(token,) for token in "test test ads ads img".split()], "token STRING"
    )
    index_df = index_rules(make_df(spark, rules, RULES_SCHEMA), tokens_df).select(
        "rule", "token"
    )
    assert_rows_equal(
        index_df, [("ads.test/img/1", "img"), ("test/a*b", "test"), ("*/banner", "")]
    )


@pytest.mark.parametrize("pages", [[], [(1, "http://a.test/")]])
def test_empty_tables(spark, pages):
    result = apply_url_rules(
        make_df(spark, pages, PAGES_SCHEMA), make_df(spark, [], RULES_SCHEMA)
    )
    assert_rows_equal(result, [(1, "a.test", "/", None, "allow")] * len(pages))
