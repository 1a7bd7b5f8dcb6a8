"""Test URL rules against hand-computed cases and brute-force SQL. All URLs are synthetic."""

import pytest

from perigee.llm.corpus import read_table
from perigee.llm.queries import url_verdicts
from perigee.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules, build_rule_table
from perigee.session import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import get_physical_plan, run_sql, with_clashing_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://example.com",
    "https://example.com/en",
    "HTTP://WWW.Example.COM/en/x?y=/z#w",
    "https://www.example.com/EN/",
    "https://awww.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com:8080/en/",
    "https://user@shop.example.com/en/",
    "https://a.org?next=b.com/",
    "https://a.org/b.net/es/",
    "https://a.org/?u=http://b.net/es/",
    "://net/fr/",
    "https://ÉCOLE.net/fr/\nline",
    "https://casino.example.com/",
    "https://free-casino-bets.org",
    "https://occasional-roads.org/casino",
    f"https://long.net/es/{'part/' * 20_000}",
]

RULES = [
    Rule("*/*/banner*.gif$", BLOCK),
    Rule("ad*.example", BLOCK),
    Rule("*/*?track=", BLOCK),
    Rule("wiki.example/a+b(c)", BLOCK),
    Rule("*zz*", BLOCK),
    Rule("tie.example/x", ALLOW),
    Rule("tie.example/x", BLOCK),
    Rule("safe.example", ALLOW, priority=5),
    Rule(None, BLOCK),
    Rule("wiki.example", None),
]

EXPECTED_RULE_BY_URL = {
    "http://a.example/img/banner42.gif?x": "*/*/banner*.gif$",
    "http://a.example/img/banner42.gifs": None,
    "http://x.adserver.example/": "ad*.example",
    "http://bad.example/": None,
    "http://a.example/p?track=1": "*/*?track=",
    "http://wiki.example/a+b(c)d": "wiki.example/a+b(c)",
    "http://wiki.example/aabc": None,
    "http://buzzer.example": "*zz*",
    "http://a.example/buzzer": None,
    "http://tie.example/xy": "tie.example/x",
    "http://safe.example/img/banner.gif": "safe.example",
}


def create_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_patterns_and_precedence(spark, max_broadcast_bytes):
    pages_df = with_clashing_columns(
        create_pages_df(spark, [*EXPECTED_RULE_BY_URL] * 2)
    ).drop("page_id")
    verdicts_df = apply_url_rules(
        pages_df,
        build_rule_table(spark, RULES),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    allowed = (None, "safe.example")
    expected = [
        (url, rule, ALLOW if rule in allowed else BLOCK)
        for url, rule in EXPECTED_RULE_BY_URL.items()
    ]
    assert_rows(verdicts_df.select("url", "rule", "verdict"), expected * 2)
    assert set(verdicts_df.columns) == {*pages_df.columns, "host", "path", "verdict"}
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_handles_empty_rules_and_empty_pages(spark):
    verdicts_df = apply_url_rules(
        create_pages_df(spark, ["http://a.b/c"]),
        build_rule_table(spark, []),
        default=BLOCK,
    )
    assert_rows(verdicts_df.drop("page_id", "url"), [("a.b", "/c", None, BLOCK)])
    assert apply_url_rules(
        create_pages_df(spark, []), build_rule_table(spark, RULES)
    ).isEmpty()


def test_url_verdicts_matches_reference_sql(spark, extracts, tmp_path):
    pages_df = read_table(spark, extracts, "pages").select("page_id", "url")
    pages_df = pages_df.union(create_pages_df(spark, EDGE_CASE_URLS))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(
        url_verdicts(spark, str(tmp_path)),
        collect_rows(run_sql("url_verdicts", pages=pages_df)),
    )
