"""All sites, pages and redirects in these tests are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from emberline.llm import queries
from emberline.llm.url_filter import RULES_SCHEMA, classify_urls
from emberline.llm.urls import canonical_url
from emberline.session import create_local_dataframe
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import run_sql, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def rules(spark):
    base_rules = [
        ("block", "bad.test", "/"),
        ("allow", "bad.test", "/ok"),
        ("block", "test", "/ads/"),
    ]
    edge_case_rules = [
        ("block", "Tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "test", "/"),
    ]
    return create_local_dataframe(spark, base_rules + edge_case_rules, RULES_SCHEMA)


def test_canonicalizes_url_variants(spark):
    expected = {
        " HTTP://A.test:80": "http://a.test/",
        "https://a.test:443/P?utm_source=x&id=1&gclid=2#top": "https://a.test/P?id=1",
        "https://a.test:80?utm_medium=": "https://a.test:80/",
        "a.test/p": None,
        "http:///p": None,
    }
    urls_df = create_local_dataframe(spark, zip(expected), "url string")
    assert dict(rows(urls_df, "url", canonical_url(F.col("url")))) == expected


def test_applies_longest_matching_rule_and_classifies_edge_case_rows(spark, rules):
    expected = {
        "http://WWW.Bad.test/X?a#b": ("www.bad.test", "/X", "bad.test/", "block"),
        "http://bad.test/okay": ("bad.test", "/okay", "bad.test/ok", "allow"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://bad.test?/": ("bad.test", "", None, "allow"),
        "x://É.test/ads/?to=y://z": ("É.test", "/ads/", "test/ads/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "bad.test/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    data = [(page_id, url, None) for page_id, url in enumerate(expected)] * 2
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, data, PAGES_SCHEMA), "rule", "verdict", "source"
    )
    actual = rows(
        classify_urls(pages_df, rules), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (page_id, *row)
        for page_id, row in enumerate(expected.values())
        for _ in range(2)
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, rules):
    filler = "<p>filler</p>" * 200_000
    cases = [
        (
            "http://mirror.test/a",
            filler + '<LINK href="//bad.test/a" rel="canonical">',
            "block",
        ),
        (
            "http://mirror.test/b/",
            "<meta http-equiv=refresh content='0; URL=../a#x'>",
            "block",
        ),
        ("http://bad.test/ok", "<link rel=canonical href=/a>", "allow"),
        (
            "http://bad.test/x",
            "<link rel=canonical href='http://new.test/?a=1&amp;b=2'>",
            "block",
        ),
        ("http://new.test?a=1&b=2", "", "block"),
        (
            "http://quiet.test/",
            "<!-- <link rel=canonical href=http://bad.test/> -->",
            "allow",
        ),
        (
            "http://self.test/",
            "<link rel=canonical href=/><a href=http://bad.test/>",
            "allow",
        ),
        ("http://broken.test/", "<link rel=canonical href=http://[bad.test/>", "allow"),
        ("http://far.test/", None, "block"),
        ("http://loop.test/1", None, "allow"),
    ]
    hops = [f"http://hop.test/{n}" for n in random.Random(1).sample(range(20), 20)]
    redirects = [*pairwise(["HTTP://far.test", *hops, "http://bad.test/never-crawled"])]
    redirects += [
        *pairwise(f"http://loop.test/{n}" for n in (1, 2, 1)),
        (None, hops[0]),
    ]
    pages_df = create_local_dataframe(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    result_df = classify_urls(
        pages_df,
        rules,
        create_local_dataframe(spark, redirects, "source string, target string"),
    )
    actual = rows(result_df, "page_id", "verdict", "blocked_alias")
    assert [row[1] for row in actual] == [case[2] for case in cases]
    assert actual[8][2] == "http://bad.test/never-crawled"


def test_handles_empty_inputs_and_rejects_invalid_rule_action(spark, rules):
    pages_df = create_local_dataframe(
        spark, [(1, "http://bad.test/", None)], PAGES_SCHEMA
    )
    assert classify_urls(pages_df.limit(0), rules).collect() == []
    assert classify_urls(pages_df, rules.limit(0)).first().verdict == "allow"
    with pytest.raises(Exception, match="must allow or block"):
        classify_urls(
            pages_df,
            create_local_dataframe(spark, [("deny", "test", "/")], RULES_SCHEMA),
        )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir).drop(
        "blocked_alias", "alias_class"
    )
    assert_same_rows(result_df, run_sql("rule_verdicts", "pages", data_dir))
