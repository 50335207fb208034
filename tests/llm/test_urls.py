"""Tests for URL filtering rules and block propagation through redirects and canonical links."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridlake.llm.urls import extract_declared_links, filter_urls, create_rule_table
from tests.compare import assert_rows
from tests.llm.corpora import get_physical_plan, table

LINKS_SCHEMA = "url string, target string"


@pytest.fixture
def judge(spark):
    rules_df = create_rule_table(
        spark,
        [
            ("block", "bad.test/"),
            ("allow", "bad.test/open/"),
            ("block", "a.tie.test/"),
            ("allow", "tie.test/xy"),
            ("allow", "Good.test/"),
            (None, "test/"),
            ("block", None),
        ],
    )

    def apply_rules(urls, links=()):
        pages_df = table(spark, urls, "page_id long, url string").withColumns(
            {
                name: F.lit("extra")
                for name in ("host", "path", "rule", "verdict", "address")
            }
        )
        return filter_urls(pages_df, rules_df, table(spark, links, LINKS_SCHEMA))

    return apply_rules


def test_longest_matching_rule_takes_precedence(judge):
    long_path = "/" + "a" * 100_000
    cases = {
        "https://WWW.Bad.test/x?y#z": ("www.bad.test", "/x", "bad.test/", "block"),
        "http://bad.test/open/1": ("bad.test", "/open/1", "bad.test/open/", "allow"),
        "http://bad.test/Open/1": ("bad.test", "/Open/1", "bad.test/", "block"),
        f"http://bad.test{long_path}": ("bad.test", long_path, "bad.test/", "block"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://bad.test?u=http://bad.test/": ("bad.test", "", None, "allow"),
        "http://a.tie.test/xyz": ("a.tie.test", "/xyz", "tie.test/xy", "allow"),
        "://É.good.test/\n": ("É.good.test", "/\n", "Good.test/", "allow"),
        "file:///bad.test/": ("", "/bad.test/", None, "allow"),
        **dict.fromkeys([None, "", "bad.test/x"], ("", "", None, "allow")),
    }
    pages = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    result_df = judge(pages)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast", get_physical_plan(result_df)
    )
    assert_rows(result_df, [(page_id, *cases[url], None) for page_id, url in pages])


def test_blocks_propagate_to_all_aliases_unless_explicitly_allowed(judge):
    redirect_chain = [
        (f"http://hop.test/{n}", f"https://HOP.test/{n + 1}#top") for n in range(40)
    ]
    mirror_links = [
        (f"http://mirror.test/{n}", "http://hop.test/7") for n in range(300)
    ]
    links = [
        *redirect_chain,
        *mirror_links,
        ("http://hop.test/40", "http://bad.test/never-crawled"),
        ("http://good.test/1", "http://hop.test/0"),
        ("http://good.test/1", "http://beyond.test/"),
        ("http://loop.test/1", "http://loop.test/2"),
        ("http://loop.test/2", "http://loop.test/1"),
        *[
            (invalid_url, target)
            for invalid_url in (None, "x")
            for target in ("http://bad.test/", "a://b/")
        ],
    ]
    cases = {
        "http://hop.test/0": ("block", "bad.test/never-crawled"),
        "http://mirror.test/299": ("block", "bad.test/never-crawled"),
        "http://beyond.test/": ("block", "bad.test/never-crawled"),
        "http://hop.test/0?other": ("allow", None),
        "http://good.test/1": ("allow", None),
        **dict.fromkeys(["http://loop.test/1", "a://b/", "x"], ("allow", None)),
    }
    result_df = judge(enumerate(cases), links).select(
        "page_id", "verdict", "blocked_alias"
    )
    assert_rows(
        result_df,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_materialized_steps_avoid_python_udfs_and_cross_joins(judge, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    judge([(1, "http://a.test/")], [("http://a.test/", "http://bad.test/")])
    assert plans and not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_declared_links_resolve_to_absolute_urls(spark):
    cases = {
        '<link rel="canonical" href="http://b.test/?a=1&amp;b=2">': "http://b.test/?a=1&b=2",
        "<LINK HREF='//c.test/x' REL=canonical>": "https://c.test/x",
        "<link rel=stylesheet href=s.css><link rel=canonical href=/top>": "https://a.test/top",
        '<link rel="canonical" href="../up/./p">': "https://a.test/d/up/p",
        '<link rel="canonical" href="?page=1">': "https://a.test/d/e/f?page=1",
        '<meta http-equiv="refresh" content="0; URL=next">': "https://a.test/d/e/next",
    }
    pages = [
        ("https://a.test/d/e/f?q", html) for html in [*cases, None, "", "<a href=/x>"]
    ]
    result_df = extract_declared_links(
        table(spark, pages, "url string, html string")
    ).select("target")
    assert_rows(result_df, zip(cases.values()))


def test_empty_pages_and_empty_rules(spark, judge):
    assert judge([]).collect() == []
    pages_df = table(spark, [(1, "http://bad.test/")], "page_id long, url string")
    result_df = filter_urls(
        pages_df, create_rule_table(spark, []), table(spark, [], LINKS_SCHEMA)
    )
    assert result_df.first().verdict == "allow"
