import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from rarescreen.llm import urls
from rarescreen.llm.queries import URL_RULES, url_filter_decisions
from rarescreen.llm.url_filter import apply_url_rules, create_rule_table
from rarescreen.runtime import create_small_table
from tests.llm.samples import (
    sort_rows,
    get_physical_plan,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read

PAGE_SCHEMA = "page_id bigint, url string, html string"
VERDICT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def slow_verdict(page_id, url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_verdicts_match_brute_force_without_python_udfs(spark, small_tables):
    pages_pdf = read(small_tables, "pages")
    verdicts_df = url_filter_decisions(spark, small_tables)
    expected = map(slow_verdict, pages_pdf.page_id, pages_pdf.url)
    assert collect_sorted(verdicts_df, *VERDICT_COLUMNS) == sort_rows(expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    page_urls = [
        None,
        "",
        "example.net/en/",
        "://net/",
        "http://net",
        "http://a.net?x=/",
        "http://anet/",
        "HTTP://WWW.Example.NET/en/x#y",
        "http://example.net/EN/",
        "http://example.net:80/",
        "http://É.org/fr/?next=http://example.com/de/",
        "http://a..example.com/de/\n",
        "x://#/",
        "http://example.com/de/" + "long/" * 50_000,
    ]
    rows = [(page_id, url, None) for page_id, url in enumerate(page_urls)]
    rows += [
        rows[7],
        (None, "http://b.net/", "<link " * 20_000),
        (7, "http://b.org/", ""),
    ]
    pages_df = with_conflicting_columns(create_small_table(spark, rows, PAGE_SCHEMA))
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert collect_sorted(verdicts_df, *VERDICT_COLUMNS) == sort_rows(
        slow_verdict(*row[:2]) for row in rows
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = (
        "<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='//mirror.example/a#top'\">"
    )
    rows = [
        (
            0,
            "http://mirror.example/a",
            canonical_link_html("http://example.com/de/1?a=1&amp;b=2"),
        ),
        (1, "http://old.example/", meta_refresh),
        (2, "http://tiny.example/x", None),
        (3, "http://example.net/en/3", canonical_link_html("http://mirror.example/a")),
        (
            4,
            "http://via-allowed.example/",
            canonical_link_html("http://example.net/en/3"),
        ),
        (5, "http://clean.example/a/b", canonical_link_html("../c")),
        (
            6,
            "http://quoting.example/",
            f"<!-- {canonical_link_html('http://mirror.example/a')} -->",
        ),
        (
            7,
            "http://styled.example/",
            '<link rel="stylesheet" href="http://example.com/de/1">',
        ),
        (8, "http://tie.example/p/1", canonical_link_html("http://example.com/de/1")),
    ]
    redirects = [
        ("http://tiny.example/x", "/y"),
        ("http://tiny.example/y", "http://OLD.example/"),
        ("http://clean.example/c", "http://clean.example/a/b"),
        (None, "http://example.com/de/1"),
        ("http://styled.example/", None),
    ]
    edge_case_rules = [
        ("block", "tie.example", "/p/"),
        ("allow", "TIE.example", "/p/"),
        (None,) * 3,
    ]
    verdicts_df = apply_url_rules(
        create_small_table(spark, rows, PAGE_SCHEMA),
        create_rule_table(spark, URL_RULES + edge_case_rules),
        create_small_table(spark, redirects, "url string, location string"),
    )
    actual = sorted(verdicts_df.collect())
    assert [row.verdict for row in actual] == ["block"] * 3 + ["allow", "block"] + [
        "allow"
    ] * 4
    assert {row.alias_group for row in actual[:5]} == {
        "http://example.com/de/1?a=1&b=2"
    }
    assert [
        row.page_id for row in actual if row.inherited_rule == "example.com/de/"
    ] == [0, 1, 2, 4]


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//h/g",
        "?y",
        "g?y/../x",
        "..",
        "../../../g",
        "ftp://z/",
    ]
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    links_df = create_small_table(spark, pairs, "base string, link string")
    resolved_df = links_df.withColumn(
        "url", urls.resolve_url(F.col("base"), F.col("link"))
    )
    assert collect_sorted(resolved_df) == sort_rows(
        (*pair, urljoin(*pair)) for pair in pairs
    )


def test_handles_empty_input(spark):
    assert apply_url_rules(
        create_small_table(spark, [], PAGE_SCHEMA), create_rule_table(spark, [])
    ).isEmpty()
