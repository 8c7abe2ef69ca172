from unittest import mock

from pyspark.sql import functions as F

from starmart.llm.url_filter import extract_aliases, apply_url_rules
from tests.llm.made_up import with_clashing_columns
from tests.support import assert_rows_equal, evaluate_column_function, create_df

# All sites and pages in this module are synthetic.
RULES = [
    ("allow", "test", "/"),
    ("block", "Bad.test", "/en/"),
    ("allow", "www.bad.test", "/en/"),
    ("block", "spam.example", None),
    *[("block", "tie.example", "/"), ("allow", "tie.example", "/")] * 2,
    *[("block", None, "/"), (None, "example", "/"), ("maybe", "example", "/")],
]


def run_url_filter(spark, pages, redirects=()):
    return apply_url_rules(
        with_clashing_columns(
            create_df(spark, "page_id bigint, url string, html string", pages)
        ),
        create_df(spark, "verdict string, host string, path string", RULES),
        create_df(spark, "url string, location string", redirects),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://BAD.test/en/x?a=/b#c", "bad.test", "/en/x", "bad.test/en/", "block"),
        ("http://a.b.bad.test/en/", "a.b.bad.test", "/en/", "bad.test/en/", "block"),
        (
            "http://m.www.bad.test/en/1",
            "m.www.bad.test",
            "/en/1",
            "www.bad.test/en/",
            "allow",
        ),
        ("http://notbad.test/en/", "notbad.test", "/en/", "test/", "allow"),
        ("http://bad.test/EN/", "bad.test", "/EN/", "test/", "allow"),
        ("http://bad.test?x=/en/", "bad.test", "", None, "allow"),
        ("http://bad.test:80/en/", "bad.test:80", "/en/", None, "allow"),
        ("x://spam.example", "spam.example", "", "spam.example", "block"),
        ("http://tie.example/a://b", "tie.example", "/a://b", "tie.example/", "allow"),
        ("http://É.example/\n", "É.example", "/\n", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "bad.test/en/")],
    ]
    verdicts_df = run_url_filter(spark, [(None, url, None) for url, *_ in cases * 2])
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.test/en/"
    pages = [
        (
            1,
            "http://a.example/1",
            f'{"<p>text</p>" * 50_000}<link href="2" rel="canonical">',
        ),
        (
            2,
            "http://a.example/2#top",
            "<META http-equiv=refresh content='0; URL=//hop.example/0'>",
        ),
        (3, "http://fine.test/", f"<link rel=canonical href={blocked_url}>"),
        (4, "http://target.example/", ""),
        (
            5,
            "http://apart.example/",
            f'<!-- <link rel="canonical" href="{blocked_url}"> -->',
        ),
        (6, "http://loop.example/", '<link rel="canonical" href="/">'),
    ]
    hops = [
        *(f"http://hop.example/{n}" for n in range(40)),
        blocked_url,
        "http://TARGET.example/",
    ]
    redirects = [
        *zip(hops, hops[1:]),
        (None, blocked_url),
        ("http://apart.example/", None),
    ]
    expected_blocked = [(n, "block", blocked_url) for n in (1, 2, 4)]
    assert_rows_equal(
        run_url_filter(spark, pages, redirects).select(
            "page_id", "verdict", "blocked_via"
        ),
        expected_blocked + [(n, "allow", None) for n in (3, 5, 6)],
    )


def test_handles_skew_from_url_with_many_aliases(spark):
    pages = [(n, f"http://site.example/{min(n, 600)}", None) for n in range(900)]
    with mock.patch("starmart.llm.frames.BROADCAST_BYTES", -1):
        verdicts_df = run_url_filter(
            spark, pages, [(url, "http://spam.example/") for _, url, _ in pages]
        )
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(n, "block") for n in range(900)]
    )


def test_extracts_aliases_only_from_canonical_links_and_meta_refresh(spark):
    expected_by_html = {
        '<link rel="stylesheet" href="a.css"><a rel="canonical" href="b">': (),
        '<link\nhref="../c?x=1&amp;y=2"\nrel="canonical"/>': (
            "http://s.example/c?x=1&y=2",
        ),
        '<script>"<link rel=canonical href=d>"</script><meta http-equiv=refresh content=5>': (),
        '<link rel="canonical" href="http://[broken">': (None,),
    }
    base_url = F.lit("http://s.example/a/b")
    actual = evaluate_column_function(
        spark, lambda html: extract_aliases(base_url, html), expected_by_html
    )
    assert actual == list(expected_by_html.values())


def test_handles_empty_input(spark):
    assert_rows_equal(run_url_filter(spark, []), [])
