"""Tests for the URL filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from fairtouch.llm.queries import URL_RULES
from fairtouch.llm.url_filter import Rule, classify_urls
from fairtouch.runtime import create_local_df
from tests.llm.corpus import uses_python_udf, with_conflicting_columns


def apply_url_filter(spark, rows, rules=()):
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "url string, bad boolean")
    )
    classified_df = classify_urls(pages_df, col("bad"), rules)
    assert not uses_python_udf(classified_df)
    result = classified_df.collect()
    assert len(result) == len(rows) and all(
        row.shape == row.parsed == "extra" for row in result
    )
    return {row.url: row for row in result}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/a" * 50_000 + "/" + "1-" * 100_000 + "1z"
    cases = {
        "http://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17/": (
            "example.org",
            "/en/17/",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/2": ("example.org", "/ES/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/?u=http://b.org/": ("com", "/de/", "com/de/", "block"),
        "http://Ä.org?q=/de/": ("Ä.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = apply_url_filter(spark, [(url, False) for url in cases] * 2, URL_RULES)
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in classified.items()
    } == cases


def test_templates_are_merged_and_blocked_by_smoothed_purity(spark, either_size):
    def make_slug(number):
        return "".join(chr(ord("g") + int(digit)) for digit in str(number))

    rows = [
        (f"http://a.net/{section}/{n}", False)
        for section in ("news", "blog")
        for n in range(60)
    ]
    rows += [
        (f"http://a.net/{section}/{make_slug(n)}", n > 0)
        for section in ("ads", "tag")
        for n in range(30)
    ]
    rows += [
        (f"http://b.net/user/{make_slug(n)}/{tab}", tab == "likes")
        for n in range(40)
        for tab in ("likes", "posts")
    ]
    rows += [(f"http://c.net/file/{n * 7**40:032x}"[:50], False) for n in range(1, 30)]
    rows += [("http://d.net/ads/once", True)]
    expected = {
        "http://a.net/news/999": ("/(blog|news)/{n}", "allow"),
        "http://a.net/ads/unseen": ("/(ads|tag)/*", "block"),
        "http://a.net/about": ("/*", "allow"),
        "http://b.net/user/unseen/likes": ("/user/*/likes", "block"),
        "http://b.net/user/unseen/posts/": ("/user/*/posts", "allow"),
        "http://c.net/file/123e4567-e89b-12d3-a456-426614174000": (
            "/file/{id}",
            "allow",
        ),
        "http://d.net/ads/twice": ("/*/*", "allow"),
    }
    classified = apply_url_filter(spark, rows + [(url, None) for url in expected])
    assert {
        url: (classified[url].template, classified[url].verdict) for url in expected
    } == expected


def test_block_rule_wins_ties_and_unlabelled_urls_default_to_allow(spark):
    rules = [Rule("allow", "a.net", "/"), Rule("block", "net", "/xy")]
    assert (
        apply_url_filter(spark, [("x://a.net/xy", None)], rules)["x://a.net/xy"].verdict
        == "block"
    )
    assert (
        apply_url_filter(spark, [("x://a.net/xy", None)])["x://a.net/xy"].verdict
        == "allow"
    )
    assert apply_url_filter(spark, []) == {}
    with pytest.raises(ValueError, match="verdict"):
        apply_url_filter(spark, [], [Rule("deny", "net", "/")])
