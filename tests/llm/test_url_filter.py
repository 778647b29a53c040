import pytest

from quotelake.llm.url_filter import ALLOW, BLOCK, TemplateTree, UrlRule, filter_urls
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "example.com", "/de/"),
)


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, {"url": "string", "bad": "boolean"}
    ).repartition(3)


def make_slug(seed):
    return generate_text(seed, 4).replace(" ", "-")


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/x?to=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net?x=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x://example.com/de/y://z": (
            "example.com",
            "/de/y://z",
            "example.com/de/",
            BLOCK,
        ),
        "://É.ORG/a\nb": ("É.org", "/a\nb", None, ALLOW),
        "http://a.org" + "/deep" * 5000: ("a.org", "/deep" * 5000, None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in expected] * 2), "host", "verdict"
    )
    results = filter_urls(pages_df, RULES, TemplateTree(max_depth=2)).collect()
    assert_conflicting_columns_preserved(results)
    assert len(results) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


@pytest.fixture(scope="module")
def judged(spark):
    """Map each unlabelled URL to the template and verdict inferred from a labelled crawl."""
    labelled = []
    for n in range(40):
        labelled += [
            (f"shop.org/tag/{make_slug(n)}", n > 1),
            (f"shop.org/news/{n}.html", n == 7),
            (f"shop.org/blog/{n}.html", False),
            (f"other.org/tag/{make_slug(n)}", False),
            (f"users.org/{make_slug(n)}/ads", True),
            (f"users.org/{make_slug(n)}/posts", False),
            *((f"mixed.org/{a}/{b}", a == b) for a in "xy" for b in "xy"),
            (f"example.net/en/{n}", True),
        ]
    labelled.append(("once.org/page", True))
    unlabelled = (
        "shop.org/tag/new shop.org/news/999.html shop.org/blog/5.html other.org/tag/new "
        "users.org/newcomer/ads users.org/newcomer/posts mixed.org/x/x mixed.org/y/x once.org/page "
        "example.net/en/77 new.org/"
    ).split()
    rows = [
        (f"https://{url}", is_bad)
        for url, is_bad in labelled + [(url, None) for url in unlabelled]
    ]
    results = (
        filter_urls(make_pages_df(spark, rows), RULES).filter("bad IS NULL").collect()
    )
    return {row.host + row.path: (row.template, row.verdict) for row in results}


def test_variable_segments_become_wildcards_for_each_host(judged):
    assert judged["shop.org/tag/new"] == ("/tag/*", BLOCK)
    assert judged["other.org/tag/new"] == ("/tag/*", ALLOW)
    assert judged["users.org/newcomer/ads"] == ("/*/ads", BLOCK)
    assert judged["users.org/newcomer/posts"] == ("/*/posts", ALLOW)


def test_similar_branches_merge_unless_their_children_differ(judged):
    merged = ("/blog#1/{n}.html", ALLOW)
    assert judged["shop.org/news/999.html"] == judged["shop.org/blog/5.html"] == merged
    assert (judged["mixed.org/x/x"], judged["mixed.org/y/x"]) == (
        ("/x/x", BLOCK),
        ("/y/x", ALLOW),
    )


def test_low_support_templates_are_allowed_and_rules_override_tree(judged):
    assert judged["once.org/page"] == ("/*", ALLOW)
    assert judged["new.org/"] == ("/", ALLOW)
    assert judged["example.net/en/77"] == ("/en/{n}", ALLOW)


def test_mixed_label_nodes_are_split_at_any_depth(spark):
    prefixes = {"seven.org": "/a/b/c/d/e/f", "far.org": "/deep" * 300}
    rows = [
        (f"https://{host}{prefix}/{leaf}", leaf == "ads")
        for host, prefix in prefixes.items()
        for leaf in ("ads", "posts")
    ]
    rows.append(("https://good.org/a/b/c/d/e/f/g/h", False))
    results = filter_urls(make_pages_df(spark, rows * 20)).collect()
    assert {(row.host, row.template, row.verdict) for row in results} == {
        *((host, f"{prefix}/ads", BLOCK) for host, prefix in prefixes.items()),
        *((host, f"{prefix}/posts", ALLOW) for host, prefix in prefixes.items()),
        ("good.org", "/a/b/c/d/e/f/**", ALLOW),
    }


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(make_pages_df(spark, [])).collect() == []
