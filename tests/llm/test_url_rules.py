"""Tests for URL allow and block rules. All URLs are synthetic."""

import hashlib
from itertools import count, product

import pytest

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import assert_no_python_udfs, sort_rows, add_conflicting_columns
from tripflow.llm.queries import URL_RULES
from tripflow.llm.url_rules import apply_url_rules, create_rules_df

RULES = [
    *URL_RULES,
    ("allow", "a.example.com", "/d"),
    ("block", "org", "/fr/"),
    ("block", "test", ""),
    ("allow", "net", "/de/deep/page"),
]


def pages(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_verdicts_match_brute_force(spark, broadcast_bytes):
    hosts = [
        "net",
        "Example.NET",
        "a.b.example.net",
        "badexample.net",
        "example.net:80",
        "net.",
        "a.example.com",
    ]
    hosts += ["x.org", "É.test", "internet", "", "a." * 5_000 + "example.com"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x?q=/de/",
        "?/en/",
        "#/",
        "/de/deep/pages",
        "/dx",
    ]
    paths += ["/fr/" + "x/" * 50_000]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, "", "example.net/", "x?to=http://example.net/\n://org/fr/"]
    rows = [*enumerate(urls), *[(None, "http://hot.net/")] * 50, (0, urls[0])]
    pages_df = add_conflicting_columns(pages(spark, rows), "Host", "rule", "salt")
    classified_df = apply_url_rules(
        pages_df, create_rules_df(spark, RULES * 2), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (page_id, *brute_force.classify_url(url, RULES)) for page_id, url in rows
    ]
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert_no_python_udfs(classified_df)


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_hash_prefix = {}
    for i in count():
        host = f"h{i}.test"
        colliding_host = hosts_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages_df = pages(spark, [(1, f"http://{host}/"), (2, f"http://{colliding_host}/")])
    classified_df = apply_url_rules(
        pages_df, create_rules_df(spark, [("block", host, "/")])
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_incomplete_rules_and_empty_tables(spark):
    pages_df = pages(spark, [(1, "http://a.test/x"), (2, None)])
    rules = [
        ("allow", "TEST", None),
        ("allow", None, ""),
        (None, "a.test", "/"),
        ("allow", "", ""),
    ]
    incomplete_rules_df = create_rules_df(spark, rules)
    classified_df = apply_url_rules(pages_df, incomplete_rules_df, default="block")
    assert collect_sorted_rows(classified_df, "rule", "verdict") == [
        ("test", "allow"),
        (None, "block"),
    ]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, create_rules_df(spark, [])), "verdict"
        )
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages(spark, []), incomplete_rules_df).collect() == []
    with pytest.raises(Exception, match="must allow or block"):
        apply_url_rules(pages_df, create_rules_df(spark, [("maybe", "test", "/")]))
