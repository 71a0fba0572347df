"""All hosts and rules in these tests are synthetic."""

import random
import re

import pytest

from smeltery.llm.queries import URL_RULES, read_table, url_verdicts
from smeltery.llm.urls import filter_urls, index_rules
from tests.comparing import to_multiset
from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns

_RULE_SCHEMA = "host string, path string, verdict string"
_EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://NET/",
        "http://inet/",
        "http://a.net:80/",
    ),
    *(
        "HTTP://Www.Example.NET/en/x?q=/de/#top",
        "http://example.net/EN/",
        "http://example.com?x=/de/",
    ),
    *(
        "http://É.org/fr/é",
        "x://a..net/\n",
        "http://org#/fr/",
        "http://a.com/?to=http://b.net/",
    ),
    f"http://{'a.' * 50_000}example.net/en/{'b/' * 50_000}",
]


def _match_rules_brute_force(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)|$(?!\n)", url or "").groups("")
    host = host.encode().lower().decode()
    matches = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return host, path, rule, verdict


def test_sample_page_verdicts_match_brute_force(spark, medium_tables):
    pages = read_table(spark, medium_tables, "pages").collect()
    expected = [
        (page.page_id, *_match_rules_brute_force(page.url, URL_RULES)) for page in pages
    ]
    assert to_multiset(url_verdicts(spark, medium_tables)) == to_multiset(expected)


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(frame):
    pages = with_conflicting_columns(frame("url string", *zip(_EDGE_CASE_URLS * 2)))
    verdicts = filter_urls(pages, index_rules(frame(_RULE_SCHEMA, *URL_RULES)))
    assert_extra_columns_preserved(verdicts)
    expected = [_match_rules_brute_force(url, URL_RULES) for url in _EDGE_CASE_URLS * 2]
    assert to_multiset(
        verdicts.select("host", "path", "rule", "verdict")
    ) == to_multiset(expected)


@pytest.mark.parametrize("options", [{}, {"digest_bits": 3, "file_bytes": 2000}])
def test_hash_collisions_and_multiple_index_files_do_not_affect_verdicts(
    frame, options
):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcé", k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/a", "/b", "/"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(500)]
    index = index_rules(frame(_RULE_SCHEMA, *rules), **options)
    assert (len(index.files) > 1) == bool(options)
    verdicts = filter_urls(frame("url string", *zip(urls)), index)
    assert to_multiset(verdicts) == to_multiset(
        [(url, *_match_rules_brute_force(url, rules)) for url in urls]
    )


def test_rules_are_indexed_without_collecting_to_driver(frame, monkeypatch):
    rules = frame(
        _RULE_SCHEMA, *((f"host{i}.example", "/", "block") for i in range(300))
    )
    with monkeypatch.context() as patch:
        for name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(rules), name, lambda *_: pytest.fail("The rules were fetched.")
            )
        index = index_rules(rules, file_bytes=4000)
    pages = frame("url string", *((f"http://host{i}.example/",) for i in range(301)))
    assert len(index.files) > 1
    assert to_multiset(filter_urls(pages, index).select("verdict")) == to_multiset(
        [("block",)] * 300 + [("allow",)]
    )


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(frame):
    rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a/b", "", "block"),
        ("a", "b", "block"),
        ("C", None, "allow"),
    ]
    pages = frame("url string", ("x://a/b",), ("x://ab",), ("x://c",))
    verdicts = filter_urls(
        pages, index_rules(frame(_RULE_SCHEMA, *rules)), default="block"
    )
    assert verdicts.select("rule", "verdict").collect() == [
        (None, "block"),
        (None, "block"),
        ("c", "allow"),
    ]


def test_handles_empty_rules_and_pages(frame):
    index = index_rules(frame(_RULE_SCHEMA))
    assert filter_urls(frame("url string", ("x://a/",)), index).collect() == [
        ("x://a/", "a", "/", None, "allow")
    ]
    assert filter_urls(frame("url string"), index).collect() == []
