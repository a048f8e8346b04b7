"""URL verdicts are exact regardless of the Bloom filter's false positive rate."""

from itertools import product

import pytest
from pyspark.sql.functions import col, xxhash64

from duewatch.llm.bloom import MAX_BLOCKS, BloomFilter
from duewatch.llm.url_filter import canonical_url, classify_urls
from duewatch.sources.literals import create_literal_df
from tests.helpers import collect_by_key

# All hosts and URLs in this module are synthetic.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def urls(spark, values):
    return create_literal_df(spark, "url string", [(url,) for url in values])


def run_url_filter(spark, page_urls, rules=RULES, blocked=(), **options):
    rules = create_literal_df(spark, "host string, path string, verdict string", rules)
    return classify_urls(urls(spark, page_urls), rules, urls(spark, blocked), **options)


@pytest.mark.parametrize("max_filter_blocks", [1, MAX_BLOCKS])
def test_verdicts_match_brute_force_even_with_a_saturated_filter(
    spark, max_filter_blocks
):
    hosts = (
        "org",
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "É.com",
        "xorg",
        "org:80",
        "",
    )
    paths = (
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12",
        "/en/2",
        "/fr/x",
        "/de/",
        "/x/://de/",
    )
    expected = {}
    for host, path, suffix in product(hosts, paths, ("", "?to=/de/", "#/es/")):
        normalized_host = host if "É" in host else host.lower()
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in RULES
            if f".{normalized_host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, "allow"))
        expected[f"https://{host}{path}{suffix}"] = (
            normalized_host,
            path,
            rule,
            verdict,
        )
    blocked = [f"http://elsewhere.test/{i}" for i in range(500)]
    result_df = run_url_filter(
        spark, expected, blocked=blocked, max_filter_blocks=max_filter_blocks
    )
    assert (
        collect_by_key(result_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_blocklist_matches_canonical_url_and_rules_take_precedence(spark):
    blocked = [
        "http://bad.test/a?x=1&y=2",
        "http://bad.test/a?x=1&y=2",
        "http://b.org/",
        None,
        "?",
    ]
    expected = {
        "https://me@WWW.Bad.test:443/a/?y=2&utm_source=z&x=1#top": (True, "block"),
        "http://bad.test/a?x=1": (False, "allow"),
        "http://bad.test/a/b?x=1&y=2": (False, "allow"),
        "http://b.org/": (True, "allow"),
        f"http://{'a.' * 50_000}com/de/{'b' * 500_000}": (False, "block"),
        "bad.test/a?x=1&y=2": (False, "allow"),
        "": (False, "allow"),
        None: (False, "allow"),
    }
    assert (
        collect_by_key(
            run_url_filter(spark, expected, blocked=blocked), "url", "listed", "verdict"
        )
        == expected
    )


def test_canonical_urls(spark):
    urls_df = urls(
        spark, ["HTTP://www.A.test./Path//?b=&a=1&gclid=x#f", "ftp://a.test:21", "a"]
    )
    actual = urls_df.select(canonical_url(col("url"))).collect()
    assert [row[0] for row in actual] == ["a.test/Path?a=1&b=", "a.test:21", ""]


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("b.test", None, "allow"),
        ("B.test", "", "block"),
        (None, "/", "block"),
        ("c.test", "/", None),
    ]
    page_urls = ["x://a.test/xy", "x://a.test/xy", "x://b.test", "x://c.test/"]
    actual = run_url_filter(spark, page_urls, rules).orderBy("url").collect()
    assert [row.verdict for row in actual] == ["block", "block", "block", "allow"]
    assert {
        row.verdict for row in run_url_filter(spark, page_urls, rules=[]).collect()
    } == {"allow"}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    id_hash = xxhash64("id")
    bloom = BloomFilter.of(spark.range(20_000), id_hash)
    assert bloom.screen(spark.range(20_000), id_hash).count() == 20_000
    assert bloom.screen(spark.range(20_000, 220_000), id_hash).count() < 40
