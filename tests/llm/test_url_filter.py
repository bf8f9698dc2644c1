"""Tests that URL verdicts are unaffected by Bloom filter false positives."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from rowtide.llm import jobs
from rowtide.llm.url_filter import BlockedBloomFilter, classify_urls
from tests.llm.support import count_rows, table

LONG_PATH = "/es/" + "x" * 100_000
# Each case is a URL followed by its expected host, path, rule and verdict.
URL_CASES = [
    ("http://a.com/", "a.com", "/", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://com/x?y#z", "com", "/x", "com/", "allow"),
    ("HTTP://M.Example.COM/en/A", "m.example.com", "/en/A", "example.com/en/", "block"),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://É.net/fr/\n?u=http://b.com/", "É.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net?/es/", "a.net", "", None, "allow"),
    ("http://internet/es/", "internet", "/es/", None, "allow"),
    (f"http://a.net{LONG_PATH}", "a.net", LONG_PATH, "net/es/", "block"),
    ("a.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "https://WWW.bad.org:443/p/?b=2&utm_source=x&a=1#t",
        "www.bad.org:443",
        "/p/",
        None,
        "block",
    ),
    ("http://bad.org/p?a=1", "bad.org", "/p", None, "allow"),
] * 2
BLOCKLIST = [
    ("http://bad.org/p?a=1&b=2",),
    ("http://a.com/",),
    ("http://a.com/",),
    (None,),
    ("",),
]


def pages(spark, urls):
    return table(spark, ((None, url) for url in urls), "page_id long, url string")


def rules(spark, rows):
    return spark.createDataFrame(rows, "verdict string, host string, path string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(105_000).select(col("id").cast("string").alias("key"), "id")
    candidates_df = BlockedBloomFilter.of(keys_df.filter("id < 5000")).possible(keys_df)
    assert candidates_df.filter("id < 5000").count() == 5000
    assert 0 < candidates_df.filter("id >= 5000").count() < 500


@pytest.mark.parametrize("bits_per_key", [16, 0.001])
def test_verdicts_are_exact_with_saturated_bloom_filter(spark, bits_per_key):
    filler_rows = [(f"http://other.org/{i}",) for i in range(2000)]
    blocklist_df = spark.createDataFrame(
        [BLOCKLIST[0], *BLOCKLIST[3:], *filler_rows], "url string"
    )
    pages_df = pages(spark, (case[0] for case in URL_CASES))
    classified_df = classify_urls(
        pages_df, rules(spark, jobs.SITE_RULES), blocklist_df, bits_per_key
    )
    assert count_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(URL_CASES)
    assert set(count_rows(classified_df, "key")) == {("mine",)}


def test_rules_override_blocklist_and_ties_resolve_to_block(spark):
    edge_case_rules = [
        ("allow", "COM", "/"),
        ("allow", "org", None),
        ("block", "org", ""),
    ]
    edge_case_rules += [("block", None, "/"), (None, "a.com", "/")]
    pages_df = pages(spark, ["http://a.com/", "http://b.org"])
    classified_df = classify_urls(
        pages_df,
        rules(spark, edge_case_rules),
        spark.createDataFrame(BLOCKLIST, "url string"),
    )
    expected = {("com/", True, "allow"), ("org", False, "block")}
    assert set(count_rows(classified_df, "rule", "listed", "verdict")) == expected


def test_handles_empty_pages_and_rules(spark):
    assert jobs.url_verdicts(pages(spark, [])).count() == 0
    classified_df = classify_urls(pages(spark, ["http://a.com/"]), rules(spark, []))
    assert count_rows(classified_df, "rule", "verdict") == {(None, "allow"): 1}


def test_url_verdicts_match_brute_force_reference(spark, larger_dir):
    for page in jobs.url_verdicts(
        jobs.read_table(spark, larger_dir, "pages")
    ).collect():
        matching_rules = [
            (len(host + path), host + path, verdict)
            for verdict, host, path in jobs.SITE_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        ]
        assert (page.rule, page.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]
