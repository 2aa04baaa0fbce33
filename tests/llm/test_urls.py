import random

import pytest
from pyspark.sql.functions import col

from gridtally.llm.cascade import build_cascade
from gridtally.llm.queries import URL_RULES
from gridtally.llm.urls import apply_url_rules
from gridtally.sources.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.texts import table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def judge(spark, pages, rules, **options):
    return apply_url_rules(
        table(spark, pages, PAGES_SCHEMA), table(spark, rules, RULES_SCHEMA), **options
    )


def test_parses_urls_and_matches_expected_rules(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://net/fr/\n/http://a.com/": ("net", "/fr/\n/http://a.com/", "net/fr/"),
        "http://É.net/es": ("É.net", "/es", None),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {host + path: verdict for verdict, host, path in URL_RULES}
    pages = [*enumerate(cases), (None, ""), (None, "")]
    expected = [
        (n, *cases[url], verdicts.get(cases[url][2], "allow")) for n, url in pages
    ]
    assert_rows_equal(judge(spark, pages, URL_RULES), expected)


def test_tied_and_conflicting_rules_match_brute_force(spark):
    rng = random.Random(8)

    def generate_host_and_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(200)
    ]
    host_path_pairs = [generate_host_and_path(6) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (n, f"http://{host}{path}") for n, (host, path) in enumerate(host_path_pairs)
    ]
    assert_rows_equal(
        judge(spark, pages, rules, otherwise="block", level_bits=512), expected
    )


def test_handles_rules_exceeding_single_cascade_capacity(spark):
    rules = [("block", f"site{n}.org", "/") for n in range(0, 140, 2)] + [
        ("allow", "org", "/")
    ]
    pages = [(n, f"http://www.site{n}.org/") for n in range(140)]
    result_df = judge(spark, pages, rules, level_bits=128).select(
        "page_id", "rule", "verdict"
    )
    blocked_rows = [(n, f"site{n}.org/", "block") for n in range(0, 140, 2)]
    assert_rows_equal(
        result_df, blocked_rows + [(n, "org/", "allow") for n in range(1, 140, 2)]
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = [(1, "http://a.org"), (2, None), (3, "http://b.org/")]
    rules = [
        ("block", "A.org", None),
        ("block", "", ""),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    result_df = judge(spark, pages, rules).select("page_id", "rule", "verdict")
    assert_rows_equal(
        result_df, [(1, "a.org", "block"), (2, None, "allow"), (3, None, "allow")]
    )
    assert_rows_equal(judge(spark, pages[:1], []), [(1, "a.org", "", None, "allow")])
    assert judge(spark, [], URL_RULES).collect() == []


def test_cascade_with_undersized_levels_is_exact_over_its_universe(spark):
    universe_df = spark.range(50_000).withColumn("key", col("id").cast("string"))
    is_member = col("id") % 50 == 0
    cascade = build_cascade(
        universe_df.where(is_member), universe_df, materialize, level_bits=6000
    )
    assert len(cascade.levels) > 3
    assert universe_df.where(cascade.contains(col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="level_bits"):
        build_cascade(universe_df, universe_df, materialize, level_bits=6000)
