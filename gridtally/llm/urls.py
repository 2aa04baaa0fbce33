"""Apply allow and block rules to URLs using only Bloom filter cascades and SQL functions.

A rule's key is its host concatenated with its path. A URL has a candidate key for every domain
depth and path length found in the rules. One cascade, built over the candidate keys of the whole
corpus, tests whether a key is a rule; a second tests whether a rule blocks. This avoids joining or
shuffling pages.

Cascades are embedded in the query plan and bounded in size. Rules are therefore split into shards
of a few million that are applied in sequence, keeping each URL's longest match so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridtally.llm.cascade import LEVEL_BITS, build_cascade
from gridtally.llm.corpus import bind, lower_ascii, stored_steps
from gridtally.sources.scratch import Materializer, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Gives the first cascade level a false positive rate of about 1 in 2000.
_BITS_PER_RULE = 16


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = ALLOW,
    level_bits: int = LEVEL_BITS,
) -> DataFrame:
    """Return page_id, host, path, matching `rule` and verdict per row of `pages` (page_id, url).

    `rules` has host, path and verdict. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule wins, with ties broken by the longer host. If no rule
    matches, `rule` is null and the verdict is `otherwise`. The number of rules is unlimited:
    `level_bits` only controls how the work is sharded.

    A URL that is null or has no `://` gets an empty host and path and matches no rule. A rule
    without a host or verdict is ignored, one without a path matches every path, and block overrides
    allow for the same rule. Duplicate rows and null ids are treated like any other row. Other
    columns are ignored, and empty input returns no rows. `pages` must not change until the result
    is consumed, because the cascade is exact only for the URLs it was built from.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    with stored_steps(pages.sparkSession) as materializer:
        rules = materializer(_get_matchable_rules(rules))
        num_shards = max(1, ceil(rules.count() * _BITS_PER_RULE / level_bits))
        shard_id = pmod(xxhash64("key"), lit(num_shards))
        first_shard, *other_shards = (
            rules.where(shard_id == i) for i in range(num_shards)
        )
        best_match = _match_longest_rule(urls, first_shard, materializer, level_bits)
        for shard in other_shards:
            shard_materializer = (
                materialize if shard is other_shards[-1] else materializer
            )
            urls = shard_materializer(urls.withColumn("best", best_match))
            best_match = greatest(
                "best", _match_longest_rule(urls, shard, materializer, level_bits)
            )

    def resolve_verdict(rule: Column) -> Column:
        verdict = coalesce(rule["verdict"], lit(otherwise))
        return array(
            struct(rule["ranked"]["key"].alias("rule"), verdict.alias("verdict"))
        )

    return urls.select(
        "page_id", "host", "path", inline(bind(best_match, resolve_verdict))
    )


def _match_longest_rule(
    urls: DataFrame, rules: DataFrame, materializer: Materializer, level_bits: int
) -> Column:
    """Return the `ranked` key and verdict of a URL's longest matching rule, or null if none."""
    rule_lengths = rules.agg(collect_set("labels"), collect_set("path_length")).first()
    keys = _build_ranked_keys(col("host"), col("path"), *map(sorted, rule_lengths))
    rule_cascade = build_cascade(
        rules, urls.select(inline(keys)), materializer, level_bits
    )
    block_cascade = build_cascade(
        rules.where(col("verdict") == BLOCK), rules, materializer, level_bits
    )

    def with_verdict(ranked: Column) -> Column:
        verdict = (
            when(block_cascade.contains(ranked["key"]), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        return when(ranked.isNotNull(), struct(ranked.alias("ranked"), verdict))

    return bind(
        array_max(F.filter(keys, lambda x: rule_cascade.contains(x["key"]))),
        with_verdict,
    )


def _get_matchable_rules(rules: DataFrame) -> DataFrame:
    """Return the key, host label count, path length and verdict of rules that could match a URL."""
    host = col("host")
    path = coalesce(col("path").cast("string"), lit(""))
    is_matchable = host.rlike(r"\A[^/?#]+\z") & ((path == "") | path.startswith("/"))
    return rules.where(is_matchable & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(lower_ascii(host), path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        "verdict",
    )


def _build_ranked_keys(
    host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Build a URL's candidate keys as (key length, domain length, key) structs for ranking."""

    def build_url_keys(url_parts: Column) -> Column:
        def build_domain_keys(domain: Column) -> Column:
            prefixes = transform(
                _int_array_literal(path_lengths), lambda n: left(url_parts["path"], n)
            )
            keys = transform(
                array_distinct(prefixes), lambda prefix: concat(domain, prefix)
            )
            return transform(
                keys, lambda key: struct(length(key), length(domain), key.alias("key"))
            )

        def get_host_suffix(num_labels: Column) -> Column:
            return call_function(
                "substring_index", url_parts["host"], lit("."), -num_labels
            )

        domains = array_distinct(
            transform(_int_array_literal(label_counts), get_host_suffix)
        )
        return flatten(transform(domains, build_domain_keys))

    return bind(struct(host.alias("host"), path.alias("path")), build_url_keys)


def _int_array_literal(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<int>")
