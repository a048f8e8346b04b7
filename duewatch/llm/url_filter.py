"""URL filtering with a blocked Bloom filter followed by an exact hash join.

A page's lookup keys are its canonical URL and every domain and path prefix whose label count and
length occur in the rules. Pages that miss the Bloom filter are classified without a shuffle. Only
possible hits are shuffled and joined to the lookup table, which removes the false positives.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from duewatch.llm.bloom import (
    BLOCK_SHIFT,
    LANE_INDEX_BITS,
    LANES,
    MAX_BLOCKS,
    BloomFilter,
)
from duewatch.llm.frames import annotate, let, evaluate_once, temp_column_name, stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that track the visitor and do not identify the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or to an empty string if it has no host.

    Drops the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(concat_ws("&", sort_array(parameters)), lit(""))
    normalized = concat_ws("?", concat(host, rtrim(extract_path(url), lit("/"))), query)
    return when(_extract_url_part(url, 1) == "", "").otherwise(normalized)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` for each page's ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict`` (allow or block). It matches pages on its
    host or any subdomain whose path starts with the rule's path. The longest matching rule takes
    precedence, with ties resolved as block. If no rule matches, a page is blocked if it is
    ``listed`` (its canonical URL equals that of a ``url`` in ``blocked_urls``), else allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs may be of
    any length, and each row is classified by its URL alone. Both lists may contain duplicates.
    Entries without a host or a known verdict are ignored, and a null rule path matches every path.
    """
    entries = stage(_entries(rules, blocked_urls))
    bloom = BloomFilter.of(entries, xxhash64("key"), max_filter_blocks)
    url, probe_col = col("url"), temp_column_name()
    keys = _lookup_keys(url, entries)
    # Spark cannot call a Python UDF on an expression that contains nested lambdas.
    hashed = pages.withColumn(
        probe_col, evaluate_once(transform(keys, lambda key: xxhash64(key)))
    )
    probed = hashed.withColumn(
        probe_col, evaluate_once(_build_bloom_probe(bloom)(col(probe_col)))
    )
    possible_hit = array_contains(probe_col, True)
    candidates = probed.filter(possible_hit)

    rule = col("rule")
    precedence = struct(F.length(rule), col("verdict") == BLOCK, rule, "verdict")
    matches = stage(
        candidates.select("url", probe_col)
        .distinct()
        .select(
            "url",
            explode(F.filter(keys, lambda _, idx: col(probe_col)[idx])).alias("key"),
        )
        .join(entries.hint("shuffle_hash"), "key")
        .groupBy("url")
        .agg(
            F.max(when(rule.isNotNull(), precedence)).alias("best"),
            bool_or(rule.isNull()).alias("listed"),
        )
    )

    def build_result_columns(match: Column) -> dict[str, Column]:
        listed = coalesce(match["listed"], lit(False))
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": match["best"]["rule"],
            "listed": listed,
            "verdict": coalesce(
                match["best"]["verdict"], when(listed, BLOCK), lit(ALLOW)
            ),
        }

    no_match = lit(None).cast(matches.drop("url").schema)
    misses = probed.filter(~possible_hit).withColumns(build_result_columns(no_match))
    return misses.union(annotate(candidates, url, matches, build_result_columns)).drop(
        probe_col
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_idx)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. No host, path or canonical URL has a ``#``, so it cannot collide."""
    return concat(host, lit("#"), path)


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Build the lookup table of rules and blocked URLs, with one row per ``key``.

    Rule rows also have a name, verdict, host label count and path length.
    """
    host = extract_host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    rule_entries = (
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .select(
            _rule_key(col("host"), col("path")).alias("key"),
            concat("host", "path").alias("rule"),
            when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
            size(split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
    )
    if blocked_urls is None:
        return rule_entries
    url_entries = blocked_urls.select(canonical_url(col("url")).alias("key")).distinct()
    return rule_entries.unionByName(
        url_entries.filter(col("key") != ""), allowMissingColumns=True
    )


def _lookup_keys(url: Column, entries: DataFrame) -> Column:
    """Build the array of join keys on which the URL could match ``entries``.

    The number of distinct label counts and path lengths is bounded by the longest rule's length.
    """
    distinct_sizes = entries.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in distinct_sizes
    )

    def build_rule_keys(host: Column, path: Column) -> Column:
        def build_domain_keys(n_labels: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -n_labels)
            valid_lengths = F.filter(
                path_lengths, lambda length: length <= F.length(path)
            )
            return transform(
                valid_lengths, lambda length: _rule_key(domain, left(path, length))
            )

        return array_distinct(flatten(transform(label_counts, build_domain_keys)))

    prefix_keys = let(
        extract_host(url),
        lambda host: let(extract_path(url), lambda path: build_rule_keys(host, path)),
    )
    return concat(array(canonical_url(url)), prefix_keys)


def _build_bloom_probe(bloom: BloomFilter) -> Callable[[Column], Column]:
    """Build an Arrow UDF that tests whether each hash in an array may be in the Bloom filter."""
    populated_blocks = bloom.blocks.toArrow()
    bits = np.zeros((bloom.n_blocks, len(LANES)), np.int32)
    bits[populated_blocks["block"].to_numpy()] = np.column_stack(
        [populated_blocks[lane].to_numpy() for lane in LANES]
    )
    broadcast_bits = bloom.blocks.sparkSession.sparkContext.broadcast(
        bits.view(np.uint32)
    )
    lane_shifts = np.arange(len(LANES), dtype=np.uint64) * LANE_INDEX_BITS

    @arrow_udf("array<boolean>")
    def probe(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        blocks = broadcast_bits.value[
            (hashes >> BLOCK_SHIFT) % len(broadcast_bits.value)
        ]
        bit_idx = (hashes[:, None] >> lane_shifts) % 2**LANE_INDEX_BITS
        offsets = hash_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], ((blocks >> bit_idx) & 1).all(axis=1)
        )

    return probe
