"""URL allowlist and blocklist filtering, applied without joining or shuffling the pages.

A rule consists of a host and a path prefix. It matches that host and all its subdomains, and the longest matching
rule takes precedence. Each page generates one candidate key per rule shape (host length, path length). The keys of
all pages form the universe over which a :class:`BloomCascade` gives exact membership tests.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    left,
    length,
    lit,
    regexp_extract,
    right,
    transform,
    translate,
    when,
)

from freshet.functions.hashing import hash_bucket
from freshet.llm.bloom_cascade import KEY, BloomCascade
from freshet.llm.expressions import collection_literal, text_or_empty
from freshet.scratch import materialize

ALLOW = "allow"
BLOCK = "block"
RULE_COLUMNS = "host string, path string, verdict string"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_rules: int = 1_000_000
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    The host follows the first ``://`` and is ASCII-lowercased. A null URL or one without ``://`` has an empty host
    and path. Unmatched pages get a null ``rule`` and the ``default`` verdict. Rows are classified independently, so
    null ids and duplicates are preserved, and empty input gives empty output.

    ``rules`` has the schema ``RULE_COLUMNS``. A rule's path is empty, null or starts with a slash, and rules without
    a host are ignored. Ties in rule length go to the longer host, and a rule listed as both allow and block blocks.

    Each cascade holds up to roughly ``max_rules`` rules, at under ten bytes per rule regardless of page count. Longer
    lists are hash-partitioned into buckets that are applied in sequence, carrying each page's best match forward.
    """
    valid_rules = rules.filter(col("host") != "").select(
        _lower_ascii(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    shapes = _distinct_rule_lengths(valid_rules)
    keyed_rules = valid_rules.select(concat("host", "path").alias(KEY), "verdict")
    candidate_keys = transform(
        collection_literal(shapes, "array<struct<host_length: int, path_length: int>>"),
        _candidate_rule_key,
    )
    classified = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 1)).alias(
            "host"
        ),
        regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, 2).alias("path"),
        lit(None).cast("string").alias("rule"),
        lit(default).alias("verdict"),
    )
    rule_count = valid_rules.count()
    key_count = pages.count() * len(shapes)
    num_buckets = max(1, math.ceil(rule_count / max_rules))
    for bucket in range(num_buckets):
        if bucket:
            # Materialize the verdicts to drop the previous bucket's Bloom filters from the query plan.
            classified = materialize(classified, "judged-pages")
        bucket_rules = keyed_rules.filter(hash_bucket(num_buckets, KEY) == bucket)
        universe = classified.select(explode(candidate_keys).alias(KEY)).filter(
            col(KEY).isNotNull()
        )
        rule_filter = BloomCascade.build(bucket_rules, universe, key_count)
        block_filter = BloomCascade.build(
            bucket_rules.filter(col("verdict") == BLOCK),
            bucket_rules,
            rule_count // num_buckets,
        )
        classified = _apply_rule_overrides(
            classified, candidate_keys, rule_filter, block_filter
        )
    return classified


def _apply_rule_overrides(
    classified: DataFrame,
    candidate_keys: Column,
    rule_filter: BloomCascade,
    block_filter: BloomCascade,
) -> DataFrame:
    """Replace a page's rule and verdict if a matching key precedes its current rule in ``candidate_keys``."""
    matching_keys = F.filter(
        candidate_keys, lambda key: (key == col("rule")) | rule_filter.contains(key)
    )
    best_match = col("best")
    verdict = when(best_match.eqNullSafe(col("rule")), col("verdict")).when(
        block_filter.contains(best_match), BLOCK
    )
    with_best_match = classified.withColumn("best", get(matching_keys, 0))
    return with_best_match.withColumns(
        {"rule": best_match, "verdict": verdict.otherwise(ALLOW)}
    ).drop("best")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _distinct_rule_lengths(rules: DataFrame) -> list[dict[str, int]]:
    """Collect the distinct (host, path) length pairs in precedence order. There are few even for large rule lists."""
    shapes = rules.select(
        length("host").alias("host_length"), length("path").alias("path_length")
    ).distinct()
    sorted_shapes = sorted(
        shapes.collect(),
        key=lambda shape: (sum(shape), shape.host_length),
        reverse=True,
    )
    return [shape.asDict() for shape in sorted_shapes]


def _candidate_rule_key(shape: Column) -> Column:
    """Return the only rule key of the given shape that could match the page, or null if there is none."""
    host_suffix = right(concat(lit("."), col("host")), shape.host_length + 1)
    is_label_aligned = host_suffix.startswith(".") & (
        length("host") >= shape.host_length
    )
    key = concat(
        right(col("host"), shape.host_length), left(col("path"), shape.path_length)
    )
    return when(is_label_aligned & (length("path") >= shape.path_length), key)
