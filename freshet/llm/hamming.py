"""Find all pairs of 64-bit fingerprints within a Hamming distance using multi-index hashing.

If two fingerprints differ in at most ``r`` bits, then their low halves differ in at most ``r // 2`` bits or their
high halves in at most ``(r - 1) // 2``. Each fingerprint is therefore indexed by both halves and probes a small
Hamming ball around each, and candidates are verified on the full distance (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Near-duplicates skew a few buckets. To avoid pairwise comparison in an oversized bucket, the search recurses on the
two halves of that bucket's free bits. The result is exact regardless of the bucket size limit.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
)

from freshet.llm.expressions import collection_literal
from freshet.operators.keys import union_all
from freshet.scratch import materialize, materialize_with_metric

FINGERPRINT_BITS = 64

# A bucket is keyed by the offset of its free bits and the value of all remaining bits.
_BUCKET_KEY = ["free_from", "fixed"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all (``low``, ``high``) pairs of distinct ``fingerprint`` values within ``max_distance`` bits."""
    entries = fingerprints.select("fingerprint", lit(0).alias("free_from"))
    probes = entries.select(
        col("fingerprint").alias("origin"),
        col("fingerprint").alias("target"),
        "free_from",
    )
    matches = []
    width = FINGERPRINT_BITS // 2
    while True:
        entries = _bucket_by_halves(entries, width)
        probes = _probe_halves(probes, width, max_distance)
        if not matches:
            # Matching is symmetric, so only the fingerprint with the greater segment needs to probe.
            probes = probes.filter(col("target") <= col("origin"))
        oversized = (
            _find_oversized_buckets(entries, max_bucket_size)
            if 2**width > max(max_bucket_size, 2)
            else None
        )
        if oversized is None:
            matches.append(_verify_matches(probes, entries, max_distance))
            return union_all(matches).distinct()
        matches.append(
            _verify_matches(
                probes, entries.join(oversized, _BUCKET_KEY, "anti"), max_distance
            )
        )
        entries = materialize(
            entries.join(oversized, _BUCKET_KEY, "semi"), "crowded-entries"
        )
        probes = materialize(
            probes.join(oversized, _BUCKET_KEY, "semi"), "crowded-probes"
        )
        width //= 2


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value.cast("long"), num_bits)


def _fixed_bits(column: str, width: int) -> Column:
    return col(column).bitwiseAND(
        bitwise_not(_shift_left(lit(2**width - 1), col("free_from")))
    )


def _bucket_by_halves(entries: DataFrame, width: int) -> DataFrame:
    free_from = explode(array(col("free_from"), col("free_from") + width)).alias(
        "free_from"
    )
    return entries.select("fingerprint", free_from).withColumn(
        "fixed", _fixed_bits("fingerprint", width)
    )


def _probe_halves(probes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Enumerate the Hamming ball in each half of a probe's free bits, limited by its remaining distance budget."""
    flip_patterns = [
        {
            "half": half,
            "flips": sum(1 << bit for bit in bits),
            "needs": 2 * radius + half,
        }
        for half in (0, 1)
        for radius in range((max_distance - half) // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    current_distance = bit_count(col("origin").bitwiseXOR(col("target")))
    flip_mask = _shift_left(col("flips"), col("free_from") + col("half") * width)
    return (
        probes.select(
            "*",
            inline(
                collection_literal(
                    flip_patterns, "array<struct<half: int, flips: bigint, needs: int>>"
                )
            ),
        )
        .filter(current_distance + col("needs") <= max_distance)
        .select(
            "origin",
            col("target").bitwiseXOR(flip_mask).alias("target"),
            (col("free_from") + (1 - col("half")) * width).alias("free_from"),
        )
        .withColumn("fixed", _fixed_bits("target", width))
    )


def _find_oversized_buckets(
    entries: DataFrame, max_bucket_size: int
) -> DataFrame | None:
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
    oversized = bucket_sizes.filter(col("count") > max_bucket_size).select(*_BUCKET_KEY)
    materialized, count = materialize_with_metric(
        oversized, "crowded-buckets", F.count("*")
    )
    return materialized if count else None


def _verify_matches(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    distance = bit_count(col("origin").bitwiseXOR(col("fingerprint")))
    return (
        probes.join(entries, _BUCKET_KEY)
        .filter(distance.between(1, max_distance))
        .select(
            least("origin", "fingerprint").alias("low"),
            greatest("origin", "fingerprint").alias("high"),
        )
    )
