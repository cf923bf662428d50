"""Bloom filter cascade for exact, join-free membership tests over a known universe of keys.

The first Bloom filter stores the member keys. The second stores the non-members in the universe that pass the
first, the third stores the members that pass the second, and so on until a level has no false positives. A key in
the universe is a member iff it passes an odd number of consecutive levels (Larisch et al., "CRLite", 2017).

The cascade uses about ``1.44 * log2(universe / members) + 5`` bits per member. Only the filter bits are collected
to the driver; the keys stay on the executors.
"""

from __future__ import annotations

import math
from array import array
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from freshet.llm.expressions import evaluate_once, collection_literal
from freshet.scratch import materialize_with_metric

KEY = "key"

_WORD_BITS = 64
# A minimum filter size avoids a long tail of tiny levels for small sets.
_MIN_BITS = 128


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level, which sets ``hashes`` bit positions per key in the ``words`` bit array."""

    seed: int
    hashes: int
    words: array

    @classmethod
    def of(
        cls, keys: DataFrame, seed: int, num_hashes: int, num_bits: int
    ) -> BloomFilter:
        """Build a filter from ``keys``. Each task partially aggregates its keys into words before the shuffle."""
        bloom = cls(seed, num_hashes, array("q", bytes(num_bits // 8)))
        positions = keys.select(
            explode(transform(bloom._probes(), lambda i: bloom._position(col(KEY), i)))
        )
        words = positions.groupBy(expr(f"col div {_WORD_BITS}")).agg(
            expr(f"bit_or(shiftleft(1L, int(col % {_WORD_BITS})))")
        )
        for index, word in words.collect():
            bloom.words[index] = word
        return bloom

    def might_contain(self, key: Column) -> Column:
        """Test whether ``key`` may be in the filter. False positives are possible; false negatives are not."""
        words = collection_literal(self.words.tolist(), "array<bigint>")

        def is_bit_set(position: Column) -> Column:
            word = get(words, floor(position / _WORD_BITS).cast("int"))
            return getbit(word, (position % _WORD_BITS).cast("int")) == 1

        return forall(
            self._probes(), lambda i: evaluate_once(self._position(key, i), is_bit_set)
        )

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def _position(self, key: Column, probe: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed), probe, key), lit(len(self.words) * _WORD_BITS)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters: the first stores the members, each later one the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_bytes: int = 2**25,
    ) -> BloomCascade:
        """Build a cascade that separates ``members`` from the rest of ``universe``. Both need a non-null ``key`` column.

        The universe is scanned once and may contain duplicates. ``universe_size`` only sizes the first level, so an
        estimate is enough. The filters are embedded in the query plan; a level that would take the total above
        ``max_bytes`` (about ten million keys by default) raises ``ValueError`` before its bits are collected.
        """
        levels: list[BloomFilter] = []
        positives, positive_count = _materialize_and_count(
            members.select(KEY).distinct()
        )
        negatives = universe.select(KEY)
        negative_count = universe_size
        while positive_count:
            num_hashes, num_bits = _choose_filter_size(positive_count, negative_count)
            if (max_bytes := max_bytes - num_bits // 8) < 0:
                raise ValueError(
                    "the list needs a larger cascade than max_bytes allows"
                )
            levels.append(BloomFilter.of(positives, len(levels), num_hashes, num_bits))
            false_positives = negatives.filter(levels[-1].might_contain(col(KEY)))
            if len(levels) == 1:
                false_positives = _exclude_keys(false_positives, positives)
            negatives = positives
            negative_count = positive_count
            positives, positive_count = _materialize_and_count(false_positives)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.might_contain(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _choose_filter_size(positive_count: int, negative_count: int) -> tuple[int, int]:
    """Return the number of hashes and bits that yield about ``positive_count / 2`` false positives."""
    num_hashes = max(
        1, math.ceil(math.log2(2 * max(negative_count, 1) / positive_count))
    )
    num_bits = max(_MIN_BITS, positive_count * num_hashes / math.log(2))
    return num_hashes, math.ceil(num_bits / _WORD_BITS) * _WORD_BITS


def _exclude_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``excluded``. Partial aggregation reduces a hot key to one row per task."""
    flagged = keys.withColumn("excluded", lit(False)).union(
        excluded.withColumn("excluded", lit(True))
    )
    return (
        flagged.groupBy(KEY)
        .agg(bool_or("excluded").alias("excluded"))
        .filter("NOT excluded")
        .select(KEY)
    )


def _materialize_and_count(keys: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(keys, "cascade-keys", count("*"))
