"""Mix data sources to target weights in fixed-size blocks.

Each source's documents are shuffled with a seed and repeated up to ``max_repeats`` times, forming a word stream that
is split into blocks. Blocks are allocated to sources by Sainte-Laguë (highest quotient) apportionment. A source's
allocation never decreases as the total grows, so applying it shard by shard gives integer quotas that keep every
shard, and every prefix of shards, proportional. Each source then fills its quota with blocks in a seeded order,
finishing one epoch over its documents before starting the next.

Only one total per source is collected to the driver. Stream offsets are running sums over evenly sized slices, so a
source of any size is distributed across all tasks.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from freshet.llm.apportionment import allocate_capped_shares, sainte_lague
from freshet.llm.documents import DOCUMENT_KEY, document_key, join_on_document_key
from freshet.llm.expressions import (
    WHITE_SPACE,
    evaluate_once,
    count_words,
    regex_find_all,
    text_or_empty,
)
from freshet.operators.keys import forget_partitioning, join_on_key, latest_per_key
from freshet.operators.ordered import SlicedWindow, running_sum
from freshet.scratch import materialize
from freshet.sources.local import local_rows

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Limits the size of the broadcast quota table, at about 50 bytes per row.
_MAX_QUOTAS = 4_000_000
_PLAN_SCHEMA = (
    "source string, party int, source_size bigint, target double, seats bigint, stride bigint, "
    "passes array<struct<first: bigint, blocks: bigint, factor: bigint, shift: bigint>>"
)
_QUOTA_SCHEMA = (
    "party int, shard int, first_seat bigint, quota bigint, first_slot bigint"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: weight per source (0 if absent), or a function of all sources, sorted by code point with null last.
        budget: number of words to sample; defaults to the total word count of all documents.
        max_repeats: maximum times a word may be sampled. Targets are capped and the excess redistributed by weight.
        block_words: number of words per block. Each source comes within about one block of its target.
        shards: number of equally sized shards to distribute the blocks across.
        seed: random seed for document order and block selection.
    """

    weights: Weights
    budget: int | None = None
    max_repeats: int = 3
    block_words: int = 128
    shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class DataMixture:
    """A weighted mixture of documents from several sources.

    Attributes:
        placed: each row's ``document``, ``source``, ``size``, ``offset`` in its stream, and its source's plan.
        quotas: number of blocks allocated to each ``party`` (source index) in each ``shard``.
    """

    placed: DataFrame
    quotas: DataFrame
    recipe: MixConfig

    def pieces(self) -> DataFrame:
        """Return the document span (``first_word``, ``words``) assigned to each ``shard``, ``slot`` and ``place``."""
        block_size = self.recipe.block_words
        last_epoch = self.recipe.max_repeats - 1
        permutation_sql = "(CAST(block - pass.first AS decimal(18)) * pass.factor + pass.shift) % pass.blocks"
        sampled_blocks = (
            self.placed.filter("size > 0")
            .withColumn("repeat", explode(sequence(lit(0), lit(last_epoch))))
            .withColumn("begin", expr("repeat * source_size + offset"))
            .withColumn(
                "block",
                expr(
                    f"explode(sequence(begin div {block_size}, (begin + size - 1) div {block_size}))"
                ),
            )
            .withColumn("pass", explode("passes"))
            .filter("block >= pass.first AND block < pass.first + pass.blocks")
            .withColumn("seat", expr(f"pass.first + bigint({permutation_sql})"))
            .filter("seat < seats")
            .withColumns(
                {
                    "band": expr("seat div stride"),
                    "low": expr(f"greatest(begin, block * {block_size})"),
                }
            )
        )
        with_quotas = sampled_blocks.join(
            broadcast(self._banded_quotas()), ["party", "band"]
        )
        return with_quotas.filter(
            "seat >= first_seat AND seat < first_seat + quota"
        ).selectExpr(
            DOCUMENT_KEY,
            "source",
            "party",
            "offset",
            "shard",
            "first_slot + seat - first_seat AS slot",
            f"int(low - block * {block_size}) AS place",
            "int(low - begin) AS first_word",
            f"int(least(begin + size, (block + 1) * {block_size}) - low) AS words",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sampled_words = (
            self.pieces().groupBy("party", "offset").agg(F.sum("words").alias("taken"))
        )
        return self.placed.join(
            forget_partitioning(sampled_words), ["party", "offset"], "left"
        ).select(
            f"{DOCUMENT_KEY}.doc_id",
            "size",
            "source_size",
            "target",
            coalesce(when(col("size") > 0, col("taken")), lit(0)).alias("taken"),
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each span from :meth:`pieces` with its ``doc_id`` and ``text``, including whitespace."""
        fields = ["source", "shard", "slot", "place", "first_word", "words"]
        doc_spans = (
            self.pieces()
            .groupBy(DOCUMENT_KEY)
            .agg(collect_list(struct(*fields)).alias("pieces"))
        )
        texts = latest_per_key(
            docs.select(document_key(), "text"), [DOCUMENT_KEY], [DOCUMENT_KEY]
        )
        text_spans = evaluate_once(
            regex_find_all(col("text"), f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"),
            lambda words: transform(
                "pieces",
                lambda p: p.withField(
                    "text", array_join(F.slice(words, p.first_word + 1, p.words), "")
                ),
            ),
        )
        return join_on_document_key(texts, doc_spans, "inner").select(
            f"{DOCUMENT_KEY}.doc_id", inline(text_spans)
        )

    def _banded_quotas(self) -> DataFrame:
        """Explode each quota into the one or two ``seat`` bands it overlaps, turning a range join into an equi-join."""
        stride = "max(quota) OVER (PARTITION BY party)"
        bands = "explode(sequence(first_seat div stride, (first_seat + quota - 1) div stride))"
        return (
            self.quotas.withColumn("stride", expr(stride))
            .withColumn("band", expr(bands))
            .drop("stride")
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataMixture:
    """Build a mixture from ``docs`` (``doc_id``, ``text``, ``source``). Words are delimited by ASCII whitespace.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled. Rows with null or
    duplicate ids still count. The same rows and config give the same mixture, and empty input gives an empty one.
    """
    word_counts = docs.select(
        document_key(), "source", count_words(text_or_empty()).alias("size")
    )
    doc_sizes = materialize(
        word_counts.withColumn("draw", xxhash64(lit(config.seed), DOCUMENT_KEY)),
        "sizes",
    )
    max_sources = _MAX_QUOTAS // config.shards
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"{config.shards} shards allow at most {max_sources} sources; use fewer of either"
        )
    plan, quotas = _allocate_quotas(docs.sparkSession, totals, config)
    streams = (
        SlicedWindow.of(doc_sizes, ["source"], ["draw", DOCUMENT_KEY])
        .running(end=running_sum(col("size")))
        .rows
    )
    offsets = streams.select(
        DOCUMENT_KEY, "source", "size", (col("end") - col("size")).alias("offset")
    )
    return DataMixture(
        join_on_key(
            materialize(offsets, "streams"), broadcast(plan), ["source"], "inner"
        ),
        quotas,
        config,
    )


def _allocate_quotas(
    spark: SparkSession, totals: Mapping[str | None, int], config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    sources = sorted(totals, key=lambda source: (source is None, source))
    sizes = [totals[source] for source in sources]
    weights = (
        config.weights(sources)
        if callable(config.weights)
        else [config.weights.get(s, 0) for s in sources]
    )
    budget = sum(sizes) if config.budget is None else config.budget
    targets = allocate_capped_shares(
        budget, weights, [config.max_repeats * size for size in sizes]
    )

    caps = [
        config.max_repeats * size // config.block_words if target else 0
        for size, target in zip(sizes, targets)
    ]
    total_blocks = round(
        sum(min(target / config.block_words, cap) for target, cap in zip(targets, caps))
    )
    cumulative = [
        sainte_lague(total_blocks * shard // config.shards, targets, caps)
        for shard in range(config.shards + 1)
    ]
    quotas, strides = [], [1] * len(sources)
    for shard, (starts, ends) in enumerate(pairwise(cumulative)):
        slot = 0
        for source_id, (start, end) in enumerate(zip(starts, ends)):
            if end > start:
                quotas.append((source_id, shard, start, end - start, slot))
                slot, strides[source_id] = slot + end - start, max(
                    strides[source_id], end - start
                )

    plan = [
        (
            source,
            source_id,
            size,
            target,
            quota,
            stride,
            _plan_epochs(source, size, quota, config),
        )
        for source_id, (source, size, target, quota, stride) in enumerate(
            zip(sources, sizes, targets, cumulative[-1], strides)
        )
    ]
    return local_rows(spark, plan, _PLAN_SCHEMA), local_rows(
        spark, quotas, _QUOTA_SCHEMA
    )


def _plan_epochs(
    source: str | None, size: int, quota: int, config: MixConfig
) -> list[dict[str, int]]:
    """Return the range of blocks ending in each required epoch of a source, with a seeded affine permutation."""
    rng = random.Random(f"{config.seed}:{source!r}")
    boundaries = [
        epoch * size // config.block_words for epoch in range(config.max_repeats + 1)
    ]
    epochs = []
    for start, end in pairwise(boundaries):
        if start < min(end, quota):
            num_blocks = end - start
            factor = rng.randrange(num_blocks)
            while math.gcd(factor, num_blocks) != 1:
                factor += 1
            epochs.append(
                {
                    "first": start,
                    "blocks": num_blocks,
                    "factor": factor,
                    "shift": rng.randrange(num_blocks),
                }
            )
    return epochs
