"""Benchmark contamination detection using only built-in Spark functions.

A leak is a document span whose shingles meet a weighted Jaccard similarity threshold against a benchmark item.
Shingles are IDF-weighted across items, so an instruction shared by many items does not cause a match.

1. **Anchors.** Prefix filtering selects enough of each item's rarest shingles that a passage with none of them cannot
   meet the threshold. Every leak therefore contains an anchor verbatim, however it was edited or truncated.
2. **Windows.** A window plus its stride fits in one shingle; for up to six words, there is a window at every offset.
   Their SimHash fingerprints are joined to the anchors' on Hamming blocks, and an exact copy has distance zero.
3. **Verification.** Every span within the maximum leak length of a matched anchor is scored.

Words are lowercased runs of letters and digits. The index is broadcast, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    asc,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from freshet.llm.documents import (
    DOCUMENT_KEY,
    ROW_STRUCT,
    document_key,
    pack_rows,
    join_on_document_key,
)
from freshet.llm.expressions import (
    evaluate_once,
    collection_literal,
    normalized_words,
    index_range,
    shingles,
    text_or_empty,
)
from freshet.llm.window_simhash import (
    fingerprint_sliding_windows,
    fingerprint_strided_windows,
    with_window_shape,
)
from freshet.operators.keys import forget_partitioning, union_all
from freshet.scratch import materialize, materialize_with_metric

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
# Tolerance on pruning bounds, so that rounding error never drops a passage exactly at the threshold.
_EPSILON = 1e-9
# More words than an array can hold. This cap prevents position overflow when the threshold is near zero.
_UNBOUNDED_LENGTH = 2**29


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for matching passages against benchmark items.

    Attributes:
        shingle_words: the number of words per shingle used in verification.
        min_similarity: the minimum weighted Jaccard similarity for a leak.
        max_distance: all windows within this Hamming distance of an anchor's window are compared with the anchor. This
            does not affect which leaks are found.
        max_index_entries: the maximum number of index entries (about 60 bytes each) per broadcast. A larger index is
            split into shards of about this size, and the corpus is scanned once per shard.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 7
    max_index_entries: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per passage that matches an item: ``document``, ``item_id``, ``first_word`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items that are null or shorter than one shingle never
    match. Duplicate rows in either input count once. If either input is empty, the result is empty.
    Among passages with the same start or end word, only the most similar is returned.
    """
    items = _shingle_benchmark_items(benchmark, config.shingle_words)
    item_count = items.count()
    threshold = max(config.min_similarity - _EPSILON, _EPSILON)
    weights = _weighted_shingles(items, item_count)
    items = _with_match_bounds(items, weights, threshold)
    anchors = _select_anchors(items, weights, threshold)
    window_shapes = anchors.select("level", "tiles").distinct().collect()
    index, entry_count = materialize_with_metric(
        _build_anchor_index(anchors, config), "item-index", count("*")
    )
    num_shards = max(1, math.ceil(entry_count / config.max_index_entries))
    shard_id = pmod(col("item"), lit(num_shards))
    tokenized = docs.select(
        document_key(), normalized_words(text_or_empty()).alias("words")
    )
    windows = _explode_block_keys(fingerprint_strided_windows(tokenized, window_shapes))
    shards = [
        (index.filter(shard_id == i), items.filter(shard_id == i))
        for i in range(num_shards)
    ]
    candidates = union_all(
        materialize(_find_candidate_passages(windows, *shard, config), "passages")
        for shard in shards
    )
    return _verify_candidates(candidates, items, weights, item_count, config)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` leaked and the maximum ``similarity`` (0 if none) per row."""
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy(DOCUMENT_KEY)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_on_document_key(docs.select(document_key()), leaks).select(
        f"{DOCUMENT_KEY}.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, config).select(DOCUMENT_KEY).distinct(), "leaking"
    )
    return join_on_document_key(pack_rows(docs), contaminated_keys, "anti").select(
        f"{ROW_STRUCT}.*"
    )


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("words")
    ).distinct()
    items = tokenized.filter(size("words") >= shingle_words).withColumn(
        "item", xxhash64("item_id", "words")
    )
    shingled = items.withColumn("shingles", shingles(col("words"), shingle_words))
    return materialize(shingled, "items")


def _idf_weight(item_count: int) -> Column:
    """Return a shingle's IDF weight, treating an unseen shingle as occurring in one item."""
    return log1p(item_count / coalesce("holders", lit(1)))


def _weighted_shingles(items: DataFrame, item_count: int) -> DataFrame:
    """Return each item's distinct shingles with count (``in_item``), TF-IDF (``mass``) and item total (``own``)."""
    grouped = items.select("item", explode("shingles").alias("shingle")).groupBy(
        "item", "shingle"
    )
    term_freqs = grouped.agg(count("*").cast("int").alias("in_item"))
    doc_freqs = forget_partitioning(
        term_freqs.groupBy("shingle").agg(count("*").alias("holders"))
    )
    weights = term_freqs.join(doc_freqs, "shingle").withColumn(
        "mass", _idf_weight(item_count) * col("in_item")
    )
    return materialize(
        weights.withColumn("own", F.sum("mass").over(Window.partitionBy("item"))),
        "item-shingles",
    )


def _preceding_weight_fraction(*order_by: Column) -> Column:
    """Return the fraction of an item's total weight in the shingles that sort before the current row."""
    running_total = F.sum("mass").over(
        Window.partitionBy("item").orderBy(*order_by, "shingle")
    )
    return (running_total - col("mass")) / col("own")


def _with_match_bounds(
    items: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Add total weight (``own``) and a leak's min distinct shared shingles (``least_shared``) and max span (``reach``)."""
    prefix = weights.withColumn(
        "before", _preceding_weight_fraction(desc("mass"))
    ).filter(col("before") < threshold)
    totals = prefix.groupBy("item").agg(
        F.max("own").alias("own"), count("*").alias("least_shared")
    )
    min_weight = weights.agg(F.min(col("mass") / col("in_item")).alias("lightest"))
    max_extra_shingles = ceil(col("own") * (1 / threshold - 1) / col("lightest"))
    max_span = least(
        size("shingles") + greatest(max_extra_shingles, lit(0)), lit(_UNBOUNDED_LENGTH)
    ).cast("int")
    return materialize(
        items.join(totals, "item").crossJoin(min_weight).withColumn("reach", max_span),
        "item-bounds",
    )


def _select_anchors(
    items: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``words`` of each item's anchors. Ties go to longer shingles, which match by chance less often."""
    ranked = weights.withColumn(
        "before", _preceding_weight_fraction(asc("holders"), length("shingle").desc())
    )
    anchors = ranked.filter(col("before") <= 1 - threshold).select(
        "item", split("shingle", " ").alias("words")
    )
    return materialize(
        with_window_shape(anchors.join(items.select("item", "reach"), "item")),
        "anchors",
    )


def _shingle_hash(start: Column, shingle_words: int) -> Column:
    return xxhash64(*[get("words", start + offset) for offset in range(shingle_words)])


def _explode_block_keys(windows: DataFrame) -> DataFrame:
    """Explode to one row per fingerprint block, with a join key of window shape, block offset and block bits."""
    block_bits = f"shiftright(fingerprint, block_start) & {2**_BLOCK_BITS - 1}"
    key_prefix = "shiftleft(level, 9) | shiftleft(tiles, 6) | block_start"
    blocks = windows.withColumn(
        "block_start",
        explode(lit([block * _BLOCK_BITS for block in range(_NUM_BLOCKS)])),
    )
    return blocks.withColumn(
        "block_key", expr(f"shiftleft({key_prefix}, {_BLOCK_BITS}) | ({block_bits})")
    )


def _build_anchor_index(anchors: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Index every anchor window under all block keys within the per-block Hamming radius."""
    flip_masks = [
        mask
        for mask in range(2**_BLOCK_BITS)
        if mask.bit_count() <= config.max_distance // _NUM_BLOCKS
    ]
    blocks = _explode_block_keys(fingerprint_sliding_windows(anchors))
    return blocks.withColumn(
        "flips", explode(collection_literal(flip_masks, "array<bigint>"))
    ).select(
        col("block_key").bitwiseXOR(col("flips")).alias("block_key"),
        col("fingerprint").alias("item_fingerprint"),
        "item",
        col("window_start").alias("offset"),
        _shingle_hash(lit(0), config.shingle_words).alias("anchor"),
        "reach",
    )


def _find_candidate_passages(
    windows: DataFrame, index: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the passage around each matched anchor, if it shares enough shingles with the item to contain a leak.

    Passages are aligned to multiples of ``reach`` so that nearby anchors deduplicate to one passage, then trimmed to
    the first and last shingle that occur in the item.
    """
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    start = col("window_start") - col("offset")
    max_span = col("reach")
    is_anchor = (distance <= config.max_distance) & (
        _shingle_hash(start, config.shingle_words) == col("anchor")
    )
    first_word = greatest(start - start % max_span - max_span, lit(0))
    contexts = (
        windows.join(broadcast(index), "block_key")
        .filter(is_anchor)
        .select(
            DOCUMENT_KEY,
            "item",
            first_word.alias("first_word"),
            F.slice(
                "words", first_word + 1, 3 * max_span + config.shingle_words - 1
            ).alias("around"),
        )
    )
    passage = transform(
        array("around"), lambda words: shingles(words, config.shingle_words)
    )
    # As a row filter, this predicate would be pushed into the join and disable code generation for it.
    overlapping = explode(
        F.filter(
            passage, lambda x: size(array_intersect(x, "known")) >= col("least_shared")
        )
    )
    joined = contexts.join(
        broadcast(items.select("item", "least_shared", col("shingles").alias("known"))),
        "item",
    )
    trimmed = inline(
        array(_trim_unknown_shingles(col("first_word"), col("sharing"), col("known")))
    )
    return (
        joined.withColumn("sharing", overlapping)
        .select(DOCUMENT_KEY, "item", trimmed)
        .distinct()
    )


def _trim_unknown_shingles(
    first_word: Column, passage: Column, item_shingles: Column
) -> Column:
    """Trim leading and trailing shingles that are not in the item, returning ``first_word`` and ``shingles``."""

    def first_match_offset(sequence: Column) -> Column:
        # array_intersect preserves the order of its first argument and runs in linear time.
        return (
            array_position(sequence, array_intersect(sequence, item_shingles)[0]) - 1
        ).cast("int")

    def trim(offset: Column) -> Column:
        trimmed = F.slice(
            passage,
            offset + 1,
            size(passage) - offset - first_match_offset(reverse(passage)),
        )
        return struct(
            (first_word + offset).alias("first_word"), trimmed.alias("shingles")
        )

    return evaluate_once(first_match_offset(passage), trim)


def _build_shingle_sequences(
    passages: DataFrame, weights: DataFrame, item_count: int
) -> DataFrame:
    """Encode each passage's shingles as an ordered ``steps`` array of ``place``, ``weight`` and ``surplus_from``.

    A span starting at or before ``surplus_from`` has already matched all of the item's occurrences of that shingle.
    """
    exploded = passages.select(
        "item", "passage", posexplode("shingles").alias("place", "shingle")
    )
    grouped = exploded.groupBy("item", "passage", "shingle").agg(
        sort_array(collect_list("place")).alias("places")
    )
    doc_freqs = forget_partitioning(weights.select("shingle", "holders").distinct())
    term_freqs = weights.select("item", "shingle", "in_item")
    joined = grouped.join(doc_freqs, "shingle", "left").join(
        term_freqs, ["item", "shingle"], "left"
    )

    def make_step(position: Column, i: Column) -> Column:
        surplus_from = coalesce(get("places", i - coalesce("in_item", lit(0))), lit(-1))
        return struct(
            position.alias("place"),
            _idf_weight(item_count).alias("weight"),
            surplus_from.alias("surplus_from"),
        )

    steps = joined.withColumn("steps", transform("places", make_step)).groupBy(
        "item", "passage"
    )
    return steps.agg(sort_array(flatten(collect_list("steps"))).alias("steps"))


def _best_matching_span(first: Column) -> Column:
    """Return the ``similarity``, ``first`` and ``last`` position of the best span of ``steps`` starting at ``first``."""

    def make_span(similarity: Column, last: Column) -> Column:
        return struct(
            similarity.alias("similarity"), first.alias("first"), last.alias("last")
        )

    def make_state(intersection: Column, union: Column, best: Column) -> Column:
        return struct(
            intersection.alias("shared"), union.alias("either"), best.alias("best")
        )

    def extend_span(acc: Column, step: Column) -> Column:
        intersection = acc["shared"] + step["weight"]
        best = greatest(
            acc["best"], make_span(intersection / acc["either"], step["place"])
        )
        unmatched_state = make_state(
            acc["shared"], acc["either"] + step["weight"], acc["best"]
        )
        return when(
            step["surplus_from"] < first, make_state(intersection, acc["either"], best)
        ).otherwise(unmatched_state)

    initial_state = make_state(lit(0.0), col("own"), make_span(lit(0.0), first))
    return aggregate(
        F.slice("steps", first + 1, col("reach")), initial_state, extend_span
    )["best"]


def _verify_candidates(
    candidates: DataFrame,
    items: DataFrame,
    weights: DataFrame,
    item_count: int,
    config: LeakSearchConfig,
) -> DataFrame:
    """Score each distinct (item, passage) pair once, regardless of how many documents contain the passage."""
    join_keys = ["item", "passage"]
    candidates = candidates.withColumn("passage", xxhash64("shingles"))
    steps = _build_shingle_sequences(
        candidates.select(*join_keys, "shingles").distinct(), weights, item_count
    )
    spans = transform(
        index_range((size("steps") - col("least_shared") + 1).cast("int")),
        _best_matching_span,
    )
    scored = steps.join(items, "item").select(*join_keys, "item_id", inline(spans))
    # Round so that floating-point summation order cannot change the outcome exactly at the threshold.
    rounded = scored.withColumn("similarity", F.round("similarity", 12))
    matches = candidates.join(
        rounded.filter(col("similarity") >= config.min_similarity), join_keys
    ).selectExpr(
        DOCUMENT_KEY,
        "item_id",
        "similarity",
        "first_word + first AS first_word",
        "first_word + last AS last",
    )
    by_start = matches.groupBy(DOCUMENT_KEY, "item_id", "first_word").agg(
        F.max(struct("similarity", "last")).alias("best")
    )
    best = F.max(struct("best.similarity", "first_word")).alias("best")
    by_end = by_start.groupBy(DOCUMENT_KEY, "item_id", "best.last").agg(best)
    return by_end.select(DOCUMENT_KEY, "item_id", "best.first_word", "best.similarity")
