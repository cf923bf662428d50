"""SimHash fingerprints of word windows, implemented in pure Spark SQL.

A fingerprint bit is set if it is set in more than half of the window's word hashes. The 64 counters are stored
bit-sliced: plane ``p`` is a long holding bit ``p`` of every counter. All 64 counters of two word spans can then be
added with a few bitwise operations, which Spark runs many times faster than its overflow-checked sums.

A window's shape is a number of ``tiles`` of ``2 ** level`` words each, and its stride is one tile. The maximum
window size is 768 words; longer texts are covered by overlapping windows of that size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

_MIN_TILES = 3
_MAX_TILES = 6
_MAX_LEVEL = 7
_PLANES_ABOVE_LEVEL = 3

# SQL expressions for the bit planes of 64 counters, least significant first.
BitCounts = Sequence[str]


def with_window_shape(texts: DataFrame) -> DataFrame:
    """Add the ``level`` and ``tiles`` of a window that fits within ``words`` at any stride offset."""
    level_checks = [
        f"int(size(words) + 1 >= {(_MIN_TILES + 1) << level})"
        for level in range(1, _MAX_LEVEL + 1)
    ]
    with_level = texts.withColumn("level", expr(" + ".join(level_checks)))
    return with_level.withColumn(
        "tiles", expr(f"least(shiftright(size(words) + 1, level) - 1, {_MAX_TILES})")
    )


def fingerprint_sliding_windows(texts_with_shape: DataFrame) -> DataFrame:
    """Explode each text into one row per window of its own shape, adding ``window_start`` and ``fingerprint``."""
    window_size = "shiftleft(tiles, level)"
    num_planes = _MAX_LEVEL + _PLANES_ABOVE_LEVEL
    hashes = f"transform(slice(words, window_start + 1, {window_size}), word -> xxhash64(word))"
    merge_expr = _pack_counts(
        _ripple_carry_add(_unpack_counts("total", num_planes), ["hash"])[:num_planes]
    )
    counts = f"aggregate({hashes}, {_pack_counts(_majority_bias(window_size, num_planes))}, (total, hash) -> {merge_expr})"
    windows = texts_with_shape.withColumn(
        "window_start",
        expr(f"explode({_window_starts('size(words)', window_size, 1)})"),
    )
    return windows.withColumn(
        "fingerprint", expr(_unpack_counts(counts, num_planes)[-1])
    )


def fingerprint_strided_windows(
    texts: DataFrame, shapes: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add ``level``, ``tiles``, ``window_start`` and ``fingerprint``, with one row per window of each given shape.

    Each word's bits are counted once, regardless of the number of shapes. If all tiles are single words, hashing them
    inside the generated loop is cheaper. Counts must be non-nullable: null checks would make that loop too large for
    the JVM to compile.
    """
    if not shapes:
        return fingerprint_strided_windows(texts.limit(0), [(0, _MAX_TILES)])
    levels = sorted({level for level, _ in shapes})
    num_tile_planes = levels[-1] + 1
    num_planes = levels[-1] + _PLANES_ABOVE_LEVEL
    plane_columns = [f"plane{plane}" for plane in range(num_planes)]
    shape_structs = [
        f"struct({level}, {tiles}, {', '.join(_majority_bias(tiles << level, num_planes))})"
        for level, tiles in shapes
    ]
    single_word_tiles = levels == [0]
    tiled = (
        texts.withColumn("counts0", col("words"))
        if single_word_tiles
        else _with_tile_counts(texts, levels, num_tile_planes)
    )
    windows = (
        tiled.selectExpr(
            "*",
            f"inline(array({', '.join(shape_structs)})) AS (level, tiles, {', '.join(plane_columns)})",
        )
        .withColumn(
            "counts",
            expr(
                f"CASE level {' '.join(f'WHEN {n} THEN counts{n}' for n in levels)} END"
            ),
        )
        .withColumn(
            "first_tile", expr(f"explode({_window_starts('size(counts)', 'tiles', 1)})")
        )
    )
    for offset in range(_MAX_TILES):
        element = f"get(counts, first_tile + {offset})"
        tile_counts = (
            _pack_counts([f"xxhash64({element})"]) if single_word_tiles else element
        )
        tile = f"coalesce(if(tiles > {offset}, {tile_counts}, NULL), {_pack_counts([], num_tile_planes)})"
        sums = _ripple_carry_add(plane_columns, _unpack_counts("tile", num_tile_planes))
        windows = windows.withColumn("tile", expr(tile)).withColumns(
            dict(zip(plane_columns, map(expr, sums)))
        )
    start_expr = "shiftleft(first_tile, level) AS window_start"
    return windows.selectExpr(
        *texts.columns,
        "level",
        "tiles",
        start_expr,
        f"{plane_columns[-1]} AS fingerprint",
    )


def _with_tile_counts(
    texts: DataFrame, levels: Sequence[int], num_planes: int
) -> DataFrame:
    """Add an array column ``countsN`` for each level ``N``. Tiles of eight or more words sum two smaller tiles."""
    base_level = min(levels[0], 2)
    partial_sums = [[f"tile.part{n}"] for n in range(2**base_level)]
    while len(partial_sums) > 1:
        partial_sums = [
            _ripple_carry_add(*pair)
            for pair in zip(partial_sums[::2], partial_sums[1::2])
        ]
    base_tiles = _aggregate_tiles(
        "hashes", 2**base_level, _pack_counts(partial_sums[0], num_planes), missing="0L"
    )
    counts = f"transform(array(transform(words, word -> xxhash64(word))), hashes -> {base_tiles})[0]"
    for level in range(base_level, levels[-1] + 1):
        texts = texts.withColumn(f"counts{level}", expr(counts))
        pair_sum = _ripple_carry_add(
            _unpack_counts("tile.part0", level + 1),
            _unpack_counts("tile.part1", level + 1),
        )
        counts = _aggregate_tiles(
            f"counts{level}",
            2,
            _pack_counts(pair_sum, num_planes),
            missing=_pack_counts([], num_planes),
        )
    return texts


def _ripple_carry_add(left: BitCounts, right: BitCounts) -> BitCounts:
    """Add bit-sliced counters with ripple carry. The sum has one more plane than the longer operand."""
    planes, carry = [], None
    for bits in zip_longest(left, right):
        first, second, *third = [bit for bit in (*bits, carry) if bit]
        planes.append(f"({' ^ '.join([first, second, *third])})")
        carry = (
            f"(({first} & {second}) | ({carry} & ({first} | {second})))"
            if third
            else f"({first} & {second})"
        )
    return [*planes, carry]


def _majority_bias(num_words: str | int, num_planes: int) -> BitCounts:
    """Return initial counts biased so that a strict majority carries into the top plane, making it the fingerprint."""
    bias = f"{2 ** (num_planes - 1) - 1} - shiftright({num_words}, 1)"
    return [f"-bigint(getbit({bias}, {plane}))" for plane in range(num_planes)]


def _pack_counts(counts: BitCounts, num_planes: int = 0) -> str:
    padded = [*counts, *["0L"] * (num_planes - len(counts))]
    return (
        "named_struct("
        + ", ".join(f"'plane{plane}', {value}" for plane, value in enumerate(padded))
        + ")"
    )


def _unpack_counts(struct: str, num_planes: int) -> BitCounts:
    return [f"{struct}.plane{plane}" for plane in range(num_planes)]


def _window_starts(length: str, width: str | int, step: int) -> str:
    return f"if({length} >= {width}, sequence(0, {length} - {width}, {step}), array())"


def _aggregate_tiles(values: str, tile_size: int, agg_expr: str, missing: str) -> str:
    """Build SQL that evaluates ``agg_expr`` (over ``tile.part0`` etc.) for each full group of ``tile_size`` values."""
    fields = ", ".join(
        f"'part{n}', coalesce({values}[start | {n}], {missing})"
        for n in range(tile_size)
    )
    groups = f"transform({_window_starts(f'size({values})', tile_size, tile_size)}, start -> named_struct({fields}))"
    return f"transform({groups}, tile -> {agg_expr})"
