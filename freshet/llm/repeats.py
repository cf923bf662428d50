"""Exact substring deduplication across a corpus using suffix sorting.

Text is processed as UTF-8 bytes. A byte is removed if it lies in a window of ``min_bytes`` that also occurs at another
position, in the same or another document. All occurrences are removed, overlapping occurrences count, and windows
never cross document boundaries.

A Burrows-Wheeler transform (BWT) of whole documents would need one corpus pass per byte of the longest document.
Instead, :mod:`anchors` splits documents into short chunks. Identical windows share an anchor, so Spark can partition
the chunks into independent collections. Tasks build each collection's BWT with :mod:`bwt`, and a window is a
duplicate if its suffix shares a prefix of ``min_bytes`` with an adjacent suffix in sorted order.

The optimizations keep the result exact. A chunk whose anchor occurs once contains no duplicates and is skipped.
Identical chunks are counted and added to the BWT once. If an anchor has too many distinct chunks, they are split
again with longer anchors, up to the full window size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from freshet.llm.anchors import chunk_by_anchors
from freshet.llm.documents import DOCUMENT_KEY, document_key, join_on_document_key
from freshet.llm.expressions import text_or_empty
from freshet.llm.piece_search import ChunkSearcher
from freshet.llm.spans import replace_spans
from freshet.operators.keys import forget_partitioning, union_all
from freshet.scratch import materialize, materialize_with_metric, scratch_dir
from freshet.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLACK_DIVISOR = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    max_anchor_pieces: int = 512,
    collection_bytes: int = 2**22,
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that occur more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (``start``, ``end``) and ``kept`` bytes.
    Null, empty or short text has no spans. Duplicate rows count as occurrences, so the text is removed from each.
    ``kept`` is binary because a span may end inside a multi-byte character. Empty input returns no rows.

    Two settings bound task memory without affecting the result: ``max_anchor_pieces`` limits the distinct chunks per
    anchor, and ``collection_bytes`` is the size at which a collection stops accepting new anchors.
    """
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("data"))
    with _eager_shuffle_cleanup(docs.sparkSession):
        slack = min_bytes * 3 // 5
        chunks = _find_chunks_with_shared_anchors(texts, min_bytes, slack)
        ranges = _find_duplicate_ranges(
            chunks, min_bytes, slack, max_anchor_pieces, collection_bytes
        )
        spans = materialize(
            _merge_overlapping_ranges(ranges.withColumnRenamed("whole", DOCUMENT_KEY)),
            "repeated-spans",
        )
    with_spans = join_on_document_key(texts, spans).withColumn(
        "spans", coalesce("spans", array())
    )
    return with_spans.select(
        f"{DOCUMENT_KEY}.doc_id",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        replace_spans(col("data"), col("spans"), lambda _: lit("")).alias("kept"),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_chunks_with_shared_anchors(
    texts: DataFrame, window_size: int, slack: int
) -> DataFrame:
    """Return chunks whose anchor occurs more than once. Anchors are counted first, so only these chunks load text."""
    bounds = materialize(
        texts.select(
            DOCUMENT_KEY, inline(chunk_by_anchors(col("data"), window_size, slack))
        ),
        "cuts",
    )
    shared_anchors = forget_partitioning(
        bounds.groupBy("anchor").count().filter("count > 1")
    )
    candidates = bounds.join(shared_anchors, "anchor", "semi").groupBy(DOCUMENT_KEY)
    by_document = materialize(
        candidates.agg(collect_set(struct("offset", "length", "anchor")).alias("cuts")),
        "wanted",
    )
    return _extract_chunks(
        join_on_document_key(texts, by_document, "inner").withColumn("copies", lit(1)),
        DOCUMENT_KEY,
        col("cuts"),
    )


def _extract_chunks(parents: DataFrame, key: str, bounds: Column) -> DataFrame:
    """Return one row per chunk, with its parent's key (``whole``) and its ``offset`` within that parent."""
    data = substring("data", col("offset") + 1, col("length"))
    chunks = parents.select(
        col(key).alias("whole"), "copies", "data", inline(bounds)
    ).withColumn("data", data)
    return materialize(
        chunks.withColumn("digest", substring(unhex(sha2("data", 256)), 1, 16)),
        "pieces",
    )


def _find_duplicate_ranges(
    chunks: DataFrame,
    window_size: int,
    slack: int,
    max_chunks: int,
    collection_bytes: int,
) -> DataFrame:
    """Return the ranges (``start``, ``end``) of each parent (``whole``) covered by duplicate windows in its chunks."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("anchor", "digest", "data").agg(
            F.sum("copies").alias("copies")
        )

    spark = chunks.sparkSession
    range_dfs = []
    unskewed = chunks
    if (
        slack
        and (skewed_anchors := _find_skewed_anchors(chunks, max_chunks)) is not None
    ):
        unskewed = chunks.join(skewed_anchors, "anchor", "anti")
        next_slack = slack // _SLACK_DIVISOR
        bounds = chunk_by_anchors(col("data"), window_size, next_slack)
        subchunks = _extract_chunks(
            deduplicate(chunks.join(skewed_anchors, "anchor", "semi")), "digest", bounds
        )
        ranges = _find_duplicate_ranges(
            subchunks, window_size, next_slack, max_chunks, collection_bytes
        ).groupBy("whole")
        range_dfs.append(
            ranges.agg(F.min("start"), F.max("end")).toDF("digest", "first", "last")
        )

    work_dir = files.qualify_path(spark, scratch_dir(spark, "transforms"))
    files.make_folder(spark, work_dir)
    search = ChunkSearcher(
        window_size, window_size - slack, collection_bytes, work_dir
    ).covered_ranges
    partitioned = (
        deduplicate(unskewed).repartition("anchor").sortWithinPartitions("anchor")
    )
    range_dfs.append(
        partitioned.mapInArrow(search, "digest binary, first int, last int")
    )
    chunk_ranges = chunks.join(materialize(union_all(range_dfs), "covered"), "digest")
    return chunk_ranges.selectExpr(
        "whole", "offset + first AS start", "offset + last AS end"
    )


def _find_skewed_anchors(chunks: DataFrame, max_chunks: int) -> DataFrame | None:
    chunk_counts = chunks.groupBy("anchor").agg(
        count_distinct("digest").alias("pieces")
    )
    skewed_anchors = chunk_counts.filter(col("pieces") > max_chunks).select("anchor")
    materialized, count = materialize_with_metric(
        skewed_anchors, "crowded-anchors", F.count("*")
    )
    return materialized if count else None


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted array of spans per document."""
    window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn("after_gap", col("start") > prev_max_end)
    with_run_ids = flagged.withColumn("run", count_if("after_gap").over(window))
    merged = with_run_ids.groupBy(DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(DOCUMENT_KEY).agg(
        array_sort(collect_list(struct("start", "end"))).alias("spans")
    )
