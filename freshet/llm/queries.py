"""Queries that run each corpus operator on a full table, given a Spark session and the data directory."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from freshet.llm.decontamination import contamination_report
from freshet.llm.documents import read_table
from freshet.llm.expressions import create_literal_df
from freshet.llm.mixing import MixConfig, mix_sources
from freshet.llm.neighbors import quantize, top_inner_products
from freshet.llm.pii import detect_pii
from freshet.llm.pii_labelers import BASE_DETECTORS
from freshet.llm.repeats import remove_duplicate_substrings
from freshet.llm.simhash import near_duplicate_groups
from freshet.llm.toxicity import fit_toxicity, score_toxicity
from freshet.llm.url_filter import ALLOW, BLOCK, RULE_COLUMNS, classify_urls

URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def load_reference_sql(name: str) -> str:
    """Load a query's brute-force DuckDB reference SQL. Most queries have none."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, with the matching ``URL_RULES`` entry. Unmatched pages are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_COLUMNS),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its cluster, linking at Hamming distance <= 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a passage with similarity >= 0.8 to any benchmark item, using 5-word shingles."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + i % 3 for i in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a corpus-sized mix weighted by :func:`cycling_weights`."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), MixConfig(cycling_weights)
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxicity types with a classifier chain trained on the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(read_table(spark, data_dir, "documents"))
    return pii_df.withColumn("base", F.filter("spans", lambda span: span.base)).select(
        "doc_id",
        *[count_base_spans(detector.kind) for detector in BASE_DETECTORS],
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for each embedding whose id is divisible by 50.

    Embeddings are quantized in steps of 1/256, and self-matches are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
