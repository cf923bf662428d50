"""Helpers for joining operator results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from freshet.llm.expressions import text_or_empty
from freshet.operators.keys import forget_partitioning

DOCUMENT_KEY = "document"
ROW_STRUCT = "row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the document join key: a struct of ``doc_id`` and a hash of the text.

    The key is never null and distinguishes different texts with duplicate or null IDs.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        DOCUMENT_KEY
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and the full row as a struct, avoiding name collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias(ROW_STRUCT))


def join_on_document_key(
    keyed_docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on the document key, allowing Spark to split partitions skewed by heavily duplicated rows."""
    return keyed_docs.join(forget_partitioning(results), DOCUMENT_KEY, how)
