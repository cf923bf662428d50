"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def regex_find_all(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, discarding whitespace and punctuation."""
    return regex_find_all(lower(text), r"[a-z0-9\p{L}\p{M}\p{N}]+")


def index_range(count: Column) -> Column:
    """Return indices 0 to ``count - 1``, or an empty array if ``count <= 0``, where ``sequence`` would count down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingles(words: Column, length: int) -> Column:
    """Return all word n-grams of the given ``length`` as space-joined strings."""
    return transform(
        index_range(size(words) - length + 1),
        lambda start: array_join(F.slice(words, start + 1, length), " "),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return transform(array(value), func)[0]


def collection_literal(value: object, data_type: DataType | str) -> Column:
    """Encode a list or dict as a single literal, which Spark plans much faster than one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it requires neither Python workers nor Arrow."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, ArrayType(row_type)))
    )
