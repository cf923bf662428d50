"""Helpers for building small test corpora and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import data_dir

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor count data document end file fingerprint host key level p rank row score size span spans start "
    "target tiles tokenizer toxic words"
).split()


def random_text(seed: object, num_words: int) -> str:
    """Generate seeded random words, so that texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one whose name needs quoting."""
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd name.x"]
            if name not in df.columns
        }
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(
                f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
