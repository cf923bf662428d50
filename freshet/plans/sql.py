"""Helpers for SQL that references its inputs as ``{{ ref('name') }}``."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col

_REF_PATTERN = re.compile(r"""\{\{\s*ref\(\s*['"](\w+)['"]\s*\)\s*\}\}""")


def extract_refs(text: str) -> list[str]:
    """Return the distinct referenced input names in order of appearance."""
    return list(dict.fromkeys(_REF_PATTERN.findall(text)))


def replace_refs(text: str, resolve: Callable[[str], str]) -> str:
    """Replace each input reference in ``text`` with ``resolve(name)``."""
    return _REF_PATTERN.sub(lambda match: resolve(match[1]), text)


def run_sql_model(spark: SparkSession, text: str, **inputs: DataFrame) -> DataFrame:
    """Evaluate a SELECT over the given DataFrames."""
    parts = _REF_PATTERN.split(text)
    parts[0::2] = [part.replace("{", "{{").replace("}", "}}") for part in parts[0::2]]
    parts[1::2] = [f"{{input_{name}}}" for name in parts[1::2]]
    return spark.sql(
        "".join(parts), **{f"input_{name}": df for name, df in inputs.items()}
    )


def with_derived(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return (
        rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else rows
    )


def selected(rows: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Select columns using a list of SQL expressions."""
    return rows.selectExpr(*expressions)


def folded(
    partials_df: DataFrame, key: Sequence[str], functions: Mapping[str, str]
) -> DataFrame:
    """Merge partial aggregates by key, reducing each non-key column with its aggregate function in ``functions``."""
    measure_cols = [name for name in partials_df.columns if name not in key]
    return partials_df.groupBy(*key).agg(
        *[
            call_function(functions[name], col(name)).alias(name)
            for name in measure_cols
        ]
    )


@dataclass(frozen=True)
class SqlQuery:
    """A model query defined in SQL, called with one DataFrame for each name in ``inputs``."""

    text: str
    inputs: Sequence[str]

    def __call__(self, *frames: DataFrame) -> DataFrame:
        return run_sql_model(
            frames[0].sparkSession,
            self.text,
            **dict(zip(self.inputs, frames, strict=True)),
        )
