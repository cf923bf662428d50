"""Span replacement in text columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    size,
    substring,
    transform,
)

from freshet.llm.expressions import evaluate_once


def replace_spans(
    data: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted, disjoint ``spans`` (``start``, ``end``) in binary ``data`` with a replacement string.

    Offsets are in bytes, so Spark can seek without scanning and the cost is linear regardless of the number of spans.
    """

    def apply_replacements(source: Column) -> Column:
        def segment_before(index: Column, end: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            return substring(source, start + 1, end - start).cast("string")

        parts = transform(
            spans,
            lambda span, index: concat(
                segment_before(index, span.start), replacement(span)
            ),
        )
        return concat(
            array_join(parts, ""), segment_before(size(spans), length(source))
        ).cast("binary")

    return evaluate_once(data, apply_replacements)
