"""UTC date and timestamp arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    timestamp_millis,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamps are 64-bit microseconds. Results that would overflow are clamped to these bounds.
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_MAX_EPOCH_MILLIS = _LATEST // 1000


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(
        when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def interval_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-long interval containing ``ts``. Interval 0 starts at the epoch."""
    epoch_micros = unix_micros(ts)
    width_micros = lit(to_micros(width))
    return call_function("div", epoch_micros, width_micros) - (
        epoch_micros % width_micros < 0
    ).cast("long")


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Round ``ts`` down to the start of its UTC-aligned interval of length ``width``."""
    start_micros = try_multiply(interval_index(ts, width), lit(to_micros(width)))
    return timestamp_micros(coalesce(start_micros, when(isnotnull(ts), _EARLIEST)))


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed duration, unaffected by daylight saving time."""
    bound = when(isnotnull(ts), _LATEST if offset > timedelta() else _EARLIEST)
    return timestamp_micros(
        coalesce(try_add(unix_micros(ts), lit(to_micros(offset))), bound)
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(ts, DAY).cast("int"))


def within_days(ts_col: str, epoch_days: Iterable[int]) -> Column:
    """Check whether a timestamp falls on one of the UTC ``epoch_days``, using ranges to allow predicate pushdown."""

    def midnight_sql(day: int, minus_micros: int = 0) -> str:
        return f"timestamp_micros({min(max(day * to_micros(DAY) - minus_micros, _EARLIEST), _LATEST)}L)"

    day_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(sorted(epoch_days)), lambda pair: pair[1] - pair[0]
        )
    ]
    predicates = [
        f"`{ts_col}` >= {midnight_sql(days[0])} AND `{ts_col}` <= {midnight_sql(days[-1] + 1, 1)}"
        for days in day_ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
