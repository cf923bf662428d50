"""Replay a stored table as a stream, to backfill a streaming job or test it without a broker."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freshet.operators.merge import Transform
from freshet.scratch import scratch_dir
from freshet.sources.topics import FolderTopic
from freshet.streaming.monitor import monitor_progress
from freshet.streaming.runner import BACKFILL_TRIGGER, Sink, start

logger = logging.getLogger(__name__)

WAVES = 3

AnySink = TypeVar("AnySink", bound=Sink)


def split_into_waves(
    df: DataFrame, split_col: str, waves: int = WAVES
) -> list[DataFrame]:
    """Split ``df`` into batches by equal-width ranges of an integer or timestamp column, with nulls in the first."""
    value = col(split_col).cast("long")
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if waves < 2 or min_value is None:
        return [df]
    boundaries = sorted(
        {min_value + (max_value - min_value) * i // waves for i in range(1, waves)}
    )
    middle_batches = [
        df.filter((value > low) & (value <= high)) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(value.isNull() | (value <= boundaries[0])),
        *middle_batches,
        df.filter(value > boundaries[-1]),
    ]


def publish_in_waves(
    df: DataFrame, split_col: str, waves: int = WAVES, segment_rows: int | None = None
) -> Iterator[FolderTopic]:
    """Publish ``df`` to a new topic in batches, yielding the topic after each batch."""
    topic = FolderTopic(
        df.sparkSession, scratch_dir(df.sparkSession, "topic"), df.schema, segment_rows
    )
    for batch in split_into_waves(df, split_col, waves):
        topic.send(batch)
        yield topic


def replay(
    df: DataFrame,
    split_col: str,
    sink_factory: Callable[[], AnySink],
    transform: Transform | None = None,
    waves: int = WAVES,
) -> AnySink:
    """Stream ``df`` through ``transform`` into a sink in up to ``waves`` micro-batches, and return the sink.

    The query stops after each batch and restarts from its checkpoint with a new sink instance, so
    only persisted state carries over.
    """
    checkpoint = scratch_dir(df.sparkSession, "progress")
    for topic in publish_in_waves(df, split_col, waves):
        stream, sink = topic.subscribe(), sink_factory()
        for progress in monitor_progress(
            start(
                transform(stream) if transform else stream,
                sink,
                checkpoint,
                BACKFILL_TRIGGER,
            )
        ):
            if progress.dropped_rows:
                logger.warning(
                    "batch %d dropped %d late rows",
                    progress.batch_id,
                    progress.dropped_rows,
                )
    return sink


def interrupt_after_write(stream: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Simulate a worst-case crash: fail after a batch is written but before it is committed to the checkpoint."""
    written_batch_keys = []

    def write_then_fail(batch: DataFrame, batch_key: str) -> None:
        sink(batch, batch_key)
        written_batch_keys.append(batch_key)
        raise InterruptedError(f"stopping on purpose after writing batch {batch_key}")

    try:
        start(stream, write_then_fail, checkpoint, BACKFILL_TRIGGER).awaitTermination()
    except StreamingQueryException:
        if not written_batch_keys:
            raise
