"""Keyed message streams backed by Kafka or a directory. Both use the ``MESSAGE_COLUMNS`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from freshet.sources import files

MESSAGE_COLUMNS = "msg_offset bigint, msg_partition bigint, msg_key binary, msg_value binary, sent_at timestamp"


class Topic(Protocol):
    """The message transport interface used by streaming jobs."""

    def subscribe(self, max_messages: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``max_messages`` per micro-batch."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes ``msg_key`` and ``msg_value``."""

    def retained(self) -> DataFrame:
        """Read all currently retained messages as a batch DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    By default, a new subscription starts at the latest offset and does not fail if retention has deleted
    unread offsets. Writes are at-least-once.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, max_messages: int | None = None) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            **({"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}),
            **self.options,
        }

    def subscribe(self, max_messages: int | None = None) -> DataFrame:
        """Read the topic as a stream, with at most ``max_messages`` per micro-batch."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.reader_options(max_messages))
            .load()
        )
        return from_broker_records(records)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that waits for all in-sync replicas to acknowledge each message."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        return records.writeStream.format("kafka").options(**options)

    def retained(self) -> DataFrame:
        """Read all retained messages, starting from the earliest offset."""
        options = {**self.reader_options(), "startingOffsets": "earliest"}
        return from_broker_records(
            self.spark.read.format("kafka").options(**options).load()
        )


def from_broker_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_COLUMNS``."""
    return records.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS bigint) AS msg_partition",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS sent_at",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet segment files. A new subscription starts at the oldest file.

    Attributes:
        segment_rows: maximum rows per file. Required to limit batch size, since batches consist of whole files.
    """

    spark: SparkSession
    path: str
    schema: StructType | str = MESSAGE_COLUMNS
    segment_rows: int | None = None

    def subscribe(self, max_messages: int | None = None) -> DataFrame:
        """Read the directory as a stream, with at most ``max_messages`` rows per micro-batch."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema)
        if max_messages:
            if not self.segment_rows or self.segment_rows > max_messages:
                raise ValueError(
                    f"batches of {max_messages} messages need segments of at most that many rows"
                )
            reader = reader.option(
                "maxFilesPerTrigger", max_messages // self.segment_rows
            )
        return reader.parquet(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each row exactly once."""
        return messages.writeStream.format("parquet").options(
            path=self.path, maxRecordsPerFile=self.segment_rows or 0
        )

    def send(self, df: DataFrame) -> None:
        """Publish a batch DataFrame to the topic."""
        df.write.mode("append").option(
            "maxRecordsPerFile", self.segment_rows or 0
        ).parquet(self.path)

    def retained(self) -> DataFrame:
        """Read all rows published so far."""
        return self.spark.read.schema(self.schema).parquet(self.path)
