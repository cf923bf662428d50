"""Streaming pipeline from raw frames to cleaned ticks, one-minute bars and near-real-time hourly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct
from pyspark.sql.streaming import StreamingQuery

from freshet.market.feed import FeedFilter, classify_frames, extract_trades
from freshet.market.models import HOURLY_PRICES
from freshet.market.ticks import TICK_KEY, with_event_date
from freshet.operators.keys import all_present, latest_per_key
from freshet.operators.layers import Layers
from freshet.plans.warehouse import Warehouse
from freshet.sources.snapshots import COMMIT_ID, Snapshot, SnapshotTable
from freshet.sources.versioned import MIN_SNAPSHOT_ID, SNAPSHOT_ID, Source
from freshet.streaming.runner import Pace, exactly_once_sink, start
from freshet.streaming.sinks import BarSink
from freshet.streaming.state import stage_new_rows


class FeedBars:
    """Maintains the ``ticks`` and ``bars`` tables and the hourly model under ``path``, resuming from existing state."""

    def __init__(
        self, spark: SparkSession, path: str, feed_filter: FeedFilter = FeedFilter()
    ) -> None:
        self.path = path
        self.wanted = feed_filter
        self.ticks = SnapshotTable(spark, f"{path}/ticks", "event_date")
        self.bars = BarSink(spark, f"{path}/bars", turnover=F.sum, snapshot_id=F.max)
        self._warehouse = Warehouse(
            spark, f"{path}/models", self._open_bars, [HOURLY_PRICES]
        )

    def run(self, frames: DataFrame, trigger: Pace = Pace()) -> StreamingQuery:
        """Start all stages on a stream of frames."""
        return start(
            extract_trades(classify_frames(frames, self.wanted)),
            self,
            f"{self.path}/progress",
            trigger,
        )

    def __call__(self, batch: DataFrame, batch_key: str) -> None:
        """Commit ticks, then build bars from that commit, so a crash in between causes no data loss or duplicates."""
        exactly_once_sink(self.ticks, self._stage_first_seen)(batch, batch_key)
        new_ticks = self.ticks.read_with_commit_id(
            after=self.ticks.head().parent_id or MIN_SNAPSHOT_ID
        )
        trades = new_ticks.withColumnsRenamed(
            {"frame_id": "tick_id", COMMIT_ID: SNAPSHOT_ID}
        )
        self.bars(
            trades.withColumn("turnover", col("last_price") * col("last_qty")),
            batch_key,
        )

    def store_hourly_prices(self) -> None:
        """Refresh the materialized hourly model if any bars have been committed."""
        if self.bars.table.head():
            self._warehouse.refresh(HOURLY_PRICES.name)

    def hourly_prices(self) -> Layers:
        """Return the materialized hourly prices, recomputing hours whose bars changed since the last refresh."""
        return self._warehouse.layers(HOURLY_PRICES.name)

    def _stage_first_seen(self, ticks: DataFrame) -> Snapshot:
        ranked_df = ticks.withColumn(
            "_earliness", struct(bitwise_not("frame_id"), bitwise_not("position"))
        )
        deduped_df = latest_per_key(
            ranked_df.filter(all_present(*TICK_KEY)), TICK_KEY, ["_earliness"]
        ).drop("_earliness")
        return stage_new_rows(self.ticks, with_event_date(deduped_df), TICK_KEY)

    def _open_bars(self, name: str) -> Source:
        """Return bars as a source. Partial bars keep their latest tick's snapshot id, so compaction is not a change."""
        return Source(name, self.bars.table.read())
