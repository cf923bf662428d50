"""Incrementally maintained token totals by source, language and tokenizer version.

The ledger stores signed deltas per document. An insert adds its count, a delete negates the existing count, and an
update adds the difference. Totals are additive, so the new totals are the previous totals plus a batch's deltas.
Only the text in the current batch is tokenized, and deletes need no text.

Each batch is committed as a single log entry with its batch id, so redelivery is idempotent. The totals table records
the last commit it includes as a high-water mark, so it catches up automatically after a crash between the two writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from freshet.llm.expressions import text_or_empty
from freshet.llm.tokenizing import Tokenizer
from freshet.operators.keys import semi_join_keys, union_all
from freshet.scratch import discarding_intermediates, materialize_with_metric
from freshet.sources.local import local_rows
from freshet.sources.snapshots import OVERWRITE, SnapshotTable
from freshet.sources.versioned import MIN_SNAPSHOT_ID

_GROUP_KEY = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


class TokenLedger:
    """Token count ledger stored under ``path``. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[Tokenizer]
    ) -> None:
        self.spark = spark
        self.tokenizers = tokenizers
        self._entries = SnapshotTable(spark, f"{path}/entries")
        self._totals = SnapshotTable(spark, f"{path}/totals")

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> bool:
        """Commit a batch unless this or a later ``batch_id`` is already committed, and return whether it was new.

        ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``) replace the existing counts for their ids, and
        ``deletes`` (``doc_id``) remove them, across all tokenizer versions. The upsert takes precedence for an id in
        both, and deleting an unknown id is a no-op. Null is a valid id, source or language. Null or empty text counts
        as a document with zero tokens. Rows with the same id within a batch are all counted. An empty batch leaves
        the totals unchanged.
        """
        head = self._entries.head()
        is_new = head is None or batch_id > head.summary["batch_id"]
        if is_new:
            with discarding_intermediates(self.spark):
                deltas = [self._counted(upserts)]
                if head:
                    changed_ids = union_all(
                        df.select("doc_id")
                        for df in (upserts, deletes)
                        if df is not None
                    )
                    existing = self.entries_under(changed_ids)
                    deltas.append(
                        existing.withColumns(
                            {name: -col(name) for name in ("n_docs", "n_tokens")}
                        )
                    )
                self._entries.commit(
                    self._entries.stage(
                        _aggregate_net_counts(deltas, ["doc_id", *_GROUP_KEY])
                    ),
                    batch_id=batch_id,
                )
        if (
            latest_snapshot_id := self._entries.head().snapshot_id
        ) > self._added_up_to():
            self._totals.commit(
                self._totals.stage(self.totals(), OVERWRITE),
                added_up_to=latest_snapshot_id,
            )
        return is_new

    def entries_under(self, ids: DataFrame) -> DataFrame:
        """Return the signed entries for each ``doc_id`` in ``ids``. Requires at least one committed batch.

        The id range is pushed down to the scan, so a batch of new, higher ids skips all earlier row groups.
        """
        doc_id = col("doc_id")
        id_stats = struct(F.min(doc_id), F.max(doc_id), count_if(doc_id.isNull()))
        distinct_ids, (min_id, max_id, n_nulls) = materialize_with_metric(
            ids.select(doc_id).distinct(), "changed-ids", id_stats
        )
        in_range = doc_id.between(min_id, max_id) | (doc_id.isNull() & lit(n_nulls > 0))
        return semi_join_keys(self._entries.read().filter(in_range), distinct_ids)

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``, omitting empty groups."""
        parts = [
            (
                self._totals.read()
                if self._totals.head()
                else local_rows(self.spark, [], _TOTALS_SCHEMA)
            )
        ]
        if self._entries.head():
            parts.append(self._entries.read(after=self._added_up_to()).drop("doc_id"))
        return _aggregate_net_counts(parts, _GROUP_KEY)

    def _added_up_to(self) -> int:
        head = self._totals.head()
        return head.summary["added_up_to"] if head else MIN_SNAPSHOT_ID

    def _counted(self, docs: DataFrame) -> DataFrame:
        token_counts = [
            struct(
                lit(tokenizer.version).alias("tokenizer"),
                tokenizer.counts(text_or_empty()).alias("n_tokens"),
            )
            for tokenizer in self.tokenizers
        ]
        doc_count = lit(1).cast("long").alias("n_docs")
        return docs.select(
            "doc_id", "source", "lang", doc_count, inline(array(*token_counts))
        )


def _aggregate_net_counts(
    entries: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    sums = (
        union_all(entries)
        .groupBy(*key)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    )
    return sums.filter("n_docs != 0 OR n_tokens != 0")
