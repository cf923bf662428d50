"""Storage for a model's materialized results and run history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from freshet.functions.quoting import quote_text
from freshet.operators.diff import count_changes
from freshet.operators.keys import (
    all_present,
    anti_join_keys,
    latest_per_key,
    semi_join_keys,
    union_all,
)
from freshet.operators.layers import COLD, HOT, Layers
from freshet.operators.quality import find_key_violations
from freshet.plans.models import Model
from freshet.plans.runs import FULL, Mark, Run
from freshet.sources.layout import BucketSpec
from freshet.sources.snapshots import (
    APPEND,
    COMMIT_ID,
    OVERWRITE,
    Snapshot,
    SnapshotTable,
)
from freshet.sources.versioned import MAX_SNAPSHOT_ID

# A result snapshot labels each row as kept, rebuilt or removed by its run, so it also serves as a change feed.
_LAYER = "_layer"
_REMOVED_LAYER = "removed"

_RUN_SCHEMA = """
    marks map<string, struct<snapshot_id bigint>>, strategy_used string, refresh_mode string, rows_added bigint,
    rows_updated bigint, rows_excluded bigint, source_change_pct double, duration_ms bigint
"""


@dataclass(frozen=True)
class StagedRun:
    """A run whose result is written but not yet committed, so readers cannot see it."""

    run: Run
    snapshot: Snapshot


class KeyViolation(ValueError):
    """Raised when a model's rows violate its declared key constraint."""


class ResultStore:
    """Stores one snapshot per run of ``model``. Run metadata is in the commit, so watermarks and rows update atomically."""

    def __init__(self, spark: SparkSession, path: str, model: Model) -> None:
        self.table = SnapshotTable(spark, path)
        self.model = model
        # Committed files are immutable, so reads between refreshes can reuse a cached file listing.
        self._stored_at = lru_cache(maxsize=2)(self._open_stored)

    def run(self, as_of: int = MAX_SNAPSHOT_ID) -> Run | None:
        """Return the latest committed run as of a result snapshot, or ``None`` if there is none."""
        head = self.table.head(as_of)
        return _run_from_snapshot(head) if head else None

    def runs(self) -> DataFrame:
        """Return the run history, with one row per committed run and input."""
        log_df = self.table.log(f"run struct<{_RUN_SCHEMA}>")
        run_inputs_df = log_df.select(
            "*", explode("summary.run.marks").alias("source_table", "mark")
        )
        return run_inputs_df.select(
            col("snapshot_id").alias("run_id"),
            lit(self.model.name).alias("model_name"),
            "source_table",
            col("mark.snapshot_id").alias("source_snapshot_id"),
            col("snapshot_id").alias("result_snapshot_id"),
            col("committed_at").alias("materialized_at"),
            "summary.run.*",
        ).drop("marks")

    def read(self, as_of: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Read the model's output as of a result snapshot."""
        return self.model.present(self.stored(as_of))

    def stored(self, as_of: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Read the stored rows as of a result snapshot, applying appended changes to the latest base (merge-on-read)."""
        return self._stored_at(self.table.since_base(as_of)[-1].snapshot_id)

    def changes(self, since: int, as_of: int = MAX_SNAPSHOT_ID) -> Layers:
        """Return the result at snapshot ``as_of``, split into layers by the changes after snapshot ``since``."""
        return self._stored_changes(since, as_of).map(self.model.present)

    def changed_rows(self, since: int) -> int:
        """Count the result rows added, updated or excluded by runs after snapshot ``since``."""
        runs = map(_run_from_snapshot, self.table.snapshots(after=since))
        return sum(
            run.rows_added + run.rows_updated + run.rows_excluded for run in runs
        )

    def stage_full(
        self, run: Run, df: DataFrame, compare_with: Run | None = None
    ) -> StagedRun:
        """Stage a full overwrite, counting changes by key against the result of ``compare_with`` if given."""
        snapshot = self._write(run, OVERWRITE, {HOT: df})
        if self.model.check_key:
            self._check_key(self._staged(snapshot, HOT))
        row_count = snapshot.summary["listed"]
        schema = self.model.present(df).schema.simpleString()
        run = replace(
            run, result_schema=schema, result_rows=row_count, rows_added=row_count
        )
        if compare_with and self.model.key:
            run = self._with_counts(
                run,
                self.stored(compare_with.result_snapshot_id),
                self._staged(snapshot, HOT),
            )
        return StagedRun(run, snapshot)

    def stage_merged(self, run: Run, merged: Layers, last_run: Run) -> StagedRun:
        """Stage a merge's changes to the result of ``last_run``. Unchanged rows are rewritten only for a new base."""
        changes = (
            {HOT: merged.hot}
            if merged.only_appends
            else {HOT: merged.hot, _REMOVED_LAYER: merged.retracted}
        )
        if self._needs_new_base(merged):
            snapshot = self._write(run, OVERWRITE, {COLD: merged.kept, **changes})
        else:
            snapshot = self._write(run, APPEND, changes)
        if self.model.check_key:
            self._check_merged_keys(merged.kept, self._staged(snapshot, HOT))
        run = replace(
            run,
            result_schema=last_run.result_schema,
            rows_added=snapshot.summary["listed"],
        )
        if not self.model.key:
            run = replace(run, rows_excluded=snapshot.summary["removed"])
        elif snapshot.summary["removed"]:
            run = self._with_counts(
                run, self._staged(snapshot, _REMOVED_LAYER), self._staged(snapshot, HOT)
            )
        return StagedRun(
            replace(
                run,
                result_rows=last_run.result_rows + run.rows_added - run.rows_excluded,
            ),
            snapshot,
        )

    def stage_unchanged(self, run: Run, last_run: Run) -> StagedRun:
        """Stage a run that reuses the result of ``last_run`` and advances its watermarks past empty snapshots."""
        run = replace(
            run, result_schema=last_run.result_schema, result_rows=last_run.result_rows
        )
        return StagedRun(run, self.table.stage_nothing())

    def commit(self, staged: StagedRun) -> Run:
        """Commit a staged run, publishing its result and advancing its watermarks."""
        return _run_from_snapshot(
            self.table.commit(staged.snapshot, run=asdict(staged.run))
        )

    def _open_stored(self, as_of: int) -> DataFrame:
        base, *deltas = self.table.since_base(as_of)
        base_df = _filter_layers(self.table.read(base.snapshot_id), COLD, HOT)
        if not deltas:
            return base_df
        changes_df = self.table.read_with_commit_id(
            deltas[-1].snapshot_id, after=base.snapshot_id
        )
        if any(snapshot.summary["removed"] for snapshot in deltas):
            base_df = self._without_removed(base_df, changes_df)
        if any(snapshot.summary["removed"] for snapshot in deltas[1:]):
            flagged_df = changes_df.withColumn("_is_hot", col(_LAYER) == HOT)
            changes_df = latest_per_key(
                flagged_df, self.model.key, [COMMIT_ID, "_is_hot"]
            )
        return union_all(
            [base_df, _filter_layers(changes_df, HOT).select(*base_df.columns)]
        )

    def _needs_new_base(self, merged: Layers) -> bool:
        """Return whether to rewrite the base. Deletes are deferred to read time only if that won't shuffle the base."""
        if self.model.bucketed:
            return self.model.compaction.is_due(*self.table.since_base())
        return not merged.only_appends

    def _write(
        self, run: Run, operation: str, layers: Mapping[str, DataFrame]
    ) -> Snapshot:
        model, buckets = self.model, None
        metrics = {
            "listed": count_if(model.is_listed() & (col(_LAYER) == HOT)),
            "removed": count_if(col(_LAYER) == _REMOVED_LAYER),
        }
        if model.bucketed:
            metrics["null_keys"] = count_if(~all_present(*model.key))
            if operation == OVERWRITE:
                buckets = BucketSpec.for_size(
                    self.table.spark,
                    model.key,
                    max(mark.rows for mark in run.marks.values()),
                )
        labelled_df = union_all(
            df.withColumn(_LAYER, lit(layer)) for layer, df in layers.items()
        )
        snapshot = self.table.stage(labelled_df, operation, buckets=buckets, **metrics)
        if snapshot.summary.get("null_keys"):
            raise KeyViolation(
                f"model {model.name} is bucketed by a key that is null in some rows"
            )
        return snapshot

    def _staged(self, snapshot: Snapshot, layer: str) -> DataFrame:
        return _filter_layers(self.table.read_staged(snapshot), layer)

    def _stored_changes(self, since: int, as_of: int) -> Layers:
        writes = [
            snapshot
            for snapshot in self.table.snapshots(as_of, after=since)
            if snapshot.changes_rows
        ]
        if not writes:
            return Layers.unchanged(self.stored(since))
        written_df = self.table.read(writes[-1].snapshot_id, after=since)
        if all(
            snapshot.operation == APPEND and not snapshot.summary["removed"]
            for snapshot in writes
        ):
            return Layers.appended(self.stored(since), _filter_layers(written_df, HOT))
        if len(writes) > 1 or _run_from_snapshot(writes[0]).refresh_mode == FULL:
            return Layers.between(
                self.stored(since), self.stored(writes[-1].snapshot_id)
            )
        unchanged_df = (
            _filter_layers(written_df, COLD)
            if writes[0].is_base
            else self._without_removed(self.stored(since), written_df)
        )
        return Layers(
            kept=lambda: unchanged_df,
            hot=lambda: _filter_layers(written_df, HOT),
            retracted=lambda: _filter_layers(written_df, _REMOVED_LAYER),
        )

    def _without_removed(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return anti_join_keys(
            df,
            _filter_layers(changes_df, _REMOVED_LAYER).select(*self.model.key),
            null_safe=False,
        )

    def _with_counts(self, run: Run, before_df: DataFrame, after_df: DataFrame) -> Run:
        model = self.model
        counts_df = count_changes(
            model.present(before_df),
            model.present(after_df),
            model.key,
            null_safe=not model.bucketed,
        )
        return replace(
            run,
            **counts_df.select("rows_added", "rows_updated", "rows_excluded")
            .first()
            .asDict(),
        )

    def _check_merged_keys(self, unchanged_df: DataFrame, hot_df: DataFrame) -> None:
        matched_df = semi_join_keys(
            unchanged_df, hot_df.select(*self.model.key), null_safe=False
        )
        self._check_key(union_all([matched_df, hot_df]))

    def _check_key(self, df: DataFrame) -> None:
        duplicate = find_key_violations(df, self.model.key).drop("conflicting").first()
        if duplicate:
            raise KeyViolation(
                f"the key of model {self.model.name} repeats, for example {duplicate.asDict()}"
            )


def _run_from_snapshot(snapshot: Snapshot) -> Run:
    run = Run(**snapshot.summary["run"])
    marks = {
        name: Mark(**mark) for name, mark in snapshot.summary["run"]["marks"].items()
    }
    return replace(
        run,
        marks=marks,
        result_snapshot_id=snapshot.snapshot_id,
        materialized_at=snapshot.committed_at,
    )


def _filter_layers(df: DataFrame, *layers: str) -> DataFrame:
    return df.filter(f"{_LAYER} IN ({', '.join(map(quote_text, layers))})").drop(_LAYER)
