"""Materialize and refresh models, and serve up-to-date reads between refreshes."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.operators.diff import diff_row_counts
from freshet.operators.keys import union_all
from freshet.operators.layers import Layers
from freshet.parallel import run_in_parallel
from freshet.plans.fresh_read import FreshRead
from freshet.plans.limits import Limits
from freshet.plans.models import Model
from freshet.plans.pinning import (
    StatsByRange,
    OpenSource,
    Pins,
    SnapshotRange,
    collect_range_stats,
)
from freshet.plans.refresh import FRESH, STALE, Refresh
from freshet.plans.results import ResultStore, StagedRun
from freshet.plans.runs import Run, get_input_mark
from freshet.sources.versioned import MAX_SNAPSHOT_ID

# Temp views are session-scoped, so a query must resolve its views before another query replaces them.
_VIEW_NAME_LOCK = threading.Lock()


class Warehouse:
    """Manages the materialized results of ``models`` under the ``root`` directory.

    An input that is not one of the models is opened by name with ``open_source``, once per operation.
    Methods that take ``pins`` read pinned sources up to the given snapshot, and all others up to their latest.
    All state is persisted under ``root``, so a new instance resumes where a previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        open_source: OpenSource,
        models: Iterable[Model],
    ) -> None:
        models_by_name = {model.name: model for model in models}
        topological_order = TopologicalSorter(
            {name: model.inputs for name, model in models_by_name.items()}
        ).static_order()
        self.spark = spark
        self.root = root
        self.models = {
            name: models_by_name[name]
            for name in topological_order
            if name in models_by_name
        }
        self._open_source = open_source
        self._stores = {
            name: ResultStore(spark, f"{root}/{name}", model)
            for name, model in self.models.items()
        }

    def read(self, name: str, result_snapshot_id: int = MAX_SNAPSHOT_ID) -> DataFrame:
        """Read a model's stored result as of a snapshot, defaulting to the latest."""
        return self._stores[name].read(result_snapshot_id)

    def changes(self, name: str, since: int) -> Layers:
        """Return a model's stored result, split into layers by the changes after result snapshot ``since``."""
        return self._stores[name].changes(since)

    def read_fresh(self, name: str, pins: Pins | None = None) -> DataFrame:
        """Read an up-to-date model by merging stored results with later changes, without advancing watermarks."""
        return self.layers(name, pins).current

    def layers(self, name: str, pins: Pins | None = None) -> Layers:
        """Like :meth:`read_fresh`, but return stored and rebuilt rows as separate layers."""
        return FreshRead(self._stores, self._open_source, [name], pins or {}).layers(
            name
        )

    def sql(self, text: str, pins: Pins | None = None) -> DataFrame:
        """Run SQL with each referenced model as a temp view of the same name, all fresh as of the same snapshots."""
        tokens = set(re.findall(r"\w+", text.lower()))
        names = [name for name in self.models if name.lower() in tokens]
        reader = FreshRead(self._stores, self._open_source, names, pins or {})
        views = {name: reader.layers(name).current for name in names}
        with _VIEW_NAME_LOCK:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            return self.spark.sql(text)

    def recompute(self, name: str, pins: Pins | None = None) -> DataFrame:
        """Recompute a model from its sources, ignoring all stored results."""
        if name not in self.models:
            return self._open_source(name).as_of(
                (pins or {}).get(name, MAX_SNAPSHOT_ID)
            )
        return self.models[name].evaluate(
            *[self.recompute(upstream, pins) for upstream in self.models[name].inputs]
        )

    def discrepancies(self, name: str, pins: Pins | None = None) -> DataFrame:
        """Return rows that differ between a fresh read and a recompute. Empty if the model is declared correctly.

        Doubles are compared in single precision because floating-point sums depend on summation order.
        """
        reader = FreshRead(self._stores, self._open_source, [name], pins or {})
        fresh_df = reader.layers(name).current
        recomputed_df = reader.recomputed(name)
        float_casts = {
            column: col(column).cast("float")
            for column, dtype in fresh_df.dtypes
            if dtype == "double"
        }
        return diff_row_counts(
            fresh_df.withColumns(float_casts), recomputed_df.withColumns(float_casts)
        )

    def last_run(self, name: str) -> Run | None:
        """Return a model's latest committed run, or ``None`` if there is none."""
        return self._stores[name].run()

    def runs(self) -> DataFrame:
        """Return the run history of all models, with one row per committed run and input."""
        return union_all(store.runs() for store in self._stores.values())

    def freshness(self, pins: Pins | None = None) -> dict[str, str]:
        """Classify each model: ``invalid`` on a definition or input schema change, ``stale`` on a data change, else ``fresh``."""
        refresh = self._begin_refresh(self.models, pins)
        states = {}
        for name, model in self.models.items():
            states[name] = refresh.freshness(name)
            if states[name] == FRESH and any(
                states.get(upstream, FRESH) != FRESH for upstream in model.inputs
            ):
                states[name] = STALE
        return states

    def count_hot_rows(self, pins_by_model: Mapping[str, Pins]) -> StatsByRange:
        """Precompute hot row counts for separately pinned refreshes, so each shared source is scanned once.

        Pass the result to each refresh as ``counted``.
        """
        snapshot_ranges = {
            SnapshotRange(
                source,
                get_input_mark(source, self.last_run(name)).snapshot_id,
                pins.get(source, MAX_SNAPSHOT_ID),
            )
            for name, pins in pins_by_model.items()
            for source in self.models[name].inputs
            if source not in self.models
        }
        return collect_range_stats(self._open_source, snapshot_ranges)

    def refresh(
        self,
        name: str,
        pins: Pins | None = None,
        limits: Limits | None = None,
        full: bool = False,
        counted: StatsByRange | None = None,
    ) -> Run:
        """Refresh a model incrementally or in full, or skip it if fresh. ``limits`` overrides the model's limits."""
        return self._finish(name, self.stage(name, pins, limits, full, counted))

    def refresh_all(
        self,
        pins: Pins | None = None,
        limits: Limits | None = None,
        full: bool = False,
        target: str | None = None,
        record_idle: bool = False,
    ) -> list[Run]:
        """Refresh all models, or ``target`` and its dependencies, in topological order from the same source snapshots.

        With ``record_idle``, a fresh model records a no-op run instead of being skipped.
        """
        pending = self._needed_by(target) if target else list(self.models)
        refresh = self._begin_refresh(pending, pins)
        runs = []

        def refresh_model(name: str) -> Run:
            return self._finish(name, refresh.stage(name, limits, full, record_idle))

        while pending:
            ready = [
                name
                for name in pending
                if set(pending).isdisjoint(self.models[name].inputs)
            ]
            runs += run_in_parallel(self.spark, refresh_model, ready)
            pending = [name for name in pending if name not in ready]
        return runs

    def stage(
        self,
        name: str,
        pins: Pins | None = None,
        limits: Limits | None = None,
        full: bool = False,
        counted: StatsByRange | None = None,
    ) -> StagedRun | None:
        """Write the result without committing it (refresh phase one). Return ``None`` if skipped as fresh."""
        return self._begin_refresh([name], pins, counted).stage(name, limits, full)

    def commit(self, staged: StagedRun) -> Run:
        """Commit a staged run, publishing its result (refresh phase two)."""
        return self._stores[staged.run.model_name].commit(staged)

    def _needed_by(self, target: str) -> list[str]:
        required = {self.models[target].name}
        for name, model in reversed(self.models.items()):
            if name in required:
                required.update(model.inputs)
        return [name for name in self.models if name in required]

    def _begin_refresh(
        self,
        names: Iterable[str],
        pins: Pins | None,
        counted: StatsByRange | None = None,
    ) -> Refresh:
        return Refresh(self._stores, self._open_source, names, pins or {}, counted)

    def _finish(self, name: str, staged: StagedRun | None) -> Run:
        return self.commit(staged) if staged else self.last_run(name).as_skipped()
