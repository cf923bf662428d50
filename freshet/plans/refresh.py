"""Decide whether to skip, incrementally merge or fully recompute a model, and stage its new result."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from freshet.operators.layers import Layers
from freshet.plans.limits import Limits, change_rate
from freshet.plans.models import FORCE_FULL
from freshet.plans.pinning import StatsByRange, OpenSource, PinnedSources, Pins
from freshet.plans.results import ResultStore, StagedRun
from freshet.plans.runs import FULL, INCREMENTAL, Mark, Run, get_input_mark
from freshet.scratch import discarding_intermediates

logger = logging.getLogger(__name__)

FRESH = "fresh"
STALE = "stale"
INVALID = "invalid"


class Refresh:
    """A single refresh of the models in ``names``, with sources pinned once. Other models are read from storage."""

    def __init__(
        self,
        stores: Mapping[str, ResultStore],
        open_source: OpenSource,
        names: Iterable[str],
        pins: Pins,
        counted: StatsByRange | None = None,
    ) -> None:
        self._stores = stores
        self._last_runs = {name: stores[name].run() for name in names}
        marks = {
            (source, get_input_mark(source, run).snapshot_id)
            for name, run in self._last_runs.items()
            for source in stores[name].model.inputs
            if source not in stores
        }
        self._pinned = PinnedSources(
            open_source, marks, pins, count_rows=True, counted=counted
        )

    def freshness(self, name: str) -> str:
        """Return whether a model's stored result is fresh, stale or invalid relative to its direct inputs."""
        last_run = self._last_runs[name]
        marks = self._next_marks(name)
        if last_run is None:
            return STALE
        schemas = {
            source: (mark.schema, mark.logged_schema) for source, mark in marks.items()
        }
        if not last_run.is_valid_for(self._stores[name].model, schemas):
            return INVALID
        return FRESH if last_run.marks == marks else STALE

    def stage(
        self, name: str, limits: Limits | None, full: bool, record_idle: bool = False
    ) -> StagedRun | None:
        """Write a model's new result without committing it. Return ``None`` if the refresh is skipped."""
        start_time = time.monotonic()
        freshness = self.freshness(name)
        if freshness == FRESH and not (full or record_idle):
            return None
        if freshness == INVALID:
            logger.warning(
                "recomputing %s in full: a changed definition or input schema made it invalid",
                name,
            )
        store = self._stores[name]
        last_run = self._last_runs[name]
        run = Run(
            name,
            store.model.version,
            self._next_marks(name),
            FULL,
            FORCE_FULL,
            source_change_pct=None,
        )
        with discarding_intermediates(store.table.spark):
            if last_run is None or freshness == INVALID or full:
                staged = store.stage_full(run, self._build(run))
            else:
                staged = self._stage_after(last_run, run, limits or store.model.limits)
        return StagedRun(
            replace(
                staged.run, duration_ms=int(1000 * (time.monotonic() - start_time))
            ),
            # Optimistic concurrency: the commit fails unless the run whose watermarks were used is still the latest.
            replace(
                staged.snapshot,
                parent_id=last_run.result_snapshot_id if last_run else None,
            ),
        )

    def _stage_after(self, last_run: Run, run: Run, limits: Limits) -> StagedRun:
        """Merge the changes since a valid run if possible and within ``limits``; otherwise recompute in full."""
        store = self._stores[run.model_name]
        model = store.model
        inputs = [
            self._changes(name, last_run.marks[name], run.marks[name])
            for name in model.inputs
        ]
        rates = [self._change_rate(name, last_run.marks[name]) for name in model.inputs]
        run = replace(
            run, source_change_pct=None if math.isinf(max(rates)) else max(rates)
        )
        incremental_run = replace(
            run, refresh_mode=INCREMENTAL, strategy_used=model.strategy(*inputs)
        )
        if not any(layers.changed for layers in inputs):
            return store.stage_unchanged(incremental_run, last_run)
        if reason := limits.exceeded_by(model.deciding_change(rates), model.join_count):
            logger.warning("recomputing %s in full: %s", model.name, reason)
        elif merged := model.merge(store.stored(last_run.result_snapshot_id), *inputs):
            return store.stage_merged(incremental_run, merged, last_run)
        return store.stage_full(run, self._build(run), compare_with=last_run)

    def _next_marks(self, name: str) -> dict[str, Mark]:
        marks = {}
        for source in self._stores[name].model.inputs:
            if source not in self._stores:
                previous_mark = get_input_mark(source, self._last_runs[name])
                marks[source] = Mark(
                    self._pinned.next_mark(source, previous_mark.snapshot_id),
                    previous_mark.rows
                    + self._pinned.hot_rows(source, previous_mark.snapshot_id),
                    *self._pinned.schemas(source),
                )
            elif upstream_run := self._stores[source].run():
                marks[source] = upstream_run.as_mark()
        return marks

    def _changes(self, name: str, previous_mark: Mark, next_mark: Mark) -> Layers:
        if name in self._stores:
            return self._stores[name].changes(
                previous_mark.snapshot_id, next_mark.snapshot_id
            )
        return self._pinned.layers(name, previous_mark.snapshot_id)

    def _change_rate(self, name: str, mark: Mark) -> float:
        if name in self._stores:
            return change_rate(
                self._stores[name].changed_rows(mark.snapshot_id), mark.rows
            )
        return change_rate(self._pinned.hot_rows(name, mark.snapshot_id), mark.rows)

    def _build(self, run: Run) -> DataFrame:
        model = self._stores[run.model_name].model
        if missing_inputs := set(model.inputs) - set(run.marks):
            raise LookupError(
                f"{model.name} reads {sorted(missing_inputs)}, which must be refreshed first"
            )
        return model.build(
            *[self._whole(name, run.marks[name]) for name in model.inputs]
        )

    def _whole(self, name: str, mark: Mark) -> DataFrame:
        return (
            self._stores[name].read(mark.snapshot_id)
            if name in self._stores
            else self._pinned.current(name)
        )
