"""Merge-on-read: serve models from stored results plus later source changes, in one plan and without writing."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from freshet.operators.layers import Layers
from freshet.plans.pinning import OpenSource, PinnedSources, Pins
from freshet.plans.results import ResultStore
from freshet.plans.runs import Run, get_input_mark

logger = logging.getLogger(__name__)


class FreshRead:
    """A consistent read of the models in ``names``, with each upstream source pinned to one snapshot."""

    def __init__(
        self,
        stores: Mapping[str, ResultStore],
        open_source: OpenSource,
        names: Iterable[str],
        pins: Pins,
    ):
        self._stores = stores
        self._newest = {name: stores[name].run() for name in names}
        self._lineages = {
            name: self._lineage(name, run) for name, run in self._newest.items()
        }
        watermarks = {
            (source, get_input_mark(source, run).snapshot_id)
            for lineage in self._lineages.values()
            for name, run in lineage
            for source in self._sources_of(name)
        }
        self._pinned = PinnedSources(open_source, watermarks, pins, count_rows=False)

    def layers(self, name: str) -> Layers:
        """Return a model as of the pinned snapshots, split into reused stored rows and recomputed rows."""
        if all(self._can_build_on(*entry) for entry in self._lineages[name]):
            return self._fold(name, self._newest[name])
        logger.warning(
            "serving %s from its sources: a stored result it needs is missing or invalid",
            name,
        )
        current_df = self.recomputed(name)
        return Layers.rebuilt(current_df.filter("false"), current_df)

    def recomputed(self, name: str) -> DataFrame:
        """Fully recompute a model from the pinned sources."""
        if name not in self._stores:
            return self._pinned.current(name)
        model = self._stores[name].model
        return model.evaluate(*map(self.recomputed, model.inputs))

    def _fold(self, name: str, run: Run) -> Layers:
        """Merge source changes into a stored result, using the exact upstream versions it was built from."""
        model = self._stores[name].model
        stored_df = self._stores[name].stored(run.result_snapshot_id)
        inputs = [self._input_since(upstream, run) for upstream in model.inputs]
        if not any(layers.changed for layers in inputs):
            return Layers.unchanged(model.present(stored_df))
        return model.serve(stored_df, *inputs)

    def _input_since(self, name: str, run: Run) -> Layers:
        watermark = run.marks[name].snapshot_id
        if name in self._stores:
            return self._fold(name, self._stores[name].run(watermark))
        return self._pinned.layers(name, watermark)

    def _lineage(self, name: str, run: Run | None) -> list[tuple[str, Run | None]]:
        """Return the distinct (model, run) pairs for a result and everything upstream. Missing runs are ``None``."""
        lineage, visited = [(name, run)], set()
        for downstream, downstream_run in lineage:
            for upstream in self._stores[downstream].model.inputs:
                watermark = get_input_mark(upstream, downstream_run).snapshot_id
                if upstream in self._stores and (upstream, watermark) not in visited:
                    visited.add((upstream, watermark))
                    lineage.append((upstream, self._stores[upstream].run(watermark)))
        return lineage

    def _can_build_on(self, name: str, run: Run | None) -> bool:
        schemas = {
            source: self._pinned.schemas(source) for source in self._sources_of(name)
        }
        return run is not None and run.is_valid_for(self._stores[name].model, schemas)

    def _sources_of(self, name: str) -> list[str]:
        return [
            source
            for source in self._stores[name].model.inputs
            if source not in self._stores
        ]
