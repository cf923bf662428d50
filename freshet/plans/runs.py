"""Run metadata and input watermarks recorded by each refresh."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from freshet.plans.models import Model
from freshet.sources.versioned import MIN_SNAPSHOT_ID

SKIPPED = "skipped"
INCREMENTAL = "incremental"
FULL = "full"


@dataclass(frozen=True)
class Mark:
    """An input watermark: the last snapshot read, with the row count and the actual and logged schemas at that point."""

    snapshot_id: int
    rows: int
    schema: str
    logged_schema: str | None = None

    def still_fits(self, schema: str, logged_schema: str | None) -> bool:
        """Return whether the input schema is unchanged. Logged schemas are compared only if both are present."""
        return (
            schema == self.schema
            and len({logged_schema, self.logged_schema} - {None}) < 2
        )


@dataclass(frozen=True)
class Run:
    """Metadata for one model refresh. With no previous result to compare against, all rows count as added."""

    model_name: str
    version: str
    marks: Mapping[str, Mark]
    refresh_mode: str
    strategy_used: str
    source_change_pct: float | None
    result_snapshot_id: int | None = None
    result_schema: str | None = None
    result_rows: int = 0
    rows_added: int = 0
    rows_updated: int = 0
    rows_excluded: int = 0
    duration_ms: int = 0
    materialized_at: str | None = None

    def is_valid_for(
        self, model: Model, schemas: Mapping[str, tuple[str, str | None]]
    ) -> bool:
        """Return whether this run used the given model definition and input schemas."""
        same_definition = self.version == model.version and set(self.marks) == set(
            model.inputs
        )
        return same_definition and all(
            self.marks[name].still_fits(*schema_pair)
            for name, schema_pair in schemas.items()
        )

    def as_mark(self) -> Mark:
        """Return this result's watermark for downstream models, which treat a new definition as a schema change."""
        return Mark(
            self.result_snapshot_id,
            self.result_rows,
            f"{self.version} {self.result_schema}",
        )

    def as_skipped(self) -> Run:
        """Return a copy of this run that represents a later, skipped refresh."""
        zeroed_metrics = dict.fromkeys(
            ["rows_added", "rows_updated", "rows_excluded", "duration_ms"], 0
        )
        return replace(
            self, refresh_mode=SKIPPED, source_change_pct=0.0, **zeroed_metrics
        )


def get_input_mark(name: str, run: Run | None) -> Mark:
    """Return a run's watermark for an input, or an initial watermark before all rows if either is missing."""
    return (
        run.marks[name] if run and name in run.marks else Mark(MIN_SNAPSHOT_ID, 0, "")
    )
