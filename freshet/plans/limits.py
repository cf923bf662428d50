"""Circuit breaker thresholds for falling back to a full refresh when an incremental merge would cost more."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Inclusive upper limits for an incremental refresh."""

    max_change_pct: float = 5.0
    max_joins: float = 3

    def exceeded_by(self, change_pct: float, join_count: int) -> str | None:
        """Return the reason a full refresh is required, or ``None`` if no limit is exceeded."""
        if join_count > self.max_joins:
            return f"its {join_count} joins exceed the limit of {self.max_joins}"
        if change_pct > self.max_change_pct:
            return f"{change_pct:.1f}% of an input changed, above the limit of {self.max_change_pct}%"
        return None


UNLIMITED = Limits(math.inf, math.inf)


def change_rate(changed_count: int, existing_count: int) -> float:
    """Return changed (hot) rows as a percentage of existing (cold) rows, or infinity if all rows are new."""
    if not changed_count:
        return 0.0
    return 100 * changed_count / existing_count if existing_count else math.inf
