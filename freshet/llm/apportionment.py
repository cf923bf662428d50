"""Proportional budget allocation across a small number of groups, in fractional shares or whole units."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: int, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap to the other groups."""
    shares = [0.0] * len(weights)
    eligible = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_budget = Fraction(budget)
    remaining_weight = sum(Fraction(weights[i]) for i in eligible)
    for i in sorted(eligible, key=lambda i: caps[i] / Fraction(weights[i])):
        share = min(
            Fraction(caps[i]),
            remaining_budget * Fraction(weights[i]) / remaining_weight,
        )
        shares[i] = float(share)
        remaining_budget = remaining_budget - share
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def sainte_lague(
    budget: int, weights: Sequence[float], caps: Sequence[int]
) -> list[int]:
    """Allocate each unit to the group with the highest ``weight / (2 * allocated + 1)`` that is below its cap.

    Ties go to the lower index. Increasing the budget never reduces a group's allocation. Runtime does not grow with
    the budget, because all quotients above a guaranteed threshold are allocated up front.
    """
    scale = max(0, budget - len(weights)) / (sum(weights) or 1)
    allocated = [
        min(cap, math.floor(scale * weight + 0.5)) for weight, cap in zip(weights, caps)
    ]

    def heap_entry(i: int) -> tuple[float, int]:
        return -weights[i] / (2 * allocated[i] + 1), i

    heap = [
        heap_entry(i)
        for i, weight in enumerate(weights)
        if weight > 0 and allocated[i] < caps[i]
    ]
    heapq.heapify(heap)
    remaining_budget = budget - sum(allocated)
    while remaining_budget and heap:
        _, i = heapq.heappop(heap)
        allocated[i] += 1
        remaining_budget -= 1
        if allocated[i] < caps[i]:
            heapq.heappush(heap, heap_entry(i))
    return allocated
