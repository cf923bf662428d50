"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of strings.

Each pass inserts the next longer suffix of every string. It streams the previous BWT from one sequential file to
another while computing the insert positions and LCP values for the next pass (Bauer, Cox, Rosone and Sciortino,
"Lightweight LCP Construction for Next-Generation Sequencing Datasets", 2012). A string becomes active once the
current column reaches its end, so all strings finish in the same pass.

Each record encodes one suffix: the low byte is the symbol preceding the suffix, and the remaining bits are its LCP
with the previous suffix in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np

from freshet.llm.sequential_files import SequentialFile

_ALPHABET = np.arange(256, dtype=np.uint8)
_SYMBOL_BITS = 8


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT and LCP array of a string collection, with one row per suffix in sorted order (empty suffixes first).

    Attributes:
        symbols: the byte preceding each suffix, or -1 if the suffix is a full string.
        common: each suffix's LCP with the previous row, in bytes, capped at the limit set at build time.
        whole: the row index of each full string.
    """

    symbols: np.ndarray
    common: np.ndarray
    whole: np.ndarray

    def repeated_starts(self, length: int, num_offsets: int) -> np.ndarray:
        """Flag which of each string's first ``num_offsets`` offsets start a repeated ``length``-byte substring."""
        is_repeated = self.common >= length
        is_repeated[:-1] |= is_repeated[1:]
        inverse_lf = np.argsort(self.symbols, kind="stable")
        inverse_lf[: len(self.whole)] = 0
        rows, flags = self.whole, []
        for _ in range(num_offsets):
            flags.append(is_repeated[rows])
            rows = inverse_lf[rows]
        return np.column_stack(flags)


@dataclass(frozen=True)
class _Insertions:
    """One new suffix per string, sorted by row, with its LCP with the previous and next rows."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def joined_by(self, num_active: int) -> _Insertions:
        """Prepend the empty suffixes of newly active strings, which sort first, for ``num_active`` strings in total."""
        new_ids = np.arange(len(self.strings), num_active)
        zero_lcp = np.zeros(len(new_ids), self.above.dtype)
        return _Insertions(
            np.concatenate([new_ids, self.strings]),
            np.concatenate([new_ids, self.rows + num_active]),
            np.concatenate([zero_lcp, self.above]),
            np.concatenate([zero_lcp, self.below]),
        )


def build_bwt(
    strings: Sequence[bytes], max_lcp: int, spill_dir: str, block_bytes: int = 2**19
) -> BurrowsWheelerTransform:
    """Build the BWT of one or more strings, keeping one block of records in memory and the rest in ``spill_dir``."""
    dtype = np.min_scalar_type((max_lcp + 1) << _SYMBOL_BITS)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    longest_first = np.argsort(-lengths, kind="stable")
    width = int(lengths.max()) + 1
    padded = b"".join(
        (b"\0" + strings[index]).ljust(width, b"\0") for index in longest_first
    )
    preceding_symbols = np.frombuffer(padded, np.uint8).reshape(-1, width).T.copy()

    next_insertions = _Insertions(
        *[
            np.empty(0, field_dtype)
            for field_dtype in (np.int64, np.int64, dtype, dtype)
        ]
    )
    with ExitStack() as cleanup:
        source = SequentialFile(spill_dir, dtype, 0, block_bytes)
        for start in reversed(range(width)):
            insertions = next_insertions.joined_by(np.count_nonzero(lengths >= start))
            target = SequentialFile(
                spill_dir, dtype, source.length + len(insertions.rows), block_bytes
            )
            cleanup.callback(target.discard)
            scanner = _RankScanner(
                insertions, preceding_symbols[start][insertions.strings], dtype
            )
            source.rewind()
            _merge_insertions(
                source, target, scanner, max(1, block_bytes // dtype.itemsize)
            )
            source.discard()
            source, next_insertions = target, scanner.longer_suffixes(max_lcp)
        source.rewind()
        records = source.read(source.length)

    symbols = records.astype(np.uint8).astype(np.int16)
    symbols[insertions.rows] = -1
    full_string_rows = np.empty(len(strings), np.int64)
    full_string_rows[longest_first[insertions.strings]] = insertions.rows
    return BurrowsWheelerTransform(symbols, records >> _SYMBOL_BITS, full_string_rows)


def _merge_insertions(
    source: SequentialFile,
    target: SequentialFile,
    scanner: _RankScanner,
    block_records: int,
) -> None:
    """Merge ``source`` and the pending insertions into ``target``, passing each output block to ``scanner``."""
    rows = scanner.inserted.rows
    next_lcp = scanner.inserted.below
    new_records = scanner.inserted.above << _SYMBOL_BITS | scanner.symbols
    for start in range(0, target.length, block_records):
        size = min(block_records, target.length - start)
        lo, hi, successor_lo, successor_hi = np.searchsorted(
            rows, [start, start + size, start - 1, start + size - 1]
        )
        positions = rows[lo:hi] - start
        is_existing = np.ones(size, bool)
        is_existing[positions] = False
        block = np.empty(size, target.dtype)
        block[is_existing] = source.read(size - len(positions))
        block[positions] = new_records[lo:hi]
        successors = rows[successor_lo:successor_hi] + 1 - start
        block[successors] = next_lcp[successor_lo:successor_hi] << _SYMBOL_BITS | block[
            successors
        ].astype(np.uint8)
        target.write(block)
        scanner.add(block, positions, np.arange(lo, hi))


class _RankScanner:
    """Computes each inserted symbol's rank and the minimum LCP up to its previous and next occurrences.

    Earlier blocks are compressed into a summary of at most 256 records: the last occurrence of each symbol, with the
    minimum LCP since the previous summary record.
    """

    def __init__(
        self, insertions: _Insertions, symbols: np.ndarray, dtype: np.dtype
    ) -> None:
        self.inserted = insertions
        self.symbols = symbols
        self._rank = np.zeros(len(symbols), np.int64)
        self._above = np.zeros(len(symbols), dtype)
        self._below = np.zeros(len(symbols), dtype)
        self._before_summary = np.zeros(len(_ALPHABET), np.int64)
        self._summary = np.empty(0, dtype)
        self._open_places = self._open_insertions = np.empty(0, np.int64)

    def add(
        self, block: np.ndarray, positions: np.ndarray, insert_ids: np.ndarray
    ) -> None:
        """Process the next block, which contains the insertions indexed by ``insert_ids`` at ``positions``."""
        positions = np.concatenate([self._open_places, positions + len(self._summary)])
        insert_ids = np.concatenate([self._open_insertions, insert_ids])
        # Append a sentinel so that a range can end after the last real record.
        records = np.concatenate([self._summary, block, block[-1:]])
        symbols = records[:-1].astype(np.uint8)
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=by_symbol), len(symbols)
        )

        is_inserted = np.zeros(len(symbols), bool)
        is_inserted[positions] = True
        inserted_symbols = symbols[positions]
        slots = np.empty(len(positions), np.int64)
        slots[np.argsort(inserted_symbols, kind="stable")] = np.flatnonzero(
            is_inserted.take(by_symbol, mode="wrap")
        )
        bucket_starts = bounds[inserted_symbols]
        self._rank[insert_ids] = (
            self._before_summary[inserted_symbols] + slots - bucket_starts
        )
        has_prev = slots > bucket_starts
        has_next = slots + 1 < bounds[1:][inserted_symbols]
        self._above[insert_ids[has_prev]] = (
            _range_lcp(records, by_symbol[slots[has_prev] - 1], positions[has_prev]) + 1
        )
        self._below[insert_ids[has_next]] = (
            _range_lcp(records, positions[has_next], by_symbol[slots[has_next] + 1]) + 1
        )

        counts = np.diff(bounds)
        last_positions = np.sort(by_symbol[bounds[1:][counts > 0] - 1])
        min_records = np.minimum.reduceat(
            records, np.append(0, last_positions[:-1] + 1)
        )
        self._summary = (
            min_records >> _SYMBOL_BITS << _SYMBOL_BITS | symbols[last_positions]
        )
        self._before_summary += np.maximum(counts - 1, 0)
        self._open_places = np.flatnonzero(is_inserted[last_positions])
        self._open_insertions = insert_ids[
            np.searchsorted(positions, last_positions[self._open_places])
        ]

    def longer_suffixes(self, max_lcp: int) -> _Insertions:
        """Return the next pass's insertions by prepending each suffix's symbol. Row indices exclude empty suffixes."""
        totals = self._before_summary + np.bincount(
            self._summary.astype(np.uint8), minlength=len(_ALPHABET)
        )
        rows = (np.cumsum(totals) - totals)[self.symbols] + self._rank
        order = np.argsort(self.symbols, kind="stable")
        prev_lcp = np.minimum(self._above, max_lcp)
        next_lcp = np.minimum(self._below, max_lcp)
        return _Insertions(
            self.inserted.strings[order], rows[order], prev_lcp[order], next_lcp[order]
        )


def _range_lcp(records: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the LCP of the suffixes at ``starts`` and ``ends``: the minimum over each range ``(start, end]``."""
    # In descending order, the gaps between ranges are empty and cost nothing to reduce.
    bounds = np.column_stack([starts, ends])[::-1].ravel() + 1
    return np.minimum.reduceat(records, bounds)[::2][::-1] >> _SYMBOL_BITS
