"""Per-task duplicate substring search: batch chunks into collections, then build and scan the BWT of each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa

from freshet.llm.anchors import find_anchor_substrings
from freshet.llm.bwt import build_bwt

# This byte never occurs in UTF-8. Followed by a group index, it forms the placeholder for an anchor.
_MARKER_BYTE = b"\xff"
_PLACEHOLDER_BYTES = 4
_RANGE_SCHEMA = pa.schema(
    {"digest": pa.binary(), "first": pa.int32(), "last": pa.int32()}
)


class Chunk(NamedTuple):
    """A distinct chunk of text and its occurrence count."""

    anchor: int
    digest: bytes
    data: bytes
    copies: int


@dataclass(frozen=True)
class ChunkSearcher:
    """Finds duplicate windows across chunks whose anchors are ``anchor_bytes`` long."""

    window: int
    anchor_bytes: int
    collection_bytes: int
    folder: str

    def covered_ranges(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate byte ranges for chunks sorted by anchor. Each has at most one, as its windows all overlap."""
        chunks = (
            Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        groups, buffered_bytes = [], 0
        for _, anchor_chunks in groupby(chunks, attrgetter("anchor")):
            groups.append(list(anchor_chunks))
            buffered_bytes += sum(len(chunk.data) for chunk in groups[-1])
            if buffered_bytes >= self.collection_bytes:
                yield self._search(groups)
                groups, buffered_bytes = [], 0
        yield self._search(groups)

    def _search(self, groups: Sequence[list[Chunk]]) -> pa.RecordBatch:
        duplicates = {}
        for strings, window in self._collections(
            [candidates for group in groups if (candidates := self._rivals(group))]
        ):
            bwt = build_bwt(list(strings.values()), window, self.folder)
            repeated = bwt.repeated_starts(window, self.window - self.anchor_bytes + 1)
            first = repeated.argmax(axis=1)
            last = repeated.shape[1] - 1 - repeated[:, ::-1].argmax(axis=1)
            ranges = zip(
                strings,
                first.tolist(),
                (last + self.window).tolist(),
                repeated.any(axis=1),
            )
            duplicates |= {
                digest: (start, end)
                for digest, start, end, is_covered in ranges
                if is_covered
            }
        duplicates |= {
            chunk.digest: (0, len(chunk.data))
            for group in groups
            for chunk in group
            if chunk.copies > 1
        }
        rows = [
            {"digest": digest, "first": start, "last": end}
            for digest, (start, end) in duplicates.items()
        ]
        return pa.RecordBatch.from_pylist(rows, _RANGE_SCHEMA)

    def _middle(self, chunk: Chunk) -> bytes:
        return chunk.data[-self.window : self.window]

    def _rivals(self, group: list[Chunk]) -> list[Chunk]:
        """Return the chunks whose middle repeats. Every window contains the middle, so other chunks cannot match."""
        combined = b"".join(chunk.data for chunk in group)
        return [
            chunk
            for chunk in group
            if combined.find(middle := self._middle(chunk)) != combined.rfind(middle)
        ]

    def _collections(
        self, groups: Sequence[list[Chunk]]
    ) -> list[tuple[dict[bytes, bytes], int]]:
        """Return collections of BWT input strings keyed by digest, each with its window length.

        The cost of a string is quadratic in its length, and its anchor is shared by all its windows and the other
        candidates in its group. The anchor is therefore replaced with a short placeholder, unless that is ambiguous.
        """
        unmodified = {}
        shortened = {}
        first_chunks = [group[0] for group in groups]
        anchors = find_anchor_substrings(
            [chunk.data for chunk in first_chunks],
            [chunk.anchor for chunk in first_chunks],
            self.anchor_bytes,
        )
        for group_index, (group, anchor) in enumerate(zip(groups, anchors)):
            if all(self._holds_once(chunk, anchor) for chunk in group):
                placeholder = _MARKER_BYTE + bytes(
                    [group_index >> 14, group_index >> 7 & 127, group_index & 127]
                )
                shortened |= {
                    chunk.digest: chunk.data.replace(anchor, placeholder)
                    for chunk in group
                }
            else:
                unmodified |= {chunk.digest: chunk.data for chunk in group}
        bwt_inputs = [
            (unmodified, self.window),
            (shortened, self.window - self.anchor_bytes + _PLACEHOLDER_BYTES),
        ]
        return [(strings, window) for strings, window in bwt_inputs if strings]

    def _holds_once(self, chunk: Chunk, anchor: bytes) -> bool:
        is_unique = chunk.data.find(anchor) == chunk.data.rfind(anchor)
        return (
            is_unique
            and anchor in self._middle(chunk)
            and _MARKER_BYTE not in chunk.data
        )
