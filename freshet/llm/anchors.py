"""Minimizer-based chunking: split texts into overlapping chunks so that identical windows always share a key.

A window's anchor (its minimizer) is the minimum hash over its substrings of a fixed, shorter length, so it depends
only on the window's bytes (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004).
Adjacent windows usually share an anchor, and each run of such windows forms one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 2**14


def chunk_by_anchors(data: Column, window_size: int, slack: int) -> Column:
    """Split non-null binary data into (``offset``, ``length``, ``anchor``) chunks that cover each window exactly once.

    Anchor substrings are ``window_size - slack`` bytes long, and chunks are at most ``window_size + slack`` bytes.
    """

    @arrow_udf("array<struct<offset: int, length: int, anchor: bigint>>")
    def chunk_udf(texts: pa.Array) -> pa.Array:
        return _chunk_texts(texts.cast(pa.large_binary()), window_size, slack)

    return chunk_udf(data)


def find_anchor_substrings(
    chunks: Sequence[bytes], anchors: Sequence[int], length: int
) -> list[bytes]:
    """Return each chunk's first ``length``-byte substring whose hash equals the chunk's anchor."""
    data = b"".join(chunks)
    sizes = [len(chunk) for chunk in chunks]
    hashes = _rolling_hashes(np.frombuffer(data, np.uint8), length).view(np.int64)
    matches = np.flatnonzero(hashes == np.repeat(anchors, sizes)[: len(hashes)])
    return [
        data[start : start + length]
        for start in matches[np.searchsorted(matches, np.cumsum(sizes) - sizes)]
    ]


def _chunk_texts(texts: pa.LargeBinaryArray, window_size: int, slack: int) -> pa.Array:
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    run_starts, anchors = _find_anchor_runs(data, bounds, window_size, slack)

    # The texts were scanned as one buffer, so truncate each run at the last window of its own text.
    text_idx = np.searchsorted(bounds, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(data))[1:], bounds[text_idx + 1] - window_size + 1
    )

    # Split runs that exceed the maximum chunk size. This only happens with periodic text.
    counts = np.maximum(-((run_starts - run_ends) // (slack + 1)), 0)
    run_idx = np.repeat(np.arange(len(counts)), counts)
    chunk_starts = run_starts[run_idx] + (
        np.arange(len(run_idx)) - (np.cumsum(counts) - counts)[run_idx]
    ) * (slack + 1)
    columns = {
        "offset": (chunk_starts - bounds[text_idx[run_idx]]).astype(np.int32),
        "length": (
            np.minimum(run_ends[run_idx] - chunk_starts, slack + 1) + window_size - 1
        ).astype(np.int32),
        "anchor": anchors[run_idx].view(np.int64),
    }
    chunks = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
    return pa.ListArray.from_arrays(
        np.searchsorted(chunk_starts, bounds).astype(np.int32), chunks
    )


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window_size: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run. A run starts at a text boundary or when the anchor changes."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for offset in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1],
            window_size - slack,
        )
        minimizers = _sliding_reduce(hashes, slack + 1, np.minimum)
        is_run_start = np.append(
            minimizers[0] != prev_anchor, minimizers[1:] != minimizers[:-1]
        )
        is_run_start[
            bounds[slice(*np.searchsorted(bounds, [offset, offset + len(minimizers)]))]
            - offset
        ] = True
        # Also split a run where its anchor first recurs, so that the repeat shows up as a duplicate anchor.
        candidates = np.flatnonzero(is_run_start | (hashes[slack:] == minimizers))
        split_points = candidates[
            is_run_start[candidates] | np.append(True, is_run_start[candidates])[:-1]
        ]
        starts.append(offset + split_points)
        anchors.append(minimizers[split_points])
        prev_anchor = minimizers[-1]
    return np.concatenate(starts), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    return (
        _sliding_reduce(data.astype(np.uint64), length, _combine_hashes)
        * _HASH_MULTIPLIER
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining possibly overlapping spans of doubling length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
