"""Test substring deduplication against brute-force window counts, and the BWT against a naive suffix sort."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from freshet.llm.bwt import build_bwt
from freshet.llm.queries import repeated_passages
from freshet.llm.repeats import remove_duplicate_substrings
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def brute_force_remove_repeats(docs, window_size):
    """Yield each document's ID, byte length, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining


def assert_matches_brute_force(table, docs, window_size, **options):
    rows = remove_duplicate_substrings(
        with_conflicting_columns(table(docs, DOCS_SCHEMA)), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(docs, window_size), key=repr
    )


@pytest.mark.parametrize("block_bytes", [4, 38, 2**17])
@pytest.mark.parametrize("limit", [3, 300])
def test_bwt_matches_naive_suffix_sort(tmp_path, block_bytes, limit):
    rng = random.Random(block_bytes)
    for _ in range(8):
        lengths = sorted(
            (rng.randint(0, 14) for _ in range(rng.randint(1, 7))), reverse=True
        )
        strings = [bytes(rng.choices(b"\x00ab\xff", k=length)) for length in lengths]
        suffixes = sorted(
            (text[offset:], n, offset)
            for n, text in enumerate(strings)
            for offset in range(len(text) + 1)
        )
        lcp_array = [
            0,
            *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
        ]

        bwt = build_bwt(strings, limit, str(tmp_path), block_bytes)
        assert bwt.symbols.tolist() == [
            strings[n][offset - 1] if offset else -1 for _, n, offset in suffixes
        ]
        assert bwt.common.tolist() == [min(length, limit) for length in lcp_array]
        assert [suffixes[row][1:] for row in bwt.whole] == [
            (n, 0) for n in range(len(strings))
        ]
        assert not list(tmp_path.iterdir())


def test_handles_length_threshold_and_edge_case_rows(table):
    at_threshold, below_threshold, split_text = (
        random_text(seed, 90).encode("ascii", "ignore").decode() for seed in "abc"
    )
    docs = [
        (1, f"<{at_threshold[:200]}>"),
        (2, f"[{at_threshold[:200]}]"),
        (3, f"<{below_threshold[:199]}>"),
        (4, f"[{below_threshold[:199]}]"),
        (5, split_text[:150]),
        (6, split_text[150:300]),
        (7, split_text[:300]),
        (8, "a" * 201),
        (9, "b" * 200),
        (10, "xyz" * 20_000 + random_text("long", 12_000)),
        (11, f"é{random_text('inner', 60)}è" + f"ũ{random_text('inner', 60)}é"),
        (12, None),
        (13, ""),
        (None, random_text("nameless", 70)),
        (None, random_text("nameless", 70)[:260] + "!"),
        *[(14, random_text("twice", 50))] * 2,
        (14, random_text("other", 50)),
    ]
    assert_matches_brute_force(table, docs, 200)


def test_skewed_anchors_and_small_collections_do_not_affect_results(table):
    rng = random.Random(1)
    shared_text = random_text("shared", 5)
    docs = [
        (
            n,
            "".join(rng.choices("ab", k=40))
            + shared_text
            + "".join(rng.choices("ab", k=30)),
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        table, docs, 13, max_anchor_pieces=2, collection_bytes=500
    )


def test_removes_overlapping_repeats_in_short_periodic_texts(table):
    rng = random.Random(2)
    patterns = [
        bytes(rng.choices(range(33, 127), k=rng.randint(1, 16))).decode()
        for _ in range(400)
    ]
    docs = [
        (n, (pattern * 40)[:length])
        for n, pattern in enumerate(patterns)
        for length in (15, rng.randint(20, 40))
    ]
    assert_matches_brute_force(table, docs, 20)


def test_empty_input_returns_no_rows(table):
    assert remove_duplicate_substrings(table([], DOCS_SCHEMA)).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force_remove_repeats(
            read_sample_rows("documents", "doc_id", "text"), 200
        )
    ]
    assert_rows_equal(repeated_passages(spark, data_dir("sf0.001")), expected)
