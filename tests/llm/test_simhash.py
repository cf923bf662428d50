"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from freshet.llm.components import connected_components
from freshet.llm.hamming import find_hamming_pairs
from freshet.llm.queries import simhash_groups
from freshet.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, get_executed_plan


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 256), (2, 40), (3, 200)])
def test_finds_all_hamming_pairs_with_skewed_buckets(table, max_distance, max_bucket):
    rng = random.Random(max_bucket)
    centres = [0, 2**63, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bits, 3))
        for bits in [range(64), range(50, 64)] * 350
    ]
    values = sorted(
        {
            to_signed_int64(centre ^ mask)
            for centre in centres
            for mask in [0, 1, 2**40, *flip_masks]
        }
    )
    expected = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    fingerprints_df = table([(value,) for value in values], "fingerprint bigint")
    assert_rows_equal(
        find_hamming_pairs(fingerprints_df, max_distance, max_bucket), expected
    )


def test_connected_components_of_chain_star_and_clique(table):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *map(sorted, pairwise(chain)),
        *[(n, 200) for n in range(100, 150)],
        *combinations(range(300, 306), 2),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table(edges, "low bigint, high bigint"))
    assert_rows_equal(
        components_df, [pair for pair in roots.items() if pair[0] != pair[1]]
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\x0b\r\n"),
    (4, "One"),
    (5, "oNE"),
    (6, "École\u00a0x two"),
    (7, "école\u00a0x two"),
    (8, random_text("long", 40_000)),
    (9, random_text("long", 40_000) + " tail"),
    *[(10, "a repeated row of text")] * 2,
    (10, "another text under that id"),
    (None, "a repeated row of text"),
    (None, "alone without any id"),
]


def test_groups_edge_case_rows(table):
    group_ids = [1, 1, 1, 4, 4, 6, 7, 8, 8, 10, 10, 10, 10, None]
    expected = [
        (doc_id, to_signed_int64(fingerprint(text)), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_DOCS, group_ids)
    ]
    assert_rows_equal(
        near_duplicate_groups(
            with_conflicting_columns(table(EDGE_CASE_DOCS, DOCS_SCHEMA))
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_exactly_one_row_per_group(table, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    docs_df = with_conflicting_columns(table(EDGE_CASE_DOCS, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_DOCS[n] for n in (0, 3, 5, 6, 7, 9, 11, 13)],
    )


def test_drops_small_duplicate_set_without_shuffling_text(table):
    docs = [(n, random_text(n % 5, 30)) for n in range(8)]
    deduplicated_df = drop_near_duplicates(table(docs, DOCS_SCHEMA))
    assert_rows_equal(deduplicated_df, docs[:5])
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_groups(table([], DOCS_SCHEMA)).count() == 0
    assert drop_near_duplicates(table([], DOCS_SCHEMA)).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(simhash_groups(spark, data_dir("sf0.001")), expected)
