"""Tests that compare apportionment with sequential allocation, and mixed output with its source documents."""

import random
from collections import Counter, defaultdict

import pytest

from freshet.llm.apportionment import allocate_capped_shares, sainte_lague
from freshet.llm.mixing import MixConfig, mix_sources
from freshet.llm.queries import cycling_weights, source_mix
from tests.llm.support import random_text, read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_sainte_lague_allocates_seats_to_highest_quotients():
    rng = random.Random(0)
    for _ in range(300):
        votes = [rng.choice([0, 1, 3, 5, 7.5, 90]) for _ in range(rng.randint(1, 6))]
        caps, allocated = [rng.randint(0, 40) for _ in votes], [0] * len(votes)
        for seats in range(60):
            assert sainte_lague(seats, votes, caps) == allocated
            if eligible := [
                party
                for party, vote in enumerate(votes)
                if vote and allocated[party] < caps[party]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda party: votes[party] / (2 * allocated[party] + 1),
                    )
                ] += 1


def test_redistributes_excess_until_all_shares_are_within_caps():
    assert allocate_capped_shares(100, [1, 2, 3, 0], [300, 45, 6, 50]) == [49, 45, 6, 0]
    assert allocate_capped_shares(100, [1, 1], [10, 0]) == [10, 0]


def test_blocks_are_full_and_shards_match_target_proportions(table, many_partitions):
    sizes = {"hot": 60, "mid": 15, None: 2}
    docs = [
        (100 * n + i, random_text((n, i), 5 + i * 7 % 40), s)
        for n, s in enumerate(sizes)
        for i in range(sizes[s])
    ]
    config = MixConfig({"hot": 1, "mid": 1, None: 2}, block_words=8, shards=5)
    corpus = table(docs, SOURCE_DOCS_SCHEMA)
    mix = mix_sources(corpus, config)
    chunks = mix.texts(corpus).collect()
    usage = mix.usage().collect()

    words = {doc_id: text.split() for doc_id, text, _ in docs}
    blocks = defaultdict(list)
    sample_counts = Counter()
    for chunk in chunks:
        assert (
            chunk.text.split() == words[chunk.doc_id][chunk.first_word :][: chunk.words]
        )
        blocks[chunk.shard, chunk.slot, chunk.source] += range(
            chunk.place, chunk.place + chunk.words
        )
        sample_counts.update(
            (chunk.doc_id, pos)
            for pos in range(chunk.first_word, chunk.first_word + chunk.words)
        )
    assert all(sorted(offsets) == list(range(8)) for offsets in blocks.values())
    assert len({block[:2] for block in blocks}) == len(blocks)

    targets = {row.source: row.target for row in usage}
    for (_, source), quota in Counter(
        (shard, source) for shard, _, source in blocks
    ).items():
        assert abs(quota - targets[source] / 8 / 5) < 1.5
    for row in usage:
        repeats = [sample_counts[row.doc_id, pos] for pos in range(row["size"])]
        assert (
            sum(repeats) == row.taken
            and max(repeats) <= {"hot": 1, "mid": 3, None: 3}[row.source]
        )

    assert_rows_equal(mix_sources(corpus.repartition(3), config).usage(), usage)
    reseeded = (
        mix_sources(corpus, MixConfig(config.weights, block_words=8, seed=1))
        .usage()
        .collect()
    )
    assert set(reseeded) != set(usage)


def test_handles_edge_case_rows(table):
    docs = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, random_text(3, 30_000), "B"),
        *[(4, "x\ty\u00a0z", None)] * 2,
        (None, "one two", None),
        (5, "", None),
    ]
    corpus = with_conflicting_columns(table(docs, SOURCE_DOCS_SCHEMA))
    mix = mix_sources(corpus, MixConfig(cycling_weights, block_words=2))
    expected = [
        (1, 0, 0, 0.0, 0, "a"),
        (2, 0, 0, 0.0, 0, "a"),
        (3, 30_000, 30_000, 29_988.0, 29_988, "B"),
    ]
    assert_rows_equal(
        mix.usage(),
        [
            *expected,
            *[(n, 2, 6, 18.0, 6, None) for n in (4, 4, None)],
            (5, 0, 6, 18.0, 0, None),
        ],
    )
    assert mix.texts(corpus).groupBy().sum("words").first()[0] == 30_006


def test_handles_empty_corpus(table):
    assert (
        mix_sources(table([], SOURCE_DOCS_SCHEMA), MixConfig({})).usage().count() == 0
    )


def test_source_mix_meets_every_target(spark):
    docs = read_sample_rows("documents", "doc_id", "text", "source", scale="sf0.01")
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(text.encode().split())
    weights, capped = {
        source: 1 + n % 3 for n, source in enumerate(sorted(sizes))
    }, set()
    for _ in sizes:
        words_per_weight = (sizes.total() - sum(3 * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes if s not in capped
        )
        capped |= {
            source
            for source in sizes
            if words_per_weight * weights[source] > 3 * sizes[source]
        }

    rows = source_mix(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(docs) and all(row.taken <= 3 * row["size"] for row in rows)
    for source, size in sizes.items():
        source_rows, target = [row for row in rows if row.source == source], min(
            3 * size, words_per_weight * weights[source]
        )
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= MixConfig.block_words
        )
