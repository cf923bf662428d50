"""Tests that benchmark leaks are detected at any offset, with exact similarity scores."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from freshet.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from freshet.llm.queries import benchmark_leaks
from freshet.llm.window_simhash import (
    fingerprint_sliding_windows,
    fingerprint_strided_windows,
    with_window_shape,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir

ITEMS_SCHEMA = "item_id bigint, text string"


def simhash(words):
    hashes = [xxhash.xxh64(word.encode(), seed=42).intdigest() for word in words]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[pos : pos + 5]) for pos in range(len(words) - 4))


def similarity(item, passage, items):
    def total_weight(counts):
        doc_freq = {
            shingle: sum(shingle in shingles(other) for other in items) or 1
            for shingle in counts
        }
        return sum(
            count * math.log1p(len(items) / doc_freq[shingle])
            for shingle, count in counts.items()
        )

    return total_weight(shingles(item) & shingles(passage)) / total_weight(
        shingles(item) | shingles(passage)
    )


def max_span_similarity(item, text):
    """Return the highest Jaccard similarity of any span of ``text`` to a single item, weighting shingles equally."""
    item_shingles = shingles(item)
    words = text.split()
    best = 0
    for start in range(len(words)):
        span_shingles, overlap = Counter(), 0
        for size, pos in enumerate(range(start, len(words) - 4), 1):
            span_shingles[shingle := tuple(words[pos : pos + 5])] += 1
            overlap += span_shingles[shingle] <= item_shingles[shingle]
            best = max(best, overlap / (item_shingles.total() + size - overlap))
    return best


def test_window_fingerprints_match_reference_simhash(table):
    words = random_text("windows", 70).split()
    texts = table([(words,), (words[:2],), ([],)], "words array<string>")
    strided = fingerprint_strided_windows(
        texts, [(0, 5), (1, 3), (3, 6), (4, 4)]
    ).collect()
    sliding = fingerprint_sliding_windows(
        with_window_shape(texts.filter("size(words) > 2"))
    ).collect()
    assert (
        Counter(row.level for row in strided) == {0: 66, 1: 33, 3: 3, 4: 1}
        and len(sliding) == 70 - 48 + 1
    )
    for row in strided + sliding:
        assert row.fingerprint % 2**64 == simhash(
            words[row.window_start :][: row.tiles << row.level]
        )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(max_distance=0), LeakSearchConfig(max_index_entries=12_000)],
)
def test_finds_verbatim_copies_of_any_length_at_any_offset(table, search):
    items = [
        (length, random_text(length, length))
        for length in (5, 6, 7, 14, 15, 30, 31, 62, 63, 130, 950)
    ]
    cases = [
        (item_id, text, offset)
        for item_id, text in items
        for offset in (0, 1, 2, 3, 5, 15, 127)
    ]
    docs = [
        (n, f"{random_text(n / 2, offset)} {text} {random_text(-n - 1, n % 3)}")
        for n, (_, text, offset) in enumerate(cases)
    ]
    leaks = find_leaks(
        table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA), search
    ).filter("similarity = 1")
    expected = [(n, item_id, offset) for n, (item_id, _, offset) in enumerate(cases)]
    assert_rows_equal(
        leaks.select("document.doc_id", "item_id", "first_word"), expected
    )


def test_handles_edits_shared_instructions_and_edge_cases(table):
    instruction = random_text("instruction", 40)
    items = [
        random_text("plain", 100),
        *[f"{instruction} {random_text(n, 10)}" for n in range(8)],
    ]
    words = items[0].split()
    edited = " ".join([*words[:50], "changed", *words[51:]])
    heavily_edited = " ".join(
        "changed" if pos % 10 == 5 else word for pos, word in enumerate(words)
    )
    docs = [
        (1, f"{random_text('before', 30_000)}. {',\n'.join(words).replace('a', 'A')}!"),
        *[(2, f"start {edited} end")] * 2,
        (None, items[1]),
        (3, heavily_edited),
        (4, " ".join(reversed(words))),
        (5, f"{instruction} {random_text('own answer', 10)}"),
        (6, None),
        (7, ""),
        (8, "too short"),
    ]
    benchmark = table(
        [*enumerate(items), (0, items[0]), (20, None), (None, "too short")],
        ITEMS_SCHEMA,
    )
    corpus = with_conflicting_columns(table(docs, DOCS_SCHEMA))
    edited_similarity = similarity(items[0], edited, items)
    expected = [
        (1, True, 1, 1.0),
        (None, True, 1, 1.0),
        *[(2, True, 1, edited_similarity)] * 2,
    ]
    assert_rows_equal(
        contamination_report(corpus, benchmark),
        expected + [(n, False, 0, 0.0) for n in range(3, 9)],
    )
    assert_rows_equal(drop_contaminated(corpus, benchmark), corpus.filter("doc_id > 2"))


def test_similarity_ignores_text_around_shortened_or_lengthened_copy(table):
    item = random_text("item", 100)
    words = item.split()
    copies = [
        words[:84],
        words[16:],
        words[7:-7],
        [*words[:90], *random_text("inserted", 10).split(), *words[90:]],
        [*words[:10], *random_text("inserted", 10).split(), *words[10:]],
        [*words[:85], *random_text("inserted", 3).split(), *words[85:]],
        [*words[:15], *random_text("inserted", 3).split(), *words[15:]],
        [*words[:86], *words[92:]],
    ]
    docs = [
        (n, f"{random_text(n, 48)} {' '.join(copy)} {random_text(-n - 1, 40)}")
        for n, copy in enumerate(copies)
    ]
    expected = [(n, True, 1, max_span_similarity(item, text)) for n, text in docs]
    docs += [
        (10, f"{item} {item} {item}"),
        (11, f"{' '.join(words[:80])} {random_text('rest', 40)}"),
    ]
    report = contamination_report(
        table(docs, DOCS_SCHEMA), table([(1, item)], ITEMS_SCHEMA)
    )
    assert_rows_equal(report, [*expected, (10, True, 1, 1.0), (11, False, 0, 0.0)])


def test_finds_copy_with_middle_edit_at_every_offset(table):
    items, docs, expected = [], [], []
    for item_id, (length, added, removed) in enumerate(
        [(58, 4, 0), (100, 10, 0), (100, 6, 6), (100, 0, 10)]
    ):
        items.append((item_id, item := random_text(f"item {item_id}", length)))
        words = item.split()
        for trial in range(64):
            n, middle = len(docs), length // 2 - trial // 16
            copy = [
                *words[:middle],
                *random_text(f"edit {n}", added).split(),
                *words[middle + removed :],
            ]
            docs.append(
                (
                    n,
                    text := f"{random_text(n, trial % 16)} {' '.join(copy)} {random_text(-n - 1, 9)}",
                )
            )
            expected.append((n, True, 1, max_span_similarity(item, text)))
    assert_rows_equal(
        contamination_report(table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("vocabulary, least", [(2, 0.8), (500, 0.5)])
def test_report_matches_brute_force_span_search(table, vocabulary, least):
    rng = random.Random(vocabulary)
    word_pool = random_text("pool", vocabulary).split()
    words, docs = rng.choices(word_pool, k=50), []
    for n in range(150):
        copy = [
            *words[20 : 20 + n % 9],
            *rng.choices(word_pool, k=n % 4),
            *words,
            *words[5 : 5 + n % 7],
        ]
        for _ in range(n % 8):
            pos = rng.randrange(len(copy))
            copy[pos : pos + rng.randrange(9)] = rng.choices(
                [*word_pool, "other"], k=rng.randrange(4)
            )
        docs.append((n, " ".join(copy)))
    item = " ".join(words)
    best_scores = [(n, max_span_similarity(item, text)) for n, text in docs]
    report = contamination_report(
        table(docs, DOCS_SCHEMA),
        table([(1, item)], ITEMS_SCHEMA),
        LeakSearchConfig(min_similarity=least),
    )
    assert_rows_equal(
        report,
        [
            (n, True, 1, score) if score >= least else (n, False, 0, 0.0)
            for n, score in best_scores
        ],
    )


def test_finds_document_that_is_an_excerpt_of_an_item(table):
    words = random_text("item", 55).split()
    excerpts = [
        words[start : start + length]
        for length in range(44, 49)
        for start in range(56 - length)
    ]
    docs = table(
        [(n, " ".join(excerpt)) for n, excerpt in enumerate(excerpts)], DOCS_SCHEMA
    )
    scores = [(len(excerpt) - 4) / (len(words) - 4) for excerpt in excerpts]
    expected = [
        (n, True, 1, score) if score >= 0.8 else (n, False, 0, 0.0)
        for n, score in enumerate(scores)
    ]
    assert_rows_equal(
        contamination_report(docs, table([(1, " ".join(words))], ITEMS_SCHEMA)),
        expected,
    )


def test_handles_empty_corpus_or_benchmark(table):
    text = random_text("any", 20)
    assert (
        contamination_report(
            table([], DOCS_SCHEMA), table([(1, text)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert_rows_equal(
        contamination_report(table([(1, text)], DOCS_SCHEMA), table([], ITEMS_SCHEMA)),
        [(1, False, 0, 0.0)],
    )


def test_benchmark_leaks_flags_documents_containing_an_item(spark):
    items = [
        shingles(text)
        for text, in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    docs = {
        doc_id: shingles(text)
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    }
    expected = [
        (n, any((item & doc).total() >= 0.8 * item.total() for item in items))
        for n, doc in docs.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        benchmark_leaks(spark, data_dir("sf0.01")).select("doc_id", "contaminated"),
        expected,
    )
