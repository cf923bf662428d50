"""Test incrementally maintained token totals against a full recount of the corpus after each batch."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, length

from freshet.llm.token_ledger import TokenLedger
from freshet.llm.tokenizing import Tokenizer, load_tokenizer, whitespace_tokenizer
from freshet.sources.snapshots import SnapshotTable
from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan

CHANGES_SCHEMA = "doc_id bigint, text string, source string, lang string"
CHAR_TOKENIZER = Tokenizer("characters@1", lambda text: length(text).cast("long"))


def compute_expected_counts(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, source, lang in rows:
        for version, count in (
            ("words@1", len((text or "").split())),
            ("characters@1", len(text or "")),
        ):
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += count
    return [
        (*group_key, doc_counts[group_key], token_counts[group_key])
        for group_key in doc_counts
    ]


def test_totals_match_recount_with_edge_case_rows_and_replayed_batches(
    spark, table, tmp_path
):
    rng, corpus, doc_ids = random.Random(0), [], [None, *range(9)]
    for batch_id in range(4):
        texts = [None, "", random_text(batch_id, 7), random_text(batch_id, 20_000)]
        upserts = [
            tuple(map(rng.choice, (doc_ids, texts, ["a", "b", None], ["en", None])))
            for _ in range(7)
        ]
        upserts, deletes = upserts + upserts[:1], [
            (doc_id,) for doc_id in rng.sample(doc_ids, 3)
        ]
        corpus = [
            row
            for row in corpus
            if row[0] not in {change[0] for change in upserts + deletes}
        ] + upserts
        ledger = TokenLedger(
            spark, str(tmp_path), [whitespace_tokenizer(), CHAR_TOKENIZER]
        )
        batch = with_conflicting_columns(table(upserts, CHANGES_SCHEMA)), table(
            deletes, "doc_id bigint"
        )
        assert [
            ledger.apply(incoming_batch_id, *batch)
            for incoming_batch_id in (batch_id, batch_id, 0)
        ] == [True, False, False]
        assert_rows_equal(ledger.totals(), compute_expected_counts(corpus))


def test_handles_empty_batches_tokenizer_upgrade_and_emptied_groups(
    spark, table, tmp_path
):
    ledger = TokenLedger(spark, str(tmp_path), [whitespace_tokenizer()])
    empty_df = table([], CHANGES_SCHEMA)
    assert (
        ledger.totals().count() == 0
        and ledger.apply(1, empty_df)
        and ledger.totals().count() == 0
    )
    docs_df = table([(1, "a b", "s", "en"), (2, "c", "t", "en")], CHANGES_SCHEMA)
    ledger.apply(2, docs_df)
    upgraded_ledger = TokenLedger(spark, str(tmp_path), [CHAR_TOKENIZER])
    upgraded_ledger.apply(3, docs_df.filter("doc_id = 1"))
    assert_rows_equal(
        upgraded_ledger.totals(),
        [("s", "en", "characters@1", 1, 3), ("t", "en", "words@1", 1, 1)],
    )
    upgraded_ledger.apply(4, empty_df, deletes=docs_df)
    assert upgraded_ledger.totals().count() == 0


def test_pushes_batch_doc_id_range_down_to_entries_scan(
    spark, table, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    ledger = TokenLedger(spark, str(tmp_path), [whitespace_tokenizer()])
    ledger.apply(
        1, table([(n, "a b", "s", "en") for n in [None, *range(9)]], CHANGES_SCHEMA)
    )
    entries_df = ledger.entries_under(table([(3,), (5,), (5,)], "doc_id bigint"))
    assert_rows_equal(entries_df.select("doc_id", "n_tokens"), [(3, 2), (5, 2)])
    assert (
        "GreaterThanOrEqual(doc_id,3), LessThanOrEqual(doc_id,5)"
        in get_executed_plan(entries_df)
    )
    assert_rows_equal(
        ledger.entries_under(table([(None,)], "doc_id bigint")).select("doc_id"),
        [(None,)],
    )
    assert ledger.entries_under(table([], "doc_id bigint")).count() == 0


def test_crash_between_commits_does_not_double_count(
    spark, table, tmp_path, monkeypatch
):
    docs_df = table([(1, "a b", "s", "en")], CHANGES_SCHEMA)
    original_commit = SnapshotTable.commit

    def fail_on_totals_commit(self, staged, **summary):
        if self.path.endswith("totals"):
            raise InterruptedError
        return original_commit(self, staged, **summary)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "commit", fail_on_totals_commit)
        TokenLedger(spark, str(tmp_path), [whitespace_tokenizer()]).apply(1, docs_df)
    restarted_ledger = TokenLedger(spark, str(tmp_path), [whitespace_tokenizer()])
    assert_rows_equal(restarted_ledger.totals(), [("s", "en", "words@1", 1, 2)])
    assert not restarted_ledger.apply(1, docs_df)
    assert_rows_equal(restarted_ledger.totals(), [("s", "en", "words@1", 1, 2)])


def test_token_counts_match_reference_tokenizers(table):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    bpe_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    whitespace_text = (
        "start" + " \n" * 600_000 + " middle" + "\n" * 2001 + "end" + "\u00a0" * 2000
    )
    texts = [
        "",
        "It's 2026, naïve 😀!",
        "<|endoftext|> <s>",
        random_text("long", 20_000),
        "a" * 300_000,
        whitespace_text,
    ]
    count_columns = [
        load_tokenizer(name).counts(col("text"))
        for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    ]
    expected = [
        (n, len(bpe_tokenizer.encode(text)), len(sp_tokenizer.encode(text)))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        table(list(enumerate(texts)), DOCS_SCHEMA).select("doc_id", *count_columns),
        expected,
    )
