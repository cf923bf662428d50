"""Test that each stage's output propagates to the final data mix and no other rows are dropped."""

import corpus_pipeline
from freshet.llm.documents import read_table
from freshet.scratch import materialize
from tests.llm.support import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(table, output_dir, docs, labels, benchmark_items):
    table(docs, DOCUMENTS_SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    table(labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    # The insults and the email address are synthetic test data.
    texts = {
        n: f"{random_text(n, 60)} {'worthless idiot' * (n % 5 == 0)}"
        for n in range(100)
    }
    benchmark_text = random_text("item", 25)
    texts |= {
        100: texts[1].replace("a", "A"),
        101: f"{random_text(101, 9)} {benchmark_text}",
    }
    texts |= {
        102: f"{random_text(102, 200)} jo@mail.example.com",
        103: None,
        104: "",
        None: random_text("nameless", 20_000),
    }
    docs = [
        (n, text, None, {102: "small"}.get(n), text and len(text) or 0)
        for n, text in texts.items()
    ]
    write_tables(
        table,
        tmp_path,
        docs + docs[2:3],
        [(n, int(n % 5 == 0)) for n in range(80)],
        [(1, benchmark_text)],
    )

    docs_df, ids_by_stage = (
        with_conflicting_columns(read_table(spark, str(tmp_path), "documents")),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(sorted((row.doc_id for row in docs_df.collect()), key=str))

    non_toxic_ids = [n for n in texts if n not in range(0, 100, 5)]
    deduplicated_ids = [n for n in non_toxic_ids if n not in (100, 104)]
    decontaminated_ids = [n for n in deduplicated_ids if n != 101]
    assert ids_by_stage == [
        sorted(expected, key=str)
        for expected in (
            [*non_toxic_ids, 2],
            deduplicated_ids,
            decontaminated_ids,
            decontaminated_ids,
        )
    ]
    redacted_row = docs_df.filter("doc_id = 102").first()
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )

    mix_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in mix_rows} <= set(decontaminated_ids)
    assert any("[EMAIL]" in row.text for row in mix_rows) and not any(
        "@" in row.text for row in mix_rows
    )


def test_empty_tables_produce_empty_mix(spark, table, tmp_path):
    write_tables(table, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
