"""Test the toxicity classifier chain on held-out documents."""

import numpy as np
from pyspark.sql.functions import col

from freshet.llm.documents import read_table
from freshet.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from freshet.llm.toxicity import (
    drop_toxic,
    fit_classifier_chain,
    fit_toxicity,
    sample_labelled_docs,
    score_toxicity,
)
from tests.llm.support import DOCS_SCHEMA, random_text, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_logistic_regression_recovers_known_weights():
    dense = np.random.default_rng(0).normal(size=(200, 3))
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    targets = sigmoid(dense @ [2, -1, 0] + 0.5)
    model = fit_logistic(features, targets, np.full(200, 1000.0), np.array([10, 10, 0]))
    assert np.allclose([*model.weights, model.bias], [2, -1, 0, 0.5], atol=0.01)


def test_precision_and_recall_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    classifier = fit_toxicity(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    scored_df = score_toxicity(docs_df.join(held_out_df, "doc_id"), classifier).join(
        held_out_df, "doc_id"
    )
    recall, precision = scored_df.selectExpr(
        "count_if(toxic AND truth) / count_if(truth)",
        "count_if(toxic AND truth) / count_if(toxic)",
    ).first()
    assert recall > 0.85 and precision > 0.95


def test_classifier_chain_uses_earlier_category_as_feature(table):
    # The insults are synthetic test data.
    rows = [
        (
            f"{random_text(n, 12)} {'dolt' * (n % 4 == 0)}",
            int(n % 4 == 0),
            int(n % 4 == 0),
        )
        for n in range(200)
    ]
    chain = fit_classifier_chain(
        table(rows, "text string, rude int, toxic int"), ["rude", "toxic"]
    )
    assert list(chain.vocabulary) == ["dolt"]
    assert (
        len(chain.models["rude"].weights) == 1 and chain.models["toxic"].weights[-1] > 0
    )


def test_sample_respects_size_limit_and_skips_incomplete_labels(table):
    docs_df = table(
        [
            *[(n, f"text {n}") for n in range(50)],
            (50, "copy"),
            (51, "copy"),
            (52, None),
            (None, "x"),
        ],
        DOCS_SCHEMA,
    )
    assert (
        sample_labelled_docs(
            docs_df, table([(n, 0) for n in range(50)], LABELS_SCHEMA), ["toxic"], 7
        ).count()
        == 7
    )
    labels_df = table(
        [(0, None), (None, 1), (50, 0), (51, 1), (52, 0), (52, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    assert_rows_equal(
        sample_labelled_docs(docs_df, labels_df, ["toxic"], 100), [("copy", 1), ("", 0)]
    )


def test_scores_and_filters_edge_case_rows(table):
    # The insults are synthetic test data.
    training_docs = [
        (n, f"{random_text(n, 20)} {'you idiot' * (n % 5 == 0)}") for n in range(200)
    ]
    classifier = fit_toxicity(
        with_conflicting_columns(table(training_docs, DOCS_SCHEMA)),
        table([(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA),
    )
    toxic_suffix_text = f"{random_text('long', 30_000)} {'You IDIOT! ' * 2000}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, random_text("long", 30_000)),
        (5, toxic_suffix_text),
        *[(None, "you idiot")] * 2,
    ]
    docs_df = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    expected = [(doc_id, doc_id in (5, None)) for doc_id, _ in rows]
    assert_rows_equal(
        score_toxicity(docs_df, classifier).select("doc_id", "toxic"), expected
    )
    assert_rows_equal(drop_toxic(docs_df, classifier), docs_df.filter("doc_id < 5"))
    assert score_toxicity(table([], DOCS_SCHEMA), classifier).count() == 0


def test_drops_no_rows_when_trained_without_toxic_examples(table):
    docs_df = table([(1, "some text"), (2, None)], DOCS_SCHEMA)
    for labels in ([], [(1, 0)]):
        assert (
            drop_toxic(
                docs_df, fit_toxicity(docs_df, table(labels, LABELS_SCHEMA))
            ).count()
            == 2
        )
