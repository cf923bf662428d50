"""Toxicity classification with a chain of linear classifiers.

Categories are predicted in sequence, and each model uses the text's terms and the probabilities of all earlier
categories as features (Read et al., "Classifier Chains for Multi-label Classification", 2011). Training uses
out-of-fold probabilities, so later models learn how reliable the earlier predictions are on unseen data.

The chain is fitted on a bounded sample of labelled documents. Term counting and feature selection run in Spark;
only the selected features are collected to the driver for fitting. Scoring reads full texts without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from freshet.llm.expressions import normalized_words, text_or_empty
from freshet.llm.logistic import LinearModel, SparseMatrix, fit_logistic
from freshet.scratch import materialize

TOXIC = "toxic"
VEILED = "veiled"

# Seed words used to split the binary toxic label into categories.
LEXICONS = {
    "insult": [
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ],
    "contempt": [
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ],
}
CATEGORIES = [*LEXICONS, VEILED, TOXIC]

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
# Minimum likelihood-ratio statistic for selecting a term; corresponds to a p-value of about 1e-4.
_MIN_EVIDENCE = 15.0
# Prior standard deviations for the weights of terms and of earlier categories' probabilities.
_TERM_PRIOR_STDDEV = 20.0
_CHAIN_PRIOR_STDDEV = 2.0


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category. Features are the ``vocabulary`` terms, then the earlier categories."""

    vocabulary: Mapping[str, int]
    models: Mapping[str, LinearModel]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of category probabilities. Null or wordless text is scored as having no known terms."""

        @arrow_udf(
            "struct<"
            + ", ".join(f"`{category}`: double" for category in self.models)
            + ">"
        )
        def predict(texts: pa.Array) -> pa.Array:
            features = _vectorize(texts, self.vocabulary)
            predictions = []
            for model in self.models.values():
                predictions.append(model.probabilities(features))
                features = features.with_column(predictions[-1])
            return pa.StructArray.from_arrays(predictions, names=list(self.models))

        return predict(text)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` document ids by hash and return their ``text`` and binary ``label_columns``.

    Labels with a null id or value are dropped. Texts are deduplicated, and are positive if any duplicate is.
    """
    valid_labels = labels.select(
        "doc_id", *[col(name).cast("int") for name in label_columns]
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), *label_columns).limit(
        max_rows
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = examples.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in ["text", *label_columns]]
    )
    return deduped_by_id.groupBy("text").agg(
        *[F.max(name).alias(name) for name in label_columns]
    )


def with_categories(
    examples: DataFrame, lexicons: Mapping[str, Collection[str]] = LEXICONS
) -> DataFrame:
    """Split the ``toxic`` label into categories by seed word. Toxic texts with no seed word are ``veiled``."""
    words = when(col(TOXIC) == 1, normalized_words(col("text"))).otherwise(array())
    flags = {
        name: arrays_overlap(words, lit(list(seeds))).cast("int")
        for name, seeds in lexicons.items()
    }
    return examples.withColumns(flags).withColumn(
        VEILED, col(TOXIC) - greatest(lit(0), *lexicons)
    )


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    num_folds: int = 4,
    max_terms: int = 2000,
) -> ClassifierChain:
    """Fit ``categories`` in order on a bounded sample with a ``text`` column and one binary column per category.

    A category with no positive examples gets a probability near zero. With no examples, all probabilities are 0.5.
    """
    fold = pmod(xxhash64("text"), lit(num_folds)).alias("fold")
    examples = materialize(examples.select("text", *categories, fold), "labelled")
    terms = _select_top_terms(
        examples, greatest(lit(0), *categories) == 1, num_folds, max_terms
    )
    vocabulary = {term.term: column for column, term in enumerate(terms)}
    # One row per held-out fold, plus a final row for the model trained on all examples.
    term_stddevs = _TERM_PRIOR_STDDEV * (
        np.array([term.evidence for term in terms]).reshape(-1, num_folds + 1).T
        >= _MIN_EVIDENCE
    )
    features, labels = _collect_training_data(examples, vocabulary)

    models, fold_ids = {}, labels["fold"].to_numpy()
    for category in categories:
        targets = labels[category].to_numpy()
        out_of_fold = np.zeros(len(fold_ids))
        for held_out, fold_stddevs in enumerate(term_stddevs):
            prior_stddevs = np.append(
                fold_stddevs, np.full(len(models), _CHAIN_PRIOR_STDDEV)
            )
            model = fit_logistic(
                features, targets, (fold_ids != held_out).astype(float), prior_stddevs
            )
            out_of_fold += model.probabilities(features) * (fold_ids == held_out)
        models[category] = model
        features = features.with_column(out_of_fold)
    return ClassifierChain(vocabulary, models)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ClassifierChain:
    """Fit a classifier chain for ``CATEGORIES`` on at most ``max_rows`` of the ``labels`` (``doc_id``, ``toxic``)."""
    return fit_classifier_chain(
        with_categories(sample_labelled_docs(docs, labels, [TOXIC], max_rows)),
        CATEGORIES,
    )


def score_toxicity(
    docs: DataFrame, classifier: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``toxic`` flag and one ``p_CATEGORY`` probability per category for every row.

    A document is toxic if the last category's probability exceeds ``threshold``. Rows are scored independently, so
    null ids and duplicates are preserved, and empty input gives empty output.
    """
    scored = docs.select("doc_id", classifier.probabilities(col("text")).alias("p"))
    columns = [
        col("p")[category].alias(f"p_{category}")
        for category in reversed(classifier.models)
    ]
    return scored.select("doc_id", (columns[0] > threshold).alias(TOXIC), *columns)


def drop_toxic(
    docs: DataFrame, classifier: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, keeping all input columns."""
    return docs.filter(
        classifier.probabilities(col("text"))[list(classifier.models)[-1]] <= threshold
    )


def _extract_terms(words: list[str]) -> Iterable[str]:
    """Return the words plus prefix stems of long words, so unseen forms of a known word still match."""
    return chain(
        words, [word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH]
    )


def _tokenize(text: pa.Scalar) -> list[str]:
    return _WORD_PATTERN.findall((text.as_py() or "").lower())


def _vectorize(texts: pa.Array, vocabulary: Mapping[str, int]) -> SparseMatrix:
    """Encode texts as square-root relative term frequencies, so several distinct terms outweigh one repeated term."""
    rows, columns, frequencies = [], [], []
    for row, words in enumerate(map(_tokenize, texts)):
        for term, count in Counter(
            filter(vocabulary.__contains__, _extract_terms(words))
        ).items():
            rows.append(row)
            columns.append(vocabulary[term])
            frequencies.append(count / len(words))
    return SparseMatrix(
        np.array(rows, int),
        np.array(columns, int),
        np.sqrt(frequencies),
        (len(texts), len(vocabulary)),
    )


def _collect_training_data(
    examples: DataFrame, vocabulary: Mapping[str, int]
) -> tuple[SparseMatrix, pa.Table]:
    """Collect the features and all columns except the raw text, in an order independent of partitioning."""

    @arrow_udf("array<struct<column: bigint, value: double>>")
    def to_sparse_entries(texts: pa.Array) -> pa.Array:
        matrix = _vectorize(texts, vocabulary)
        entries = pa.StructArray.from_arrays(
            [matrix.columns, matrix.values], names=["column", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(matrix.rows, np.arange(len(texts) + 1)).astype(np.int32),
            entries,
        )

    vectorized = examples.withColumns(
        {"entries": to_sparse_entries("text"), "text": xxhash64("text")}
    )
    table = vectorized.toArrow().sort_by("text")
    row_entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in row_entries.flatten().flatten())
    return (
        SparseMatrix(
            row_entries.value_parent_indices().to_numpy(),
            columns,
            values,
            (len(table), len(vocabulary)),
        ),
        table,
    )


def _select_top_terms(
    examples: DataFrame, is_positive: Column, num_folds: int, max_terms: int
) -> list:
    """Select the terms most associated with positives, with ``evidence`` per held-out fold and for the full sample."""

    @arrow_udf("array<string>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([set(_extract_terms(_tokenize(text)))], pa.list_(pa.string()))
                for text in texts
            ]
        )

    cell = (col("fold") * 2 + is_positive.cast("int")).alias("cell")
    counts = [
        count_if(col("cell") == cell_id).alias(f"cell{cell_id}")
        for cell_id in range(2 * num_folds)
    ]
    totals = examples.select(cell).agg(*counts).first()
    term_counts = (
        examples.select(cell, explode(extract_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(*counts)
    )

    def compute_evidence(held_out: int) -> Column:
        cells_by_class = [
            [2 * fold + label for fold in range(num_folds) if fold != held_out]
            for label in (0, 1)
        ]
        doc_freqs = [
            reduce(add, [col(f"cell{cell_id}") for cell_id in cells])
            for cells in cells_by_class
        ]
        return _likelihood_ratio(
            *doc_freqs,
            *[sum(totals[cell_id] for cell_id in cells) for cells in cells_by_class],
        )

    scored = term_counts.select(
        "term", array(*map(compute_evidence, range(num_folds + 1))).alias("evidence")
    )
    top_terms = (
        scored.orderBy(array_max("evidence").desc(), "term").limit(max_terms).collect()
    )
    return [term for term in top_terms if max(term.evidence) >= _MIN_EVIDENCE]


def _likelihood_ratio(
    neg_doc_freq: Column, pos_doc_freq: Column, num_negatives: int, num_positives: int
) -> Column:
    """Compute the one-sided likelihood-ratio statistic for documents with a term exceeding the positive base rate."""
    if not (num_negatives and num_positives):
        return lit(0.0)
    doc_freq = neg_doc_freq + pos_doc_freq
    base_rate = num_positives / (num_negatives + num_positives)
    contributions = [
        when(
            observed > 0, observed * log(observed / (doc_freq * class_rate))
        ).otherwise(0.0)
        for observed, class_rate in (
            (pos_doc_freq, base_rate),
            (neg_doc_freq, 1 - base_rate),
        )
    ]
    return when(
        pos_doc_freq > doc_freq * base_rate, 2 * (contributions[0] + contributions[1])
    ).otherwise(0.0)
