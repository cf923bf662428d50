"""PII detection and redaction using weak supervision and only built-in Spark functions.

The detectors in :mod:`pii_labelers` generate candidate spans, and format, gazetteer and context labelers vote on each.
Expectation-maximisation over the whole corpus estimates each labeler's reliability per detector, which yields soft
labels. A logistic classifier trained on those labels makes the final decision from a span's votes and shape features.
Valid e-mail addresses, IPv4 addresses, card numbers and international phone numbers are base spans and always accepted.

Votes and shape features are discrete, so training needs only the count of each combination: at most roughly ten
thousand rows for any corpus. Inference runs as a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from freshet.llm.documents import (
    DOCUMENT_KEY,
    ROW_STRUCT,
    document_key,
    pack_rows,
    join_on_document_key,
)
from freshet.llm.expressions import collection_literal, regex_find_all, text_or_empty
from freshet.llm.label_model import fit_reliabilities, posterior
from freshet.llm.logistic import SparseMatrix, fit_logistic
from freshet.llm.pii_labelers import DETECTORS, LABELERS, SpanDetector
from freshet.llm.spans import replace_spans
from freshet.scratch import materialize

_CONTEXT_CHARACTERS = 40
_WEIGHT_PRIOR_STDDEV = 3.0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model that scores candidate spans.

    Attributes:
        reliabilities: each labeler's estimated accuracy, by detector index. Detectors without candidates are omitted.
    """

    weights: Mapping[str, float]
    bias: float
    reliabilities: Mapping[int, Mapping[str, float]]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with the given feature array is PII."""
        weights = collection_literal(self.weights, "map<string, double>")
        log_odds = aggregate(
            features,
            lit(self.bias),
            lambda acc, name: acc + coalesce(weights[name], lit(0.0)),
        )
        return 1 / (1 + exp(-log_odds))


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return all candidate spans with their ``document``, ``finder``, offsets, ``votes`` and ``features``."""
    votes = _dispatch_by_detector(SpanDetector.votes)
    labeled = _with_offsets(_extract_matches(docs)).withColumn("votes", votes)
    return materialize(
        labeled.withColumn("features", _candidate_features()).drop("span", "before"),
        "candidate-spans",
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate the labelers' reliabilities from all ``candidates``, and fit the classifier to the soft labels."""
    patterns = sorted(
        candidates.groupBy("finder", "votes", "features").count().collect()
    )
    detector_ids = np.array([pattern.finder for pattern in patterns], int)
    votes = np.array([pattern.votes for pattern in patterns], int).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)

    soft_labels = np.zeros(len(patterns))
    reliabilities = {}
    for detector_id in np.unique(detector_ids).tolist():
        mask = detector_ids == detector_id
        reliability = fit_reliabilities(votes[mask], counts[mask])
        soft_labels[mask] = posterior(votes[mask], reliability)
        reliabilities[detector_id] = dict(zip(LABELERS, reliability.tolist()))

    names, columns = np.unique(
        [name for pattern in patterns for name in pattern.features], return_inverse=True
    )
    rows = np.array(
        [row for row, pattern in enumerate(patterns) for _ in pattern.features], int
    )
    features = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(patterns), len(names))
    )
    # Counts span many orders of magnitude. Without log scaling, training stops before it learns the rare patterns.
    model = fit_logistic(
        features,
        soft_labels,
        1 + np.log(counts),
        np.full(len(names), _WEIGHT_PRIOR_STDDEV),
    )
    return SpanClassifier(
        dict(zip(names.tolist(), model.weights.tolist())), model.bias, reliabilities
    )


def detect_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with spans sorted by start offset and then detector index.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag, and the classifier's
    ``score``. Non-base spans must score above ``threshold`` and are dropped if contained in an earlier span.
    Null or empty text has no spans, duplicate rows each get their spans, and empty input returns no rows.
    """
    span = struct("start", "finder", "end", "kind", "base", "score")
    doc_spans = (
        _select_accepted_spans(docs, threshold)
        .groupBy(DOCUMENT_KEY)
        .agg(array_sort(collect_list(span)).alias("spans"))
    )
    spans = transform(
        coalesce("spans", array()), lambda span: span.dropFields("finder")
    )
    return join_on_document_key(docs.select(document_key()), doc_spans).select(
        f"{DOCUMENT_KEY}.doc_id", spans.alias("spans")
    )


def redact_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a tag such as ``[IP]``.

    All rows and columns are preserved. Overlapping spans are fully redacted. Null text and text without spans are
    left unchanged.
    """
    span_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "finder")
    prev_max_end = coalesce(
        F.max("end_byte").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    disjoint = _select_accepted_spans(docs, threshold).withColumn(
        "start_byte", greatest("start_byte", prev_max_end)
    )
    span = struct(
        col("start_byte").alias("start"), col("end_byte").alias("end"), "kind"
    )
    by_document = disjoint.filter("start_byte < end_byte").groupBy(DOCUMENT_KEY)
    doc_spans = materialize(
        by_document.agg(array_sort(collect_list(span)).alias("spans")), "personal-spans"
    )

    text = col(ROW_STRUCT)["text"]
    tagged = replace_spans(
        text.cast("binary"),
        col("spans"),
        lambda s: format_string("[%s]", upper(s.kind)),
    )
    redacted = when(col("spans").isNull(), text).otherwise(tagged.cast("string"))
    redacted_df = join_on_document_key(pack_rows(docs), doc_spans).select(
        col(ROW_STRUCT).withField("text", redacted).alias(ROW_STRUCT)
    )
    return redacted_df.select(f"{ROW_STRUCT}.*")


def _dispatch_by_detector(make_expr: Callable[[SpanDetector], Column]) -> Column:
    return coalesce(
        *[
            when(col("finder") == i, make_expr(detector))
            for i, detector in enumerate(DETECTORS)
        ]
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return each detector's numbered matches, with the length and trailing text of the gap before each match."""
    text = col("text")
    prefilters = {
        pattern: f"holds{i}"
        for i, pattern in enumerate(dict.fromkeys(d.needs for d in DETECTORS))
    }
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    flagged = texts.withColumns(
        {name: text.rlike(pattern) for pattern, name in prefilters.items()}
    )
    matched = flagged.withColumns(
        {
            f"found{i}": when(col(prefilters[d.needs]), regex_find_all(text, d.pattern))
            for i, d in enumerate(DETECTORS)
        }
    )
    with_gaps = [
        when(
            size(f"found{i}") > 0,
            arrays_zip(
                col(f"found{i}").alias("span"),
                split(text, detector.pattern).alias("gap"),
            ),
        )
        for i, detector in enumerate(DETECTORS)
    ]
    per_detector = matched.select(
        DOCUMENT_KEY, posexplode(array(*with_gaps)).alias("finder", "matches")
    )
    per_match = per_detector.select(
        DOCUMENT_KEY, "finder", posexplode("matches").alias("ordinal", "match")
    )
    return per_match.filter("match.span IS NOT NULL").select(
        DOCUMENT_KEY,
        "finder",
        "ordinal",
        "match.span",
        right("match.gap", lit(_CONTEXT_CHARACTERS)).alias("before"),
        length("match.gap").alias("gap"),
        octet_length("match.gap").alias("gap_bytes"),
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    """Add offsets as running sums of gap and match lengths, since no Spark function returns all match offsets."""
    window = (
        Window.partitionBy(DOCUMENT_KEY, "finder")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ends = {
        "end": F.sum(col("gap") + length("span")).over(window).cast("int"),
        "end_byte": F.sum(col("gap_bytes") + octet_length("span"))
        .over(window)
        .cast("int"),
    }
    starts = {
        "start": col("end") - length("span"),
        "start_byte": col("end_byte") - octet_length("span"),
    }
    return (
        matches.distinct()
        .withColumns(ends)
        .withColumns(starts)
        .drop("ordinal", "gap", "gap_bytes")
    )


def _candidate_features() -> Column:
    """Encode a candidate's votes and shape as categorical feature names, prefixed with the detector index."""
    span = col("span")
    values = {
        "length": least(floor(log2(length(span))), lit(6)),
        "variety": least(floor(size(array_distinct(split(span, ""))) / 4), lit(3)),
        "after": regexp_extract("before", r"""([:=.])[\s"']*$""", 1),
        **{labeler: col("votes")[i] for i, labeler in enumerate(LABELERS)},
        "any_vote": array_contains("votes", 1),
    }
    return array(
        *[
            concat_ws(":", "finder", lit(name), value.cast("string"))
            for name, value in values.items()
        ]
    )


def _select_accepted_spans(docs: DataFrame, threshold: float) -> DataFrame:
    candidates = find_candidate_spans(docs)
    base_detector_ids = [i for i, detector in enumerate(DETECTORS) if detector.certain]
    scored = candidates.withColumns(
        {
            "kind": _dispatch_by_detector(lambda detector: lit(detector.kind)),
            "base": col("finder").isin(base_detector_ids) & (col("votes")[0] == 1),
            "score": fit_span_classifier(candidates).probability(col("features")),
        }
    )
    accepted = scored.filter(col("base") | (col("score") > threshold)).drop(
        "votes", "features"
    )
    preceding = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start", "finder")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    not_contained = col("end") > coalesce(F.max("end").over(preceding), lit(0))
    return accepted.withColumn("needed", col("base") | not_contained).filter("needed")
