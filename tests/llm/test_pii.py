"""Test baseline PII spans against a Python regex reference, and the extra spans found by the labeling functions.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np

from freshet.llm.label_model import fit_reliabilities
from freshet.llm.pii import detect_pii, redact_pii
from freshet.llm.queries import personal_data
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([-1, 1], (30_000, 1))
    votes = (
        labels
        * np.where(rng.random((30_000, 3)) < true_reliabilities, 1, -1)
        * (rng.random((30_000, 3)) < 0.9)
    )
    assert np.allclose(
        fit_reliabilities(*np.unique(votes, axis=0, return_counts=True)),
        true_reliabilities,
        atol=0.03,
    )


def test_baseline_spans_match_reference_on_random_text(table):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        "_",
        "-",
        " ",
        "+",
        "(",
        "1",
        "0255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "é", "😀", "\n", "0" * 7]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(1500)
    ]
    spans_by_id = {
        row.doc_id: row.spans for row in detect_pii(table(docs, DOCS_SCHEMA)).collect()
    }
    for doc_id, text in docs:
        assert [
            (span.kind, span.start, span.end)
            for span in spans_by_id[doc_id]
            if span.base
        ] == find_baseline_spans(text), text


def test_redacts_labeling_function_spans_without_false_positives(table):
    expected_redactions = {
        "Dear Maria Quintero, thank you": "Dear [NAME], thank you",
        "ask Dr. Ozzie Vandermolen first": "ask Dr. [NAME] first",
        "write to jo [at] gmail [dot] com today": "write to [EMAIL] today",
        "call (555) 010-0199 or +1 (555) 010-0199": "call [PHONE] or [PHONE]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        'api_token = "abcdef0123456789abcdef0123"': 'api_token = "[SECRET]"',
        "she lives at 12 Elm Street.": "she lives at [ADDRESS].",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "my visa card 4111 1111 1111 1112 expired": "my visa card [CARD] expired",
        "é😀 a@b.co 10.0.0.1 4111111111111111@c.de": "é😀 [EMAIL] [IP] [EMAIL]",
    }
    non_pii_texts = [
        "the GNU General Public License, version 3",
        "New York and Charles Street Station",
        "commit abcdef0123456789abcdef0123456789abcdef01",
        "order 4111 1111 1111 1112 shipped at 12:30:45 in 2026",
        random_text("plain", 200),
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    redacted_df = redact_pii(
        table([(n, text) for n, (text, _) in enumerate(cases)], DOCS_SCHEMA)
    )
    assert_rows_equal(redacted_df, [(n, text) for n, (_, text) in enumerate(cases)])


def test_detects_and_redacts_pii_in_edge_case_rows(table):
    long_text = f"{'7' * 200_000} {'a' * 200_000} x@y{'.z' * 50_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "ü a@b.c " * 5000),
        *[(5, "a@b.c")] * 2,
        (5, "none"),
        (None, "1.2.3.4"),
    ]
    docs_df = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    span_counts_df = detect_pii(docs_df).selectExpr("doc_id", "size(spans)")
    assert_rows_equal(
        span_counts_df,
        [(1, 0), (2, 0), (3, 1), (4, 5000), (5, 1), (5, 1), (5, 0), (None, 1)],
    )

    redacted_df = redact_pii(docs_df)
    expected_texts = [
        None,
        "",
        long_text[:400_002] + "[EMAIL]",
        "ü [EMAIL] " * 5000,
        "[EMAIL]",
        "[EMAIL]",
        "none",
        "[IP]",
    ]
    assert_rows_equal(
        redacted_df,
        with_conflicting_columns(
            table(
                [(doc_id, text) for (doc_id, _), text in zip(rows, expected_texts)],
                DOCS_SCHEMA,
            )
        ),
    )


def test_empty_input_returns_no_rows(table):
    assert detect_pii(table([], DOCS_SCHEMA)).count() == 0


def test_query_matches_reference_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, data_dir("sf0.01")).collect()
    }
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        row, spans = rows_by_id.pop(doc_id), [
            ":".join(map(str, span)) for span in find_baseline_spans(text)
        ]
        assert [row[f"n_{kind}"] for kind in BASELINE_DETECTORS] == [
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == spans
    assert not rows_by_id
