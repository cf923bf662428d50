"""Tests for license detection, TF-IDF cosine similarity and inheritance from the nearest license file."""

import math
import random
import textwrap
from collections import Counter

from freshet.llm.licenses import scan_licenses, load_standard_templates
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_rows_equal

FILES_SCHEMA = "doc_id bigint, path string, text string"
TEMPLATES_SCHEMA = "license string, text string"


def test_detects_every_template_in_mid_file_comment(spark, table):
    templates = load_standard_templates(spark)

    def build_source_file(notice):
        # The copyright holder is made up for the test.
        lines = [
            "Copyright (c) 2026 Quill and Ember Ltd",
            "",
            *textwrap.wrap(" ".join(notice.split()), 76),
        ]
        return "\n".join(
            [
                random_text("above", 3000),
                "",
                *[f"# {line}" for line in lines],
                "",
                random_text("below", 200),
            ]
        )

    template_rows = templates.collect()
    files = table(
        [
            (n, f"src/{n}.py", build_source_file(row.text))
            for n, row in enumerate(template_rows)
        ],
        FILES_SCHEMA,
    )
    result = scan_licenses(files, templates).select("doc_id", "license", "origin")
    assert_rows_equal(
        result, [(n, row.license, "own") for n, row in enumerate(template_rows)]
    )


def test_similarity_matches_tf_idf_cosine(table):
    templates = {"A": "license to copy and copy again", "B": "license to sell"}
    notice = "a license to copy"

    def compute_tf_idf(text):
        counts = Counter(text.split())
        doc_freq = {
            term: sum(term in template.split() for template in templates.values())
            for term in counts
        }
        return {
            term: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[term] + 1)))
            for term, n in counts.items()
        }

    left = compute_tf_idf(notice)
    right = compute_tf_idf(templates["A"])
    dot_product = sum(left[term] * right.get(term, 0) for term in left)
    cosine = dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
    result = scan_licenses(
        table([(1, "f", notice)], FILES_SCHEMA),
        table(list(templates.items()), TEMPLATES_SCHEMA),
        0.1,
    )
    assert_rows_equal(result, [(1, "f", "A", round(cosine, 9), "own", "f")])


def test_license_inheritance_and_edge_cases(spark, table):
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache License, Version 2.0."
    cases = [
        ("a/LICENSE", mit, "MIT", "own", "a/LICENSE"),
        ("a/x.py", "", "MIT", "inherited", "a/LICENSE"),
        ("/a//deep/er/x.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/own.py",
            f"code\nAll rights reserved.\nmore code\n\n{apache}",
            "Apache-2.0",
            "own",
            "a/own.py",
        ),
        ("a/vendor/COPYING.txt", apache, "Apache-2.0", "own", "a/vendor/COPYING.txt"),
        *[
            (
                "a/vendor/lib/y.c",
                "no rights here",
                "Apache-2.0",
                "inherited",
                "a/vendor/COPYING.txt",
            )
        ]
        * 2,
        ("a/vendored/z.c", "code", "MIT", "inherited", "a/LICENSE"),
        (
            "a/custom/licence.md",
            "Ask us first.",
            "NOASSERTION",
            "own",
            "a/custom/licence.md",
        ),
        ("a/custom/w.c", "code", "NOASSERTION", "inherited", "a/custom/licence.md"),
        ("b/license.py", "import os", None, "none", None),
        ("c/LICENSE", mit, "MIT", "own", "c/LICENSE"),
        ("c/LICENSE-2", mit, "MIT", "own", "c/LICENSE-2"),
        ("c/tie", "", "MIT", "inherited", "c/LICENSE-2"),
        (None, mit, "MIT", "own", None),
        (None, None, None, "none", None),
    ]
    files = with_conflicting_columns(
        table([(None, path, text) for path, text, *_ in cases], FILES_SCHEMA)
    )
    result = scan_licenses(files, load_standard_templates(spark)).select(
        "path", "license", "origin", "license_path"
    )
    assert_rows_equal(result, [(path, *expected) for path, _, *expected in cases])


def test_detects_notices_without_legal_keywords(spark, table):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.": "LicenseRef-Proprietary",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    cases = [("LICENSE", "Released under the MIT License.", "MIT")]
    for n, (notice, license_id) in enumerate(notices.items()):
        cases += [
            (f"{n}/LICENSE", notice, license_id),
            (f"header{n}.py", f"# {notice}\n{random_text(n, 50)}", license_id),
            (
                f"deep{n}.py",
                f"{random_text(n, 500)}\n# {notice}\n{random_text(-n - 1, 50)}",
                license_id,
            ),
        ]
    result = scan_licenses(
        table([(None, path, text) for path, text, _ in cases], FILES_SCHEMA),
        load_standard_templates(spark),
    )
    assert_rows_equal(
        result.select("path", "license", "origin"),
        [(path, license_id, "own") for path, _, license_id in cases],
    )


def test_detects_custom_template_across_paragraphs(table):
    paragraphs = [random_text(f"clause {n}", 12) for n in range(4)]
    notice = "\n\n".join(paragraphs)
    files = table(
        [
            (1, "a/LICENSE", notice),
            (2, "b.py", f"{random_text(1, 30)}\n{notice}\n{random_text(2, 30)}"),
        ],
        FILES_SCHEMA,
    )
    result = scan_licenses(
        files, table([("House", " ".join(paragraphs))], TEMPLATES_SCHEMA)
    )
    assert_rows_equal(
        result.select("doc_id", "license", "similarity"),
        [(1, "House", 1.0), (2, "House", 1.0)],
    )


def test_detects_every_line_that_meets_threshold(table):
    rng = random.Random(0)
    word_pool = random_text("pool", 9).split()
    templates = table(
        [
            ("A", " ".join(word_pool[:3] + word_pool[:1] * 5)),
            ("B", " ".join(word_pool[2:6])),
        ],
        TEMPLATES_SCHEMA,
    )
    files = table(
        [
            (n, f"{n}.py", " ".join(rng.choices(word_pool, k=1 + n % 12)))
            for n in range(400)
        ],
        FILES_SCHEMA,
    )
    expected = (
        scan_licenses(files, templates, 0.0).filter("similarity >= 0.75").collect()
    )
    assert expected
    assert_rows_equal(
        scan_licenses(files, templates).filter("origin = 'own'"),
        [tuple(row) for row in expected],
    )


def test_handles_no_files_or_no_templates(spark, table):
    assert (
        scan_licenses(table([], FILES_SCHEMA), load_standard_templates(spark)).count()
        == 0
    )
    result = scan_licenses(
        table([(1, "LICENSE", "MIT License"), (2, "a/b", "")], FILES_SCHEMA),
        table([], TEMPLATES_SCHEMA),
    )
    assert_rows_equal(
        result.select("doc_id", "license"), [(1, "NOASSERTION"), (2, "NOASSERTION")]
    )
