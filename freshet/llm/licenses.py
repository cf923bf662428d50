"""Detect the license of every file in a directory tree using only built-in Spark functions.

Candidate notices are compared with license templates by TF-IDF cosine similarity. The candidates are every line and
paragraph, every run of lines with template vocabulary or license keywords, and the full text of each license file.
A candidate is pruned only if an upper bound from the template weights shows that it cannot reach the threshold. IDF is
computed over the templates, since they are the corpus being searched. Vectors are stored sparsely, one row per term,
and multiplied by joining on the term.

A file without its own notice inherits from the license file in its nearest ancestor directory. Directories are
exploded into their ancestors and joined with the licensed ones, which avoids traversing or collecting the tree.
"""

from __future__ import annotations

import tomllib
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from freshet.llm.documents import DOCUMENT_KEY, document_key
from freshet.llm.expressions import (
    evaluate_once,
    create_literal_df,
    regex_find_all,
    text_or_empty,
)
from freshet.operators.keys import forget_partitioning
from freshet.scratch import materialize

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:lesser|md|rst|txt))?$"
)
# Nearby lines with these keywords form an extra candidate, even if other text separates them. They exclude nothing.
_LICENSE_KEYWORDS = [
    "copyright",
    "liab",
    "licen",
    "permission",
    "proprietary",
    "public domain",
    "redistribut",
    "rights",
]
# Copyright holders and years are stripped because they do not identify the license.
_COPYRIGHT_HOLDER_PATTERN = r"(?:copyright\s*(?:\(c\)|©|[0-9]{4})|©)(?:(?!all rights|licensed|released)[^\n.])*+"
_FILE_KEY = "file"
_ROUNDING_DIGITS = 9


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Load the built-in notices and SPDX tags as a DataFrame of ``license`` and ``text``."""
    notices = tomllib.loads(
        (resources.files(__package__) / "license_templates.toml").read_text(
            encoding="utf-8"
        )
    )
    rows = [
        (name, text)
        for name, texts in notices.items()
        for text in [*texts, f"SPDX-License-Identifier: {name}"]
    ]
    return create_literal_df(spark, rows, "license string, text string")


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.75
) -> DataFrame:
    """Resolve the effective license and its origin for each row of ``files`` (``doc_id``, ``path``, ``text``).

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` (``own``, ``inherited`` or ``none``) and
    ``license_path``. If a file has several notices or a directory has several license files, the match with the
    highest similarity times template length is chosen, with ties going to the name that sorts last. An unmatched
    license file gets ``NOASSERTION``, which is inherited like any other license, since an ancestor's license can no
    longer be assumed to apply.

    Null or empty text has no notice, and a file with a null path inherits nothing. Empty path segments are ignored.
    Null ids and duplicate rows are preserved, and empty input produces an empty result.
    """
    keyed_files = files.select(
        struct(document_key(), "path").alias(_FILE_KEY),
        _parent_directory(col("path")).alias("directory"),
        text_or_empty("path").rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        text_or_empty().alias("text"),
    )
    own_licenses = materialize(
        _match_file_licenses(keyed_files, templates, min_similarity), "own-licenses"
    )
    unrecognized = struct(lit(0.0), lit(UNRECOGNIZED), lit(None)).cast(
        own_licenses.schema["own"].dataType
    )
    matched = keyed_files.drop("text").join(own_licenses, _FILE_KEY, "left")
    file_licenses = materialize(
        matched.withColumn(
            "own", coalesce("own", when(col("is_license_file"), unrecognized))
        ),
        "files",
    )

    resolved = file_licenses.join(
        forget_partitioning(_find_inherited_licenses(file_licenses)),
        "directory",
        "left",
    )
    has_own = col("own").isNotNull()
    effective_license = coalesce("own", "nearest.own")
    return resolved.select(
        f"{_FILE_KEY}.{DOCUMENT_KEY}.doc_id",
        f"{_FILE_KEY}.path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        when(has_own, "own")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        when(has_own, col(f"{_FILE_KEY}.path"))
        .otherwise(col("nearest.path"))
        .alias("license_path"),
    )


def _parent_directory(path: Column) -> Column:
    """Return the parent directory with a slash after each segment, or an empty string for the root."""
    return regexp_replace(
        regexp_replace(path, "^/+|(?<=/)/+", ""), r"(?<![^/])[^/]*+\z", ""
    )


def _extract_notices(
    keyed_files: DataFrame, may_match: Callable[[Column], Column]
) -> DataFrame:
    """Extract candidate license notices from anywhere in each file's text."""
    keyword_line = rf"(?=[^\n]*?(?:{'|'.join(_LICENSE_KEYWORDS)}))[^\n]*+"
    text_line = r"[^\w\n]*+\w[^\n]*+"
    keyword_block = rf"(?md)^{keyword_line}(?:\n(?:[^\n]*+\n){{0,5}}?{keyword_line})*+(?:\n{text_line}){{0,3}}+"
    text = col("lowered")
    has_keywords = exists(
        lit(_LICENSE_KEYWORDS), lambda keyword: text.contains(keyword)
    )
    blocks = concat(
        regex_find_all(text, rf"(?md)^{text_line}(?:\n{text_line})++"),
        when(has_keywords, regex_find_all(text, keyword_block)).otherwise(array()),
    )
    lines = F.filter(
        transform(split(text, "\n"), _extract_terms), lambda terms: size(terms) > 0
    )
    # Blank out lines that fail the prefilter so that they separate runs of candidate lines.
    masked_lines = transform(
        lines,
        lambda terms: when(may_match(terms), array_join(terms, " ")).otherwise(""),
    )
    runs = regex_find_all(col("kept"), r"(?md)^[^\n]++(?:\n[^\n]++)++")
    lines_and_runs = concat(regex_find_all(col("kept"), r"[^\n]++"), runs)
    candidates = concat(
        transform(lines_and_runs, lambda span: split(span, r"[ \n]")),
        F.filter(transform(blocks, _extract_terms), may_match),
        when(col("is_license_file"), array(_extract_terms(text))).otherwise(array()),
    )
    masked = keyed_files.withColumn("lowered", lower("text")).withColumn(
        "kept", array_join(masked_lines, "\n")
    )
    notices = masked.select(_FILE_KEY, explode(candidates).alias("terms"))
    return notices.withColumn("notice", xxhash64("terms"))


def _build_similarity_prefilter(
    doc_freqs: DataFrame, template_count: int, threshold: float
) -> Callable[[Column], Column]:
    """Build a predicate that rejects terms only if their cosine similarity to every template is below ``threshold``.

    Cosine similarity is bounded by the fraction of the candidate's norm that lies in the template vocabulary. That
    fraction is largest when in-vocabulary terms have equal frequency and the maximum IDF, and no other term repeats.
    """
    vocabulary, min_doc_freq = doc_freqs.agg(
        collect_list("term"), F.min("holders")
    ).first()
    max_idf = _idf(template_count, lit(min_doc_freq or 0))
    oov_idf = _idf(template_count, lit(0))

    def may_match(terms: Column) -> Column:
        def upper_bound(vocab_terms: Column) -> Column:
            def norm_ratio(n_unique: Column) -> Column:
                vocab_sq = (
                    n_unique
                    * ((1 + log(try_divide(size(vocab_terms), n_unique))) * max_idf)
                    ** 2
                )
                return sqrt(
                    try_divide(
                        vocab_sq,
                        vocab_sq
                        + (size(array_distinct(terms)) - n_unique) * oov_idf**2,
                    )
                )

            return evaluate_once(size(array_distinct(vocab_terms)), norm_ratio)

        return (
            evaluate_once(
                F.filter(terms, lambda term: term.isin(vocabulary)), upper_bound
            )
            >= threshold - 10**-_ROUNDING_DIGITS
        )

    return may_match


def _extract_terms(lowered: Column) -> Column:
    """Tokenize lowercase text into words and version numbers, normalizing versions such as 2.0 to 2."""
    return regex_find_all(
        regexp_replace(lowered, rf"{_COPYRIGHT_HOLDER_PATTERN}|(?<=[0-9])\.0\b", ""),
        r"\p{L}++|[0-9]++(?:\.[0-9]++)?",
    )


def _idf(template_count: int, doc_freq: Column) -> Column:
    return log((template_count + 1) / (doc_freq + 1)) + 1


def _term_frequencies(df: DataFrame, *key: str) -> DataFrame:
    counts = (
        df.select(*key, explode("terms").alias("term")).groupBy(*key, "term").count()
    )
    return counts.select(*key, "term", (1 + log("count")).alias("tf"))


def _match_file_licenses(
    keyed_files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best license match for each file. Notices are deduplicated so that each is scored only once."""
    tokenized = templates.dropna(subset=["license", "text"]).select(
        "license", _extract_terms(lower("text")).alias("terms")
    )
    corpus = materialize(
        tokenized.distinct().withColumn("template", xxhash64("license", "terms")),
        "templates",
    )
    template_count = corpus.count()
    idf = _idf(template_count, coalesce("holders", lit(0)))
    template_tf = _term_frequencies(
        corpus.withColumn("words", size("terms")), "license", "template", "words"
    )
    doc_freqs = forget_partitioning(
        template_tf.groupBy("term").agg(count("*").alias("holders"))
    )
    template_norm = expr("sqrt(sum(weight * weight) OVER (PARTITION BY template))")
    template_tfidf = template_tf.join(doc_freqs, "term").withColumn(
        "weight", col("tf") * idf
    )
    postings = materialize(
        template_tfidf.withColumn("template_length", template_norm), "postings"
    )

    notices = materialize(
        _extract_notices(
            keyed_files,
            _build_similarity_prefilter(doc_freqs, template_count, min_similarity),
        ),
        "notices",
    )
    notice_tf = _term_frequencies(
        notices.select("notice", "terms").distinct(), "notice"
    ).join(doc_freqs, "term", "left")
    vectors = materialize(
        notice_tf.select("notice", "term", (col("tf") * idf).alias("value")),
        "notice-vectors",
    )
    notice_norms = vectors.groupBy("notice").agg(
        sqrt(F.sum(col("value") ** 2)).alias("length")
    )
    by_pair = vectors.join(postings, "term").groupBy(
        "notice", "license", "template", "words", "template_length"
    )
    dot_products = by_pair.agg(
        F.sum(col("value") * col("weight")).alias("product")
    ).join(notice_norms, "notice")

    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = F.round(
        col("product") / col("length") / col("template_length"), _ROUNDING_DIGITS
    )
    similar_pairs = dot_products.withColumn("similarity", similarity).filter(
        col("similarity") >= min_similarity
    )
    evidence = (col("similarity") * col("words")).alias("evidence")
    best_per_notice = similar_pairs.groupBy("notice").agg(
        max_by(
            struct(evidence, "license", "similarity"),
            struct("similarity", evidence, "license"),
        ).alias("own")
    )
    matches = notices.select(_FILE_KEY, "notice").join(
        forget_partitioning(best_per_notice), "notice"
    )
    return matches.groupBy(_FILE_KEY).agg(F.max("own").alias("own"))


def _find_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file in each directory or its ancestors, omitting directories with none."""
    by_directory = file_licenses.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    declared = forget_partitioning(
        by_directory.agg(F.max(struct("own", f"{_FILE_KEY}.path")).alias("declared"))
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    ancestor = expr(
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"
    )
    directories = (
        file_licenses.select("directory")
        .distinct()
        .withColumn("depth", explode(depths))
    )
    ancestor_licenses = directories.withColumn("ancestor", ancestor).join(
        declared, "ancestor"
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("declared", "depth").alias("nearest")
    )
