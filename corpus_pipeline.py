"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, redact PII and mix sources.

Each stage takes a session, the output of the previous stage and the data directory. All stages except the last
preserve the input columns. Null text is treated as empty and stays null, rows with a null or duplicate id are
processed like any other document, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from freshet.llm.decontamination import drop_contaminated
from freshet.llm.documents import read_table
from freshet.llm.mixing import MixConfig, mix_sources
from freshet.llm.pii import redact_pii
from freshet.llm.queries import cycling_weights
from freshet.llm.simhash import drop_near_duplicates
from freshet.llm.toxicity import drop_toxic, fit_toxicity
from freshet.scratch import materialize
from freshet.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain fitted on the labelled data. Keep all if none is labelled toxic."""
    classifier = fit_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return drop_toxic(docs, classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for non-null text. No rows are dropped."""
    return redact_pii(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the text chunks packed into the mix's blocks, with source weights cycling through 1, 2, 3."""
    return mix_sources(docs, MixConfig(cycling_weights)).texts(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the mix, which gets a folder per shard"
    )
    args = parser.parse_args()
    pieces = run(build_session(), args.data)
    in_order = pieces.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot", "place"
    )
    in_order.write.partitionBy("shard").parquet(args.output)
