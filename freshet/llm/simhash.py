"""Near-duplicate document detection with SimHash.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if it is set
in the XXH64 hashes of more than half of the document's shingles, counting duplicates. Text shorter than a shingle is
treated as a single shingle. Text that is null or has no words gets fingerprint zero and is clustered as usual.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, struct, to_json

from freshet.llm.components import connected_components
from freshet.llm.documents import (
    DOCUMENT_KEY,
    ROW_STRUCT,
    document_key,
    pack_rows,
    join_on_document_key,
)
from freshet.llm.expressions import text_or_empty
from freshet.llm.hamming import FINGERPRINT_BITS, find_hamming_pairs
from freshet.operators.keys import flag_keys, forget_partitioning, union_all
from freshet.scratch import materialize, materialize_with_metric

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of non-null text as a signed 64-bit integer."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _bitwise_majority(_shingle_hashes(text.as_py(), shingle_words))
                for text in texts
            ],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows are preserved.
    Null ids sort last, so ``component_id`` is null only if all ids in the group are null. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = forget_partitioning(_cluster_fingerprints(fingerprints, max_distance))
    return fingerprints.join(groups, "fingerprint").select(
        f"{DOCUMENT_KEY}.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, the one with the smallest id, with all columns.

    Ties between different texts with the same id are broken by text hash. Drop decisions are computed on keys alone
    and materialized, so text is shuffled only if the keys of the duplicate rows are too large for Spark to broadcast.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    canonical_keys = (
        _cluster_fingerprints(fingerprints, max_distance)
        .select(col("keeper").alias(DOCUMENT_KEY))
        .distinct()
    )
    flagged = flag_keys(
        fingerprints.groupBy(DOCUMENT_KEY).count(),
        canonical_keys,
        "stays",
        null_safe=False,
    )
    duplicates, n_canonical_dups = materialize_with_metric(
        flagged.filter("NOT stays OR count > 1"), "surplus", count_if("stays")
    )
    output_dfs = [join_on_document_key(pack_rows(docs), duplicates, "anti")]
    if n_canonical_dups:
        output_dfs.append(
            _drop_exact_duplicates(
                join_on_document_key(
                    pack_rows(docs), duplicates.filter("stays"), "semi"
                )
            )
        )
    return union_all(output_dfs).select(f"{ROW_STRUCT}.*")


def _drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row per id and text, breaking ties on the other columns. Each task shuffles only one row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy("tie_break")
    )
    ranked = df.withColumn(
        "tie_break", to_json(col(ROW_STRUCT).dropFields("text"))
    ).withColumn("copy", row_number)
    return ranked.filter("copy = 1").select(*df.columns)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key(), fingerprint), "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its group's canonical document key, deduplicating before the pair search."""
    sort_key = struct(
        col(f"{DOCUMENT_KEY}.doc_id").isNull().alias("unnamed"), DOCUMENT_KEY
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-prints",
    )
    roots = connected_components(
        find_hamming_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clustered = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_keys = clustered.groupBy("root").agg(
        F.min("first")[DOCUMENT_KEY].alias("keeper")
    )
    return clustered.join(forget_partitioning(canonical_keys), "root").select(
        "fingerprint", "keeper"
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[int]:
    # On bytes, lower() changes only A to Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))


def _bitwise_majority(hashes: Iterator[int]) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_hashes = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += batch.size
    return int(np.packbits(2 * bit_counts > n_hashes).view("<i8")[0])
