"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a group. Fingerprints are deduplicated first, so exact duplicates add no search cost.

Edge cases: a null text or one with no words has fingerprint zero and is matched like any other.
A tied bit vote resolves to 0. Null ids sort last, so a group's id is null only if all of its ids
are null. Duplicate rows get identical results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, transform, xxhash64

from edgemate.llm.batches import bounded_ranges, lengths_to_offsets
from edgemate.llm.documents import document_key, to_keyed_rows
from edgemate.llm.expressions import ascii_lower, shingles, extract_words
from edgemate.llm.hamming import hamming_forest
from edgemate.operators.components import connected_components
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import with_join_hint, shuffle_lookup
from edgemate.plans.tasks import register_modules_by_value

HASHES_PER_BATCH = 2**15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **index_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    ``index_options`` are passed to ``hamming_forest``.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, **index_options)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **index_options: int
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``near_duplicate_groups`` group.

    The texts are not shuffled as long as the dropped rows' keys are small enough to broadcast.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, **index_options)
    key_counts = grouped.groupBy("key", expr("key = leader AS stays")).count()
    affected_keys = store(
        key_counts.filter("count > 1 OR NOT stays"), repeated="count_if(stays)"
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = keyed_rows.join(with_join_hint(affected_keys), "key", "left_anti")
    if affected_keys.totals["repeated"]:
        duplicate_keys = CountedFrame(
            affected_keys.df.filter("stays"), affected_keys.totals["repeated"]
        )
        duplicate_rows = keyed_rows.join(
            with_join_hint(duplicate_keys), "key", "left_semi"
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(key, fingerprint)`` by bitwise majority vote over hashed lowercase shingles."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    text_shingles = shingles(extract_words(ascii_lower(col("text"))), shingle_words)
    hashes = transform(text_shingles, lambda shingle: xxhash64(shingle)).alias("hashes")
    hashed = docs.select(document_key(), hashes)
    return hashed.mapInArrow(
        fingerprint_batches, hashed.select("key").schema.add("fingerprint", "long")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().to_numpy()
    nonempty_rows = np.flatnonzero(counts)
    values = hashes.flatten().to_numpy()
    offsets = lengths_to_offsets(counts[nonempty_rows])
    fingerprints = np.zeros(len(counts), np.int64)
    for start, stop in bounded_ranges(offsets, HASHES_PER_BATCH):
        rows = nonempty_rows[start:stop]
        batch_hashes = values[offsets[start] : offsets[stop]]
        row_starts = offsets[start:stop] - offsets[start]
        thresholds = counts[rows] // 2
        for bit in range(64):
            has_majority = (
                np.add.reduceat(batch_hashes >> bit & 1, row_starts) > thresholds
            )
            fingerprints[rows] |= has_majority.astype(np.int64) << bit
    return pa.array(fingerprints)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, **index_options: int
) -> DataFrame:
    """Return ``(key, fingerprint, leader)``, where ``leader`` is the group's minimum key."""
    doc_fingerprints = store(_compute_fingerprints(docs, shingle_words)).df
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    ).df

    forest = hamming_forest(
        distinct_fingerprints.select("fingerprint"), max_distance, **index_options
    )
    components = connected_components(forest).df.withColumnRenamed("id", "fingerprint")
    members = store(distinct_fingerprints.join(components, "fingerprint")).df
    min_keys = members.groupBy("component").agg(F.min("key").alias("leader"))
    member_representatives = shuffle_lookup(
        members.drop("key"), min_keys, ["component"]
    )

    representatives = distinct_fingerprints.join(
        member_representatives, "fingerprint", "left"
    )
    representatives = representatives.select(
        "fingerprint", coalesce("leader", "key").alias("leader")
    )
    return shuffle_lookup(doc_fingerprints, representatives, ["fingerprint"])


register_modules_by_value(__name__)
