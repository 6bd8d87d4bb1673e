"""Exact Hamming search over 64-bit fingerprints using multi-index hashing (Norouzi et al., 2012).

Two fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits in at least one
of their ``m`` segments. Each segment gets a hash table, each fingerprint probes it with every value
in that small Hamming ball, and the candidates are verified against the full distance.

Near-duplicates cause bucket skew. Instead of being scanned or truncated, an oversized bucket is
indexed recursively on its remaining bits until every bucket is within the size limit.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, collect_list, size

from edgemate.plans.checkpoints import store
from edgemate.plans.joins import lookup, shuffle_lookup, union_all
from edgemate.plans.literals import create_report_table
from edgemate.plans.tasks import register_modules_by_value

BITS = 64
BUCKET_KEYS = ["mask", "bucket"]
BALL_SCHEMA = "mask long, spent int, wider long, flip long"


def hamming_forest(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return edges ``(u, v)`` that span the connected components of the similarity graph.

    Two fingerprints are adjacent in that graph if they differ in at most ``max_distance`` bits.

    Args:
        fingerprints: distinct values in a ``fingerprint`` column. Scanned multiple times.
        segments: number of segments that each index splits its bits into.
        bucket_size: maximum number of fingerprints compared against a single probe.

    ``segments`` and ``bucket_size`` affect the query plan but not the connected components.
    """
    if segments < 2 or bucket_size < 2**segments:
        raise ValueError(
            "there must be 2 segments or more, and bucket_size at least 2 ** segments"
        )
    spark = fingerprints.sparkSession
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", "0L AS mask"
    )
    masks, matches = {0}, []
    while True:
        balls = list(_enumerate_hamming_balls(masks, max_distance, segments))
        masks = {next_mask for _, _, next_mask, _ in balls}
        probes = _probe(probes, create_report_table(spark, balls, BALL_SCHEMA))
        sizes = probes.filter("is_member").groupBy(*BUCKET_KEYS).count()
        oversized = store(sizes.filter(col("count") > bucket_size).select(*BUCKET_KEYS))
        small_bucket_probes = lookup(probes, oversized, BUCKET_KEYS, "left_anti")
        matches.append(_verified_matches(small_bucket_probes, max_distance))
        if not oversized.rows:
            return union_all(matches).mapInArrow(_spanning_edges, "u long, v long")
        probes = store(
            lookup(probes, oversized, BUCKET_KEYS, "left_semi").distinct()
        ).df


def _enumerate_hamming_balls(
    masks: Iterable[int], max_distance: int, segments: int
) -> Iterator[tuple[int, ...]]:
    """Yield the ``(mask, spent, wider, flip)`` rows that expand probes to the next index level.

    A row applies to probes with the ``mask`` bits fixed and ``spent`` of them flipped. ``wider``
    adds one segment of the remaining bits to the mask, and ``flip`` marks the bits to flip in it.
    """
    for mask in masks:
        free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        for i in range(segments):
            segment = free_bits[
                i * len(free_bits) // segments : (i + 1) * len(free_bits) // segments
            ]
            for n_flipped in range(max_distance + 1 if mask else 1):
                for radius in range((max_distance - n_flipped) // segments + 1):
                    for flips in combinations(segment, radius):
                        yield mask, n_flipped, mask | _to_signed_mask(
                            segment
                        ), _to_signed_mask(flips)


def _to_signed_mask(bits: Iterable[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _probe(probes: DataFrame, balls: DataFrame) -> DataFrame:
    """Expand probes by one level. Matching is symmetric, so bucket members skip larger values."""
    return (
        probes.selectExpr(
            "fingerprint", "probe", "mask", "bit_count(probe ^ fingerprint) AS spent"
        )
        .join(broadcast(balls), ["mask", "spent"])
        .filter("spent > 0 OR (probe ^ flip) <= fingerprint")
        .selectExpr(
            "fingerprint",
            "probe ^ flip AS probe",
            "wider AS mask",
            "(probe ^ flip) & wider AS bucket",
            "spent = 0 AND flip = 0 AS is_member",
        )
    )


def _verified_matches(probes: DataFrame, max_distance: int) -> DataFrame:
    def is_within_distance(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    members = collect_list("fingerprint").alias("members")
    buckets = probes.filter("is_member").groupBy(*BUCKET_KEYS).agg(members)
    return (
        shuffle_lookup(probes.select("fingerprint", *BUCKET_KEYS), buckets, BUCKET_KEYS)
        .select(
            "fingerprint", F.filter("members", is_within_distance).alias("partners")
        )
        .filter(size("partners") > 0)
    )


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of matches to a spanning forest with at most one edge per fingerprint."""
    for batch in batches:
        matches = batch["partners"]
        src = np.repeat(
            batch["fingerprint"].to_numpy(), matches.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.stack([src, matches.flatten().to_numpy()]), return_inverse=True
        )
        root = np.arange(len(nodes))
        while ((edge_roots := root[edges])[0] != edge_roots[1]).any():
            np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        is_child = nodes[root] != nodes
        yield pa.record_batch({"u": nodes[root][is_child], "v": nodes[is_child]})


register_modules_by_value(__name__)
