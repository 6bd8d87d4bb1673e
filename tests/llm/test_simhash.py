import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from edgemate.llm import drop_near_duplicates, near_duplicate_groups, queries
from edgemate.llm.hamming import hamming_forest
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    lowered_words,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    shingles,
)


def reference_simhash(text):
    trigrams = shingles(lowered_words(text), 3)
    hashes = np.array(
        [xxhash.xxh64_intdigest(trigram.encode(), 42) for trigram in trigrams],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_near_duplicates(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_components(fingerprints, edges)


def expected_rows(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = group_near_duplicates({simhash for _, simhash in fingerprints}, 3)

    def get_min_doc_id(simhash):
        return min(
            (i for i, h in fingerprints if i is not None and h in groups[simhash]),
            default=None,
        )

    return sort_rows(
        (doc_id, simhash, get_min_doc_id(simhash)) for doc_id, simhash in fingerprints
    )


def unsigned_rows(df):
    return sort_rows(
        (doc_id, simhash % 2**64, group) for doc_id, simhash, group in df.collect()
    )


def test_query_matches_all_pairs_comparison(spark, corpus_dir, corpus):
    expected = expected_rows([(doc_id, row["text"]) for doc_id, row in corpus.items()])
    expected_hex = sort_rows(
        (doc_id, f"{simhash:016x}", group) for doc_id, simhash, group in expected
    )
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == expected_hex
    )


def test_groups_match_reference_on_edge_cases(odd_docs):
    assert unsigned_rows(near_duplicate_groups(odd_docs)) == expected_rows(
        make_edge_case_rows()
    )


def test_handles_large_groups_of_exact_and_near_duplicates(spark, large_plans):
    base = make_prose("base", 400)
    texts = (
        [base] * 300
        + [f"{base} {make_prose(n, 2)}" for n in range(100)]
        + [make_prose("other", 400)]
    )
    rows = list(enumerate(texts))
    result = near_duplicate_groups(make_documents(spark, rows), bucket_size=16)
    assert unsigned_rows(result) == expected_rows(rows)


@pytest.mark.parametrize(
    "distance, segments, bucket_size", [(3, 2, 256), (3, 2, 4), (5, 3, 8)]
)
def test_hamming_forest_components_match_brute_force(
    spark, distance, segments, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for bits in (range(64), range(32), range(40, 64), range(0, 64, 3)) * 4:
        center = rng.getrandbits(64)
        for _ in range(40):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
            )
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    forest = hamming_forest(fingerprints_df, distance, segments, bucket_size).collect()
    expected = group_near_duplicates(signed, distance)
    assert 16 < len(set(expected.values())) < len(signed) - 100
    assert find_components(signed, forest) == expected


def test_keeps_exactly_one_row_per_group(odd_docs):
    deduped = drop_near_duplicates(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    first_by_simhash = {}
    for doc_id, text, *_ in sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        first_by_simhash.setdefault(reference_simhash(text), (doc_id, text))
    assert collect_sorted_rows(deduped, "doc_id", "text") == sort_rows(
        first_by_simhash.values()
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
