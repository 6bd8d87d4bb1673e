import random

import pyarrow.parquet as pq
import pytest

from edgemate.llm import drop_contaminated, find_leaks, flag_contaminated, queries
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    make_paragraphs,
    make_prose,
    collect_sorted_rows,
    shingles,
    terms,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).selectExpr("doc_id AS item_id", "text")


def reference_contamination(docs, items, percent=80):
    shingled_items = [
        (item_id, set(shingles(terms(text), 5))) for item_id, text in items
    ]
    return sort_rows(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, set(shingles(terms(text), 5))) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    )


def make_partial_copies():
    """Return ``(docs, items)``, where each document contains part of one benchmark item.

    The items vary in length and share a common prefix.
    """
    rng = random.Random(6)
    items = [
        (n, f"which of the following is true {make_prose(n, n)}")
        for n in range(3, 200, 8)
    ]
    docs = []
    for n in range(300):
        item_words = rng.choice(items)[1].split()
        excerpt = " ".join(item_words[: round(len(item_words) * rng.uniform(0.6, 1))])
        docs.append((n, f"{make_prose(-n, 30)} {excerpt} {make_prose(n + 1000, 30)}"))
    return docs, items


@pytest.mark.parametrize("percent", [70, 80, 100])
def test_find_leaks_matches_brute_force(spark, percent):
    docs, items = make_partial_copies()
    leaks = find_leaks(
        make_documents(spark, docs),
        make_benchmark(spark, items),
        threshold=percent / 100,
    )
    assert (
        0 < len(expected := reference_contamination(docs, items, percent)) < len(docs)
    )
    assert collect_sorted_rows(leaks) == expected


def test_find_leaks_without_broadcast_joins(spark, large_plans):
    docs, items = make_partial_copies()
    leaks = find_leaks(make_documents(spark, docs), make_benchmark(spark, items))
    assert collect_sorted_rows(leaks) == reference_contamination(docs, items)


def test_threshold_is_inclusive_and_text_is_normalized(spark):
    item_words = [f"w{n}" for n in range(19)]
    docs = [
        (1, " ".join(item_words[:16])),
        (2, " ".join(item_words[:15])),
        (3, ",\n".join(item_words).upper()),
    ]
    leaks = find_leaks(
        make_documents(spark, docs), make_benchmark(spark, [(7, " ".join(item_words))])
    )
    assert collect_sorted_rows(leaks) == [(1, 7, 0.8), (3, 7, 1.0)]


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 7)]
    docs = [
        (n, f"{make_prose(n, 20)} {text} {make_prose(-n, 20)}") for n, text in items
    ]
    docs += [(7, "so w2x0 w2x1"), (8, "w4x0 w4x1 w4x2 and w4x3"), (9, "w2x1 w2x0")]
    leaks = find_leaks(make_documents(spark, docs), make_benchmark(spark, items))
    assert collect_sorted_rows(leaks) == [*((n, n, 1.0) for n, _ in items), (7, 2, 1.0)]


def test_query_flags_exactly_the_documents_with_leaks(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict()
    docs = [(doc_id, row["text"]) for doc_id, row in corpus.items()]
    contaminated_ids = {
        leak[0]
        for leak in reference_contamination(docs, zip(items["item_id"], items["text"]))
    }
    flags = collect_sorted_rows(
        queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == sort_rows(
        (doc_id, doc_id in contaminated_ids) for doc_id in corpus
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    last_line = LONG_TEXT.rsplit("\n", 1)[1]
    duplicate_text = make_paragraphs("twice", 1)[0]
    item_rows = [
        (1, last_line),
        (2, duplicate_text),
        (2, duplicate_text),
        (None, make_prose(3, 40)),
        (3, "two words!"),
    ]
    items = make_benchmark(
        spark,
        [
            *item_rows,
            (4, "again and"),
            (5, None),
            (6, ""),
            (7, "?!"),
            (8, duplicate_text),
        ],
    )
    flagged = flag_contaminated(odd_docs, items)
    assert flagged.count() == len(make_edge_case_rows())
    assert collect_sorted_rows(flagged.filter("doc_id = 5"), "item_terms") == [(2,)]
    assert collect_sorted_rows(
        flagged.filter("contaminated"), "doc_id", "item_id", "n_items"
    ) == sort_rows(
        [
            (2**63 - 1, 1, 1),
            (100, 2, 2),
            (100, 2, 2),
            (None, None, 1),
            (5, 3, 1),
            (14, 4, 1),
        ]
    )
    clean_docs = drop_contaminated(odd_docs, items)
    assert clean_docs.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(clean_docs, "doc_id") == collect_sorted_rows(
        flagged.filter("NOT contaminated"), "doc_id"
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert flag_contaminated(
        no_docs, make_benchmark(spark, [(1, make_prose(1, 20))])
    ).isEmpty()
    assert drop_contaminated(odd_docs, make_benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )
