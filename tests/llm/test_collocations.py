import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from edgemate.llm import collocations, mine_collocations, queries
from tests.frames import table
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)


def reference_collocations(rows, top, min_count, max_words=5):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(re.findall(r"[^ \t]+", segment))
            for width in range(1, max_words + 1):
                ngrams = (tokens[i : i + width] for i in range(len(tokens) - width + 1))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            " ".join(p): a for p, a in freq.items() if len(p) > 1 and a >= min_count
        }
        ranked = []
        for phrase, a in candidates.items():
            frequent_phrases = (
                other for other, count in candidates.items() if count >= a
            )
            if any(
                other != phrase and f" {phrase} " in f" {other} "
                for other in frequent_phrases
            ):
                continue
            words = tuple(phrase.split(" "))
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, split_index, *part_counts = min(
                (1000 * a * n // (x * y), k, x, y) for k, x, y in splits
            )
            ranked.append(
                (
                    (-score, -a, phrase.encode()),
                    (phrase, a, *part_counts, n, score, split_index),
                )
            )
        for rank, (_, row) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, *row


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = sort_rows(connection.sql(queries.TOP_COLLOCATIONS_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.top_collocations(spark, corpus_dir))
        == expected
        != []
    )


def test_score_bounds_prune_common_words_and_preserve_ties(spark, monkeypatch):
    rng = random.Random(0)
    common_words = [f"w{n}" for n in range(8)]
    idioms = [
        "Zeta one",
        "étoile two",
        "😀 three",
        "\uff5e four",
        "w0 kick w1 pail",
        "a b c d e f",
    ]
    fillers = (" ".join(rng.choices(common_words, k=30)) for _ in range(60))
    rows = [(n, f"{filler}, {idioms[n % 6]}", "aa") for n, filler in enumerate(fillers)]
    expanded = []
    original_neighbours = collocations._neighbours

    def neighbours_spy(texts, phrases, *args):
        expanded.extend(" ".join(row.words) for row in phrases.collect())
        return original_neighbours(texts, phrases, *args)

    monkeypatch.setattr(collocations, "_neighbours", neighbours_spy)
    result = mine_collocations(
        make_documents(spark, rows), top=5, min_count=3, phrases_per_pass=16
    )
    assert collect_sorted_rows(result) == sort_rows(reference_collocations(rows, 5, 3))
    assert (
        len(expanded)
        == len(set(expanded))
        < len([*reference_collocations(rows, 999, 3)]) / 4
    )


@pytest.mark.usefixtures("large_plans")
def test_edge_case_rows_match_brute_force(odd_docs):
    expected = sort_rows(reference_collocations(make_edge_case_rows(), 40, 2, 3))
    assert collect_sorted_rows(mine_collocations(odd_docs, 40, 2, 3)) == expected
    assert {row[0] for row in expected} == {"aa", "und"}


def test_drops_only_phrases_subsumed_by_a_longer_phrase(spark):
    texts = (
        ["the red fox"] * 3
        + ["old oak tree"] * 3
        + ["OLD\toak", "x x x x", "red. fox", " "]
    )
    rows = [(None, text, None) for text in texts]
    result = mine_collocations(
        make_documents(spark, rows).repartition(4), min_count=2, max_words=3
    )
    assert collect_sorted_rows(result) == sort_rows(
        reference_collocations(rows, 2000, 2, 3)
    )
    expected_counts = {
        "the red fox": 3,
        "old oak tree": 3,
        "old oak": 4,
        "x x": 3,
        "x x x": 2,
    }
    assert dict(collect_sorted_rows(result, "phrase", "a")) == expected_counts


def test_score_is_exact_when_products_exceed_64_bits(spark):
    a, n = 10**13 + 1, 3 * 10**15
    rows = [
        (a, n, a, a),
        (a - 1, n, a, 10**13),
        (a, n, a, 3 * 10**13),
        (a, n - 1, a, 3 * 10**13),
    ]
    splits = table(spark, rows, "a long, n long, l long, r long")
    scores = [
        score
        for (score,) in splits.selectExpr(collocations.exact_score_sql()).collect()
    ]
    assert scores == [1000 * a * n // (left * right) for a, n, left, right in rows]


def test_returns_empty_result_without_documents_or_words(spark, no_docs):
    assert mine_collocations(no_docs).isEmpty()
    assert mine_collocations(
        make_documents(spark, [(1, None), (2, " .")]), min_count=1
    ).isEmpty()
