import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgemate.errors import EdgemateError
from edgemate.llm import identify_language, learn_languages, queries
from edgemate.llm.suffix_automaton import build_automaton
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
)


def greedy_phrases(text, sample):
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@settings(max_examples=300, deadline=None)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.text("abcé ", min_size=1, max_size=60),
    st.integers(1, 60),
)
def test_automaton_phrase_count_matches_substring_search(sample, text, block_size):
    padded = text.encode() + bytes(-len(text.encode()) % block_size)
    columns = np.frombuffer(padded, np.uint8).reshape(-1, block_size).T
    is_continuation = np.arange(columns.shape[1]) > 0
    phrase_counts = build_automaton(sample.encode()).count_phrases(
        columns, is_continuation
    )
    assert phrase_counts.sum() == greedy_phrases(padded, sample.encode())


def test_phrases_span_block_boundaries(spark):
    sample = f" {make_prose(0, 2000)} {'ab' * 350}a ".encode()
    texts = [
        make_prose(0, 1500),
        "ab" * 4000,
        *(make_prose(n, 150 * n) for n in range(1, 9)),
    ]
    predictions = identify_language(
        make_documents(spark, enumerate(texts)), {"aa": build_automaton(sample)}
    )
    padded_texts = (f" {text} ".encode() for text in texts)
    expected = [len(text) / greedy_phrases(text, sample) for text in padded_texts]
    assert [
        row.mean_match for row in predictions.orderBy("doc_id").collect()
    ] == expected


def test_predicts_correctly_with_imbalanced_training_samples(spark):
    sizes = {"aa": 20_000, "bb": 300, "cc": 300, "dd": 300}
    models = learn_languages(
        make_documents(spark, [(0, make_prose(0, n, k), k) for k, n in sizes.items()])
    )
    labels = list(SYLLABLES) * 25
    held_out_docs = make_documents(
        spark, [(n, make_prose(n + 1, 15, lang)) for n, lang in enumerate(labels)]
    )
    predictions = identify_language(held_out_docs, models).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == labels


def test_prediction_uses_full_text(spark):
    models = learn_languages(
        make_documents(spark, [(0, make_prose(0, 500, k), k) for k in ("aa", "bb")])
    )
    mixed_docs = make_documents(
        spark, [(1, f"{make_prose(1, 3000)} {make_prose(1, 9000, 'bb')}")]
    )
    monolingual_docs = make_documents(spark, [(2, make_prose(2, 12_000, "bb"))])
    mixed, monolingual = (
        identify_language(docs, models).first()
        for docs in (mixed_docs, monolingual_docs)
    )
    assert mixed.lang_pred == monolingual.lang_pred == "bb"
    assert 1 - mixed.score > 10 * (1 - monolingual.score) > 1e-6


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions = identify_language(docs, learn_languages(docs))
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_enforces_sample_size_and_language_limits(odd_docs):
    assert all(
        model.size < 2000 for model in learn_languages(odd_docs, passages=5).values()
    )
    with pytest.raises(EdgemateError, match="2 languages"):
        learn_languages(odd_docs, max_languages=1)


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    rows = queries.document_languages(spark, corpus_dir).collect()
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus
    }
    assert {row.doc_id: row.held_out for row in rows} == expected_held_out
    assert (
        np.mean([r.lang_pred == corpus[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.98
    )


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    models = learn_languages(odd_docs)
    rows = identify_language(odd_docs, models).collect()
    has_letters = (
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in make_edge_case_rows()
    )
    assert sort_rows(
        (row.doc_id, row.lang_pred in models) for row in rows
    ) == sort_rows(has_letters)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )
    assert identify_language(no_docs, models).isEmpty()
    untrained_predictions = identify_language(odd_docs, learn_languages(no_docs))
    assert set(collect_sorted_rows(untrained_predictions, "lang_pred", "score")) == {
        ("und", 0.0)
    }


def test_duplicate_documents_do_not_change_training_sample(spark):
    docs = make_documents(spark, [(1, make_prose(1, 300), "aa")])
    duplicated_docs = docs.selectExpr("*", "explode(sequence(1, 3000))")
    expected, actual = (
        learn_languages(df, passages=4)["aa"] for df in (docs, duplicated_docs)
    )
    assert np.array_equal(expected.slots, actual.slots)
