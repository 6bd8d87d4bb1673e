import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edgemate import llm
from edgemate.llm import queries
from edgemate.llm.batches import lengths_to_offsets
from edgemate.llm.gru import END, Gru
from edgemate.llm.language_model import LanguageModel
from tests.llm.corpus import (
    make_documents,
    lowered_words,
    make_edge_case_rows,
    make_prose,
)

SMALL_GRU = Gru(hidden=4, classes=3)


def train_and_score(train_docs, docs, **options):
    vocabulary = llm.count_vocabulary(train_docs, **options)
    model = llm.train_language_model(
        llm.encode_documents(train_docs, vocabulary), vocabulary
    )
    scored = llm.score_documents(llm.encode_documents(docs, vocabulary), model)
    return scored.orderBy("doc_id").collect()


def random_weights():
    size = len(SMALL_GRU.initial_weights(np.ones(SMALL_GRU.symbols), seed=0))
    return np.random.default_rng(0).normal(0, 0.7, size)


def algebraic_sigmoid(x):
    return x / np.sqrt(1 + x**2)


def reference_gru(weights, document):
    """Compute a document's log-likelihood symbol by symbol with the standard GRU equations."""
    layers = SMALL_GRU.layers(weights)
    state = np.zeros(SMALL_GRU.hidden)
    log_likelihood = 0.0
    for prev_symbol, symbol in zip([END, *document], document):
        x_proj = layers.inward[:, prev_symbol]
        h_proj = state @ layers.recurrent
        update, reset = (1 + algebraic_sigmoid(x_proj[:2] + h_proj[:2])) / 2
        state = (1 - update) * state + update * algebraic_sigmoid(
            x_proj[2] + reset * h_proj[2]
        )
        class_id, member_id = divmod(symbol, SMALL_GRU.classes)
        for head, target in ((-1, class_id), (class_id, member_id)):
            exp_logits = np.exp(layers.outward[head] @ np.append(state, 1))
            log_likelihood += np.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


def reference_unigram_rows(rows, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*lowered_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in [*lowered_words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 1) / total) for c in freqs
        )


def assert_base_columns(scored, expected):
    def sort_key(row):
        return repr(row[:3]), row[3]

    actual = sorted(
        ((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored), key=sort_key
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(expected, key=sort_key)
    ]


def test_hidden_state_carries_through_documents_of_any_length():
    rng = np.random.default_rng(1)
    weights = random_weights()
    texts = [
        [*rng.integers(1, SMALL_GRU.symbols, n), END] for n in (0, 5, 6000, 1, 900, 5)
    ]
    actual = SMALL_GRU.log_likelihoods(
        weights, np.concatenate(texts), lengths_to_offsets([*map(len, texts)])
    )
    assert actual == pytest.approx([reference_gru(weights, text) for text in texts])


def test_large_weights_do_not_overflow():
    weights = (200 * random_weights()).astype(np.float32)
    stream = np.array([3, 8, 1, END])
    assert np.isfinite(
        SMALL_GRU.log_likelihoods(weights, stream, np.array([0, 4]))
    ).all()


def test_gradient_matches_finite_differences():
    weights = random_weights()
    batch = np.array([[4, 7, END, 2, 2, END], [1, 8, 3, 5, 6, END]])

    def loss(params):
        return (
            -SMALL_GRU.log_likelihoods(
                params, batch.ravel(), np.array([0, 3, 6, 12])
            ).sum()
            / 12
        )

    state = np.ones((2, SMALL_GRU.hidden))
    gradient, _ = SMALL_GRU.gradient(
        weights, np.roll(batch, 1, axis=1).T, batch.T, state
    )
    deltas = 1e-6 * np.eye(len(weights))
    numeric_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    assert gradient == pytest.approx(numeric_gradient, abs=1e-7)


def test_model_learns_word_order(spark):
    cycle = [f"w{n}" for n in range(12)]
    rng = random.Random(0)
    train_docs = make_documents(
        spark, [(n, " ".join(cycle * n)) for n in range(2, 120)]
    )
    eval_rows = [(1, " ".join(cycle * 5)), (2, " ".join(rng.sample(cycle * 5, 60)))]
    ordered, shuffled = train_and_score(train_docs, make_documents(spark, eval_rows))
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.perplexity > 12


def test_weights_are_independent_of_partitioning_and_arrow_batch_size(spark, configure):
    docs = make_documents(spark, [(n, make_prose(n, 10 * n)) for n in range(150)])
    vocabulary = llm.count_vocabulary(docs, SMALL_GRU.symbols)
    encoded = llm.encode_documents(docs, vocabulary)
    options = {"tokens_per_copy": 30_000}
    first = llm.train_language_model(encoded, vocabulary, SMALL_GRU, **options)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    second = llm.train_language_model(
        encoded.repartition(7), vocabulary, SMALL_GRU, **options
    )
    assert np.array_equal(first.weights, second.weights)


def test_score_matches_token_by_token_reference(spark):
    texts = [make_prose(n, 150) for n in range(6)]
    counts = Counter(token for text in texts[:4] for token in [*text.split(), "END"])
    vocabulary = llm.count_vocabulary(
        make_documents(spark, enumerate(texts[:4])), SMALL_GRU.symbols, 20
    )
    model = LanguageModel(SMALL_GRU, random_weights(), vocabulary)
    expected = []
    for tokens in ([*text.split(), "END"] for text in texts):
        symbols, _ = vocabulary.lexicon.look_up(pa.array(tokens))
        emission_probs = [
            counts[token] + 1 for token in tokens
        ] / vocabulary.lexicon.mass[symbols]
        expected.append(
            (reference_gru(model.weights, symbols) + np.log(emission_probs).sum())
            / np.log(10)
        )
    encoded = llm.encode_documents(make_documents(spark, enumerate(texts)), vocabulary)
    scored = llm.score_documents(encoded, model).orderBy("doc_id").collect()
    assert [row.score for row in scored] == pytest.approx(expected)


def test_symbol_mass_sums_smoothed_word_counts(spark):
    docs = make_documents(spark, [(n, make_prose(n, 200)) for n in range(10)])
    vocabulary = llm.count_vocabulary(docs, SMALL_GRU.symbols, frequent_words=20)
    counts = vocabulary.counts.toArrow().combine_chunks()
    symbols, _ = vocabulary.lexicon.look_up(counts["word"].chunk(0))
    known_mass = np.bincount(symbols, counts["count"].to_numpy() + 1, SMALL_GRU.symbols)
    assert len(vocabulary.lexicon.words) <= 21
    assert (vocabulary.lexicon.mass - known_mass).tolist() == [0] * 4 + [1] * 5


def test_query_has_exact_counts_and_beats_baseline_on_held_out_text(
    spark, corpus_dir, corpus
):
    scored = queries.document_likelihoods(spark, corpus_dir).collect()
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus
    }
    rows = [(doc_id, row["text"]) for doc_id, row in corpus.items()]
    train_texts = [text for doc_id, text in rows if not is_held_out[doc_id]]
    assert_base_columns(scored, reference_unigram_rows(rows, train_texts))
    assert {row.doc_id: row.held_out for row in scored} == is_held_out
    assert {r.train_tokens for r in scored} == {
        sum(r.n_tokens for r in scored if not r.held_out)
    }
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9


@pytest.mark.parametrize("frequent_words", [0, 100])
def test_scores_edge_cases_with_any_frequent_word_limit(
    odd_docs, large_plans, frequent_words
):
    train_docs = odd_docs.filter("source <> 's1'")
    scored = train_and_score(train_docs, odd_docs, frequent_words=frequent_words)
    train_texts = [
        text
        for _, text, _, source in make_edge_case_rows()
        if source not in ("s1", None)
    ]
    assert_base_columns(
        scored, reference_unigram_rows(make_edge_case_rows(), train_texts)
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_handles_empty_input(odd_docs, no_docs):
    assert train_and_score(no_docs, no_docs) == []
    scored = train_and_score(no_docs, odd_docs)
    assert_base_columns(scored, reference_unigram_rows(make_edge_case_rows(), []))
    assert all(
        row.perplexity == pytest.approx(Gru().symbols, rel=1e-4) for row in scored
    )
