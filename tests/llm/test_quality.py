from collections import Counter
from itertools import pairwise, product

import duckdb
import numpy as np

from edgemate.llm import drop_low_quality, judge_quality, learn_quality_rules, queries
from edgemate.llm.decision_list import Condition, Rule, _grow_rule, learn_rules
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    ngrams,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_row(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows := ngrams(tokens, 5))
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(windows)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_edge_cases(odd_docs):
    expected = sort_rows(expected_base_row(*row[:2]) for row in make_edge_case_rows())
    assert collect_sorted_rows(judge_quality(odd_docs, ()), *BASE_COLUMNS) == expected


def test_base_rules_at_boundary_values(spark):
    phrase = "p q r s t"
    filler = [f"w{n}" for n in range(40)]
    texts = [
        filler[:9],
        filler[:10],
        [phrase, *filler, phrase],
        [phrase, *filler[1:], phrase],
    ]
    report = judge_quality(make_documents(spark, enumerate(map(" ".join, texts))), ())
    assert collect_sorted_rows(report, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = sort_rows(conn.sql(queries.BASE_QUALITY_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.quality_verdicts(spark, corpus_dir), *BASE_COLUMNS)
        == expected
    )


def test_learned_rules_generalize_to_held_out_documents(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, corpus_dir)
    labels = queries.read_corpus_table(spark, corpus_dir, "labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    report = judge_quality(docs, rules).join(labels, "doc_id")
    held_out = collect_sorted_rows(
        report.filter("doc_id % 2 = 1 AND NOT base_failed"), "quality", "kept"
    )
    assert np.mean([kept for quality, kept in held_out if quality]) > 0.98
    assert np.mean([kept for quality, kept in held_out if not quality]) < 0.15


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)

    def make_dataset():
        x = dict(zip("abcd", rng.random((4, 4000))))
        return x, ((x["a"] > 0.6) & (x["b"] <= 0.4)) | (x["c"] > 0.9)

    x_train, labels = make_dataset()
    rules = learn_rules(x_train, labels ^ (rng.random(4000) < 0.02), 0.8, 10)
    x_test, labels = make_dataset()
    assert (
        np.mean(np.any([rule.holds(x_test) for rule in rules], axis=0) == labels) > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_first_condition_matches_exhaustive_threshold_search_including_ties():
    rng = np.random.default_rng(2)
    for _ in range(300):
        examples = dict(zip("abc", rng.integers(1, 5, (3, 8)).astype(float)))
        is_positive = np.arange(8) < rng.integers(1, 8)
        candidates = []
        for feature, above in product(examples, (True, False)):
            splits = []
            for low, high in pairwise(sorted(set(examples[feature]))):
                condition = Condition(feature, above, (low + high) / 2)
                covered = is_positive[condition.holds(examples)]
                if covered.mean() > is_positive.mean():
                    gain = covered.sum() * np.log2(covered.mean() / is_positive.mean())
                    splits.append((gain, (high - low) / (high + low), condition))
            candidates += sorted(splits, key=lambda split: -split[0])[:1]
        best = sorted(candidates, key=lambda candidate: (-candidate[0], -candidate[1]))[
            :1
        ]
        assert _grow_rule(examples, is_positive)[:1] == [
            candidate[2] for candidate in best
        ]


def test_rejected_by_reports_first_matching_rule(spark):
    over_30_words, over_15_words = (
        Rule((Condition("n_words", True, n),)) for n in (30, 15)
    )
    docs = make_documents(spark, [(n, make_prose(n, n)) for n in (5, 12, 20, 40)])
    assert dict(
        collect_sorted_rows(
            judge_quality(docs, [over_30_words, over_15_words]), "doc_id", "rejected_by"
        )
    ) == {
        5: "base rules",
        12: None,
        20: "n_words > 15",
        40: "n_words > 30",
    }


def test_filter_preserves_schema_and_matches_report(odd_docs):
    filtered = drop_low_quality(odd_docs, ())
    assert filtered.schema == odd_docs.schema
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        judge_quality(odd_docs, ()).filter("kept"), "doc_id"
    )


def test_learns_no_rules_from_single_class_or_empty_labels(spark, odd_docs, no_docs):
    edge_case_labels = [(100, 1), (100, 0), (101, 1), (None, 0), (2**63 - 1, None)]
    for labels in (edge_case_labels, [(101, 0), (100, 0)], []):
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        assert learn_quality_rules(odd_docs, labels_df) == ()
    assert judge_quality(no_docs, learn_quality_rules(no_docs, labels_df)).isEmpty()
