"""Quality filtering using fixed base rules and a decision list learned from labelled documents.

Statistics and rules are built-in row-level expressions, so evaluating a corpus takes a single scan
with no shuffle. A null text has no words and fails the base rules. Each result depends only on the
row's text, regardless of its id or any duplicates.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from edgemate.llm.decision_list import Rule, first_match, learn_rules
from edgemate.llm.documents import doc_id
from edgemate.llm.expressions import (
    WORD_PATTERN,
    indexes,
    let,
    ngrams,
    evaluate_once,
    extract_words,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
BASE_RULES = "base rules"

# Character classes to count, keyed by statistic name.
CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
}

# Features available to rules in addition to n_words, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> tuple[Rule, ...]:
    """Learn ordered rules that reject documents labelled with quality 0.

    ``labels`` has ``doc_id`` and ``quality`` columns. Training uses at most ``sample_rows``
    labelled documents, sampled by a hash of their id. Null labels are ignored, and conflicting
    labels resolve to the highest quality. Returns no rules unless there are both good and bad
    examples. See ``learn_rules`` for the other arguments.
    """
    sampled_labels = (
        labels.select(doc_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    features = _build_features(col("stats"))
    rows = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "bad", evaluate_once(text_statistics(col("text"))).alias("stats")
        )
        .filter(~_fails_base_rules(col("stats")))
        .select(
            xxhash64("doc_id").alias("draw"),
            "bad",
            array(*features.values()).alias("x"),
        )
        .distinct()
        .orderBy("draw", "x")
        .take(sample_rows)
    )
    feature_matrix = np.array([row.x for row in rows]).reshape(-1, len(features))
    is_bad = np.array([row.bad for row in rows], dtype=bool)
    return learn_rules(
        dict(zip(features, feature_matrix.T)), is_bad, min_precision, min_support
    )


def judge_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each row against the base rules and ``rules``.

    Returns ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``kept`` and
    ``rejected_by``, which describes the first rule that rejects the text or is null if none does.
    """
    stats = col("stats")
    reason = _rejection_reason(stats, rules)
    return docs.select(
        doc_id(), evaluate_once(text_statistics(col("text"))).alias("stats")
    ).select(
        "doc_id",
        "stats.*",
        _fails_base_rules(stats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``judge_quality``, preserving all columns."""
    reason = let(
        text_statistics(col("text")), lambda stats: _rejection_reason(stats, rules)
    )
    return docs.filter(reason.isNull())


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts. Lines without a word are not counted."""
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in CHARACTER_PATTERNS.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": let(ngrams(words, REPEAT_WINDOW), _count_repeated_words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank, lambda lines: compute_counts(words, lines)),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-gram windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_windows, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def add_coverage(acc: Column, i: Column) -> Column:
            return acc + least(get(starts, i + 1) - starts[i], lit(REPEAT_WINDOW))

        return aggregate(indexes(size(starts)), lit(0), add_coverage)

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    count = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(has_duplicates, count).otherwise(0)


def _fails_base_rules(stats: Column) -> Column:
    n_words = stats["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _build_features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[num] / greatest(stats[denom], lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return {"n_words": stats["n_words"], **ratios}


def _rejection_reason(stats: Column, rules: Sequence[Rule]) -> Column:
    return when(_fails_base_rules(stats), BASE_RULES).otherwise(
        first_match(rules, _build_features(stats))
    )
