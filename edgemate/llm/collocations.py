"""Find the strongest collocations in each language using best-first branch and bound.

In a language with ``n`` total words, splitting a phrase with count ``a`` into parts with counts
``l`` and ``r`` scores ``floor(1000 a n / (l r))``. A phrase's score is the minimum over its splits.
Since ``a <= r``, no phrase scores more than ``1000 n / l`` for any of its prefixes. This bound is
admissible for the prefix and all of its extensions, and is tightest for the first word.

The frontier is initialized with the frequent words. Each pass over the corpus *expands* the phrases
with the highest bounds by counting their adjacent words. This yields the frequent phrases that are
one word longer, and shows whether the expanded phrase ever occurs outside such a phrase. The search
for a language ends once every bound on its frontier is below its lowest ranked score, so ties are
also explored.

Counts are pre-aggregated before the shuffle, so frequent phrases or languages do not cause skew.

Edge cases: null text is treated as empty, and a null language as ``und``. Duplicate rows and
overlapping occurrences are all counted. If splits tie for the minimum score, the first is used.
Phrases with equal scores are ranked by count, then by their bytes. See ``phrase_counts`` for the
definition of a word.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from edgemate.llm.batches import slice_batches
from edgemate.llm.documents import text_or_empty
from edgemate.llm.phrase_counts import (
    NEIGHBOR_SCHEMA,
    PhraseTrie,
    count_words,
    split_words,
)
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import with_join_hint, lookup
from edgemate.plans.tasks import register_modules_by_value, shared_with_tasks

logger = logging.getLogger(__name__)

SCORE_SCALE = 1000
UNDETERMINED = "und"
MAX_BATCH_BYTES = 8 * 2**20
RANK_WINDOW_SQL = "OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    phrases_per_pass: int = 500_000,
) -> DataFrame:
    """Return the ``top`` phrases per language as ``(lang, rank, phrase, a, l, r, n, score, cut)``.

    A phrase has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is excluded if
    it occurs only within a single longer such phrase. ``cut`` is the number of words in the left
    part of the split.

    Args:
        docs: DataFrame with ``text`` and ``lang`` columns. It is scanned once per pass.
        phrases_per_pass: number of frontier phrases to expand per pass, plus their suffixes. It
            limits memory use per task and affects the number of passes, but not the result.
    """
    if min(top, min_count, max_words - 1, phrases_per_pass) < 1:
        raise ValueError(
            "max_words must be at least 2, and the other numbers at least 1"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    texts = docs.select(lang, text_or_empty())
    phrases = _frequent_words(texts, min_count)
    vocabulary = None
    if phrases.rows <= phrases_per_pass:
        vocabulary = (
            phrases.df.selectExpr("words[0] AS word").toArrow()["word"].unique()
        )

    ranking = CountedFrame(
        _rank_phrases(_score_phrases(phrases.df.filter("false"), phrases), top), 0
    )
    while (
        chosen := store(
            _select_top_frontier(phrases.df, ranking, top, phrases_per_pass)
        )
    ).rows:
        logger.info("expanding %d of %d frequent phrases", chosen.rows, phrases.rows)
        neighbors = _neighbours(texts, chosen.df, vocabulary, min_count)
        extensions_df = lookup(neighbors.df, chosen, ["node"])
        stale_checkpoints = [chosen, neighbors, phrases, ranking]
        phrases = store(_expand_phrases(phrases.df, chosen, extensions_df, max_words))

        subsumed_df = extensions_df.filter("count = a").select("node").distinct()
        standalone_df = chosen.df.filter("size(words) > 1").join(
            subsumed_df, "node", "left_anti"
        )
        max_length_df = _get_child_phrases(extensions_df).filter(
            size("words") == max_words
        )
        candidates_df = standalone_df.select(*max_length_df.columns).union(
            max_length_df
        )
        scored_df = _score_phrases(candidates_df, phrases).unionByName(
            ranking.df.drop("rank")
        )
        ranking = store(_rank_phrases(scored_df, top))
        for checkpoint in stale_checkpoints:
            checkpoint.release()
    chosen.release()
    if ranking.path:
        phrases.release()
    return ranking.df.select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"
    )


def _frequent_words(texts: DataFrame, min_count: int) -> CountedFrame:
    """Return the frequent single-word phrases as ``(lang, words, a, n, bound, is_open)``."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=MAX_BATCH_BYTES):
            yield (counts := count_words(split_words(batch)))
            totals = (
                pa.table(counts).group_by("lang", False).aggregate([("count", "sum")])
            )
            for chunk in totals.to_batches():
                null_words = pa.nulls(len(chunk), pa.string())
                yield pa.record_batch(
                    [chunk["lang"], null_words, chunk["count_sum"]], counts.schema
                )

    # The row with a null word holds the total word count for its language.
    counts = store(
        texts.mapInArrow(count_partition_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("a")),
        only=f"a >= {min_count}",
        languages="count_if(word IS NULL)",
    )
    totals_df = counts.df.filter("word IS NULL").selectExpr("lang", "a AS n")
    words_df = counts.df.filter("word IS NOT NULL")
    phrases = store(
        lookup(
            words_df, CountedFrame(totals_df, counts.totals["languages"]), ["lang"]
        ).selectExpr(
            "lang",
            "array(word) AS words",
            "a",
            "n",
            f"{SCORE_SCALE} * n DIV a AS bound",
            "true is_open",
        )
    )
    counts.release()
    return phrases


def _select_top_frontier(
    phrases_df: DataFrame, ranking: CountedFrame, top: int, limit: int
) -> DataFrame:
    """Select the highest-bound open phrases that can still rank, and assign each a ``node`` id.

    Their open suffixes are included, because these must be expanded to score longer phrases.
    """
    cutoffs_df = ranking.df.filter(col("rank") == top).selectExpr(
        "lang", "score AS bar"
    )
    frontier_df = phrases_df.filter("is_open").drop("is_open")
    suffixes_sql = "explode(transform(words, (word, i) -> slice(words, i + 1, size(words)))) AS words"
    required_df = (
        lookup(
            frontier_df, CountedFrame(cutoffs_df, ranking.rows // top), ["lang"], "left"
        )
        .filter("bar IS NULL OR bound >= bar")
        .orderBy(desc("bound"), size("words").desc(), "lang", "words")
        .limit(limit)
        .selectExpr("lang", suffixes_sql)
    )
    chosen = frontier_df.join(required_df.distinct(), ["lang", "words"], "left_semi")
    return chosen.withColumn("node", monotonically_increasing_id())


def _neighbours(
    texts: DataFrame, chosen: DataFrame, vocabulary: pa.Array | None, min_count: int
) -> CountedFrame:
    """Count the words frequently adjacent to each chosen ``node`` in one pass over the corpus."""
    trie = PhraseTrie(chosen.select("node", "lang", "words").toArrow(), vocabulary)
    with shared_with_tasks(texts.sparkSession, trie) as get_trie:

        def count_partition_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_trie = get_trie()
            for batch in slice_batches(batches, size=MAX_BATCH_BYTES):
                yield from local_trie.count_neighbours(split_words(batch))

        grouped = texts.mapInArrow(count_partition_neighbors, NEIGHBOR_SCHEMA).groupBy(
            "node", "after", "word"
        )
        return store(
            grouped.agg(F.sum("count").alias("count")).filter(col("count") >= min_count)
        )


def _get_child_phrases(extensions_df: DataFrame) -> DataFrame:
    columns = "lang", "array_append(words, word) AS words", "count AS a", "n", "bound"
    return extensions_df.filter("after").selectExpr(*columns)


def _expand_phrases(
    phrases_df: DataFrame,
    chosen: CountedFrame,
    extensions_df: DataFrame,
    max_words: int,
) -> DataFrame:
    """Mark the chosen phrases as expanded and add their children to the known frequent phrases."""
    expanded = CountedFrame(chosen.df.select("lang", "words", "node"), chosen.rows)
    updated_df = phrases_df.join(with_join_hint(expanded), ["lang", "words"], "left")
    updated_df = updated_df.withColumn(
        "is_open", expr("is_open AND node IS NULL")
    ).drop("node")
    return updated_df.unionByName(
        _get_child_phrases(extensions_df).withColumn(
            "is_open", size("words") < max_words
        )
    )


def _score_phrases(candidates_df: DataFrame, phrases: CountedFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split, using decimals to keep the products exact."""
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "array_join(words, ' ') AS phrase",
        "a",
        "n",
        "cut",
        "array_join(slice(words, 1, cut), ' ') AS l_part",
        "array_join(slice(words, cut + 1, size(words)), ' ') AS r_part",
    )
    for side in ("l", "r"):
        counts_df = phrases.df.selectExpr(
            "lang", f"array_join(words, ' ') {side}_part", f"a {side}"
        )
        splits_df = lookup(
            splits_df, CountedFrame(counts_df, phrases.rows), ["lang", f"{side}_part"]
        )
    return (
        splits_df.groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({exact_score_sql()} AS score, cut, l, r)) AS worst"))
        .select("lang", "phrase", "a", "n", "worst.*")
    )


def exact_score_sql() -> str:
    """Return SQL that scores a split from ``a``, ``n``, ``l`` and ``r`` without bigint overflow."""
    decimal_type = "decimal(38, 0)"
    return f"(cast(a AS {decimal_type}) * n * {SCORE_SCALE}) DIV (cast(l AS {decimal_type}) * r)"


def _rank_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    ranked_df = scored_df.selectExpr(
        "*", f"row_number() {RANK_WINDOW_SQL} AS rank"
    ).filter(col("rank") <= top)
    return ranked_df.withColumn("rank", col("rank").cast("bigint"))


register_modules_by_value(__name__)
