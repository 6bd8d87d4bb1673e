"""Document scoring with a GRU language model trained on the full corpus.

The steps are ``count_vocabulary``, ``encode_documents``, ``train_language_model`` and
``score_documents``.

The network predicts the next symbol. When several words map to one symbol, its probability is
split in proportion to their smoothed counts, so the model is a distribution over the full
vocabulary regardless of its size.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each round trains model
replicas in parallel and averages their weights. A seeded hash assigns each document to one replica
in one round and sets its sort order. Every replica follows the same increasing batch size schedule,
so the weights do not depend on the input partitioning or the Arrow batch size.

Edge cases: null text is treated as empty, and empty text consists of just the end token. Duplicate
rows are trained on and scored once per occurrence, and ids are used only in the hash. Without
training data, all symbols are equally likely.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, log10, pmod, xxhash64

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.llm.batches import slice_batches, flatten_bytes
from edgemate.llm.gru import Adam, Gru
from edgemate.llm.vocabulary import SYMBOL_DTYPE, Vocabulary
from edgemate.plans.checkpoints import CountedFrame
from edgemate.plans.joins import shuffle_lookup, with_shuffle_hint
from edgemate.plans.tasks import register_modules_by_value

# The cumulative number of training documents grows by this factor each round. Early rounds are
# short so that the replicas learn a shared hidden representation before they diverge.
ROUND_GROWTH = 4
# Number of tasks that pre-aggregate replica weights. Only their partial sums reach the driver.
MIXING_TASKS = 16
# Weights are summed as fixed-point integers so that the result is independent of summation order.
FIXED_POINT_SCALE = 2**40
# Number of updates at each batch size in the schedule. Any further updates use the last size.
UPDATES_PER_WIDTH = 64
SYMBOL_BYTES = 32 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    network: Gru
    weights: np.ndarray
    vocabulary: Vocabulary


def train_language_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    network: Gru = Gru(),
    rounds: int = 3,
    tokens_per_copy: int = 2**21,
    batch_sizes: Sequence[int] = (16, 32, 64, 128, 256, 512),
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a language model on every token in the corpus.

    Args:
        encoded: output of ``encode_documents`` for the corpus that ``vocabulary`` was built from.
        network: its ``classes`` determines the number of symbols, which must match the vocabulary.
        tokens_per_copy: maximum average tokens per replica, which sets each round's replica count.
        batch_sizes: batch size schedule, as the number of parallel sequences at each stage.
    """
    weights = network.initial_weights(vocabulary.lexicon.mass, seed)
    n_buckets = ROUND_GROWTH ** (rounds - 1)
    hashed = encoded.select(
        xxhash64(lit(seed), "doc_id", "symbols").alias("draw"), "symbols"
    )
    for start, stop in pairwise([0, *(ROUND_GROWTH**i for i in range(rounds))]):
        n_replicas = (
            vocabulary.tokens * (stop - start) // (n_buckets * tokens_per_copy) + 1
        )
        shards = (
            hashed.filter(pmod("draw", lit(n_buckets)).between(start, stop - 1))
            .repartitionById(n_replicas, pmod(F.hash("draw"), lit(n_replicas)))
            .sortWithinPartitions("draw", "symbols")
        )
        weights = _train_round(
            shards, network, weights, batch_sizes, max(vocabulary.tokens, 1)
        )
    return LanguageModel(network, weights, vocabulary)


def score_documents(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row with the language model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``encoded`` must come from ``encode_documents`` with the model's vocabulary. ``score`` is the
    log10 probability of the full text, and ``base_score`` is the same under an add-one smoothed
    unigram model of the training tokens. ``n_known`` counts the tokens seen in training.
    """
    network = model.network
    weights = model.weights
    vocabulary = model.vocabulary

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols", SYMBOL_BYTES):
            log_probs = network.log_likelihoods(
                weights, *_to_symbol_stream(batch)
            ) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(log_probs)
            )

    schema = encoded.drop("rare", "symbols").schema.add("log_symbols", "double")
    scored = encoded.drop("rare").mapInArrow(score_batches, schema)
    counts = CountedFrame(vocabulary.counts, vocabulary.size)
    rare_word_stats = (
        shuffle_lookup(
            encoded.select("row", inline("rare")), with_shuffle_hint(counts), ["word"]
        )
        .groupBy("row")
        .agg(
            F.sum("times").alias("rare_known"),
            F.sum(col("times") * log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0))
    log_total = math.log10(vocabulary.tokens + vocabulary.size + 1)
    return (
        scored.join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (col("log_symbols") + log_counts - col("log_mass")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )


def _to_symbol_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["symbols"])
    return data.view(SYMBOL_DTYPE), offsets // SYMBOL_DTYPE.itemsize


def _iter_training_segments(
    streams: Iterable[np.ndarray], batch_sizes: Sequence[int], window: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Rechunk a replica's symbols into ``(segment, batch_size)`` pairs that follow the schedule."""
    schedule = iter(batch_sizes)
    pending = np.zeros(0, SYMBOL_DTYPE)
    batch_size = next(schedule)
    for stream in streams:
        pending = np.concatenate([pending, stream])
        while len(pending) >= (segment_size := batch_size * window * UPDATES_PER_WIDTH):
            yield pending[:segment_size], batch_size
            pending = pending[segment_size:]
            batch_size = next(schedule, batch_size)
    if len(pending):
        yield pending, batch_size


def _train_round(
    shards: DataFrame,
    network: Gru,
    weights: np.ndarray,
    batch_sizes: Sequence[int],
    corpus_tokens: int,
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""
    scale_per_token = FIXED_POINT_SCALE / corpus_tokens

    def to_record_batch(tokens: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"tokens": [tokens], "total": [total.astype(np.int64).tobytes()]}
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer, tokens = Adam(weights), 0
        for stream, batch_size in _iter_training_segments(
            (_to_symbol_stream(batch)[0] for batch in batches),
            batch_sizes,
            network.window,
        ):
            network.train(optimizer, stream, batch_size)
            tokens += len(stream)
        yield to_record_batch(
            tokens, tokens * scale_per_token * optimizer.weights.astype(np.float64)
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = 0
        total = np.zeros(len(weights), np.int64)
        for batch in batches:
            tokens += sum(batch["tokens"].to_pylist())
            total += sum(
                np.frombuffer(blob.as_buffer(), np.int64) for blob in batch["total"]
            )
        if tokens:
            yield to_record_batch(tokens, total)

    schema = "tokens long, total binary"
    replicas = shards.mapInArrow(train_partition, schema).repartition(MIXING_TASKS)
    partial_sums = replicas.mapInArrow(sum_partition, schema).collect()
    if not (tokens := sum(row.tokens for row in partial_sums)):
        return weights
    total = sum(np.frombuffer(row.total, np.int64) for row in partial_sums)
    return (total / (tokens * scale_per_token)).astype(np.float32)


register_modules_by_value(__name__)
