"""Training corpus vocabulary: exact word counts and the mapping from words to network symbols.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most
frequent words get dedicated symbols. The rest are hashed by suffix into shared symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    octet_length,
)

from edgemate.llm.batches import (
    to_binary_array,
    slice_batches,
    flatten_bytes,
    lengths_to_offsets,
)
from edgemate.llm.documents import doc_id, text_or_empty
from edgemate.llm.gru import Gru
from edgemate.plans.checkpoints import store
from edgemate.plans.tasks import register_modules_by_value

# Uppercase, so it cannot collide with a lowercased word.
END_WORD = "END"
SYMBOL_DTYPE = np.dtype("<u2")
MAX_BATCH_BYTES = 8 * 2**20
SLICES_PER_COUNT = 8
MAX_FREQUENT_WORD_BYTES = 64
SUFFIX_BYTES = 3


class Tokens(NamedTuple):
    """Dictionary-encoded tokens of concatenated texts.

    ``numbers`` are indices into the distinct ``words``, and ``offsets`` mark each text's start.
    """

    words: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The subset of the vocabulary that every task holds in memory.

    ``words`` holds the end token and then the frequent words in descending order of ``counts``.
    The first ``own_symbols`` entries have dedicated symbols. ``mass`` is, for each symbol, the sum
    of ``count + 1`` over its words, plus 1 for out-of-vocabulary words if the symbol is shared.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    mass: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        rank = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        shared_ids = self.own_symbols + _hash_suffixes(words) % (
            len(self.mass) - self.own_symbols
        )
        symbols = np.where((rank >= 0) & (rank < self.own_symbols), rank, shared_ids)
        return symbols.astype(SYMBOL_DTYPE), np.where(rank >= 0, self.counts[rank], 0)


@dataclass(frozen=True)
class Vocabulary:
    """A ``(word, count)`` table covering ``size`` distinct words and ``tokens`` total tokens."""

    counts: DataFrame
    size: int
    tokens: int
    lexicon: Lexicon


def tokenize(texts: pa.Array) -> Tokens:
    lowercased = pc.ascii_lower(texts.cast(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, END_WORD, " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    encoded = token_lists.flatten().dictionary_encode()
    lengths = token_lists.value_lengths().to_numpy()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def count_vocabulary(
    docs: DataFrame, symbols: int = Gru().symbols, frequent_words: int = 2**18
) -> Vocabulary:
    """Count every token in ``docs``. Half of the ``symbols`` are dedicated and half are shared.

    The lexicon holds the end token plus at most ``frequent_words`` words of up to 64 bytes each.
    The rest of the vocabulary stays in a DataFrame that is joined during scoring.
    """
    num_dedicated = symbols // 2
    num_shared = symbols - symbols // 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, size=MAX_BATCH_BYTES)
        for partial_counts in batched(map(_count_words, slices), SLICES_PER_COUNT):
            grouped = pa.concat_tables(partial_counts).group_by(
                "word", use_threads=False
            )
            counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            for batch in counts.to_batches():
                suffix_buckets = _hash_suffixes(batch["word"]) % num_shared
                yield batch.append_column("ending", pa.array(suffix_buckets))

    word_counts = store(
        docs.select(text_or_empty())
        .mapInArrow(count_partition, "word string, count long, ending long")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count")),
        tokens="coalesce(sum(count), 0)",
        ends=f"coalesce(sum(if(word = '{END_WORD}', count, 0)), 0)",
    )
    words = word_counts.df.filter(col("word") != END_WORD)
    top_words = _most_frequent(words, frequent_words)
    counts = np.concatenate(
        [[word_counts.totals["ends"]], top_words["count"].to_numpy()]
    )

    mass = np.ones(symbols)
    for suffix_bucket, total in (
        words.groupBy("ending").agg(F.sum(col("count") + 1)).collect()
    ):
        mass[num_dedicated + suffix_bucket] += total
    mass[: min(num_dedicated, len(counts))] += counts[:num_dedicated]
    np.subtract.at(
        mass,
        num_dedicated + top_words["ending"].to_numpy()[: num_dedicated - 1],
        counts[1:num_dedicated] + 1,
    )

    lexicon_words = pa.chunked_array(
        [[END_WORD], *top_words["word"].cast(pa.string()).chunks]
    )
    lexicon = Lexicon(lexicon_words.combine_chunks(), counts, num_dedicated, mass)
    return Vocabulary(
        word_counts.df.drop("ending"),
        word_counts.rows,
        word_counts.totals["tokens"],
        lexicon,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``docs`` for training and scoring, and checkpoint the result.

    Each row has ``doc_id``, ``n_tokens``, ``symbols``, the lexicon statistics needed for scoring,
    and the ``rare`` words whose counts are not in the lexicon.
    """
    lexicon = vocabulary.lexicon

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=MAX_BATCH_BYTES):
            columns = _encoded_columns(tokenize(batch["text"]), lexicon)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = (
        "doc_id long, n_tokens long, symbols binary, known long, log_counts double, "
        "log_mass double, rare array<struct<word: string, times: long>>"
    )
    encoded_df = docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode_batches, schema
    )
    return store(encoded_df.withColumn("row", monotonically_increasing_id())).df


def _encoded_columns(tokens: Tokens, lexicon: Lexicon) -> dict:
    words, word_ids, offsets = tokens
    symbols, counts = lexicon.look_up(words)
    token_symbols = symbols.take(word_ids)
    rare_positions = np.flatnonzero((counts == 0).take(word_ids))
    rare_per_doc = np.diff(rare_positions.searchsorted(offsets))
    doc_indices = np.repeat(np.arange(len(rare_per_doc)), rare_per_doc)
    doc_word_keys, term_freqs = np.unique(
        doc_indices * len(words) + word_ids[rare_positions], return_counts=True
    )
    rare_words = pa.StructArray.from_arrays(
        [words.take(doc_word_keys % len(words)), term_freqs], ["word", "times"]
    )
    rare_offsets = doc_word_keys.searchsorted(np.arange(len(offsets)) * len(words))
    return {
        "n_tokens": np.diff(offsets),
        "symbols": to_binary_array(token_symbols, offsets),
        "known": np.diff(offsets) - rare_per_doc,
        "log_counts": np.add.reduceat(
            np.log10(counts + 1).take(word_ids), offsets[:-1]
        ),
        "log_mass": np.add.reduceat(
            np.log10(lexicon.mass).take(token_symbols), offsets[:-1]
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
    }


def _count_words(batch: pa.RecordBatch) -> pa.Table:
    words, word_ids, _ = tokenize(batch["text"])
    return pa.table({"word": words, "count": np.bincount(word_ids)})


def _most_frequent(words: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count, dropping ties that straddle the limit."""
    words = words.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = (
        words.groupBy("count").agg(count("*")).orderBy(desc("count")).take(limit + 1)
    )
    within_limit = np.cumsum([num_words for _, num_words in histogram]) <= limit
    cutoff = 0 if within_limit.all() else histogram[within_limit.sum()][0]
    top_words = words.filter(col("count") > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    # Multiplicative hashing by the golden ratio.
    return suffixes * 0x9E3779B1 % 2**32 >> 16


register_modules_by_value(__name__)
