"""Packing of documents into training sequences that each hold a target mixture of sources.

Each source is a token queue with its documents in a seeded random order. Deficit round-robin
interleaves the queues, filling a window in one or a few rounds, and the resulting stream is split
into windows. Only the last window can be partially filled.

One prefix sum gives each document's offset in its queue, and a second gives the positions of its
pieces in the stream. Quanta and deficits are kept in a table, so scheduling works the same for any
number of sources and the result does not depend on partitioning. Each queue's initial deficit is a
seeded fraction of a packet, so that small sources do not all emit in the same round.

Edge cases: a null text is treated as empty and packed as just the end id. A null source is treated
as a source with no explicit share. Duplicate rows are each packed.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.llm.batches import (
    to_binary_array,
    slice_batches,
    flatten_bytes,
    expand_ranges,
)
from edgemate.llm.documents import doc_id, text_or_empty
from edgemate.llm.round_robin import interleave
from edgemate.llm.tokenizer import TokenizerFile, document_encoder
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import lookup
from edgemate.plans.literals import create_report_table
from edgemate.plans.scans import with_prefix_sums
from edgemate.plans.tasks import cache_per_worker, register_modules_by_value

# Share for unlisted sources when the explicit shares sum to 1. They emit almost no tokens until the
# listed sources are exhausted.
MIN_SHARE = 2.0**-26
# Maximum packets per round; a window is filled in as many rounds as this requires. A window
# boundary can split a turn, so smaller packets give a finer mixture only if turns get shorter too.
PACKETS_PER_ROUND = 128
PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    packet: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces assigned to sequences.

    Args:
        docs: a DataFrame with ``doc_id``, ``text`` and ``source`` columns.
        shares: the target fraction of a window for each listed source. Unlisted sources split the
            remainder in proportion to their sizes. By default, each source gets its share of the
            corpus, so that all queues last until the end.
        packet: a queue emits multiples of this many tokens, accumulating deficit until it can.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token
    ``ids`` as little-endian ``uint32`` binary.
    """
    if not 1 <= packet <= window:
        raise ValueError("packet must be from 1 to the size of the window")
    if shares and (min(shares.values()) <= 0 or round(sum(shares.values()), 9) > 1):
        raise ValueError("shares must be positive and add up to at most 1")
    encoded = store(
        _encode_documents(docs, tokenizer, end_id, seed),
        tokens="coalesce(sum(n_tokens), 0)",
    )
    turns = (
        interleave(
            _build_source_queues(encoded, shares or {}, window, packet, seed), packet
        )
        .groupBy("row")
        .agg(sort_array(collect_list(struct("start", "position"))).alias("turns"))
    )
    id_type = tokenizer.id_type(end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _pieces(batch, window, id_type)

    return (
        encoded.df.drop("draw", "n_tokens")
        .join(turns, "row")
        .mapInArrow(split_documents, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, piece ``offsets`` and token ``ids`` for each sequence.

    ``ids`` is padded to ``window`` with ``pad_id``, unless its length is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("offsets"),
            rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def _encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, seed: int
) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: document_encoder(tokenizer, end_id)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches):
            ids, offsets = encoder(batch["text"])
            batch = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield batch.append_column("ids", to_binary_array(ids, offsets))

    return (
        docs.select(doc_id(), col("source").cast("string"), text_or_empty())
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "source", "text"))
        .mapInArrow(
            encode, "doc_id long, source string, draw long, n_tokens long, ids binary"
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _build_source_queues(
    encoded: CountedFrame,
    shares: Mapping[str, float],
    window: int,
    packet: int,
    seed: int,
) -> DataFrame:
    """Return the documents as token ranges for ``interleave``.

    A queue's id is the number of tokens that precede it. The source is wrapped in a struct to make
    it a null-safe join key.
    """
    doc_sizes = encoded.df.selectExpr(
        "row", "struct(source) AS owner", "draw", "n_tokens"
    )
    doc_offsets = store(
        with_prefix_sums(doc_sizes, ["owner", "draw", "row"], before="n_tokens")
    ).df
    shares_df = create_report_table(
        doc_sizes.sparkSession, list(shares.items()), "name string, share double"
    )
    queues = store(
        doc_offsets.groupBy("owner")
        .agg(F.min("before").alias("queue"), F.sum("n_tokens").alias("length"))
        .join(broadcast(shares_df), col("owner.source") == col("name"), "left"),
        shares="coalesce(sum(share), 0)",
        unnamed="greatest(sum(if(share IS NULL, length, 0)), 1)",
    )
    share_per_token = (
        max(1 - queues.totals["shares"], MIN_SHARE) / queues.totals["unnamed"]
    )
    tokens_per_round = window / math.ceil(window / (PACKETS_PER_ROUND * packet))
    # Single precision absorbs rounding error, so a 0.3 share of 200 is exactly 60 tokens.
    quantum = (
        coalesce("share", col("length") * share_per_token) * tokens_per_round
    ).cast("float")
    deficit = pmod(xxhash64(lit(seed), "owner"), lit(2**16)) / 2**16 * packet
    rates = queues.df.select(
        "owner", "queue", quantum.alias("quantum"), deficit.alias("deficit")
    )
    queued_docs = lookup(doc_offsets, CountedFrame(rates, queues.rows), ["owner"])
    return queued_docs.withColumn("place", col("before") - col("queue"))


def _pieces(batch: pa.RecordBatch, window: int, id_type: np.dtype) -> pa.RecordBatch:
    """Split documents at window boundaries and wherever another queue's tokens are interleaved."""
    data, offsets = flatten_bytes(batch["ids"])
    ids = data.view(id_type).astype("<u4")
    offsets = offsets // id_type.itemsize
    doc_tokens = np.diff(offsets)
    turns = batch["turns"]
    doc_indexes = np.repeat(np.arange(len(batch)), turns.value_lengths().to_numpy())
    starts, stream_starts = (field.to_numpy() for field in turns.flatten().flatten())
    is_run_start = (starts == 0) | (np.diff(stream_starts - starts, prepend=0) != 0)
    doc_indexes = doc_indexes[is_run_start]
    starts = starts[is_run_start]
    stream_starts = stream_starts[is_run_start]
    lengths = np.diff(offsets[doc_indexes] + starts, append=len(ids))

    first_sequence = stream_starts // window
    runs, sequence_ids = expand_ranges(
        first_sequence, (stream_starts + lengths - 1) // window - first_sequence + 1
    )
    positions = np.maximum(sequence_ids * window, stream_starts[runs])
    doc_indexes = doc_indexes[runs]
    starts = (starts - stream_starts)[runs] + positions
    bounds = np.append(offsets[doc_indexes] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indexes),
            "source": batch["source"].take(doc_indexes),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indexes],
            "sequence_id": sequence_ids,
            "offset": positions % window,
            "ids": to_binary_array(ids, bounds),
        }
    )


register_modules_by_value(__name__)
