"""Align the tokens that two tokenizers, A and B, produce for the same text.

Each token is a byte interval of the text. Tokens from both tokenizers are sorted by start offset,
and a *group* ends where the next start reaches the running maximum end offset, i.e. at a shared
token boundary. Within a group, each token is *linked* to the other tokenizer's overlapping tokens.

Corpus-wide link statistics can be used to map labels, logits or embeddings from one vocabulary to
the other.

Edge cases: a text has no tokens if it is null or empty, or if either tokenizer fails to round-trip
it byte for byte after one leading space is added. Document ids are passed through, and duplicate
rows are counted separately. All id pairs tied for an A id's highest count are marked as best.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, monotonically_increasing_id

from edgemate.llm.batches import (
    to_binary_array,
    slice_batches,
    flatten_bytes,
    lengths_to_offsets,
)
from edgemate.llm.byte_tokens import (
    ByteTokenizer,
    SentencePieceModelFile,
    load_byte_tokenizer,
)
from edgemate.llm.documents import doc_id
from edgemate.llm.tokenizer import TokenizerFile
from edgemate.plans.checkpoints import store
from edgemate.plans.joins import lookup
from edgemate.plans.tasks import cache_per_worker, register_modules_by_value

MAX_BATCH_BYTES = 2 * 2**20
DETAIL_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "group_ends": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id: int, b_id: int, times: int>>",
}
# Separator after an id in ``groups``: within a side, after A's ids, after B's ids, at end of text.
SEPARATORS = ",", "|", ";", ""


def align_tokens(
    docs: DataFrame,
    a: TokenizerFile | SentencePieceModelFile,
    b: TokenizerFile | SentencePieceModelFile,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
) -> DataFrame:
    """Align the output of tokenizers ``a`` and ``b`` for each row.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the requested ``details``:

    * ``a_ids`` and ``b_ids``: the token ids of the text with a leading space added;
    * ``group_ends``: the byte offset in the text at which each group ends;
    * ``links``: the zero-based positions ``a`` and ``b`` of each pair of overlapping tokens;
    * ``groups``: the token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``;
    * ``id_pairs``: the distinct linked ``(a_id, b_id)`` pairs, with their link count in ``times``.
    """
    get_aligner = cache_per_worker(
        docs.sparkSession, lambda: _Aligner(*map(load_byte_tokenizer, (a, b)))
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = get_aligner()
        for batch in slice_batches(batches, size=MAX_BATCH_BYTES):
            columns = aligner.columns(batch["text"], details)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    base_schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
    schema = ", ".join(
        [base_schema, *(f"{name} {DETAIL_COLUMN_TYPES[name]}" for name in details)]
    )
    prefixed_text = expr("if(text <> '', concat(' ', text), '') AS text")
    return docs.select(doc_id(), prefixed_text).mapInArrow(align_batches, schema)


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Aggregate ``id_pairs`` across all rows into ``(a_id, b_id, documents, is_best)``.

    For each A id, ``is_best`` marks the B ids linked to it in the most documents.
    """
    grouped_pairs = aligned_df.select(inline("id_pairs")).groupBy("a_id", "b_id")
    counts_df = grouped_pairs.agg(expr("count(1) AS documents"))
    return counts_df.selectExpr(
        "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
    )


def rate_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with ``n_best`` and ``count_sum``, which score how common the links are.

    ``n_best`` counts the row's links whose pair is marked best by ``count_id_pairs``, and
    ``count_sum`` sums ``documents`` over all of its links. The pair counts are broadcast if small
    enough; otherwise a salted join is used.
    """
    indexed_df = store(aligned_df.withColumn("_row", monotonically_increasing_id())).df
    pair_counts = store(count_id_pairs(indexed_df))
    scores_df = (
        lookup(
            indexed_df.select("_row", inline("id_pairs")), pair_counts, ["a_id", "b_id"]
        )
        .groupBy("_row")
        .agg(
            expr("sum(if(is_best, times, 0)) AS n_best"),
            expr("sum(documents * times) AS count_sum"),
        )
    )
    result_df = indexed_df.drop("id_pairs").join(scores_df, "_row", "left").drop("_row")
    return result_df.fillna(0, ["n_best", "count_sum"])


class _Tokens(NamedTuple):
    """One tokenizer's flattened output: token ids, byte ``bounds`` and per-text token offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


class Overlaps(NamedTuple):
    """The A and B token indices of each link, in order. ``opens`` marks a group's first link."""

    a: np.ndarray
    b: np.ndarray
    opens: np.ndarray


def coalesce_intervals(a_bounds: np.ndarray, b_bounds: np.ndarray) -> Overlaps:
    """Align two tokenizations of the same bytes. Token ``i`` spans bounds ``i`` to ``i + 1``.

    The first token of a group overlaps no earlier token. Every other token overlaps exactly one,
    the other tokenizer's most recent token, and therefore produces exactly one link.
    """
    starts = np.concatenate([a_bounds[:-1], b_bounds[:-1]])
    ends = np.concatenate([a_bounds[1:], b_bounds[1:]])
    is_b = np.arange(len(starts)) >= len(a_bounds) - 1
    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.append(True, starts[order][1:] >= running_max_end[:-1])
    link_positions = np.flatnonzero(~is_group_start)
    b_indices = np.cumsum(is_b[order])[link_positions] - 1
    return Overlaps(
        link_positions - b_indices - 1, b_indices, is_group_start[link_positions - 1]
    )


class _Aligner:
    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self._tokenizers = a, b
        self._width = max(len(a.spellings), len(b.spellings))
        self._written = pa.array(
            [f"{n}{sep}" for sep in SEPARATORS for n in range(self._width)]
        )

    def columns(self, texts: pa.Array, details: Sequence[str]) -> dict[str, pa.Array]:
        a, b = self._tokens(texts)
        links = coalesce_intervals(a.bounds, b.bounds)
        group_starts = links.a[links.opens], links.b[links.opens]
        link_offsets, group_offsets = (
            idx.searchsorted(a.offsets) for idx in (links.a, group_starts[0])
        )
        row_indices = np.repeat(np.arange(len(texts)), np.diff(link_offsets))

        def build_group_ends() -> pa.Array:
            ends = a.bounds[np.append(group_starts[0], len(a.ids))[1:]]
            text_starts = np.repeat(
                a.bounds[a.offsets[:-1]] + 1, np.diff(group_offsets)
            )
            return _to_list_array(group_offsets, ends - text_starts)

        def build_links() -> pa.Array:
            positions = {
                "a": links.a - a.offsets[row_indices],
                "b": links.b - b.offsets[row_indices],
            }
            return _to_struct_list_array(link_offsets, positions)

        def build_id_pairs() -> pa.Array:
            keys = (row_indices * self._width + a.ids[links.a]) * self._width + b.ids[
                links.b
            ]
            keys, link_counts = np.unique(keys, return_counts=True)
            row_a_keys, b_ids = np.divmod(keys, self._width)
            offsets = row_a_keys.searchsorted(np.arange(len(texts) + 1) * self._width)
            pairs = {
                "a_id": row_a_keys % self._width,
                "b_id": b_ids,
                "times": link_counts,
            }
            return _to_struct_list_array(offsets, pairs)

        column_builders = {
            "a_ids": lambda: _to_list_array(a.offsets, a.ids),
            "b_ids": lambda: _to_list_array(b.offsets, b.ids),
            "group_ends": build_group_ends,
            "links": build_links,
            "groups": lambda: self._written_groups(a, b, *group_starts),
            "id_pairs": build_id_pairs,
        }
        sizes = map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets))
        counts = dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes, strict=True))
        return counts | {name: column_builders[name]() for name in details}

    def _tokens(self, texts: pa.Array) -> Iterator[_Tokens]:
        """Yield A's tokens, then B's, for the texts that round-trip through both tokenizers."""
        tokenizations = []
        is_lossless = np.ones(len(texts), bool)
        for tokenizer in self._tokenizers:
            ids, offsets = tokenizer.encode(texts)
            decoded, bounds = flatten_bytes(tokenizer.spellings.take(ids))
            is_equal = pc.equal(
                to_binary_array(decoded, bounds[offsets]), texts.cast(pa.binary())
            )
            is_lossless &= is_equal.to_numpy(zero_copy_only=False)
            tokenizations.append(_Tokens(ids, bounds, offsets))
        for tokens in tokenizations:
            if not is_lossless.all():
                counts = np.diff(tokens.offsets)
                keep_mask = np.repeat(is_lossless, counts)
                bounds = lengths_to_offsets(np.diff(tokens.bounds)[keep_mask])
                tokens = _Tokens(
                    tokens.ids[keep_mask],
                    bounds,
                    lengths_to_offsets(counts * is_lossless),
                )
            yield tokens

    def _written_groups(
        self, a: _Tokens, b: _Tokens, a_starts: np.ndarray, b_starts: np.ndarray
    ) -> pa.Array:
        group_sizes = np.diff(a_starts, append=len(a.ids)), np.diff(
            b_starts, append=len(b.ids)
        )
        run_lengths = np.stack(group_sizes, axis=1).ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = a.ids, b.ids
        run_ends = np.cumsum(run_lengths) - 1
        offsets = a.offsets + b.offsets
        for end_positions in (run_ends, run_ends[1::2], np.unique(offsets)[1:] - 1):
            lookup_indices[end_positions] += self._width
        data, bounds = flatten_bytes(self._written.take(lookup_indices))
        return to_binary_array(data, bounds[offsets]).view(pa.string())


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _to_struct_list_array(
    offsets: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.Array:
    columns = [values.astype(np.int32) for values in fields.values()]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, list(fields))
    )


register_modules_by_value(__name__)
