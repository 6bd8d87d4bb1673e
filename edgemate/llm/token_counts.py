"""Exact token counts for every prefix of a text, computed by dynamic programming.

A BPE token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair alone yields the same two tokens (Berglund and van der Merwe, 2023).
The last token of a prefix is therefore the unique token ending there that is compatible with the
last token of the prefix preceding it, and the count is that shorter prefix's count plus one.

Counts are not monotonic: "inter" can have fewer tokens than "inte". Once they are stored,
truncation and token budget queries are array lookups that need no tokenizer.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from edgemate.errors import EdgemateError
from edgemate.llm.batches import slice_batches, flatten_bytes
from edgemate.llm.documents import doc_id, text_or_empty
from edgemate.llm.tokenizer import BYTE_TO_UNICODE, PieceCache, TokenizerFile
from edgemate.plans.tasks import cache_per_worker, register_modules_by_value

PAIR_CACHE_SIZE = 2**18
NO_MERGE_RANK = float("inf")
# The pre-tokenizer keeps these intact, but splits them after the apostrophe when truncated.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Byte-level alphabet characters that represent UTF-8 continuation bytes.
UTF8_CONTINUATION_CHARS = frozenset(map(chr, BYTE_TO_UNICODE[0x80:0xC0]))


def count_prefix_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` for each row.

    ``prefix_tokens[i]`` is the token count of the first ``i`` characters of the text. The tokenizer
    must be a byte-level BPE. A special token's string counts as one token. A null text is treated
    as empty and yields ``[0]``. Each row's counts depend only on its text.
    """
    if not tokenizer.is_byte_level_bpe:
        raise EdgemateError("prefix counts need a plain byte-level BPE tokenizer")

    def create_cache() -> PieceCache:
        counter = _PrefixCounter(_MergeTable(tokenizer), tokenizer.added_tokens)
        return PieceCache(
            tokenizer, counter.word_steps, counter.text_steps, np.dtype(np.int16)
        )

    get_cache = cache_per_worker(docs.sparkSession, create_cache)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = get_cache()
        for batch in slice_batches(batches):
            deltas, offsets = cache.expand(batch["text"])
            prefix_counts = np.cumsum(
                np.insert(deltas, offsets[:-1], 0), dtype=np.int32
            )
            offsets += np.arange(len(offsets))
            prefix_counts -= np.repeat(prefix_counts[offsets[:-1]], np.diff(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(flatten_bytes(batch["text"])[1]),
                    "n_tokens": prefix_counts[offsets[1:] - 1].astype(np.int64),
                    "prefix_tokens": pa.ListArray.from_arrays(offsets, prefix_counts),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(count_tokens, schema)


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of a text truncated to at most ``max_chars`` characters."""
    return get(prefix_tokens, least(lit(max_chars), size(prefix_tokens) - 1))


def longest_prefix_within(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens.

    The result is null if ``max_tokens`` is negative.
    """
    return array_max(
        transform(
            prefix_tokens,
            lambda n_tokens, n_chars: when(n_tokens <= max_tokens, n_chars),
        )
    )


class _MergeTable:
    """The tokens that BPE encoding can produce, numbered by merge rank."""

    def __init__(self, tokenizer: TokenizerFile):
        self.numbers = {
            chr(code_point): byte for byte, code_point in enumerate(BYTE_TO_UNICODE)
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(
            json.loads(tokenizer.content)["model"]["merges"], 256
        ):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.numbers.get(left), self.numbers.get(right)
            if None not in pair and self.stay_apart(*pair):
                self.numbers[left + right] = self._merged[pair] = rank
                self._halves[rank] = pair

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo their merges in reverse rank order, checking for an earlier merge across the boundary.
        """
        rank_limit = NO_MERGE_RANK
        while self._merged.get((left, right), NO_MERGE_RANK) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # On equal ranks the leftmost merge applies first, which is the cross-boundary one.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class _PrefixCounter:
    """Computes the token count delta for each character of a piece."""

    def __init__(self, merges: _MergeTable, added_tokens_pattern: str):
        self._number_of = merges.numbers.get
        self._stay_apart = lru_cache(PAIR_CACHE_SIZE)(merges.stay_apart)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._added = re.compile(added_tokens_pattern)

    def word_steps(self, word: str) -> list[int]:
        return [after - before for before, after in pairwise(self._word_counts(word))]

    def text_steps(self, text: str) -> list[int]:
        return [after - before for before, after in pairwise(self._text_counts(text))]

    def _word_counts(self, word: str) -> list[int]:
        """Return prefix counts for one byte-level pre-token, starting with the empty prefix."""
        get_rank = self._number_of
        is_compatible = self._stay_apart
        last_tokens, counts = [0], [0]
        for stop in range(1, len(word) + 1):
            start = stop - 1
            while (token := get_rank(word[start:stop])) is None or (
                start and not is_compatible(last_tokens[start], token)
            ):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if UTF8_CONTINUATION_CHARS.isdisjoint(word):
            return counts
        return [
            n
            for n, next_char in zip(counts, word + " ")
            if next_char not in UTF8_CONTINUATION_CHARS
        ]

    def _text_counts(self, text: str) -> list[int]:
        """Return prefix counts, treating an incomplete added token as ordinary text."""
        counts, start = [0], 0
        for match in self._added.finditer(text):
            base = counts.pop()
            counts += [
                base + n for n in self._text_counts(text[start : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
            start = match.end()
        base = counts.pop()
        return counts + [base + n for n in self._ordinary_counts(text[start:])]

    def _ordinary_counts(self, text: str) -> list[int]:
        """Count per word, correcting the two cases where a prefix is pre-tokenized differently."""
        counts, base, previous_start, previous_base = [0], 0, 0, 0
        for word, (start, _) in self._split(text):
            word_counts = self._word_counts(word)
            counts += [base + n for n in word_counts[1:]]
            if word in LONG_CONTRACTIONS:
                counts[start + 2] = base + 2
            elif start and text[start].isspace():
                # The last character of a whitespace run is split off only if more text follows.
                (whitespace_run, _), *rest = self._split(
                    text[previous_start : start + 1]
                )
                if not rest:
                    counts[start + 1] = (
                        previous_base + self._word_counts(whitespace_run)[-1]
                    )
            previous_start, previous_base, base = start, base, base + word_counts[-1]
        return counts


register_modules_by_value(__name__)
