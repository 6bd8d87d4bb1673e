"""Tokenization with the ``tokenizers`` library, cached per distinct word on each worker.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
resulting boundaries. Texts are therefore split into *pieces* at guaranteed boundaries, each
distinct piece is encoded once, and the ids are gathered as arrays. The result is identical to
encoding the full text. For other tokenizer types, each text is encoded without splitting.
"""

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from edgemate.llm.batches import to_binary_array, flatten_bytes
from edgemate.plans.tasks import register_modules_by_value

MEMO_BYTES = 48 * 2**20
NEVER_MATCH_PATTERN = r"\A(?!)"

# Latin and Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
BYTE_TO_UNICODE[UNPRINTABLE_BYTES] = 256 + np.arange(len(UNPRINTABLE_BYTES))

# ASCII character classes used to find pre-tokenizer boundaries that hold in any context.
OTHER, SPACE, LETTER, PUNCTUATION = range(4)
BYTE_KINDS = np.full(256, OTHER, np.uint8)
BYTE_KINDS[list(b" \t\n\r")] = SPACE
BYTE_KINDS[list(string.ascii_letters.encode())] = LETTER
BYTE_KINDS[list(string.punctuation.encode())] = PUNCTUATION


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, so that tasks do not need access to the file.

    ``added_tokens`` is a regex that matches special token strings the same way the library does.
    """

    content: str
    id_count: int
    added_tokens: str
    is_byte_level_bpe: bool

    def id_type(self, end_id: int) -> np.dtype:
        """Return ``uint16`` if it fits every id, including ``end_id``, and ``uint32`` otherwise."""
        return np.dtype("<u2" if max(self.id_count - 1, end_id) < 2**16 else "<u4")

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> TokenizerFile:
    """Read a tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    content = Path(
        tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), name
    ).read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_byte_level_bpe = (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and not any(
            map(config["model"].get, ("dropout", "ignore_merges", "end_of_word_suffix"))
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    id_count = max(Tokenizer.from_str(content).get_vocab().values()) + 1
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    pattern = "|".join(map(re.escape, longest_first)) or NEVER_MATCH_PATTERN
    return TokenizerFile(content, id_count, pattern, is_byte_level_bpe)


class PieceCache:
    """Maps texts to integer sequences piece by piece, using a size-bounded cache.

    ``word_fn`` computes the values for a plain word, given in the byte-level alphabet, and
    ``text_fn`` computes them for any other piece.
    """

    def __init__(
        self,
        source: TokenizerFile,
        word_fn: Callable[[str], Sequence[int]],
        text_fn: Callable[[str], Sequence[int]],
        dtype: np.dtype,
    ):
        self._source = source
        self._of_word = word_fn
        self._of_text = text_fn
        self._pieces = pa.array([], pa.string())
        self._numbers = pa.array([], pa.list_(pa.from_numpy_dtype(dtype)))

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all texts and each text's offset into them."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        pieces = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        values = self._look_up(pieces.dictionary).take(pieces.indices)
        offsets = values.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return values.flatten().to_numpy(), offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries.

        Split before whitespace, between a letter and punctuation, and after a single newline.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._source.is_byte_level_bpe:
            char_classes = BYTE_KINDS.take(data)
            # Non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
            maybe_space = char_classes == SPACE
            maybe_space[1:] |= data[:-1] == 0xC2
            maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
            is_boundary[1:-1] = ~maybe_space[:-1] & (char_classes[1:] == SPACE)
            is_boundary[1:-1] |= (char_classes[:-1] == LETTER) & (
                char_classes[1:] == PUNCTUATION
            )
            is_boundary[1:-1] |= (
                is_boundary[:-2]
                & (data[:-1] == ord("\n"))
                & (char_classes[1:] == LETTER)
            )
            added_tokens_pattern = re.compile(self._source.added_tokens.encode())
            for start, stop in pairwise(text_offsets.tolist()):
                for match in added_tokens_pattern.finditer(data, start, stop):
                    is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._numbers.nbytes > MEMO_BYTES:
            self._pieces, self._numbers = self._pieces[:0], self._numbers[:0]
        # Build the hash table on the smaller side (this batch) and probe it with the cached pieces.
        matches = pc.index_in(self._pieces, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain_word = np.asarray(
            pc.match_substring_regex(distinct.take(misses), PLAIN_WORD_PATTERN), bool
        )
        is_plain_word &= self._source.is_byte_level_bpe
        words = distinct.take(misses[is_plain_word])
        other_pieces = distinct.take(misses[~is_plain_word])
        values, offsets = [], [0]
        word_values = map(self._of_word, to_byte_level_strings(words))
        for piece_values in chain(
            word_values, map(self._of_text, other_pieces.to_pylist())
        ):
            values += piece_values
            offsets.append(len(values))
        new_entries = pa.ListArray.from_arrays(
            offsets, pa.array(values, self._numbers.type.value_type)
        )
        insert_order = np.concatenate([misses[is_plain_word], misses[~is_plain_word]])
        cache_indices[insert_order] = len(self._pieces) + np.arange(len(insert_order))
        self._pieces = pa.concat_arrays([self._pieces, words, other_pieces])
        self._numbers = pa.concat_arrays([self._numbers, new_entries])
        return self._numbers.take(cache_indices)


def to_byte_level_strings(texts: pa.Array) -> list[str]:
    """Convert each text's UTF-8 bytes to a string in the byte-level alphabet."""
    data, offsets = flatten_bytes(texts)
    delimited = np.insert(BYTE_TO_UNICODE.take(data), offsets[1:], ord(" "))
    return delimited.tobytes().decode("utf-16-le").split(" ")[:-1]


def document_encoder(
    source: TokenizerFile, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a task-side encoder that returns ids and offsets, appending ``end_id`` to each text."""
    tokenizer = source.load()
    tokenize_word = tokenizer.model.tokenize
    cache = PieceCache(
        source,
        lambda word: [token.id for token in tokenize_word(word)],
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        source.id_type(end_id),
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = cache.expand(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


register_modules_by_value(__name__)
