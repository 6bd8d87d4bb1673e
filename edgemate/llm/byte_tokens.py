"""Tokenizers seen as ways to cut bytes: the ids of texts, and the bytes that each id stands for.

Both kinds get texts that open with a space, which is how a SentencePiece model sees every text.
The strings of special tokens are plain text.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from edgemate.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from edgemate.llm.tokenizer import BYTE_TO_UNICODE, PieceCache, TokenizerFile
from edgemate.plans.tasks import register_modules_by_value

# How a SentencePiece vocabulary writes a space.
SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class SentencePieceModelFile:
    """A SentencePiece model. Tasks get its content from here, and need not see the file."""

    content: bytes


class ByteTokenizer(NamedTuple):
    """``encode`` gives the ids of texts end to end, with offsets. ``spellings`` are by id."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    spellings: pa.Array


def read_piece_model(name: str, folder: str | None = None) -> SentencePieceModelFile:
    """Read a model from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return SentencePieceModelFile(
        Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
    )


def load_byte_tokenizer(
    source: TokenizerFile | SentencePieceModelFile,
) -> ByteTokenizer:
    """For use in a task."""
    return (
        _load_sentencepiece_tokenizer(source)
        if isinstance(source.content, bytes)
        else _load_byte_level_tokenizer(source)
    )


def _load_byte_level_tokenizer(source: TokenizerFile) -> ByteTokenizer:
    tokenizer = source.load()
    tokenizer.encode_special_tokens = True
    merge = tokenizer.model.tokenize
    memo = PieceCache(
        source,
        lambda word: [token.id for token in merge(word)],
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        np.dtype(np.int32),
    )
    byte_of = {
        chr(letter): bytes([byte]) for byte, letter in enumerate(BYTE_TO_UNICODE)
    }
    spellings = [b""] * source.id_count
    for entry, number in tokenizer.get_vocab().items():
        spellings[number] = b"".join(
            byte_of.get(letter) or letter.encode() for letter in entry
        )
    return ByteTokenizer(memo.expand, pa.array(spellings, pa.large_binary()))


def _load_sentencepiece_tokenizer(source: SentencePieceModelFile) -> ByteTokenizer:
    """Each distinct word is encoded once, provided that no piece reaches into the next word."""
    model = SentencePieceProcessor(model_proto=source.content)

    def spelling(number: int) -> bytes:
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    spellings = [*map(spelling, range(model.get_piece_size()))]
    keeps_words_apart = not any(re.search(b"[^ ] ", each) for each in spellings)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_cut[1:-1] = is_space[1:] & ~is_space[:-1] & keeps_words_apart
        # The model adds its space only to a word, so a last lone space stays with the one before.
        is_cut[text_offsets[1:] - 1] = False
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).view(pa.string()).dictionary_encode()
        encoded = model.encode(
            [word[1:] for word in words.dictionary.to_pylist()], num_threads=1
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32)
        ids = pa.LargeListArray.from_arrays(offsets, flat).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[cuts.searchsorted(text_offsets)],
        )

    return ByteTokenizer(encode, pa.array(spellings, pa.large_binary()))


register_modules_by_value(__name__)
