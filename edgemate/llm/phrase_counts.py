"""Task-local counting of words and of the words adjacent to given phrases.

Each text is lower-cased (ASCII only) and split into segments at punctuation and line breaks. Words
are separated by spaces and tabs, and phrases never cross a segment boundary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgemate.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from edgemate.plans.tasks import register_modules_by_value

# Bytes that end a segment, and bytes that only end a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Lower-cases ASCII letters, and maps segment delimiters to newlines and word delimiters to spaces.
NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + WORD_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS) + b"  "
).lower()

NEIGHBOR_SCHEMA = "node long, after boolean, word string, count long"


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    For each word, ``code`` indexes the distinct ``spellings``, ``language`` indexes the distinct
    ``languages``, and ``continues`` is true if it is in the same segment as the previous word.
    """

    spellings: pa.Array
    code: np.ndarray
    languages: pa.Array
    language: np.ndarray
    continues: np.ndarray


def split_words(batch: pa.RecordBatch) -> Words:
    data, offsets = flatten_bytes(batch["text"])
    data = np.insert(data, offsets, ord("\n"))
    data = np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8)
    is_delimiter = (data == ord(" ")) | (data == ord("\n"))
    delimiter_positions = np.flatnonzero(is_delimiter)
    lengths = np.diff(delimiter_positions) - 1
    non_empty = np.flatnonzero(lengths)
    segment_ids = np.cumsum(data[delimiter_positions] == ord("\n"))[non_empty]

    words = to_binary_array(
        data[~is_delimiter], lengths_to_offsets(lengths[non_empty])
    ).view(pa.string())
    words = words.dictionary_encode()
    languages = batch["lang"].dictionary_encode()
    words_per_text = np.diff(
        delimiter_positions[non_empty].searchsorted(offsets + np.arange(len(offsets)))
    )
    language_codes = np.repeat(languages.indices.to_numpy(), words_per_text)
    continues_segment = np.diff(segment_ids, prepend=0, append=0) == 0
    word_codes = words.indices.to_numpy()
    return Words(
        words.dictionary,
        word_codes,
        languages.dictionary,
        language_codes,
        continues_segment,
    )


def count_words(words: Words) -> pa.RecordBatch:
    """Return word counts per language as ``(lang, word, count)`` rows."""
    language_codes, word_codes, counts = _count_pairs(
        words.language, words.code, len(words.spellings)
    )
    columns = {
        "lang": words.languages.take(language_codes),
        "word": words.spellings.take(word_codes),
    }
    return pa.record_batch({**columns, "count": counts})


class PhraseTrie:
    """A trie that matches the ``(node, lang, words)`` rows of ``phrases``, one level at a time.

    If given, ``vocabulary`` must contain every word in the phrases, and out-of-vocabulary words are
    not counted as neighbours.
    """

    def __init__(self, phrases: pa.Table, vocabulary: pa.Array | None = None):
        word_lists = phrases["words"].combine_chunks()
        nodes = phrases["node"].to_numpy()
        languages = phrases["lang"].combine_chunks().dictionary_encode()
        self._languages = languages.dictionary
        self._is_closed = vocabulary is not None
        self._words = vocabulary if self._is_closed else word_lists.flatten().unique()
        word_ids = _lookup_indexes(word_lists.flatten(), self._words)
        lengths = word_lists.value_lengths().to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        parents = languages.indices.to_numpy().astype(np.int64)

        # Each level holds a key per (parent, word) pair and its node id, or -1 if non-terminal.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            keys = parents[active] * len(self._words) + word_ids[starts[active] + depth]
            keys, parents[active] = np.unique(keys, return_inverse=True)
            node_ids = np.full(len(keys), -1)
            is_terminal = lengths == depth + 1
            node_ids[parents[is_terminal]] = nodes[is_terminal]
            self._levels.append((keys, node_ids))

    def count_neighbours(self, words: Words) -> Iterator[pa.RecordBatch]:
        """Count how often each word occurs ``after`` each phrase.

        A preceding word is counted only if it precedes every occurrence of the phrase.
        """
        word_ids = _lookup_indexes(words.spellings, self._words)[words.code]
        can_extend = words.continues & np.append(word_ids >= 0, False)
        can_follow = can_extend if self._is_closed else words.continues
        states = _lookup_indexes(words.languages, self._languages)[words.language]
        ends = np.flatnonzero((word_ids >= 0) & (states >= 0))
        states = states[ends]
        for depth, (keys, node_ids) in enumerate(self._levels):
            states = _lookup_indexes(
                states.astype(np.int64) * len(self._words) + word_ids[ends], keys
            )
            ends = ends[states >= 0]
            states = states[states >= 0]
            is_terminal = node_ids[states] >= 0
            match_ends = ends[is_terminal]
            match_states = states[is_terminal]
            sides = [(True, can_follow[match_ends + 1], match_ends + 1)]
            if depth:
                sides.append(
                    (False, words.continues[match_ends - depth], match_ends - depth - 1)
                )
            for is_after, has_word, positions in sides:
                codes = words.code[positions[has_word]]
                state, code, counts = _count_pairs(
                    match_states[has_word], codes, len(words.spellings)
                )
                keep = (
                    slice(None)
                    if is_after
                    else counts == np.bincount(match_states)[state]
                )
                node = node_ids[state[keep]]
                word = words.spellings.take(code[keep])
                columns = {
                    "node": node,
                    "after": np.full(len(node), is_after),
                    "word": word,
                }
                yield pa.record_batch({**columns, "count": counts[keep]})
            can_advance = can_extend[ends + 1]
            ends = ends[can_advance] + 1
            states = states[can_advance]


def _lookup_indexes(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    value_set = value_set if isinstance(value_set, pa.Array) else pa.array(value_set)
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _count_pairs(
    first: np.ndarray, second: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(
        first.astype(np.int64) * width + second, return_counts=True
    )
    return *np.divmod(pairs, max(width, 1)), counts


register_modules_by_value(__name__)
