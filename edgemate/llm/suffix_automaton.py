"""Suffix automaton (Blumer et al., 1985) with a packed transition table for vectorized parsing."""

from typing import NamedTuple

import numpy as np

from edgemate.plans.tasks import register_modules_by_value

# UTF-8 uses fewer than 254 byte values, which leaves two codes free for sentinels.
UNSEEN_BYTE_CODE = 254
EMPTY_SLOT = 255
# Two parses of the same bytes converge at their first shared phrase boundary, which almost always
# occurs within this many bytes.
WARMUP_BYTES = 96


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the substrings of a UTF-8 text of ``size`` bytes.

    ``codes`` maps each byte to its frequency rank. A state is an offset into ``slots``, and its
    transition on a code is ``slots[state + code]``, valid only if the slot's low byte equals that
    code. The remaining bytes hold the next state. ``stuck`` is the dead state, with no transitions.
    """

    size: int
    root: int
    stuck: int
    codes: np.ndarray
    slots: np.ndarray

    def count_phrases(
        self, blocks: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest matches starting in each column of bytes. An unseen byte counts as one.

        A column flagged in ``is_continuation`` starts in the previous column's end state. All
        columns are parsed speculatively in one vectorized pass from a predicted start state, and
        mispredicted columns are then reparsed sequentially.
        """
        all_codes = np.arange(EMPTY_SLOT)
        root_transitions = self.slots[self.root + all_codes]
        root_transitions[root_transitions & 255 != all_codes] = self.stuck << 8
        start_states = np.full(blocks.shape[1], self.stuck, self.slots.dtype)
        continuation_cols = np.flatnonzero(is_continuation)
        warmup_blocks = blocks[-WARMUP_BYTES:].take(continuation_cols - 1, axis=1)
        _, start_states[continuation_cols] = self._parse_all(
            warmup_blocks, start_states[continuation_cols], root_transitions
        )
        phrase_counts, end_states = self._parse_all(
            blocks, start_states, root_transitions
        )
        for col in continuation_cols[
            start_states[continuation_cols] != end_states[continuation_cols - 1]
        ]:
            while (
                col < len(start_states)
                and is_continuation[col]
                and start_states[col] != end_states[col - 1]
            ):
                start_states[col] = end_states[col - 1]
                phrase_counts[col], end_states[col] = self._parse_one(
                    blocks[:, col], int(start_states[col]), root_transitions
                )
                col += 1
        return phrase_counts

    def _parse_all(
        self, blocks: np.ndarray, states: np.ndarray, root_transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            codes = self.codes.take(row)
            transitions = self.slots.take(states + codes)
            is_mismatch = transitions.astype(np.uint8) != codes
            states = (
                np.where(is_mismatch, root_transitions.take(codes), transitions) >> 8
            )
            phrase_counts += is_mismatch
        return phrase_counts, states

    def _parse_one(
        self, block: np.ndarray, state: int, root_transitions: np.ndarray
    ) -> tuple[int, int]:
        phrase_count = 0
        for code in self.codes.take(block).tolist():
            if (transition := self.slots.item(state + code)) & 255 != code:
                phrase_count = phrase_count + 1
                transition = root_transitions.item(code)
            state = transition >> 8
        return phrase_count, state


def build_automaton(text: bytes) -> SuffixAutomaton:
    frequency = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    rank = np.argsort(np.argsort(-frequency, kind="stable"))
    codes = np.where(frequency > 0, rank, UNSEEN_BYTE_CODE).astype(np.uint8)
    transitions = [*_build_transitions(text.translate(codes.tobytes())), {}]

    # Sort states by code range and pack each state's slots directly after the previous state's.
    min_codes = np.array([min(edges, default=0) for edges in transitions])
    max_codes = np.array([max(edges, default=0) for edges in transitions])
    order = np.lexsort((max_codes, min_codes))
    offsets = np.zeros(len(transitions), np.int64)
    offsets[order[1:]] = np.cumsum(
        np.maximum(max_codes[order[:-1]] - min_codes[order[1:]] + 1, 1)
    )

    sources = np.repeat(offsets, [len(edges) for edges in transitions])
    labels = np.fromiter((code for edges in transitions for code in edges), np.int64)
    targets = np.fromiter(
        (state for edges in transitions for state in edges.values()), np.int64
    )
    slots = np.full(offsets.max() + 256, EMPTY_SLOT)
    slots[sources + labels] = offsets[targets] << 8 | labels
    compact_slots = slots.astype(np.int32) if len(slots) < 2**23 else slots
    return SuffixAutomaton(
        len(text), int(offsets[0]), int(offsets[-1]), codes, compact_slots
    )


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction. State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for code in text:
        state, last = last, len(transitions)
        transitions.append({})
        max_length.append(max_length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and code not in transitions[state]:
            transitions[state][code] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][code]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        max_length.append(max_length[state] + 1)
        suffix_link.append(suffix_link[target])
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][code] == target:
            transitions[state][code] = clone
            state = suffix_link[state]
    return transitions


register_modules_by_value(__name__)
