"""Suffix automaton (Blumer et al., 1985) that accepts exactly the substrings of a text, with greedy phrase parsing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerline.llm.arrays import concat_ranges

_SEGMENT_BYTES = 1024
_WARMUP_BYTES = 256


@dataclass(frozen=True)
class Segments:
    """String segments, sorted by descending length and stored column-wise for vectorized byte-by-byte parsing."""

    data: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    following: np.ndarray
    """Index of the next segment of the same string, or -1."""
    columns: list[np.ndarray]
    """Column i holds byte i of every segment longer than i bytes."""

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Self:
        """Split the strings in `data`, delimited by `offsets`, into segments."""
        counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
        string_indices = np.repeat(np.arange(len(counts)), counts)
        starts = (
            offsets[string_indices]
            + concat_ranges(np.zeros_like(counts), counts) * _SEGMENT_BYTES
        )
        remaining_bytes = offsets[string_indices + 1] - starts
        order = np.argsort(-remaining_bytes, kind="stable")
        next_segments = np.where(
            remaining_bytes > _SEGMENT_BYTES, np.roll(np.argsort(order), -1), -1
        )
        lengths = np.minimum(remaining_bytes[order], _SEGMENT_BYTES)
        byte_matrix = sliding_window_view(
            np.pad(data, (0, _SEGMENT_BYTES)), _SEGMENT_BYTES
        )[starts[order]].T
        column_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        columns = [
            byte_matrix[position, :count].copy()
            for position, count in enumerate(column_sizes)
        ]
        return cls(
            data,
            string_indices[order],
            starts[order],
            lengths,
            next_segments[order],
            columns,
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as (state, byte, next state) transition rows. State 0 is the start state."""

    transitions: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton incrementally. It has fewer than two states and three transitions per input byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == next_state:
                    transitions[state][byte], state = clone, suffix_links[state]
        rows = [
            (state, byte, target)
            for state, edges in enumerate(transitions)
            for byte, target in edges.items()
        ]
        return cls(np.array(rows, np.int32).reshape(-1, 3))

    def count_phrases(self, segments: Segments) -> np.ndarray:
        """Greedily parse whole strings into longest matches in the text and count the phrases starting in each segment.

        A byte absent from the text is its own phrase. Parses from different positions converge quickly, so a warm-up
        on the tail of a segment almost always predicts the next one's start state. Mispredicted segments are reparsed.
        """
        byte_codes, table = self._restarting_table()
        initial_states = np.full(
            len(segments.starts), len(table) - byte_codes.max() - 1, np.int32
        )

        def parse(
            states: np.ndarray, columns: list[np.ndarray]
        ) -> tuple[np.ndarray, np.ndarray]:
            states, phrase_counts = states.copy(), np.zeros(len(states), np.int32)
            for column in columns:
                entries = table.take(states[: len(column)] + byte_codes.take(column))
                phrase_counts[: len(column)] += entries & 1
                np.right_shift(entries, 1, out=states[: len(column)])
            return states, phrase_counts

        non_final = np.flatnonzero(segments.following >= 0)
        start_states = initial_states.copy()
        start_states[segments.following[non_final]] = parse(
            initial_states, segments.columns[-_WARMUP_BYTES:]
        )[0][non_final]
        end_states, phrase_counts = parse(start_states, segments.columns)
        table_view = memoryview(table)
        for previous in non_final[
            end_states[non_final] != start_states[segments.following[non_final]]
        ]:
            while (segment := segments.following[previous]) >= 0 and start_states[
                segment
            ] != end_states[previous]:
                state, count = int(end_states[previous]), 0
                for code in byte_codes[
                    segments.data[segments.starts[segment] :][
                        : segments.lengths[segment]
                    ]
                ].tolist():
                    state, starts_phrase = divmod(table_view[state + code], 2)
                    count += starts_phrase
                start_states[segment], end_states[segment], phrase_counts[segment] = (
                    end_states[previous],
                    state,
                    count,
                )
                previous = segment
        return phrase_counts

    def _restarting_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's column index and a flat transition table with one row per state plus a final no-match row.

        Each entry is twice the offset of the next state's row, plus 1 if the byte starts a new phrase.
        """
        states, labels, targets = self.transitions.T
        present = np.bincount(labels, minlength=256) > 0
        byte_codes = (np.cumsum(present) * present).astype(np.int32)
        width = int(present.sum()) + 1
        no_match_state = int(targets.max(initial=0)) + 1
        restart_states = np.full(width, no_match_state, np.int32)
        restart_states[byte_codes[labels[states == 0]]] = targets[states == 0]
        table = np.tile(2 * width * restart_states + 1, no_match_state + 1)
        table[states * width + byte_codes[labels]] = 2 * width * targets
        return byte_codes, table
