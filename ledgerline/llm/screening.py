"""Prefilters, in batches, matches that cannot be part of a passage. Most are common phrases, and alignment is slow.

Two texts need at least one edit per word outside their longest common subsequence (LCS). This lower bound is computed
for the 64 words on each side of every match with a vectorised bit-parallel LCS, using one machine word per side
(Crochemore et al., 2001). A side may extend into the next text in its array, which can only cause false positives.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerline.llm.chaining import TOLERANCE, max_core_words

_SIDE_WORDS = 64
_BATCH_MATCHES = 1024


def may_be_in_passage(
    matches: np.ndarray,
    text: np.ndarray,
    source: np.ndarray,
    min_words: int,
    max_edit_rate: float,
    max_gap: int,
) -> np.ndarray:
    """Return a mask over (start, source start, length) rows that is false only if no passage can contain the match."""
    text_windows, source_windows = (
        sliding_window_view(
            np.pad(words.astype(np.uint16), _SIDE_WORDS, constant_values=pad_value),
            _SIDE_WORDS,
        )
        for pad_value, words in enumerate((text, source))
    )
    budget = max_edit_rate * max_core_words(min_words, max_gap) + TOLERANCE
    prefix_lengths = np.arange(_SIDE_WORDS + 1)[:, None]
    is_candidate = np.empty(len(matches), bool)
    for batch_start in range(0, len(matches), _BATCH_MATCHES):
        batch = slice(batch_start, batch_start + _BATCH_MATCHES)
        starts, source_starts, lengths = matches[batch].T
        left_edits = _min_edits(
            text_windows[starts, ::-1], source_windows[source_starts, ::-1]
        )
        right_edits = _min_edits(
            text_windows[starts + lengths + _SIDE_WORDS],
            source_windows[source_starts + lengths + _SIDE_WORDS],
        )
        suffix_max = np.maximum.accumulate(
            (max_edit_rate * prefix_lengths - right_edits)[::-1]
        )[::-1]
        right_scores = np.take_along_axis(
            suffix_max, np.clip(min_words - lengths - prefix_lengths, 0, _SIDE_WORDS), 0
        )
        best_scores = (max_edit_rate * prefix_lengths - left_edits + right_scores).max(
            axis=0
        ) + max_edit_rate * lengths
        is_candidate[batch] = (best_scores >= -TOLERANCE) | (
            np.minimum(left_edits[-1], right_edits[-1]) <= budget
        )
    return is_candidate


def _min_edits(text_windows: np.ndarray, source_windows: np.ndarray) -> np.ndarray:
    """Return lower bounds on edit distance, with one row per prefix length and one column per pair of windows."""
    state = ~np.zeros(len(text_windows), np.uint64)
    edits = np.zeros((_SIDE_WORDS + 1, len(text_windows)), np.uint8)
    for i in range(_SIDE_WORDS):
        match_bits = state & np.packbits(
            source_windows == text_windows[:, i, None], bitorder="little"
        ).view("<u8")
        state = (state + match_bits) | (state - match_bits)
        edits[i + 1] = np.bitwise_count(state << (_SIDE_WORDS - 1 - i))
    return edits
