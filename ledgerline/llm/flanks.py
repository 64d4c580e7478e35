"""Encodes a seed's context as a 16-byte fingerprint, so occurrences can be compared without their source text.

A *flank* stores one byte for each of the eight words on one side of a seed, with the nearest word in the lowest byte.
Each byte holds six bits of the word's hash, so collisions can cause false positives but never false negatives.
"""

from typing import NamedTuple

import numpy as np

from ledgerline.llm.arrays import GOLDEN_GAMMA, offsets_to_row_indices, mix64
from ledgerline.llm.words import Words

FLANK_WORDS = 8


class CoreCriteria(NamedTuple):
    """The seed length and numbers of matching flank words guaranteed in the least-edited region of a passage."""

    seed_words: int
    past_one_edit: int
    past_two_edits: int

    def gapped_keys(self, flanks: np.ndarray) -> np.ndarray:
        """Return one key column per single-word deletion. Flanks that match within one edit share at least one key."""
        masks = np.array(
            [256**num_words - 1 for num_words in range(self.past_one_edit + 1)],
            np.uint64,
        )
        return (flanks[:, None] & masks) | (
            flanks[:, None] >> np.uint64(8) & ~masks & masks[-1]
        )


def count_flank_matches(
    flanks: list[np.ndarray], other_flanks: list[np.ndarray]
) -> np.ndarray:
    """Return the maximum number of matching words across both flanks, allowing two edits in total."""
    before, after = (
        _max_matches_by_edits(flank, other.view(np.int64), 2)
        for flank, other in zip(flanks, other_flanks)
    )
    return np.maximum.reduce([before[edits] + after[2 - edits] for edits in range(3)])


def extract_flanks(
    words: Words,
    doc_ids: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    seed_words: int,
) -> list[np.ndarray]:
    """Extract the flanks before and after each seed. Texts are padded at both ends with a hash of their document id."""
    padded_lengths = words.counts + 2 * FLANK_WORDS
    fingerprints = np.repeat(
        mix64(doc_ids.view(np.uint64)).astype(np.uint8), padded_lengths
    )
    positions = (
        np.arange(len(words.hashes))
        + (2 * offsets_to_row_indices(words.offsets) + 1) * FLANK_WORDS
    )
    fingerprints[positions] = words.hashes * GOLDEN_GAMMA >> np.uint64(58)
    fingerprints = np.append(
        fingerprints | np.uint8(0xC0), np.zeros(FLANK_WORDS, np.uint8)
    )
    windows = np.ndarray(
        len(fingerprints) - FLANK_WORDS + 1, "<u8", fingerprints, strides=(1,)
    )
    flank_starts = words.offsets[rows] + starts + 2 * FLANK_WORDS * rows
    return [
        windows[flank_starts].byteswap(),
        windows[flank_starts + FLANK_WORDS + seed_words],
    ]


def _max_matches_by_edits(
    flank: np.ndarray, other: np.ndarray, max_edits: int
) -> list[np.ndarray]:
    """Return the maximum number of matching words outwards from the seed, for each edit count up to `max_edits`.

    One flank is unsigned and the other negative, so the bits filled in by right shifts never match.
    """
    diff = flank ^ other.view(np.uint64)
    prefix_length = np.bitwise_count(~diff & (diff - np.uint64(1))) >> 3
    if not max_edits:
        return [prefix_length]
    flank, other = flank >> (prefix_length << 3), other >> (prefix_length << 3)
    branches = [
        _max_matches_by_edits(flank >> shift, other >> other_shift, max_edits - 1)
        for shift, other_shift in ((8, 8), (8, 0), (0, 8))
    ]
    return [
        prefix_length,
        *[
            prefix_length + np.maximum.reduce(match_counts)
            for match_counts in zip(*branches)
        ],
    ]
