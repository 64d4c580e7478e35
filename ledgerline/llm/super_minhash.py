"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pyarrow as pa

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_starts,
    mix64,
)
from ledgerline.llm.words import split_words, window_hashes

_HALF_BITS = np.uint64(32)
_UNSET = np.iinfo(np.int64).max


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, with per-text offsets.

    A text with fewer than `size` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(texts)
    shingles, offsets = words.ngrams(size)
    is_short = (words.counts > 0) & (words.counts < size)
    short_hashes = [
        window_hashes(words.of(index), words.counts[index])[0]
        for index in np.flatnonzero(is_short)
    ]
    shingles = np.insert(
        shingles, offsets[:-1][is_short], np.array(short_hashes, np.uint64)
    )
    offsets = offsets + lengths_to_offsets(is_short)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute a `length`-value signature per set. The per-slot collision probability is the sets' Jaccard similarity.

    Each element generates its own permutation of the slots and gives the j-th slot a candidate value of j plus a random
    fraction. Each slot keeps its minimum. An element rarely supplies the minimum for two slots, which gives lower
    variance than independent hashes. All sets are processed one rank at a time, and a set stops early once all its
    slots are filled, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, length), _UNSET)
    set_ids = np.flatnonzero(np.diff(offsets))
    sizes = np.diff(offsets)[set_ids]
    states = elements
    row_offsets = np.repeat(set_ids * length, sizes)
    swaps: list[np.ndarray] = []
    while len(set_ids):
        rank, states = len(swaps), states + GOLDEN_GAMMA
        random_bits = mix64(states)
        swaps.append(
            (
                (random_bits >> _HALF_BITS) * np.uint64(length - rank) >> _HALF_BITS
            ).astype(np.int32)
            + rank
        )
        candidates = random_bits.view(np.int64) & 0xFFFFFFFF | rank << 32
        np.minimum.at(
            signatures.ravel(), row_offsets + _shuffled_place(swaps), candidates
        )
        pending = signatures[set_ids].max(axis=1) == _UNSET
        if not pending.all():
            active = np.repeat(pending, sizes)
            set_ids = set_ids[pending]
            sizes = sizes[pending]
            states = states[active]
            row_offsets = row_offsets[active]
            swaps = [swap[active] for swap in swaps]
    return signatures


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Return one hash per LSH band of `band_width` signature values, seeded by the band index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), -1, band_width)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for position in range(band_width):
        keys = mix64(keys + bands[:, :, position])
    return keys.view(np.int64)


def _shuffled_place(swaps: list[np.ndarray]) -> np.ndarray:
    """Return the slot selected by the last swap of a Fisher-Yates shuffle, found by undoing the earlier swaps."""
    slots = swaps[-1].copy()
    for rank in reversed(range(len(swaps) - 1)):
        slots[slots == swaps[rank]] = rank
    return slots
