"""Finds the candidate windows of a text that could match a test item, given an edit budget for each item.

An item with a budget of k edits is split into k + 1 pieces. By the pigeonhole principle, a text that matches the item
contains at least one piece exactly. The window around that piece must also contain all but k of the item's words, which
filters out most hits on common phrases before any edit distance is computed. Neither filter has false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_starts,
)
from ledgerline.llm.words import Words, window_hashes

# Items are batched so that the windows around their hits total roughly this many words.
_BATCH_WORDS = 2**20


@dataclass(frozen=True)
class _HashFilter:
    """A membership filter on the low bits of hashes: no false negatives, and a false positive rate of at most 1/16."""

    present: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        present = np.zeros(1 << (16 * len(hashes)).bit_length(), bool)
        present[hashes.view(np.int64) & (len(present) - 1)] = True
        return cls(present)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self.present[hashes.view(np.int64) & (len(self.present) - 1)]


@dataclass(frozen=True)
class PieceIndex:
    """An index of each item's distinct pieces, sorted by hash."""

    lengths: np.ndarray
    budgets: np.ndarray
    """The word count and edit budget of each item."""
    hashes: np.ndarray
    items: np.ndarray
    first_starts: np.ndarray
    last_starts: np.ndarray
    """The first and last start offset of each piece in its item. They differ if the item repeats the piece."""
    sizes: list[int]
    """The distinct piece lengths."""
    piece_sieve: _HashFilter
    word_sieve: _HashFilter

    @classmethod
    def of(cls, words: Words, budgets: np.ndarray) -> Self:
        """Build the index, splitting each item into one more piece than its edit budget."""
        num_pieces = np.minimum(budgets + 1, words.counts)
        items = np.repeat(np.arange(len(num_pieces)), num_pieces)
        ordinals = concat_ranges(np.zeros_like(num_pieces), num_pieces)
        starts, ends = (
            words.counts[items] * (ordinals + offset) // num_pieces[items]
            for offset in (0, 1)
        )
        hashes = np.zeros(len(items), np.uint64)
        sizes = np.unique(ends - starts).tolist()
        for size in sizes:
            has_size = ends - starts == size
            hashes[has_size] = window_hashes(words.hashes, size)[
                (words.offsets[items] + starts)[has_size]
            ]
        order = np.argsort(hashes, kind="stable")
        group_starts = np.flatnonzero(run_starts(hashes[order], items[order]))
        first_idx = order[group_starts]
        last_starts = np.maximum.reduceat(starts[order], group_starts)
        filters = _HashFilter.of(hashes), _HashFilter.of(
            _word_keys(words.hashes, offsets_to_row_indices(words.offsets))
        )
        return cls(
            words.counts,
            budgets,
            hashes[first_idx],
            items[first_idx],
            starts[first_idx],
            last_starts,
            sizes,
            *filters
        )

    def windows(self, words: Words) -> Iterator[list[int]]:
        """Yield the text index, item index and half-open word range of each candidate window."""
        for positions, pieces in self._hits(words):
            rows = words.offsets.searchsorted(positions, "right") - 1
            items = self.items[pieces]
            positions = positions - words.offsets[rows]
            budgets = self.budgets[items]
            starts = np.maximum(positions - self.last_starts[pieces] - budgets, 0)
            ends = np.clip(
                positions - self.first_starts[pieces] + self.lengths[items] + budgets,
                0,
                words.counts[rows],
            )
            first_idx, ends = merge_ranges(starts, ends, rows, items)
            rows = rows[first_idx]
            items = items[first_idx]
            starts = starts[first_idx]
            window_words = words.hashes[
                concat_ranges(words.offsets[rows] + starts, ends - starts)
            ]
            in_item = self.word_sieve.passes(
                _word_keys(window_words, np.repeat(items, ends - starts))
            )
            is_candidate = (
                row_sums(in_item, lengths_to_offsets(ends - starts))
                >= self.lengths[items] - self.budgets[items]
            )
            yield from np.column_stack([rows, items, starts, ends])[
                is_candidate
            ].tolist()

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and the piece that starts at each, in batches of whole items.

        Batching avoids materialising the full cross product for a phrase shared by many items and many texts.
        """
        hashes, positions = self._sifted_runs(words)
        distinct, group_starts, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        start, stop = (
            self.hashes.searchsorted(distinct, side) for side in ("left", "right")
        )
        pieces = concat_ranges(start, stop - start)
        groups = offsets_to_row_indices(lengths_to_offsets(stop - start))
        by_item = np.argsort(self.items[pieces], kind="stable")
        items = self.items[pieces[by_item]]
        word_offsets = lengths_to_offsets(
            counts[groups[by_item]] * self.lengths[items]
        )[items.searchsorted(items)]
        for batch in np.split(
            by_item, np.flatnonzero(run_starts(word_offsets // _BATCH_WORDS))
        )[1:]:
            yield positions[
                concat_ranges(group_starts[groups[batch]], counts[groups[batch]])
            ], np.repeat(pieces[batch], counts[groups[batch]])

    def _sifted_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of the n-grams that pass the piece filter, sorted by hash."""
        hashes = [np.zeros(0, np.uint64)]
        positions = [np.zeros(0, int)]
        for size in self.sizes:
            ngram_hashes = window_hashes(words.hashes, size)
            positions.append(np.flatnonzero(self.piece_sieve.passes(ngram_hashes)))
            hashes.append(ngram_hashes[positions[-1]])
        hashes = np.concatenate(hashes)
        positions = np.concatenate(positions)
        order = np.argsort(hashes, kind="stable")
        return hashes[order], positions[order]


def _word_keys(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each word hash and item index into a composite hash key."""
    return hashes + items.view(np.uint64) * GOLDEN_GAMMA
