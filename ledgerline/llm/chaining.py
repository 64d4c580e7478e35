"""Build fuzzy passage matches from exact matches between two texts, using collinear chaining and alignment.

Positions and lengths are measured in words.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgerline.llm.edit_distance import edit_distance

# Gap penalty per word that a chain skips in either text. Each matched word scores 1.
_GAP_COST = 0.25
# Stop extending a passage after this many consecutive edits without a score improvement.
_EXTENSION_DROP_OFF = 4
# Prevents floating-point error from rejecting a passage that is exactly at the maximum edit rate.
TOLERANCE = 1e-6


class Match(NamedTuple):
    """An exact match of consecutive words between a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned half-open ranges in a text and its source, with the alignment's edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickTree:
    """A Fenwick tree for prefix-maximum queries over values that only increase."""

    def __init__(self, size: int, floor: tuple):
        self._nodes = [floor] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at `index` if `value` is greater."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def best(self, count: int) -> tuple:
        """Return the maximum of the first `count` entries."""
        prefix_max = self._nodes[0]
        while count:
            prefix_max = max(prefix_max, self._nodes[count])
            count -= count & -count
        return prefix_max


def chain_scores(matches: Sequence[Match], max_overlap: int) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each match.

    Matches must be sorted by start and longer than `max_overlap`. A match may follow another if it starts at most
    `max_overlap` words before the other's end in both texts. The gap penalty separates into one term per endpoint, so
    finding the best predecessor is a prefix-maximum query on a Fenwick tree. The tree holds the matches that have
    already ended in the text, indexed by their end position in the source.
    """
    source_ends = sorted(match.source_end for match in matches)
    tree = FenwickTree(len(matches), (-1.0, -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores: list[tuple[float, int]] = []
    for match in matches:
        while matches[pending[-1]].end - max_overlap <= match.start:
            index = pending.pop()
            candidate = matches[index]
            adjusted_score = scores[index][0] + _GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, predecessor = tree.best(
            bisect_right(source_ends, match.source_start + max_overlap)
        )
        gain = adjusted_score - _GAP_COST * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def extract_chains(matches: Sequence[Match], max_overlap: int) -> Iterator[list[Match]]:
    """Partition the matches into chains, yielding the highest-scoring chain first."""
    matches = sorted(matches)
    scores = chain_scores(matches, max_overlap)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index][0]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match],
    text: Sequence,
    source: Sequence,
    min_words: int,
    edit_share: float,
    max_gap: int,
) -> Iterator[Passage]:
    """Align a chain and yield its passages of at least `min_words` words.

    Gaps between matches are aligned by edit distance, and both ends are extended while the score improves. If a gap
    needs more than `max_gap` edits, or the overall edit rate exceeds `edit_share`, the chain is split at the gap with
    the most edits. A match of at least `min_words` words is therefore always included in a passage.
    """
    gap_edits = [
        _gap_edits(prev_match, next_match, text, source)
        for prev_match, next_match in pairwise(chain)
    ]
    pending = [(0, len(chain) - 1)]
    while pending:
        low, high = pending.pop()
        first = chain[low]
        last = chain[high]
        inner_edits = gap_edits[low:high]
        if inner_edits and (
            max(inner_edits) > max_gap
            or sum(inner_edits) > edit_share * (last.end - first.start)
        ):
            split_index = max(
                range(low, high), key=lambda i: (gap_edits[i], -abs(2 * i - low - high))
            )
            pending += [(split_index + 1, high), (low, split_index)]
            continue
        left, source_left, left_edits = _extend(
            text, source, first.start - 1, first.source_start - 1, -1, edit_share
        )
        right, source_right, right_edits = _extend(
            text, source, last.end, last.source_end, 1, edit_share
        )
        start = first.start - left
        end = last.end + right
        edits = left_edits + sum(inner_edits) + right_edits
        if end - start >= min_words:
            yield Passage(
                start,
                end,
                first.source_start - source_left,
                last.source_end + source_right,
                edits,
            )


def find_passage_around_match(
    match: Match,
    text: Sequence,
    source: Sequence,
    min_words: int,
    edit_share: float,
    max_gap: int,
    seed_words: int,
) -> Passage | None:
    """Find the best passage around a match by trying every split of the edit budget between its two flanks.

    `align` only extends while the score improves, so it misses passages that use most of their edit budget. A passage
    must start and end with matching words. Candidates are ranked by word count minus twice the edit count.
    """
    max_len = max_core_words(min_words, max_gap)
    budget = int(edit_share * max_len + TOLERANCE)
    before, after = _get_flanks(text, match.start, match.end, max_len - match.length)
    source_before, source_after = _get_flanks(
        source, match.source_start, match.source_end, max_len - match.length + budget
    )
    min_extension = max(min_words - match.length, 0)
    slack = edit_share * match.length + TOLERANCE
    left_gains = _gain_upper_bounds(before, source_before, edit_share, budget)
    right_gains = _gain_upper_bounds(after, source_after, edit_share, budget)
    left_remaining_gains = _remaining_gain_bounds(
        left_gains, right_gains, min_extension, slack
    )
    if left_remaining_gains.max() == -np.inf:
        return None
    left_budgets = _edit_budgets(
        before, source_before, left_remaining_gains, edit_share
    )
    right_budgets = _edit_budgets(
        after,
        source_after,
        _remaining_gain_bounds(right_gains, left_gains, min_extension, slack),
        edit_share,
    )
    before, after = before[: len(left_gains) - 1], after[: len(right_gains) - 1]
    right_endpoints = _extension_endpoints(
        after, source_after, right_budgets, max_gap, seed_words
    )
    passages = (
        Passage(
            match.start - left,
            match.end + right,
            match.source_start - source_left,
            match.source_end + source_right,
            edits,
        )
        for left, source_left, left_edits in _extension_endpoints(
            before, source_before, left_budgets, max_gap, seed_words
        )
        for right, source_right, right_edits in right_endpoints
        if left + right >= min_extension
        and (edits := left_edits + right_edits) <= edit_share * (left + right) + slack
    )
    return max(
        passages, key=lambda p: (p.end - p.start - 2 * p.edits, -p.edits), default=None
    )


def max_core_words(min_words: int, max_gap: int) -> int:
    """Return the maximum passage length that needs to be searched.

    Every passage contains one of at most this length, because one half of any longer passage is also a valid passage.
    """
    return 2 * min_words + max_gap


def _get_flanks(
    words: Sequence, start: int, end: int, length: int
) -> tuple[Sequence, Sequence]:
    """Return up to `length` words on each side of a range, with the left flank reversed."""
    return words[max(start - length, 0) : start][::-1], words[end : end + length]


def _gain_upper_bounds(
    text: Sequence, source: Sequence, edit_share: float, budget: int
) -> np.ndarray:
    """Return an upper bound on the gain (allowed minus actual edits) of each prefix reachable within `budget` edits.

    Each word outside the longest common subsequence (LCS) with the source prefix of the same length needs an edit.
    LCS lengths are computed with a bit-parallel algorithm (Crochemore et al., 2001).
    """
    position_masks: dict[Hashable, int] = {}
    for pos, word in enumerate(source[: len(text)]):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    column, prefix_mask, edits = -1, 0, [0]
    for word in text:
        match_bits = column & position_masks.get(word, 0)
        prefix_mask = 2 * prefix_mask + 1
        column = (column + match_bits) | (column - match_bits)
        if (min_edits := (column & prefix_mask).bit_count()) > budget:
            break
        edits.append(min_edits)
    return edit_share * np.arange(len(edits)) - edits


def _remaining_gain_bounds(
    gains: np.ndarray, other_gains: np.ndarray, min_extension: int, slack: float
) -> np.ndarray:
    """For each prefix of a flank, bound the gain from the rest of a passage ending there; -inf if infeasible."""
    suffix_max = np.full(max(len(other_gains), min_extension + 1), -np.inf)
    suffix_max[: len(other_gains)] = np.maximum.accumulate(other_gains[::-1])[::-1]
    remaining_gains = (
        suffix_max[np.maximum(min_extension - np.arange(len(gains)), 0)] + slack
    )
    return np.where(gains + remaining_gains >= 0, remaining_gains, -np.inf)


def _edit_budgets(
    text: Sequence, source: Sequence, remaining_gains: np.ndarray, edit_share: float
) -> np.ndarray:
    """Return the maximum edit budget for each prefix, reserving one edit per later word missing from the source."""
    in_source = np.frombuffer(
        bytes([0, *map(set(source).__contains__, text[: len(remaining_gains) - 1])]),
        np.uint8,
    )
    allowed_edits = edit_share * np.arange(len(remaining_gains))
    gains = (
        in_source.cumsum(dtype=float) - np.arange(len(remaining_gains)) + allowed_edits
    )
    return (
        np.maximum.accumulate((gains + remaining_gains)[::-1])[::-1]
        - gains
        + allowed_edits
    )


def _extension_endpoints(
    text: Sequence, source: Sequence, budgets: np.ndarray, max_gap: int, seed_words: int
) -> list[tuple[int, int, int]]:
    """Return (text length, source length, edits) for the longest prefixes ending in matching words, per edit count."""
    # The frontier maps each diagonal to its furthest text position and the edit count at its last seed match.
    endpoints = [(0, 0, 0)]
    frontier = {0: (0, 0)}
    edits = 0
    budgets = budgets.tolist()
    while frontier:
        next_frontier: dict[int, tuple[int, int]] = {}
        best = endpoints[-1]
        for shift, (start, edits_at_seed) in frontier.items():
            limit = min(len(text), len(source) - shift)
            length = match_end = min(start, limit)
            while length < limit and text[length] == source[length + shift]:
                length = match_end = length + 1
            if edits > budgets[length]:
                continue
            while (
                match_end > max(best[0], -shift)
                and text[match_end - 1] != source[match_end - 1 + shift]
            ):
                match_end -= 1
            if match_end > max(best[0], -shift):
                best = (match_end, match_end + shift, edits)
            edits_at_seed = edits if length - start >= seed_words else edits_at_seed
            for next_shift, next_start in (
                (shift, length + 1),
                (shift - 1, length + 1),
                (shift + 1, length),
            ):
                if edits - edits_at_seed < max_gap and -len(text) <= next_shift <= len(
                    source
                ):
                    next_frontier[next_shift] = max(
                        (next_start, edits_at_seed),
                        next_frontier.get(next_shift, (0, 0)),
                    )
        if best != endpoints[-1]:
            endpoints.append(best)
        frontier, edits = next_frontier, edits + 1
    return endpoints


def _gap_edits(left: Match, right: Match, text: Sequence, source: Sequence) -> int:
    gap_len = right.start - left.end
    source_gap_len = right.source_start - left.source_end
    if min(gap_len, source_gap_len) <= 0:
        return abs(gap_len - source_gap_len)
    return edit_distance(
        text[left.end : right.start], source[left.source_end : right.source_start]
    )


def _extend(
    text: Sequence,
    source: Sequence,
    pos: int,
    source_pos: int,
    step: int,
    edit_share: float,
) -> tuple[int, ...]:
    """Return (text length, source length, edits) for the best extension in one direction (Ukkonen, 1985).

    For each edit count, every diagonal is extended while the words match. Each word scores `edit_share`, and each edit
    has a penalty of 1.
    """
    max_len, source_max_len = (
        (len(text) - pos, len(source) - source_pos)
        if step > 0
        else (pos + 1, source_pos + 1)
    )
    best = (0, 0, 0)
    best_gain = -1.0
    frontier = [0]
    edits = 0
    while edits <= best[2] + _EXTENSION_DROP_OFF:
        next_frontier = [-1] * (len(frontier) + 2)
        for diagonal, length in enumerate(frontier):
            shift = diagonal - edits
            limit = (
                max_len if max_len < source_max_len - shift else source_max_len - shift
            )
            if not 0 <= length <= limit:
                continue
            while (
                length < limit
                and text[pos + step * length]
                == source[source_pos + step * (length + shift)]
            ):
                length += 1
            if edit_share * length - edits > best_gain:
                best = (length, length + shift, edits)
                best_gain = edit_share * length - edits
            if next_frontier[diagonal] <= length:
                next_frontier[diagonal] = length + 1
            if next_frontier[diagonal + 1] <= length:
                next_frontier[diagonal + 1] = length + 1
            next_frontier[diagonal + 2] = length
        frontier, edits = next_frontier, edits + 1
    return best
