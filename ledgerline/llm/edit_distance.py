"""Word-level edit distance using Myers' bit-parallel algorithm (1999).

Bit vectors are stored as arbitrary-precision Python integers, so pattern length is unlimited.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def edit_distance(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance between two sequences."""
    return _last_dp_row(pattern, text, anchored=True)[-1] if pattern else len(text)


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) for the span of `text` closest to `pattern`, or None if it exceeds `max_edits`.

    Ties are broken by earliest end position, then by shortest span.
    """
    distances = _last_dp_row(pattern, text, anchored=False)
    edits = min(distances)
    if edits > max_edits:
        return None
    end = distances.index(edits)
    window = text[max(0, end - len(pattern) - edits) : end]
    return (
        edits,
        end - _last_dp_row(pattern[::-1], window[::-1], anchored=True).index(edits),
        end,
    )


def _last_dp_row(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> list[int]:
    """Return the distance from `pattern` to each text prefix, or to that prefix's closest suffix if not `anchored`."""
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = mask
    vert_neg = 0
    distances = [len(pattern)]
    for symbol in text:
        matches = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & mask
        horiz_pos = vert_neg | (mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        )
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero
    return distances
