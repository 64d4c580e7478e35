"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word.

Words and n-grams are compared by 64-bit hashes throughout the package.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

SPACE = 0x20

# Tables for `bytes.translate`: each lowercases A-Z and maps word delimiters to a space.
WHITESPACE_TRANSLATION = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Scripts without spaces between words: Thai to Myanmar, Khmer, kana, and three Han ranges.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0x1080),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x34000),
)
_IS_UNSPACED_PREFIX = np.zeros((256, 256), bool)
_IS_UNSPACED_PREFIX[
    tuple(
        zip(
            *[
                chr(code_point).encode()[:2]
                for span in _UNSPACED_SCRIPT_RANGES
                for code_point in range(*span, 64)
            ]
        )
    )
] = True

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words."""

    data: np.ndarray
    """The concatenated UTF-8 bytes of all texts."""
    bounds: np.ndarray
    """The byte offsets of the texts in `data`."""
    starts: np.ndarray
    ends: np.ndarray
    """The start and end byte offsets of each word in `data`."""
    hashes: np.ndarray
    offsets: np.ndarray
    """The offsets of the texts in the per-word arrays."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of `size` words within each text, and their per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return window_hashes(self.hashes, size)[
            concat_ranges(self.offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def characters(
        self, text_index: int, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges in one text to half-open character ranges."""
        byte_start = self.bounds[text_index]
        byte_end = self.bounds[text_index + 1]
        word_offset = self.offsets[text_index]
        char_offsets = (
            np.flatnonzero(self.data[byte_start:byte_end] & 0xC0 != 0x80) + byte_start
        )
        return char_offsets.searchsorted(
            self.starts[word_offset + word_starts]
        ), char_offsets.searchsorted(self.ends[word_offset + word_stops - 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    texts: pa.Array,
    translation_table: bytes = WHITESPACE_TRANSLATION,
    part_unspaced: bool = False,
) -> Words:
    """Tokenize texts on ASCII whitespace, lowercasing A-Z.

    With `part_unspaced`, each character of a script written without spaces is treated as a separate word.
    """
    data, bounds = utf8_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = normalized != SPACE
    continues_word = np.zeros(len(normalized), bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[bounds] = False
    if part_unspaced:
        multibyte_starts = np.flatnonzero(normalized >= 0xE0)
        unspaced_starts = multibyte_starts[
            _IS_UNSPACED_PREFIX[
                normalized[multibyte_starts], normalized[multibyte_starts + 1]
            ]
        ]
        continues_word[unspaced_starts] = continues_word[
            unspaced_starts + 3 + (normalized[unspaced_starts] >= 0xF0)
        ] = False
    starts = np.flatnonzero(in_word > continues_word)
    ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
    return Words(
        data,
        bounds,
        starts,
        ends,
        _hash_words(normalized, starts, ends - starts),
        starts.searchsorted(bounds),
    )


def split_alphanumeric_words(texts: pa.Array, part_unspaced: bool = False) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits, preserving character positions."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return split_words(normalized, _PUNCTUATION_TRANSLATION, part_unspaced)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `size` hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. The rare words over 32 bytes are hashed individually."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
