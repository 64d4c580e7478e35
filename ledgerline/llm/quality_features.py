"""Extracts language-independent features from full texts, scaled between 0 and about 1."""

import string

import numpy as np
import pyarrow as pa

from ledgerline.llm.arrays import row_sums, offsets_to_row_indices, run_starts
from ledgerline.llm.words import split_words

_BYTE_GROUPS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CONTROL = len(_BYTE_GROUPS)
_NOT_ASCII = len(_BYTE_GROUPS) + 1
_BYTE_CLASSES = bytes(
    next(
        (i for i, group in enumerate(_BYTE_GROUPS) if chr(byte) in group),
        _CONTROL + (byte > 127),
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 20
_WORD_BUCKETS = 128
_HASH_BITS = 40


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: character class, word length and hashed word frequencies, length, and repetition."""
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    classes = np.frombuffer(words.data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    lengths = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).view(np.int64)
    consecutive_repeats = row_sums(
        ~run_starts(words.hashes, row_indices), words.offsets
    )
    duplicate_ngram_rates = [
        _count_duplicates(*words.ngrams(size)) / word_counts for size in (1, 2, 5)
    ]
    return np.column_stack(
        [
            np.sqrt(_category_frequencies(classes, words.bounds, _NOT_ASCII + 1)),
            _category_frequencies(lengths, words.offsets, _MAX_WORD_LENGTH),
            _category_frequencies(buckets, words.offsets, _WORD_BUCKETS),
            np.log1p(words.counts) / 10,
            consecutive_repeats / word_counts,
            *duplicate_ngram_rates,
        ]
    )


def _category_frequencies(
    categories: np.ndarray, offsets: np.ndarray, num_categories: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(sizes)) * num_categories, sizes)
    bins += categories
    return (
        np.bincount(bins, minlength=len(sizes) * num_categories).reshape(
            -1, num_categories
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the values in each row that duplicate an earlier value in that row."""
    keys = offsets_to_row_indices(offsets) << _HASH_BITS | (
        hashes >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    return row_sums(~run_starts(np.sort(keys)), offsets)
