"""Vectorized token counting for SentencePiece byte-pair encoding (BPE) vocabularies.

Texts are split into words, and each batch's distinct words are split into pre-tokens between any two characters that
are never adjacent in a piece. No token can cross these boundaries, and text without spaces is split too. The
pre-tokens are concatenated into one symbol array. Each iteration merges the lowest-ranked pair of every pre-token at
once. Pre-tokens with no merges left are counted and removed from the array.
"""

import heapq
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.arrays import lengths_to_offsets, row_sums
from ledgerline.llm.corpus import make_text_udf
from ledgerline.llm.words import SPACE, utf8_bytes
from ledgerline.sources.storage import Storage

_SPACE_MARK = "▁"
_NO_MERGE = 2**30
# Each vectorized iteration merges one pair per pre-token, so long pre-tokens would take quadratic time.
_MAX_VECTORIZED_LENGTH = 256
_SLICE_BYTES = 2**22
_VALIDATION_TEXTS = [
    "",
    "  Two  spaces,\ttabs\nand lines ",
    "ﬁ Ａ① é 1234 日本語 \U0001f9ff\U0001f9ff",
    "antiquated",
]


@dataclass(frozen=True)
class BytePairVocabulary:
    """The merge rules of a BPE vocabulary.

    Symbols are piece ids. An out-of-vocabulary character maps to the symbol `size + n`, where n is its UTF-8 byte
    length. It never merges and counts as n tokens.
    """

    size: int
    characters: np.ndarray
    """The symbol for each code point. The last entry covers all higher code points."""
    pairs: pd.Index
    """Mergeable symbol pairs, packed as `left << 32 | right`."""
    ranks: np.ndarray
    merged: np.ndarray
    """The merge rank and resulting symbol of each pair. The last entry is a sentinel for unmergeable pairs."""
    adjacent: pd.Index
    """Character pairs that are adjacent in at least one piece, packed like `pairs`."""

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a `.model` file from any path the session can read. Executors do not need access to it."""
        return cls.parse(Storage(spark, path).read_bytes())

    @classmethod
    def parse(cls, model: bytes) -> Self:
        """Extract the merges of a BPE model with byte fallback and no normalization. Reject any other model."""
        processor = SentencePieceProcessor(model_proto=model)
        size = len(processor)
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            symbol
            for symbol in range(size)
            if not any(check(symbol) for check in reserved_checks)
        ]
        symbols = {
            processor.id_to_piece(symbol).replace(_SPACE_MARK, " "): symbol
            for symbol in normal_ids
        }
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        _, ranks = np.unique(
            [-processor.get_score(symbol) for symbol in merges.values()],
            return_inverse=True,
        )
        codepoint_to_id = {
            ord(piece): symbol for piece, symbol in symbols.items() if len(piece) == 1
        }
        utf8_lengths = (
            np.searchsorted(
                [0x80, 0x800, 0x10000],
                np.arange(max(*codepoint_to_id, 0xFFFF) + 2),
                "right",
            )
            + 1
        )
        characters = (size + utf8_lengths).astype(np.int32)
        characters[list(codepoint_to_id)] = list(codepoint_to_id.values())
        merged = np.array([*merges.values(), -1], np.int32)
        piece_char_ids = (
            [symbols.get(character) for character in piece] for piece in symbols
        )
        adjacent = pd.Index(
            sorted(
                {
                    a << 32 | b
                    for ids in piece_char_ids
                    if None not in ids
                    for a, b in pairwise(ids)
                }
            )
        )
        vocabulary = cls(
            size,
            characters,
            pd.Index(list(merges)),
            np.append(ranks, _NO_MERGE),
            merged,
            adjacent,
        )
        counts_match = vocabulary.count(pa.array(_VALIDATION_TEXTS)).tolist() == [
            len(tokens) for tokens in processor.encode(_VALIDATION_TEXTS)
        ]
        if not counts_match or any(" " in piece.lstrip(" ") for piece in symbols):
            raise ValueError(
                "only byte-pair models with byte fallback and no normalisation are supported"
            )
        return vocabulary

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, text_offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        data, byte_offsets = utf8_bytes(encoded.dictionary)
        codepoints = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        symbols = self.characters.take(codepoints, mode="clip")
        word_offsets = lengths_to_offsets(row_sums(data & 0xC0 != 0x80, byte_offsets))
        boundaries = self._pre_token_offsets(symbols, word_offsets)
        counts = row_sums(
            self._merge_in_step(symbols, np.diff(boundaries)),
            boundaries.searchsorted(word_offsets),
        )
        return row_sums(counts[encoded.indices.to_numpy()], text_offsets)

    def _pre_token_offsets(
        self, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.adjacent.get_indexer(symbols[:-1].astype(np.int64) << 32 | symbols[1:])
            < 0
        )
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a ragged array of symbols and return each sequence's token count."""
        offsets = lengths_to_offsets(lengths)
        counts = lengths + row_sums(np.maximum(symbols - self.size - 1, 0), offsets)
        pairs = self._find(symbols, np.roll(symbols, -1))
        pairs[offsets[1:] - 1] = -1
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            span = slice(offsets[index], offsets[index + 1])
            counts[index] -= self._merges_by_heap(
                symbols[span].tolist(), pairs[span].tolist()
            )
            pairs[span] = -1
        sequence_ids = np.arange(len(lengths))
        while len(sequence_ids):
            best = np.minimum.reduceat(
                self.ranks[pairs] << 32 | np.arange(len(pairs)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            starts = offsets[:-1][can_merge]
            ends = offsets[1:][can_merge]
            symbols[positions], pairs[positions] = self.merged[pairs[positions]], -1
            left_positions = positions[positions > starts] - 1
            right_positions = positions[positions + 2 < ends]
            pairs[left_positions] = self._find(
                symbols[left_positions], symbols[left_positions + 1]
            )
            pairs[right_positions] = self._find(
                symbols[right_positions], symbols[right_positions + 2]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            sequence_ids = sequence_ids[can_merge]
            lengths = ends - starts - 1
            offsets = lengths_to_offsets(lengths)
            counts[sequence_ids] -= 1
        return counts

    def _merges_by_heap(self, symbols: list[int], pairs: list[int]) -> int:
        """Count the merges in one long sequence using a heap, in the same merge order as the vectorized path."""
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        heap = [
            (self.ranks.item(pair), position, pair)
            for position, pair in enumerate(pairs)
            if pair >= 0
        ]
        heapq.heapify(heap)
        find_pair = cache(
            lambda key: self.pairs.get_loc(key) if key in self.pairs else -1
        )
        merge_count = 0
        while heap:
            _, position, pair = heapq.heappop(heap)
            if pairs[position] != pair:
                continue
            merge_count += 1
            symbols[position], pairs[position], pairs[next_index[position]] = (
                self.merged.item(pair),
                -1,
                -1,
            )
            next_index[position] = next_index[next_index[position]]
            prev_index[next_index[position]] = position
            for left in (prev_index[position], position):
                if left >= 0 and next_index[left] < len(symbols):
                    pairs[left] = find_pair(
                        symbols[left] << 32 | symbols[next_index[left]]
                    )
                    if pairs[left] >= 0:
                        heapq.heappush(
                            heap, (self.ranks.item(pairs[left]), left, pairs[left])
                        )
        return merge_count

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair in `pairs`, or -1 if it is not mergeable."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)


def count_tokens(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each `text`. Counts match the tokenizer's, excluding BOS and EOS.

    Both are 0 for null or empty text, and special-token strings are treated as plain text. Each row is counted
    independently, without truncation or deduplication. Existing columns with these names are overwritten, and empty
    input produces no rows.
    """
    count_udf = make_text_udf(
        lambda texts: pa.array(vocabulary.count(texts)), "long", _SLICE_BYTES
    )
    n_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space and return their words, including leading spaces, with per-text offsets."""
    prefixed = [
        " " + text.replace(_SPACE_MARK, " ") if text else ""
        for text in texts.to_pylist()
    ]
    data, text_offsets = utf8_bytes(pa.array(prefixed, pa.large_string()))
    is_space = data == SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(text_offsets)
