"""Dictionary-encodes a corpus into blocks and counts the given phrases and their neighbouring words."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
    unpack,
)
from ledgerline.llm.corpus import Columns, map_slices
from ledgerline.llm.pair_tallies import PairCounts, frequent_pairs
from ledgerline.llm.words import SPACE, split_words

# Characters that end a text segment. Phrases never span segments.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes(
    SPACE if byte in SEGMENT_DELIMITERS + b"\t" else byte for byte in range(256)
).lower()
_IS_DELIMITER = np.array([byte in SEGMENT_DELIMITERS for byte in range(256)])
_BLOCK_BYTES = 2**23
_BLOCKS_SCHEMA = "vocabulary array<struct<lang string, word long, spelling string, count long>>, codes binary"
_COUNTS_SCHEMA = "key long, side byte, word long, count long"

SIDES = BEFORE, ITSELF, AFTER = range(3)


def encode_blocks(texts: DataFrame) -> DataFrame:
    """Dictionary-encode rows of `text` and `lang`, returning one row per block of a few megabytes.

    `vocabulary` lists each distinct `word` (a hash of `lang` and `spelling`) with its `count`. `codes` holds the
    words in order as 1-based vocabulary indices, with a 0 before and after every segment.
    """
    return map_slices(texts, _encode, _BLOCKS_SCHEMA, _BLOCK_BYTES)


def word_counts(blocks: DataFrame) -> DataFrame:
    """Return the corpus-wide `count` for each `lang`, `word` and `spelling`."""
    words = blocks.select(inline("vocabulary"))
    return words.groupBy("lang", "word", "spelling").agg(F.sum("count").alias("count"))


def count_phrase_contexts(
    blocks: DataFrame,
    num_blocks: int,
    phrases: pa.Table,
    common_words: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Count phrases (each a `key` and its `words`) and their neighbours, keeping counts of at least `min_count`.

    Each output row has a `key`, `side` and `count`. Side `ITSELF` holds the count of the phrase itself. A phrase with
    `grow` set also gets a row for each `word` that occurs `AFTER` it and, for multi-word phrases, each word that occurs
    `BEFORE` all but at most `slack` of its `occurrences`. Other preceding words may be undercounted or omitted.

    Counts are pre-aggregated per block, so even the most frequent phrase shuffles only one entry per block. Words in
    `common_words` are shuffled as indices into that array, and all others as hashes.
    """
    trie = _PhraseTrie.of(phrases, common_words)
    encoded = blocks.selectExpr("vocabulary.word AS words", "codes")
    growing_counts = phrases["occurrences"].to_numpy()[phrases["grow"].to_numpy()]
    num_entries = int(growing_counts.sum()) + len(phrases["key"].unique()) * num_blocks
    return frequent_pairs(
        encoded, trie.tally, num_entries, min_count, trie.describe, _COUNTS_SCHEMA
    )


def _encode(docs: pa.RecordBatch) -> Columns:
    words = split_words(docs["text"], _NORMALIZATION_TABLE)
    row_indices = offsets_to_row_indices(words.offsets)
    salts = np.array(
        [xxhash.xxh3_64_intdigest(lang.encode()) for lang in docs["lang"].to_pylist()],
        np.uint64,
    )
    codes, hashes = pd.factorize(mix64(words.hashes + salts[row_indices]))
    example_indices = np.zeros(len(hashes), int)
    example_indices[codes] = np.arange(len(codes))
    lengths = (words.ends - words.starts)[example_indices]
    word_bytes = (
        words.data[concat_ranges(words.starts[example_indices], lengths)]
        .tobytes()
        .lower()
    )
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    fields = {
        "lang": docs["lang"].take(row_indices[example_indices]),
        "word": hashes.view(np.int64),
        "spelling": pa.StringArray.from_buffers(
            len(hashes), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        ),
        "count": np.bincount(codes),
    }
    vocabulary = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    segment_starts = np.union1d(
        words.starts.searchsorted(np.flatnonzero(_IS_DELIMITER[words.data])),
        words.offsets,
    )
    return {
        "vocabulary": pa.ListArray.from_arrays([0, len(hashes)], vocabulary),
        "codes": [pack(np.insert(codes + 1, segment_starts, 0))],
    }


class _TrieLevel(NamedTuple):
    """The distinct prefixes at one trie depth, with the key and counting options of those that are complete phrases."""

    prefixes: pd.Index
    whole: np.ndarray
    keys: np.ndarray
    grows: np.ndarray
    slack: np.ndarray


@dataclass(frozen=True)
class _PhraseTrie:
    """A trie that matches all phrases in one pass, extending each position word by word while it matches a prefix."""

    levels: list[_TrieLevel]
    common: pd.Index

    @classmethod
    def of(cls, phrases: pa.Table, common_words: np.ndarray) -> Self:
        word_lists = phrases["words"].combine_chunks()
        keys, grow, slack = (
            phrases[name].to_numpy() for name in ("key", "grow", "slack")
        )
        lengths = word_lists.value_lengths().to_numpy()
        words = word_lists.flatten().to_numpy().view(np.uint64)
        starts = lengths_to_offsets(lengths)[:-1]
        prefixes = np.zeros(len(lengths), np.uint64)
        levels = []
        for depth in range(lengths.max(initial=0)):
            rows = np.flatnonzero(lengths > depth)
            prefixes[rows] = prefixes[rows] * GOLDEN_GAMMA + words[starts[rows] + depth]
            nodes, distinct = pd.factorize(prefixes[rows])
            level = _TrieLevel(
                pd.Index(distinct),
                *(np.zeros(len(distinct), dtype) for dtype in (bool, int, bool, int))
            )
            is_terminal = lengths[rows] == depth + 1
            is_growing = is_terminal & grow[rows]
            level.whole[nodes[is_terminal]] = True
            level.keys[nodes[is_terminal]] = keys[rows[is_terminal]]
            level.grows[nodes[is_growing]] = True
            level.slack[nodes[is_growing]] = slack[rows[is_growing]]
            levels.append(level)
        return cls(levels, pd.Index(common_words))

    def tally(self, block: pa.RecordBatch) -> PairCounts:
        """Count the (slot, word) pairs in a block, where a *slot* encodes a trie node and a side."""
        words = np.append(0, block["words"].flatten().to_numpy())
        hashes = words.view(np.uint64)
        codes = unpack(block["codes"][0].as_py()).view(np.int64)
        ranks = self.common.get_indexer(words)
        word_ids = np.where(ranks < 0, words, ranks)
        node_offset = 0
        results = []
        nodes = self.levels[0].prefixes.get_indexer(hashes)[codes]
        positions = np.arange(len(codes))
        for depth, level in enumerate(self.levels):
            if depth:
                prefixes = self.levels[depth - 1].prefixes.to_numpy()[nodes]
                nodes = level.prefixes.get_indexer(
                    prefixes * GOLDEN_GAMMA + hashes[codes[positions + depth]]
                )
                node_offset += len(self.levels[depth - 1].keys)
            nodes, positions = nodes[nodes >= 0], positions[nodes >= 0]
            phrase_counts = np.bincount(nodes, minlength=len(level.keys)) * level.whole
            seen = np.flatnonzero(phrase_counts)
            results.append(
                (
                    (node_offset + seen) * len(SIDES) + ITSELF,
                    np.zeros_like(seen),
                    phrase_counts[seen],
                )
            )
            is_growing = level.grows[nodes]
            for side, offset in (
                [(AFTER, depth + 1), (BEFORE, -1)] if depth else [(AFTER, 1)]
            ):
                neighbours = codes[positions[is_growing] + offset]
                pairs, counts = np.unique(
                    (nodes[is_growing] << 32 | neighbours)[neighbours > 0],
                    return_counts=True,
                )
                if side == BEFORE:
                    within_slack = (
                        phrase_counts[pairs >> 32] - counts <= level.slack[pairs >> 32]
                    )
                    pairs = pairs[within_slack]
                    counts = counts[within_slack]
                results.append(
                    (
                        (node_offset + (pairs >> 32)) * len(SIDES) + side,
                        word_ids[pairs & 0xFFFFFFFF],
                        counts,
                    )
                )
        return PairCounts(*map(np.concatenate, zip(*results)))

    def describe(self, totals: PairCounts) -> Columns:
        """Decode slots into phrase keys and sides, and common-word indices into hashes."""
        (nodes, sides), words = (
            np.divmod(totals.firsts, len(SIDES)),
            totals.seconds.copy(),
        )
        is_common = (sides != ITSELF) & (words >= 0) & (words < len(self.common))
        words[is_common] = self.common.to_numpy()[words[is_common]]
        keys = np.concatenate([level.keys for level in self.levels])
        return {
            "key": keys[nodes],
            "side": sides.astype(np.int8),
            "word": words,
            "count": totals.counts,
        }
