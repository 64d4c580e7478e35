"""Tests for the array, tokenization and corpus helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.arrays import merge_ranges, pack, unpack
from ledgerline.llm.corpus import deduplicate_by_id, text_slices
from ledgerline.llm.words import split_alphanumeric_words, split_words
from tests.llm.corpora import table, with_conflicting_columns, tokenize
from tests.tables import to_multiset


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\0\xa0 \t\v", "b" * 7, "b" * 31])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenize(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_alphanumeric_words_ignore_case_and_punctuation_and_preserve_offsets():
    text = "İ «ÉTÉ», l’an—2024!"
    words = split_alphanumeric_words(pa.array([text, "i été l an 2024"]))
    assert words.of(0).tolist() == words.of(1).tolist()
    starts, ends = words.characters(0, np.array([1, 2]), np.array([2, 5]))
    assert [text[start:end] for start, end in zip(starts, ends)] == ["ÉTÉ", "l’an—2024"]


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


def test_ranges_merge_only_within_a_key():
    starts, ends, keys = np.array(
        [[5, 9, 0], [0, 5, 0], [1, 2, 0], [10, 11, 0], [3, 4, 1]]
    ).T
    first_indices, merged_ends = merge_ranges(starts, ends, keys)
    assert list(zip(keys[first_indices], starts[first_indices], merged_ends)) == [
        (0, 0, 9),
        (0, 10, 11),
        (1, 3, 4),
    ]


def test_slices_cover_every_text_once():
    texts = pa.array(["", "a" * 30, "b", "c" * 8, "d" * 8, ""])
    assert [texts[row_slice].to_pylist() for row_slice in text_slices(texts, 10)] == [
        ["", "a" * 30],
        ["b", "c" * 8, "d" * 8],
        [""],
    ]


def test_deduplicate_by_id_keeps_longest_text(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            [
                (1, "a"),
                (1, "long"),
                (1, None),
                (2, "b"),
                (2, "b"),
                (None, "c"),
                (None, "c"),
            ],
        )
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(1, "long"), (2, "b"), (None, "c"), (None, "c")]
    )
