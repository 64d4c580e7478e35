"""Tests for token counting, using SentencePiece as the reference."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import jobs
from ledgerline.llm.inputs import read_table
from ledgerline.llm.token_counts import BytePairVocabulary, count_tokens
from tests.llm.corpora import random_words, table, with_conflicting_columns
from tests.tables import to_multiset


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model):
    return BytePairVocabulary.parse(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.text("aint ▁\n=é")
        | st.sampled_from(["<s>a</s>", "<unk>", "<0x41>"]),
        min_size=1,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(tokens) for tokens in library.encode(texts)
    ]


@pytest.mark.parametrize("length", [17, 255, 256, 257, 20_000])
def test_counts_match_sentencepiece_for_long_unbroken_runs(vocabulary, library, length):
    texts = [
        " " * length + "a",
        "a" * length,
        "=" * length,
        "".join(random.Random(0).choices("etaoin語", k=length)),
    ]
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(tokens) for tokens in library.encode(texts)
    ]


def test_varied_text_without_spaces_avoids_heap_merge_fallback(
    vocabulary, library, monkeypatch
):
    monkeypatch.delattr(BytePairVocabulary, "_merges_by_heap")
    texts = [
        ",".join(random_words(5000, 0)),
        base64.b64encode(random.Random(0).randbytes(30_000)).decode(),
        "日本語の文。" * 5000,
    ]
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(tokens) for tokens in library.encode(texts)
    ]


def test_job_matches_sentencepiece_on_sample_documents(spark, sample_dir, library):
    docs = read_table(spark, sample_dir, "documents").collect()
    counts = [
        (row.doc_id, len(row.text.encode()), len(library.encode(row.text)))
        for row in docs
    ]
    assert to_multiset(jobs.token_counts(spark, sample_dir)) == to_multiset(
        (*row, row[2] > 4096) for row in counts
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, "né"),
        (3, "né"),
        (4, " ".join(random_words(200_000, 0))),
    ]
    result = count_tokens(
        with_conflicting_columns(table(spark, rows)), vocabulary
    ).select("doc_id", "n_bytes", "n_tokens")
    assert to_multiset(result) == to_multiset(
        (i, len((text or "").encode()), len(library.encode(text or "")))
        for i, text in rows
    )
    assert count_tokens(table(spark, []), vocabulary).collect() == []


def test_rejects_model_with_unsupported_normaliser(model):
    # Append a synthetic normaliser protobuf message that disables the leading space, which would change the counts.
    with pytest.raises(ValueError, match="byte-pair"):
        BytePairVocabulary.parse(model + b"\x1a\x02\x18\x00")


def test_reading_model_triggers_no_spark_job(spark, vocabulary):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reading the model")
    try:
        loaded_vocabulary = BytePairVocabulary.read(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        loaded_vocabulary.pairs.equals(vocabulary.pairs)
        and get_job_ids("reading the model") == []
    )
