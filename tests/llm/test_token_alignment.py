"""Tests for cross-tokenizer alignment, using each library's full-text encoding as the reference."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import jobs
from ledgerline.llm.inputs import read_table
from ledgerline.llm.token_alignment import align_tokens, parse_groups
from ledgerline.llm.token_groups import GroupedBlock
from ledgerline.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpora import random_words, table, with_conflicting_columns
from tests.tables import to_multiset

FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{REPLACEMENT CHARACTER}"
]
FRAGMENTS += [*"abé'.,1²«—я日😀", "'s", " the", "<s>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def files():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return (tokenizer_dir / "byte_bpe_50k.json").read_text(), (
        tokenizer_dir / "piece_bpe_32k.model"
    ).read_bytes()


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair.parse(*files)


@pytest.fixture(scope="module")
def groups_of(files):
    tokenizer_a = Tokenizer.from_str(files[0])
    tokenizer_b = SentencePieceProcessor(model_proto=files[1])
    tokenizer_a.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b = tokenizer_b.encode(text or "")
        if b"".join(map(token_to_bytes, b)) != f" {text}".encode():
            return []
        a_ends = {
            end: i
            for i, end in enumerate(
                accumulate((len(tokenizer_a.id_to_token(i)) for i in a), initial=0)
            )
        }
        b_ends = {
            end: j
            for j, end in enumerate(
                accumulate((len(token_to_bytes(j)) for j in b), initial=0)
            )
        }
        boundaries = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        return [
            (a[i:next_i], b[j:next_j])
            for (i, j), (next_i, next_j) in pairwise(boundaries)
        ]

    return compute_groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def groups_to_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        for (a, a_count), (b, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a, b] += a_count * b_count
    return links


def brute_force_alignment(rows, groups_of):
    documents = [
        (doc_id, groups := groups_of(text), groups_to_links(groups))
        for doc_id, text in rows
    ]
    doc_counts = Counter(link for *_, links in documents for link in links)
    max_doc_counts = defaultdict(int)
    for (a, _), count in doc_counts.items():
        max_doc_counts[a] = max(max_doc_counts[a], count)
    report = [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
            sum(
                occurrences
                for link, occurrences in links.items()
                if doc_counts[link] == max_doc_counts[link[0]]
            ),
            sum(occurrences * doc_counts[link] for link, occurrences in links.items()),
            written(groups),
        )
        for doc_id, groups, links in documents
    ]
    return report, doc_counts


@settings(deadline=None, max_examples=12)
@given(st.randoms(use_true_random=True))
def test_chunked_encoding_matches_full_text_encoding(pair, groups_of, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(500)]
    block = GroupedBlock.of(pa.array(texts), pair, pair.vocabularies())
    assert GroupedBlock.unpacked(block.packed()).written().to_pylist() == [
        written(groups_of(text)) for text in texts
    ]


def test_first_tokenizer_encoders_agree_on_character_classes(pair, groups_of):
    texts = [f"a{char}1{char}.{char} {char}{char} x" for char in map(chr, range(0x520))]
    block = GroupedBlock.of(pa.array(texts), pair, pair.vocabularies())
    assert block.written().to_pylist() == [written(groups_of(text)) for text in texts]


def test_job_matches_brute_force(spark, sample_dir, groups_of):
    report, _ = brute_force_alignment(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect(),
        groups_of,
    )
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in report
    ]
    assert to_multiset(jobs.tokenizer_alignment(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows_across_multiple_blocks(spark, pair, groups_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, "a ▁ is no space"),
    ]
    rows += [
        (6, " ".join(random_words(40_000, 0))),
        (7, "<s> <|endoftext|> 日本語😀"),
        (8, "x" + "ha" * 30_000),
    ]
    rows += [
        (9 + size, "=" * size + " " * size + "ab" * size + "\n" * size)
        for size in range(1, 40)
    ]
    rows += [(50, " " * 50_000), (51, "-" * 50_001)]
    docs = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "1 AS groups", "2 AS same", "3 AS pair"
    )
    report, doc_counts = brute_force_alignment(rows, groups_of)
    aligned = align_tokens(docs, pair, block_bytes=500)
    assert to_multiset(aligned.documents()) == to_multiset(report)
    assert to_multiset(aligned.pairs()) == to_multiset(
        (*link, count) for link, count in doc_counts.items()
    )
    identity = aligned.vocabularies.identity
    assert (
        aligned.others.count()
        == sum(identity[a] != b for a, b in doc_counts)
        < len(doc_counts)
    )
    parsed = (
        aligned.documents()
        .filter("doc_id IN (2, 7)")
        .select("doc_id", parse_groups("groups"))
    )
    assert dict(parsed.collect()) == {2: [], 7: groups_of(rows[8][1])}


def test_empty_input_returns_no_rows(spark, pair):
    aligned = align_tokens(table(spark, []), pair)
    assert aligned.documents().collect() == aligned.pairs().collect() == []


def test_rejects_tokenizer_that_modifies_text(files):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.parse(
            (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(),
            files[1],
        )
