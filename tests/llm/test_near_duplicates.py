"""Tests for SuperMinHash signatures and near-duplicate clustering."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import check_sql, jobs
from ledgerline.llm import near_duplicates as module
from ledgerline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.super_minhash import compute_signatures
from ledgerline.llm.union_find import find_roots
from tests.llm.corpora import (
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
    tokenize,
)
from tests.tables import assert_equals_sql, to_multiset


def brute_force_duplicate_groups(texts, size):
    tokenized = [tokenize(text) for text in texts]
    shingles = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            roots[a] != roots[b]
            and shingles[a]
            and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_early_termination_matches_full_permutation_signature():
    length = 16
    offsets = lengths_to_offsets(np.array([1, 3, 200]))
    elements = mix64(np.arange(offsets[-1], dtype=np.uint64))
    for signature, set_elements in zip(
        compute_signatures(elements, offsets, length), np.split(elements, offsets[1:-1])
    ):
        expected = [2**63] * length
        for element in set_elements:
            permutation = list(range(length))
            hashes = mix64(
                np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_GAMMA + element
            )
            for rank, hash_value in enumerate(hashes.tolist()):
                swap_index = rank + ((hash_value >> 32) * (length - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(400 * 40, dtype=np.uint64)).reshape(400, 40)
    left, right = (
        compute_signatures(subsets.ravel(), np.arange(401) * 30, 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 128)


def test_local_components_match_brute_force_despite_skipped_comparisons():
    for seed in range(200):
        rng = random.Random(seed)
        variants = [random_words(rng.randint(12, 40), seed)]
        for edit_seed in range(30):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(4), edit_seed)
            )
        texts, ids = [
            " ".join(words) for words in rng.sample(variants, len(variants))
        ], list(range(len(variants)))
        constants = {
            "pivot": rng.randrange(-5, len(ids)),
            "load": 0,
            "parts": 1,
            "settled": False,
        }
        task_input = pa.Table.from_pylist(
            [{"doc_id": i, "root": i, "text": texts[i], **constants} for i in ids]
        )
        roots = module._find_local_components(2, Fraction(4, 5), task_input)["root"]
        assert roots.tolist() == [
            root for _, _, root, _ in brute_force_duplicate_groups(texts, 2)
        ]


def test_job_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert assert_equals_sql(
        jobs.near_duplicate_groups(spark, sample_dir),
        sample_dir,
        check_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )


@pytest.mark.parametrize(("size", "block_shingles"), [(2, 3000), (5, 2**18)])
def test_groups_near_similarity_threshold_match_brute_force(
    spark, size, block_shingles
):
    rng = random.Random(size)
    variants = [random_words(30 * size, 0)]
    for seed in range(250):
        variants.append(
            apply_random_edits(
                rng.choice(variants[: 1 + seed // 8]), rng.randrange(7), seed
            )
        )
    texts = [
        " ".join(words)
        for words in variants
        + [random_words(seed % 7, seed % 20) for seed in range(200)]
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, size)
    assert to_multiset(
        near_duplicates(
            table(spark, enumerate(texts)), size, block_shingles=block_shingles
        )
    ) == to_multiset(expected)


@pytest.fixture
def tiled(monkeypatch):
    """Record the cell members passed to `_tiles` for blockwise comparison."""
    original_tiles, captured = module._tiles, []
    monkeypatch.setattr(
        module,
        "_tiles",
        lambda members, size: captured.extend(members.collect())
        or original_tiles(members, size),
    )
    return captured


def test_documents_sharing_only_a_long_passage_skip_blockwise_comparison(spark, tiled):
    texts = [
        " ".join(random_words(60, 0) + random_words(25, seed)) for seed in range(1, 600)
    ]
    groups = near_duplicates(
        table(spark, enumerate([*texts, texts[7] + " more"])), block_shingles=5000
    )
    assert groups.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (599, 7)
    ]
    assert tiled == []


def test_large_groups_just_below_threshold_skip_blockwise_comparison(spark, tiled):
    templates = [random_words(340, 0) + random_words(60, seed) for seed in (1, 2, 3)]
    texts = [
        " ".join(apply_random_edits(templates[seed % 3], 2, seed))
        for seed in range(600)
    ]
    groups = near_duplicates(table(spark, enumerate(texts)), block_shingles=20_000)
    assert to_multiset(groups.select("doc_id", "component_id")) == to_multiset(
        (doc_id, doc_id % 3) for doc_id in range(600)
    )
    assert tiled == []


def test_single_edge_merges_two_large_groups(spark, tiled):
    prefix = random_words(300, 0)
    suffixes = [random_words(60, 1), random_words(60, 2)]
    copies = [prefix + suffixes[seed % 2] + [f"copy{seed}"] for seed in range(300)]
    texts = [
        " ".join(words)
        for words in [*copies, prefix + suffixes[0][:36], prefix + suffixes[1][:36]]
    ]
    expected = brute_force_duplicate_groups(texts, 5)
    assert (
        {root for _, _, root, _ in expected}
        == {0}
        != {root for _, _, root, _ in brute_force_duplicate_groups(texts[:-1], 5)}
    )
    assert to_multiset(
        near_duplicates(table(spark, enumerate(texts)), block_shingles=5000)
    ) == to_multiset(expected)
    assert {member.doc_id for member in tiled} == {300, 301}


def test_handles_edge_case_rows(spark):
    long_doc = random_words(100_000, 0)
    cases = [
        (1, "a b c d e", 4, 1),
        (2, "A  B\tC\nD E f", 5, 1),
        (3, "a b c d x", 4, 3),
        (4, None, 0, 4),
        (5, " ", 0, 5),
        (6, "É", 1, 6),
        (7, "é", 1, -8),
        (-8, "é", 1, -8),
        (9, " ".join(long_doc), len(set(zip(long_doc, long_doc[1:]))), 9),
        (
            10,
            " ".join(long_doc[5000:]),
            len(set(zip(long_doc[5000:], long_doc[5001:]))),
            9,
        ),
        (None, "a b c d e", 4, None),
    ]
    docs = with_conflicting_columns(
        table(spark, [*[case[:2] for case in cases], (1, "a b c d e"), (3, "é")])
    )
    assert to_multiset(near_duplicates(docs, 2)) == to_multiset(
        (i, size, root, i == root) for i, _, size, root in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_union_find_converges_in_few_iterations_on_long_chain(spark, writes):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (501, 500)
    ]
    roots = find_roots(table(spark, edges, "node long, parent long"))
    assert to_multiset(roots) == to_multiset(
        [*[(node, 0) for node in range(1, 300)], (501, 500)]
    )
    assert len(writes) <= 16
