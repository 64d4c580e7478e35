"""Tests for repeated-passage detection: seeding, chaining and alignment."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm import crowds, passages, seeds
from ledgerline.llm.arrays import GOLDEN_GAMMA
from ledgerline.llm.chaining import (
    Match,
    align,
    chain_scores,
    extract_chains,
    find_passage_around_match,
)
from ledgerline.llm.passages import (
    PassageRule,
    remove_repeats,
    find_repeats,
    build_repeat_report,
)
from ledgerline.llm.screening import may_be_in_passage
from ledgerline.llm.seeds import find_seed_hits
from ledgerline.llm.zones import unpacked
from ledgerline.sources.scratch import IntermediateStore
from tests.llm.corpora import (
    apply_random_edits,
    levenshtein,
    random_words,
    table,
    with_conflicting_columns,
    tokenize,
)
from tests.tables import to_multiset

matches = st.lists(
    st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(8, 30)),
    unique=True,
)


@given(matches.map(sorted))
def test_fenwick_tree_chain_scores_match_brute_force(matches):
    expected = []
    for match in matches:
        gains = [
            score
            - (
                match.start
                - predecessor.end
                + match.source_start
                - predecessor.source_end
            )
            / 4
            for predecessor, score in zip(matches, expected)
            if predecessor.end - 4 <= match.start
            and predecessor.source_end - 4 <= match.source_start
        ]
        expected.append(match.length + max([0, *gains]))
    assert [score for score, _ in chain_scores(matches, 4)] == expected
    assert (
        sorted(match for chain in extract_chains(matches, 4) for match in chain)
        == matches
    )


def test_alignment_spans_small_edits_but_splits_at_inserted_paragraph():
    source = random_words(200, 0)
    text = (
        ["own"] * 5
        + source[:10]
        + source[11:40]
        + ["new"]
        + source[41:80]
        + random_words(30, 1)
        + source[80:140]
    )
    chain = [Match(20, 16, 10), Match(50, 46, 20), Match(120, 86, 10)]
    first, second = align(chain, text, source, min_words=50, edit_share=0.2, max_gap=16)
    assert (first, second) == ((5, 84, 0, 80, 2), (114, 174, 80, 140, 0))
    assert levenshtein(text[5:84], source[:80]) == 2


def test_removes_all_exact_repeats_despite_earlier_fragments(spark):
    rng = random.Random(0)
    fragmented = random_words(50, 1)
    common = random_words(70, 2)
    phrases = [random_words(rng.randint(3, 45), seed) for seed in range(10, 18)]
    texts = [fragmented[start : start + 32] for start in (0, 9, 18)] + [
        common[:45] + random_words(30, 3) + common
    ]
    texts += [
        random_words(seed, seed + 100) + fragmented + random_words(9, seed + 200)
        for seed in (0, 7)
    ]
    texts += [
        [word for phrase in rng.choices(phrases, k=8) for word in phrase]
        for _ in range(60)
    ]
    texts += [random_words(20, seed) + common for seed in range(300, 400)]
    texts += [["ha"] * 60, ["ha"] * 3000, phrases[0] * 20, phrases[0] * 40]
    docs = table(spark, enumerate(map(" ".join, texts)))
    repeats = {row.doc_id: row for row in find_repeats(docs).collect()}
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(texts):
        removed_positions, text = set(), " ".join(words)
        for passage in repeats[doc_id].passages if doc_id in repeats else []:
            word_offset = len(text[: passage.start].split())
            removed_positions.update(range(word_offset, word_offset + passage.words))
            assert (
                passage.words >= 50
                and passage.source_id < doc_id
                and passage.edits <= passage.words / 5
            )
            span = text[passage.start : passage.end].split()
            assert (
                doc_id > 30
                or levenshtein(span, texts[passage.source_id], anywhere=True)
                <= passage.edits
            )
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert removed_positions >= set(range(start, start + 50))
        if doc_id in repeats:
            assert repeats[doc_id].removed_words == len(removed_positions)
            assert tokenize(repeats[doc_id].remainder) == [
                word for i, word in enumerate(words) if i not in removed_positions
            ]
    assert repeats.keys() & range(6) == {5}


def test_detects_edited_passages_and_ignores_short_matches(spark):
    passage = random_words(120, 0)
    texts = [passage] + [
        random_words(40, seed)
        + apply_random_edits(passage, 5, seed)
        + random_words(40, seed + 100)
        for seed in range(1, 41)
    ]
    texts += [
        random_words(40, seed) + passage[30:79] + random_words(40, seed + 100)
        for seed in range(41, 51)
    ]
    repeats = find_repeats(table(spark, enumerate(map(" ".join, texts)))).collect()
    assert sorted(row.doc_id for row in repeats) == list(range(1, 41))
    assert all(100 <= row.removed_words <= 125 for row in repeats)


def contains_passage(text, source):
    """Return whether `text` repeats a passage from `source`, using full edit-distance tables.

    A passage has at least 50 words, matching first and last words, and an edit distance of at most 20% of its length.
    """
    for start, source_start in product(range(len(text) - 49), range(len(source))):
        if text[start] != source[source_start]:
            continue
        source_suffix = source[source_start + 1 :]
        row = list(range(len(source_suffix) + 1))
        for word_count, word in enumerate(text[start + 1 :], 2):
            prev_row, row = row, [word_count - 1]
            for column, source_word in enumerate(source_suffix):
                if word == source_word and word_count >= max(50, 5 * prev_row[column]):
                    return True
                row.append(
                    min(
                        prev_row[column] + (word != source_word),
                        prev_row[column + 1] + 1,
                        row[-1] + 1,
                    )
                )
    return False


@pytest.mark.parametrize("percent", [10, 15, 20, 30])
def test_edited_copy_detection_matches_brute_force(spark, percent):
    # Synthetic passages, each followed by a deliberately corrupted copy.
    texts = []
    for seed, length in enumerate([50, 60, 80, 120] * 50):
        passage = random_words(length, seed)
        copy = apply_random_edits(passage, length * percent // 100, seed)
        texts += [
            random_words(9, seed + 1000) + passage,
            random_words(20, seed + 2000) + copy + random_words(20, seed + 3000),
        ]
    repeats = find_repeats(table(spark, enumerate(map(" ".join, texts)))).collect()
    expected = {
        copy_id
        for copy_id in range(1, len(texts), 2)
        if contains_passage(texts[copy_id], texts[copy_id - 1])
    }
    assert {
        row.doc_id for row in repeats
    } == expected, f"{len(repeats)} found of {len(expected)}"
    for row in repeats:
        for passage in row.passages:
            span = " ".join(texts[row.doc_id])[passage.start : passage.end].split()
            assert len(span) == passage.words >= 50
            assert (
                levenshtein(span, texts[passage.source_id], anywhere=True)
                <= passage.edits
                <= passage.words / 5
            )


@pytest.mark.parametrize(
    "step, edit_share", [(10, 0.2), (7, 0.2), (5, 0.2), (3, 1 / 3)]
)
def test_detects_copies_with_evenly_spaced_edits(spark, step, edit_share):
    # Synthetic passages, each followed by a deliberately corrupted copy.
    texts = []
    for seed in range(20):
        passage = random_words(60, seed)
        texts += [
            passage,
            [f"new{seed}" if i % step == 1 else word for i, word in enumerate(passage)],
        ]
    repeats = find_repeats(
        table(spark, enumerate(map(" ".join, texts))),
        PassageRule(edit_share=edit_share),
    ).collect()
    assert sorted(row.doc_id for row in repeats) == list(range(1, 40, 2))
    assert all(row.removed_words >= 50 for row in repeats)


def test_removes_edited_copy_despite_earlier_fragments(spark):
    # For each synthetic passage: three fragments, the full passage, then a deliberately corrupted copy.
    texts = []
    for seed in range(30):
        passage = random_words(60, seed)
        texts += [passage[:32], passage[14:46], passage[28:], passage]
        deletions, insertions = [(1, 1), (1, 0), (0, 1)][seed % 3]
        texts += [
            passage[:30] + [f"new{seed}"] * insertions + passage[30 + deletions :]
        ]
    repeats = find_repeats(table(spark, enumerate(map(" ".join, texts)))).collect()
    assert sorted(row.doc_id for row in repeats) == list(range(4, 150, 5))
    for row in repeats:
        assert [(passage.source_id, passage.edits) for passage in row.passages] == [
            (row.doc_id - 1, 1)
        ]
        assert row.remainder == ""


def test_handles_edge_case_rows(spark):
    passage = " ".join(random_words(60, 0))
    long_text = " ".join(random_words(150_000, 1))
    rows = [
        (1, passage),
        (1, passage),
        (1, "short"),
        (2, None),
        (3, ""),
        (None, passage),
        (4, passage.upper()),
    ]
    rows += [
        (5, f"Été\n{passage} \n fin"),
        (6, f"{long_text} {passage}"),
        (-7, " ".join(random_words(60, 2) * 2)),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [(*row, -1) for row in rows],
            "doc_id long, text string, n_chars long",
        )
    )
    repeats = find_repeats(docs)
    deduplicated = remove_repeats(docs, repeats, "n_chars")
    assert deduplicated.dtypes == docs.dtypes
    unchanged = [(*rows[i], -1) for i in (0, 3, 4, 5, 9)]
    shortened = [(5, "Été\nfin", 7), (6, f"{long_text} ", len(long_text) + 1)]
    assert to_multiset(deduplicated.select("doc_id", "text", "n_chars")) == to_multiset(
        unchanged + shortened
    )
    report = build_repeat_report(docs, repeats).select(
        "doc_id", "repeated", "removed_words"
    )
    assert to_multiset(report) == to_multiset(
        [(row[0], False, 0) for row in unchanged] + [(i, True, 60) for i in (4, 5, 6)]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "a")]])
def test_empty_or_short_input_has_no_repeats(spark, rows):
    assert find_repeats(table(spark, rows)).collect() == []


def test_detects_copy_when_earlier_fragment_contains_all_matching_seeds(spark):
    # For each synthetic passage: a long prefix, the full passage, then a deliberately corrupted copy.
    texts = []
    for seed in range(10):
        passage = random_words(60, seed)
        copy = [
            f"new{seed}" if i in (49, 53, 57) else word
            for i, word in enumerate(passage)
        ]
        texts += [passage[:49], passage, copy]
    repeats = find_repeats(table(spark, enumerate(map(" ".join, texts)))).collect()
    assert {row.doc_id: row.passages[0].source_id for row in repeats} == {
        copy_id: copy_id - 1 for copy_id in range(2, 30, 3)
    }


def test_filters_spurious_seed_hits_without_missing_copies(spark):
    # Synthetic texts with a vocabulary so small that most seeds recur, then deliberately corrupted copies of some.
    rng = random.Random(0)
    vocabulary = random_words(16, 0)
    rule = PassageRule()
    texts = [rng.choices(vocabulary, k=100) for _ in range(600)]
    with IntermediateStore() as store:
        hits = find_seed_hits(
            table(spark, enumerate(map(" ".join, texts))),
            rule.core,
            50,
            rule.max_gap,
            rule.reach,
            store,
        )
        assert hits.selectExpr("sum(size(hits))").first()[0] < 600
    texts += [
        apply_random_edits(text[20:80], 9, seed)
        for seed, text in enumerate(texts[-30:])
    ]
    repeats = find_repeats(table(spark, enumerate(map(" ".join, texts)))).collect()
    assert sorted(row.doc_id for row in repeats) == list(range(600, 630))


def test_every_passage_has_a_core_regardless_of_edit_positions():
    """Search all run lengths for the maximum number of matching words in a text without a core."""
    seed_length, min_extra_one_edit, min_extra_two_edits = PassageRule().core

    def is_core(a, b, run, c, d):
        return (
            run >= seed_length
            and run + max(b, c) >= seed_length + min_extra_one_edit
            and run + max(a + b, b + c, c + d) >= seed_length + min_extra_two_edits
        )

    max_matches = {(0, 0, 0, 0): 0}
    for edits in range(25):
        next_max_matches = {}
        for (runs, word_count), run in product(
            max_matches.items(), range(seed_length + min_extra_two_edits)
        ):
            if not is_core(*runs, run):
                next_max_matches[*runs[1:], run] = max(
                    word_count + run, next_max_matches.get((*runs[1:], run), 0)
                )
        max_matches = next_max_matches
        final_counts = [
            word_count
            for runs, word_count in max_matches.items()
            if not is_core(*runs, 0) and not is_core(*runs[1:], 0, 0)
        ]
        assert max(final_counts) + edits < max(50, 5 * edits)


def test_splitting_hot_seeds_avoids_skew_and_preserves_results(spark, monkeypatch):
    phrase = random_words(4, 0)
    passage = random_words(60, 1)
    texts = [passage[:35], passage[25:]]
    texts += [
        phrase * 5 + apply_random_edits(passage, seed % 3, seed) * (seed % 10 == 0)
        for seed in range(600)
    ]
    docs = table(spark, enumerate(map(" ".join, texts)))
    partition_entries = []
    original_map_groups = seeds.map_groups
    expected = sorted(find_repeats(docs).collect())

    def spy_map_groups(packed_df, *args):
        if not partition_entries:
            partition_entries.extend(
                unpacked(pa.Table.from_pandas(partition))[0]
                for _, partition in packed_df.toPandas().groupby("zone")
            )
        return original_map_groups(packed_df, *args)

    monkeypatch.setattr(seeds, "map_groups", spy_map_groups)
    monkeypatch.setattr(seeds, "_PORTIONS", 1)
    monkeypatch.setattr(seeds, "zone_count", lambda *_: 64)
    monkeypatch.setattr(crowds, "_SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(crowds, "_LANE_ENTRIES", 20)
    assert sorted(find_repeats(docs).collect()) == expected and len(expected) >= 59
    # Without splitting, each of the phrase's four seeds would send a sixth of all occurrences to one partition.
    assert max(map(len, partition_entries)) < sum(map(len, partition_entries)) / 20


@pytest.mark.parametrize("limits", [(50, 0.2, 16), (32, 0.1, 4), (150, 0.3, 16)])
def test_screening_has_no_false_negatives(limits):
    # Synthetic texts and deliberately corrupted copies with one seed left intact.
    rng = random.Random(0)
    vocabulary = random_words(300, 0)
    outcomes = []
    for seed in range(300):
        contexts = [rng.choices(vocabulary, k=rng.randint(1, 130)) for _ in range(2)]
        prefix, suffix = (
            apply_random_edits(
                context, int(len(context) * rng.choice([0.1, 0.25, 0.4, 0.9])), seed
            )
            for context in contexts
        )
        text = [*prefix, *"seed", *suffix]
        source = [*contexts[0], *"seed", *contexts[1]]
        match = Match(len(prefix), len(contexts[0]), 4)
        word_ids = np.unique(text + source, return_inverse=True)[1] + 2
        (is_candidate,) = may_be_in_passage(
            np.array([match]), word_ids[: len(text)], word_ids[len(text) :], *limits
        )
        alignment = find_passage_around_match(match, text, source, *limits, 4) or list(
            align([match], text, source, *limits)
        )
        outcomes.append((bool(alignment), is_candidate))
    assert (True, False) not in outcomes
    assert (
        min(outcomes.count((True, True)), outcomes.count((False, limits[0] > 128))) > 20
    )


@given(st.lists(st.integers(0, 40)))
def test_first_occurrence_indices_handle_near_colliding_hashes(values):
    keys = np.array(values, np.uint64) * np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    assert seeds._first_occurrence_indices(keys).tolist() == [
        values.index(value) for value in values
    ]


def test_batch_with_only_first_occurrences_has_no_chains():
    hit_type = pa.struct(
        [(name, pa.int64()) for name in ("start", "length", "source", "source_start")]
    )
    hits = pa.array([[(0, 60, 1, 0)]], pa.list_(hit_type))
    chains = passages._build_chains(
        PassageRule(), pa.RecordBatch.from_pydict({"doc_id": [1], "hits": hits})
    )
    assert pa.table(chains).to_pylist() == []
