"""Tests for nearest-neighbour search with the inverted multi-index."""

import logging
import math

import numpy as np
import pytest

from ledgerline.llm import jobs
from ledgerline.llm.inputs import read_table
from ledgerline.llm.multi_index import Codebooks, unit_vectors
from ledgerline.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpora import table, with_conflicting_columns
from tests.tables import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(neighbours, vectors, query_ids):
    """Validate neighbour scores and ranking, then return recall@5 against exact search."""
    normalised = unit_vectors(vectors.astype(float))
    hits = 0
    for query_id in query_ids:
        rows = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        similarities = (normalised * normalised[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in rows] == pytest.approx(
            [similarities[row.vec_id] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        similarities[query_id] = -math.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-similarities, kind="stable")[:5])
        )
    assert len(neighbours) == 5 * len(query_ids)
    return hits / len(neighbours)


def test_traversal_visits_all_cells_in_order_of_summed_distance():
    vectors = np.random.default_rng(0).normal(size=(300, 7))
    codebooks = Codebooks.fit(vectors, 9)
    visited_cells = list(codebooks.traverse(vectors[0]))
    assert (
        visited_cells
        == np.argsort(
            np.add.outer(*codebooks.half_distances(vectors[0])), axis=None
        ).tolist()
    )
    assert visited_cells[0] == codebooks.cells(vectors[:1])[0]


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    neighbours = jobs.embedding_neighbours(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(
            neighbours,
            np.array([row.embedding for row in rows]),
            range(0, len(rows), 50),
        )
        >= 0.9
    )


def test_search_scans_few_entries_for_clustered_vectors_with_many_duplicates(
    spark, caplog
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 12))[rng.integers(40, size=3000)]
        + rng.normal(0, 0.2, (3000, 12))
    ).astype("f")
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(embeddings, sample_rows=1000)
    with caplog.at_level(logging.INFO, "ledgerline"):
        neighbours = nearest_neighbours(
            index,
            embeddings.filter("vec_id % 20 = 0"),
            shard_values=600,
            queries_per_task=10,
        )
    assert (
        validate_and_compute_recall(neighbours.collect(), vectors, range(0, 3000, 20))
        >= 0.95
    )
    assert index.entries.count() == 3000
    assert [
        record.args[0] < 200
        for record in caplog.records
        if record.name.startswith("ledgerline")
    ] == [True]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 0]),
        (3, [2, 0]),
        (2, [4, 0]),
        (2, [4, 0]),
        (4, [0, -1]),
        (None, [1, 0]),
        (5, None),
        (6, []),
    ]
    rows += [
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [1, -math.inf]),
        (11, [1, 0, 0]),
    ]
    embeddings = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    neighbours = nearest_neighbours(
        build_index(embeddings),
        embeddings.filter("vec_id NOT IN (2, 3) OR vec_id IS NULL"),
    )
    assert to_multiset(neighbours) == to_multiset(
        [
            (1, 1, 2, 1),
            (1, 2, 3, 1),
            (1, 3, 4, 0),
            (4, 1, 1, 0),
            (4, 2, 2, 0),
            (4, 3, 3, 0),
        ]
    )


def test_cosine_similarity_is_stable_at_extreme_magnitudes(spark):
    rows = [
        (1, [3e200, 4e200]),
        (2, [4e-200, 3e-200]),
        (3, [0.0, 1.0]),
        (4, [5e-324, 0.0]),
    ]
    embeddings = table(spark, rows, "vec_id long, embedding array<double>")
    neighbours = sorted(
        nearest_neighbours(
            build_index(embeddings), embeddings.filter("vec_id <= 2")
        ).collect()
    )
    assert [row.vec_id for row in neighbours] == [2, 3, 4, 1, 4, 3]
    assert [row.score for row in neighbours] == pytest.approx([0.96, 0.8, 0.6] * 2)


@pytest.mark.parametrize("rows", [[], [(1, [3.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = table(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(embeddings), embeddings).collect() == []


def test_only_matches_vectors_of_same_dimension(spark):
    embeddings = table(
        spark, enumerate([[1, 0, 0], [0, 1, 0], [1, 0], [2, 0], [0, 3]]), VECTORS_SCHEMA
    )
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id IN (0, 2)")
    )
    assert to_multiset(neighbours) == to_multiset(
        [(0, 1, 1, 0), (2, 1, 3, 1), (2, 2, 4, 0)]
    )
    with pytest.raises(ValueError, match="different lengths"):
        build_index(embeddings, max_lengths=1)
