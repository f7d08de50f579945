"""Tests for nearest-neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.dimension_scan import Cell, Rotation
from tagtide.llm.neighbours import IndexSettings, VectorIndex
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    )


def check_and_compute_recall(results, vectors, k=20):
    """Validate the ranks and scores of a search that queries every 20th vector, and return recall@k."""
    hits, results = 0, sorted(collect_rows(results))
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        _, ranks, ids, actual_scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[list(ids)], rel=1e-12
        )
        assert list(ids) == sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(true_neighbours))
    return hits / len(results)


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 40))[
        rng.integers(30, size=3000)
    ] + 0.4 * rng.standard_normal((3000, 40))
    vectors = (vectors * rng.lognormal(0, 0.5, (3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(
        embeddings_df,
        IndexSettings(sample_components=40_000, cell_vectors=100, tile_queries=50),
    )
    cell_sizes = [len(ids) // 8 for (ids,) in index.cells.select("ids").collect()]
    assert sum(cell_sizes) == 3000 and max(cell_sizes) < 150
    assert (
        check_and_compute_recall(
            index.search(embeddings_df.filter("vec_id % 20 = 0")), vectors
        )
        >= 0.93
    )


def test_save_and_load_preserves_search_results(spark, tmp_path):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(2).standard_normal((300, 24)).tolist())
    )
    index = VectorIndex.build(embeddings_df, IndexSettings(block_dimensions=8))
    index.save(str(tmp_path))
    loaded_index = VectorIndex.load(spark, str(tmp_path))
    query_df = embeddings_df.filter("vec_id < 10")
    assert loaded_index.settings == index.settings
    assert_rows_equal(
        loaded_index.search(query_df, count=3),
        collect_rows(index.search(query_df, count=3)),
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-3.0, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 7.0])]
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        result_df, [(0, 1, 2, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_rows(
            VectorIndex.build(embeddings(spark, rows)).search(embeddings(spark, rows))
        )
        == []
    )


def test_hypothesis_test_error_rates_match_significance_level():
    rng = np.random.default_rng(1)
    rotation = Rotation.draw(64, 16, 0.01, rng)
    blocks = Cell.of(
        np.arange(50_000), rng.standard_normal((50_000, 64)), rotation
    ).blocks
    partial_sq_norms = np.cumsum([(block**2).sum(axis=1) for block in blocks], axis=0)
    assert [
        np.mean(observed > threshold)
        for observed, threshold in zip(partial_sq_norms, rotation.shares[:3])
    ] == pytest.approx([0.01] * 3, rel=0.2)


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows], np.float32)
    assert (
        check_and_compute_recall(queries.nearest_embeddings(spark, sample_dir), vectors)
        >= 0.93
    )
