"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import duckdb
import numpy as np
import pytest

from rooftally.definitions import definition
from rooftally.llm import metric_tree, queries
from rooftally.llm.collision_hashing import nearest_neighbours
from rooftally.llm.kernels.collisions import SortedProjections
from rooftally.llm.kernels.metric_pages import Search, build_pages
from rooftally.llm.kernels.vectors import lift_to_unit_sphere
from tests.llm.corpus import read_sample_column, sample_dir, table
from tests.support.compare import assert_same_rows, collect_rows

_INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf]),
    (None, [9.0, 9.0]),
]


def _make_vectors_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def _brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbours


def _make_clustered_vectors(count: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, dim))[rng.integers(40, size=count)] + rng.normal(
        0, 0.05, (count, dim)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_radii_cover_subtrees_and_parent_distances_are_correct():
    vectors = (_make_clustered_vectors(500) * 256).astype(np.int64)
    pages, _ = build_pages(np.arange(500), vectors, page_size=8)
    points, _ = lift_to_unit_sphere(vectors)

    def get_subtree_ids(page_index: int) -> list[int]:
        page = pages[page_index]
        return (
            [vec_id for child in page.children for vec_id in get_subtree_ids(child)]
            if len(page.children)
            else list(page.ids)
        )

    assert sorted(get_subtree_ids(0)) == list(range(500))
    for page in pages:
        assert len(page.ids) <= 8
        for pivot_id, radius, child in zip(page.ids, page.radii, page.children):
            distances = np.linalg.norm(points - points[pivot_id], axis=1)
            assert distances[get_subtree_ids(child)].max() <= radius + 1e-7
            assert pages[child].parent_distances == pytest.approx(
                distances[pages[child].ids], abs=1e-7
            )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    vectors = (_make_clustered_vectors(4000) * 256).astype(np.int64)
    ids = np.arange(4000)
    search = Search(*build_pages(ids, vectors, 32), ids[::50], vectors[::50], 5).run()
    scores = vectors[::50] @ vectors.T
    scores[np.arange(80), ids[::50]] = -(10**9)
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert search.computed < 0.2 * scores.size


def test_scores_beyond_double_precision_stay_exact():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    search = Search(
        *build_pages(np.arange(3), vectors, 4), np.arange(1), vectors[:1], 1
    ).run()
    assert search.found().to_pylist() == [
        {"query_id": 0, "vec_id": 2, "score": 2**60 + 3}
    ]


def test_exact_search_handles_ties_duplicates_and_invalid_rows_across_shards(spark):
    rng = np.random.default_rng(2)
    valid_vectors = {
        vec_id: (rng.integers(-3, 4, 3) * rng.choice([1.0, 9.0])).tolist()
        for vec_id in range(-5, 200)
    }
    valid_vectors |= dict.fromkeys(range(300, 400), [2.0, 2.0, 2.0]) | {
        500: [0.0, 0.0, 0.0],
        505: [],
        510: [1.0] * 5,
    }
    vectors_df = metric_tree.quantize(
        _make_vectors_df(
            spark, [*valid_vectors.items(), (0, valid_vectors[0]), *_INVALID_VECTORS]
        ),
        steps=1,
    )
    index = metric_tree.build_index(vectors_df, page_size=4, vectors_per_shard=70)
    result_df = metric_tree.search_top_k(
        index,
        vectors_df.filter("vec_id % 5 = 0 OR vec_id > 900"),
        5,
        queries_per_block=20,
    )
    assert sorted(result_df.collect()) == _brute_force_knn(
        valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 5 == 0], 5
    )


def test_query_routing_prunes_most_shards_on_clustered_vectors(spark, monkeypatch):
    queries_per_shard = []
    original_search = metric_tree.best_of_shards

    def search_spy(index, shards, routed_df, *args):
        queries_per_shard.append(routed_df.count() / np.count_nonzero(shards))
        return original_search(index, shards, routed_df, *args)

    monkeypatch.setattr(metric_tree, "best_of_shards", search_spy)
    points = dict(enumerate(np.floor(_make_clustered_vectors(2000) * 256).tolist()))
    vectors_df = metric_tree.quantize(_make_vectors_df(spark, points.items()), steps=1)
    result_df = metric_tree.search_top_k(
        metric_tree.build_index(vectors_df, vectors_per_shard=80),
        vectors_df.filter("vec_id < 30"),
        5,
    )
    assert sorted(result_df.collect()) == _brute_force_knn(points, range(30), 5)
    assert queries_per_shard[-1] < 0.2 * 30


def test_exact_search_matches_reference_sql_on_sample(spark):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM read_parquet('{sample_dir()}/embeddings.parquet')"
    )
    expected = (
        connection.sql(definition(queries.exact_neighbours))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(
        collect_rows(queries.exact_neighbours(spark, sample_dir())), expected
    )


def test_build_index_rejects_unquantized_vectors(spark):
    with pytest.raises(TypeError, match="quantize"):
        metric_tree.build_index(_make_vectors_df(spark, []))


@pytest.mark.parametrize("spread", ["clustered", "even", "of many lengths"])
def test_collision_counting_has_high_recall_and_verifies_under_half_of_vectors(spread):
    rng = np.random.default_rng(3)
    vectors = (
        _make_clustered_vectors(5000)
        if spread == "clustered"
        else rng.normal(size=(5000, 32))
    )
    if spread == "of many lengths":
        vectors *= rng.uniform(0.5, 1, (5000, 1))
    index = SortedProjections(np.arange(5000), vectors, 64, success=0.95, seed=0)
    hits = 0
    for query_id in range(100):
        neighbour_ids, _ = index.nearest(query_id, vectors[query_id], 10, growth=2)
        hits += len(
            set(neighbour_ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(-(vectors @ vectors[query_id]))[:11]
                    if vec_id != query_id
                ][:10]
            )
        )
    assert hits >= 0.95 * 100 * 10
    assert index.verified < 0.5 * 100 * 5000


def test_approximate_search_recall_on_sample(spark):
    vectors = read_sample_column("embeddings", "embedding")
    actual = queries.approximate_neighbours(spark, sample_dir()).collect()
    expected = {
        (row[0], row[2])
        for row in _brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        abs(row.score - np.dot(vectors[row.query_id], vectors[row.vec_id])) < 1e-12
        for row in actual
    )


def test_approximate_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 0.0],
        3: [0.5, 2.0],
        4: [0.5, 2.0],
        5: [4.0],
        6: [0.0, 0.0, 1.0],
    }
    vectors_df = _make_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (1, valid_vectors[1]),
            (7, [0.0, -0.0]),
            (8, []),
            *_INVALID_VECTORS,
        ],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df, 20, vectors_per_shard=4, queries_per_block=3
    )
    assert sorted(result_df.collect()) == _brute_force_knn(
        valid_vectors, valid_vectors, 20
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = _make_vectors_df(spark, rows)
    quantized_df = metric_tree.quantize(vectors_df)
    assert (
        metric_tree.search_top_k(
            metric_tree.build_index(quantized_df), quantized_df, 5
        ).collect()
        == []
    )
    assert nearest_neighbours(vectors_df, vectors_df, 5).collect() == []
