import duckdb
import numpy as np
import pytest

from tests.llm.corpora import make_embeddings_df, with_conflicting_columns
from trendrank.llm import queries
from trendrank.llm.pivot_index import build_pivot_index, quantize, top_inner_products
from trendrank.llm.tables import read_embeddings
from trendrank.llm.vp_tree import build_trees, nearest_neighbours

INVALID_VECTORS = [
    None,
    [1.0, None, 0.0],
    [float("nan"), 1.0, 1.0],
    [1.0, float("-inf"), 1.0],
]


@pytest.fixture(scope="module")
def points():
    """Return low-dimensional clusters to exercise pruning, a grid with many ties, and 1,000 copies of one vector."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(0, 3, (12, 3))[rng.integers(12, size=1500)] + rng.normal(
        0, 0.2, (1500, 3)
    )
    return rng.permutation(
        np.vstack([clusters, rng.integers(1, 5, (500, 3)), np.ones((1000, 3))]).astype(
            "f4"
        )
    )


def brute_force_top_k(cost_fn, n_points, query_stride, k):
    rows = []
    for query_id in range(0, n_points, query_stride):
        costs = cost_fn(query_id)
        top_ids = [
            neighbor_id
            for neighbor_id in np.argsort(costs, kind="stable")[: k + 1].tolist()
            if neighbor_id != query_id
        ][:k]
        rows += [
            (query_id, rank, neighbor_id, costs[neighbor_id])
            for rank, neighbor_id in enumerate(top_ids, 1)
        ]
    return rows


def exact_nearest_neighbors(points, query_stride, k):
    points = np.array(points, "f8")
    return brute_force_top_k(
        lambda query_id: np.sqrt(((points - points[query_id]) ** 2).sum(axis=1)),
        len(points),
        query_stride,
        k,
    )


def exact_top_inner_products(points, query_stride, k):
    points = np.floor(64 * np.array(points, "f8")).astype("i8")
    return [
        (*row[:3], -row[3])
        for row in brute_force_top_k(
            lambda query_id: -points @ points[query_id], len(points), query_stride, k
        )
    ]


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_vp_tree_is_exact_without_relaxation_and_bounded_with_it(spark, points):
    vectors_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*points, *INVALID_VECTORS, [0.0, -0.0, 0.0], [], [1.0, 2.0]]
        )
    )
    index = build_trees(vectors_df, shard_rows=1000, leaf_rows=8)
    queries_df = vectors_df.filter("vec_id % 7 = 0 OR vec_id >= 3000")
    expected = exact_nearest_neighbors(points, 7, 10)
    assert index.count() == len(points) + 1
    assert (
        collect_sorted(
            nearest_neighbours(index, queries_df, relaxation=1, block_rows=200)
        )
        == expected
    )

    low_relaxation_rows, high_relaxation_rows = (
        collect_sorted(nearest_neighbours(index, queries_df, relaxation=factor))
        for factor in (1.5, 30)
    )
    assert all(
        approx_row[3] <= 1.5 * exact_row[3]
        for approx_row, exact_row in zip(low_relaxation_rows, expected, strict=True)
    )
    assert (
        recall(high_relaxation_rows, expected) < recall(low_relaxation_rows, expected)
        and recall(low_relaxation_rows, expected) > 0.95
    )


def test_pivot_index_is_exact(spark, points):
    valid_vectors = [*points, [0.0, 0.0, 0.0], [1e7, -1e7, 3.0]]
    vectors_df = quantize(
        with_conflicting_columns(
            make_embeddings_df(
                spark, [*valid_vectors, *INVALID_VECTORS, [3e38, 0.0, 0.0], [], [1.0]]
            )
        )
    )
    index = build_pivot_index(vectors_df, shard_rows=1600, pivot_rows=300)
    result_df = top_inner_products(
        index, vectors_df.filter("vec_id % 5 = 0 OR vec_id > 3001"), block_rows=400
    )
    assert collect_sorted(result_df) == exact_top_inner_products(valid_vectors, 5, 20)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_candidates_with_duplicate_rows_and_null_ids(
    spark, points, count
):
    vectors_df = make_embeddings_df(
        spark, [*points[:count]] * 3, [*range(count)] * 2 + [None] * count
    )
    assert collect_sorted(
        nearest_neighbours(build_trees(vectors_df), vectors_df)
    ) == exact_nearest_neighbors(points[:count], 1, 10)
    quantized_df = quantize(vectors_df)
    assert collect_sorted(
        top_inner_products(build_pivot_index(quantized_df), quantized_df)
    ) == exact_top_inner_products(points[:count], 1, 20)


def test_ann_query_meets_recall_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    points = (
        read_embeddings(spark, data_dir)
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            collect_sorted(queries.approximate_neighbours(spark, data_dir)),
            exact_nearest_neighbors(points, 100, 10),
        )
        >= 0.99
    )


def test_top_k_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
    expected = sorted(conn.execute(queries.TOP_INNER_PRODUCTS_SQL).fetchall())
    assert collect_sorted(queries.exact_top_k(spark, sample_dir)) == expected
