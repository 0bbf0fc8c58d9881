import numpy as np
import pytest

from slotlens.llm import knn_join, queries
from slotlens.llm.knn_join import top_k_inner_product
from tests.builders import NAN, rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import table, with_conflicting_columns

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked_ids = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return neighbors


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 8))
    centers *= 1000 / np.linalg.norm(centers, axis=1, keepdims=True)
    return (rng.choice(centers, count) + rng.normal(0, 5, (count, 8))).astype(int)


def make_skewed_vectors(count: int) -> np.ndarray:
    vectors = (
        np.random.default_rng(2).integers(-2, 3, (count, 4))
        * np.arange(count)[:, None]
        % 7
        - 3
    )
    vectors[::3], vectors[::50] = [3, 3, -3, 3], 0
    return vectors


@pytest.mark.parametrize(
    "vectors",
    [make_clustered_vectors(900), make_skewed_vectors(900)],
    ids=["clusters", "ties and zeros"],
)
def test_matches_brute_force_with_many_groups_and_slices(spark, vectors):
    embeddings_df = table(spark, INTEGERS, enumerate(vectors.tolist()))
    result_df = top_k_inner_product(
        embeddings_df.filter("vec_id % 5 = 0"),
        embeddings_df,
        k=4,
        queries_per_group=25,
        rows_per_task=200,
    )
    assert sorted(rows(result_df)) == brute_force_knn(vectors, range(0, 900, 5), 4)


def test_matches_brute_force_when_task_processes_rows_in_batches(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "_ROWS_PER_PRODUCT", 16)
    vectors = make_skewed_vectors(900)
    embeddings_df = table(spark, INTEGERS, enumerate(vectors.tolist()))
    assert sorted(
        rows(top_k_inner_product(embeddings_df, embeddings_df, k=4))
    ) == brute_force_knn(vectors, range(900), 4)


def test_rows_are_replicated_only_to_candidate_groups(spark, monkeypatch):
    assignment_dfs, original_deal = [], knn_join._deal
    monkeypatch.setattr(
        knn_join,
        "_deal",
        lambda *args: assignment_dfs.append(original_deal(*args)) or assignment_dfs[-1],
    )
    embeddings_df = table(
        spark, INTEGERS, enumerate(make_clustered_vectors(3000).tolist())
    )
    top_k_inner_product(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, queries_per_group=30
    )
    replicas_df = assignment_dfs[0].filter("NOT is_query")
    assert (
        replicas_df.select("group").distinct().count() == 20
        and replicas_df.count() < 20 * 3000 / 4
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [NAN, 1.0]),
        (4, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (6, [3.0]),
        (7, []),
        (8, [1.0, 1.0]),
        (8, [4.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, DOUBLES, invalid_rows + valid_rows)
    )
    result_df = top_k_inner_product(embeddings_df.filter("vec_id <= 5"), embeddings_df)
    assert rows(result_df) == [(5, 1, 6, 3.0), (5, 2, 8, 3.0), (5, 3, 7, 0.0)]


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    embeddings_df = table(
        spark,
        INTEGERS,
        [
            (0, [large_value, 1]),
            (1, [large_value, 1]),
            (2, [large_value, 2]),
            (3, [-(2**62), 0]),
        ],
    )
    result_df = top_k_inner_product(
        embeddings_df.filter("vec_id = 0"), embeddings_df, exclude_own_id=False
    )
    assert rows(result_df, "vec_id", "score") == [
        (2, large_value**2 + 2),
        (0, large_value**2 + 1),
        (1, large_value**2 + 1),
        (3, -(2**63)),
    ]


def test_empty_join_side_returns_no_rows(spark):
    single_row_df = table(spark, INTEGERS, [(0, [1])])
    empty_df = table(spark, INTEGERS, [])
    for join_inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = top_k_inner_product(*join_inputs)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and rows(result_df) == []
        )


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_data),
        queries.NEAREST_VECTORS_SQL,
        small_data,
    )
