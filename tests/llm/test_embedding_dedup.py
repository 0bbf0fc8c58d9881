import numpy as np
import pytest

from slotlens.llm import embedding_dedup, queries
from slotlens.llm.embedding_dedup import (
    SpillForest,
    _build_forest,
    find_embedding_near_duplicates,
)
from slotlens.llm.vectors import l2_normalize_rows
from tests.builders import NAN, rows
from tests.llm.corpus import brute_force_components, table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_cosine_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return brute_force_components(
        list(range(len(unit_vectors))),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
    )


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize_rows(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )


@pytest.mark.parametrize("lean", [0, 1], ids=["all around", "all to one side"])
def test_finds_pairs_just_above_threshold_and_none_below(spark, lean):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize_rows(rng.normal(lean, 1, (1500, 48)))
    vectors = np.vstack(
        [
            unit_vectors,
            3 * make_vectors_at_cosine(unit_vectors[:1000], 0.9001, rng),
            make_vectors_at_cosine(unit_vectors[1000:], 0.8999, rng),
        ]
    )
    result_df = find_embedding_near_duplicates(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        forest=SpillForest(64),
    )
    link_counts, expected_counts = (
        np.array([row[1] for row in result])
        for result in (sorted(rows(result_df)), brute_force_cosine_dedup(vectors))
    )
    assert (
        (link_counts <= expected_counts).all()
        and link_counts.sum() >= 0.97 * expected_counts.sum()
        and expected_counts.sum() >= 2000
    )


def test_splitting_skewed_group_into_blocks_preserves_all_links(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 32))
    vectors[::3] = (
        vectors[0] + rng.normal(size=(200, 32)) * np.linspace(0, 0.3, 200)[:, None]
    )
    vectors[1:200:3] = vectors[3]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_embedding_near_duplicates(
        embeddings_df, forest=SpillForest(leaf_size=16), block_items=64
    )
    assert sorted(rows(result_df)) == brute_force_cosine_dedup(vectors)


def test_skewed_group_does_not_spill_at_every_tree_level():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(3000, 32))
    sample[:1500] = sample[0] + rng.normal(0, 0.01, (1500, 32))
    trees = _build_forest(sample, 1_000_000, 0.9, SpillForest())
    assert (
        np.mean([len(tree.leaves(l2_normalize_rows(sample[:1]))[0]) for tree in trees])
        < 10
    )


def test_forest_for_100m_vectors_limits_shuffle_replication_and_maintains_recall():
    rng = np.random.default_rng(3)
    trees = _build_forest(rng.normal(size=(4096, 64)), 10**8, 0.9, SpillForest())
    unit_vectors = l2_normalize_rows(rng.normal(size=(2000, 64)))
    neighbors = make_vectors_at_cosine(unit_vectors, 0.9, rng)
    colocated_rows = set()
    for tree in trees:
        colocated_rows |= {
            row
            for row, _ in set(zip(*tree.leaves(unit_vectors)))
            & set(zip(*tree.leaves(neighbors)))
        }
    assert (
        len(colocated_rows) >= 0.98 * 2000
        and sum(len(tree.branches(unit_vectors)[0]) for tree in trees[::3]) <= 20 * 2000
    )


def test_branch_oversized_by_skew_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BRANCH_BYTES", 2048)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 32))
    vectors[::3] = vectors[0] + rng.normal(0, 0.05, (200, 32))
    result_df = find_embedding_near_duplicates(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        forest=SpillForest(16),
    )
    assert sorted(rows(result_df)) == brute_force_cosine_dedup(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
    ]
    valid_vectors = [[1.0], [1e300, 1e299], [1e-300, 0.0], [-1.0, 0.0], [-1.0, 0.0]]
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [*enumerate(invalid_vectors + valid_vectors), (8, [1.0]), (None, [1.0])],
    )
    expected = brute_force_components(
        list(range(13)), [(8, 9), (8, 10), (9, 10), (11, 12)]
    )
    assert (
        sorted(
            rows(
                find_embedding_near_duplicates(with_conflicting_columns(embeddings_df))
            )
        )
        == expected
    )


def test_duplicate_id_uses_same_vector_for_search_and_verification(spark):
    basis_vectors = np.eye(20).tolist()
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            *enumerate(basis_vectors),
            *((100 + i // 2, vector) for i, vector in enumerate(basis_vectors)),
        ],
    )
    perturbed_df = embeddings_df.selectExpr(
        "vec_id",
        "transform(embedding, x -> x + if(vec_id < 100, 0.01d, 0d)) AS embedding",
    )
    result_df = find_embedding_near_duplicates(perturbed_df).where("vec_id >= 100")
    assert rows(result_df.select("n_links")) == [(1,)] * 10


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(find_embedding_near_duplicates(table(spark, EMBEDDINGS_SCHEMA, []))) == []
    )


def test_query_matches_brute_force_with_injected_duplicates(
    spark, small_data, tmp_path
):
    sample_pdf = (
        spark.read.parquet(f"{small_data}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    base_vectors = np.stack(sample_pdf.embedding).astype(float)
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[:5],
            make_vectors_at_cosine(
                l2_normalize_rows(base_vectors[:60]), 0.95, np.random.default_rng(5)
            ),
        ]
    )
    table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(rows(result_df)) == brute_force_cosine_dedup(vectors)
