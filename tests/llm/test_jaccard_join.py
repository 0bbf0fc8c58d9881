import random
from itertools import combinations, product

import pytest

from slotlens.llm import links, queries
from slotlens.llm.jaccard_join import (
    LshForest,
    _match_trie_nodes,
    drop_near_duplicates,
    jaccard_join,
)
from tests.builders import collect_multiset, rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    brute_force_components,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_jaccard_dedup(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return brute_force_components(
        list(range(len(texts))),
        [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)],
    )


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_splitting_skewed_group_into_blocks_preserves_all_links(spark, as_if_large):
    rng = random.Random(0)
    base = generate_text(150, "base")
    chain_words = generate_text(400, "scroll").split()
    near_duplicates = [edited(base, rng.randint(0, 3), rng) for _ in range(150)]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)
    ]
    shared_prefix_texts = [
        f"{generate_text(40, 'passage')} {generate_text(rng.randint(2, 30), i)}"
        for i in range(100)
    ]
    texts = rng.sample(
        near_duplicates
        + chain_texts
        + shared_prefix_texts
        + [generate_text(50, i) for i in range(37)],
        300,
    )
    result_df = jaccard_join(
        documents(spark, texts), forest=LshForest(crowd=8), block_items=32
    )
    assert sorted(rows(result_df)) == brute_force_jaccard_dedup(texts)


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_dfs, original_tiles = [], links._tiles
    monkeypatch.setattr(
        links,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    rng = random.Random(0)
    base = generate_text(150, "base")
    result_df = jaccard_join(
        documents(spark, [base, base, *(edited(base, 1, rng) for _ in range(2998))])
    )
    assert (
        collect_multiset(result_df, "n_links", "class_id") == {(2999, 0): 3000}
        and tile_dfs[0].isEmpty()
    )


@pytest.mark.parametrize("count", [2000, 16_000])
def test_texts_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch, count):
    """Every pair has a Jaccard similarity of 0.55, except for 50 near-duplicate pairs."""
    tile_dfs, original_tiles = [], links._tiles
    monkeypatch.setattr(
        links,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    template = [f"t{i}" for i in range(150)]
    texts = [
        " ".join(template + [f"{doc_id}.{i}" for i in range(60)])
        for doc_id in range(count)
    ]
    result_df = jaccard_join(
        documents(spark, texts + [f"{text} end" for text in texts[:50]])
    )
    assert sorted(rows(result_df)) == brute_force_components(
        list(range(count + 50)), [(i, count + i) for i in range(50)]
    )
    assert tile_dfs[0].count() < count


def test_links_pairs_at_threshold_but_not_just_below(spark):
    texts = []
    for pair_id in range(300):
        words = [f"w{pair_id}.{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair_id % 2])]
    linked_ids = [
        doc_id
        for doc_id, n_links, _, _ in rows(jaccard_join(documents(spark, texts)))
        if n_links
    ]
    assert sorted(linked_ids) == [doc_id for doc_id in range(600) if doc_id % 4 < 2]


def test_borderline_documents_stay_linked_to_dense_cluster(spark):
    """Each borderline text has a similarity of 0.80 to 0.82 to every near-duplicate and links to no other text."""
    base = " ".join(f"w{i}" for i in range(104))
    near_duplicates = [f"{base} copy{i}" for i in range(320)]
    borderline_texts = [
        " ".join([base, *(f"o{text_index}.{i}" for i in range(24 - text_index % 4))])
        for text_index in range(600)
    ]
    assert sorted(
        rows(jaccard_join(documents(spark, near_duplicates + borderline_texts)))
    ) == brute_force_jaccard_dedup(near_duplicates + borderline_texts)


def test_oversized_trie_node_is_used_only_when_required_for_recall(spark):
    forest = LshForest(crowd=4)
    min_prefix_length = LshForest().shortest_prefix(0.8)

    def count_shared_nodes(num_oversized_trees: int) -> int:
        members = product(range(num_oversized_trees), range(9))
        paths = [
            (bytes([tree] + [0] * min_prefix_length + [item] * 4), item)
            for tree, item in members
        ]
        matched_df = _match_trie_nodes(
            table(spark, "path binary, item long", paths),
            forest,
            0.8,
            min_prefix_length,
        )
        return matched_df.groupBy("group").count().filter("count > 1").count()

    assert min_prefix_length == 6 and count_shared_nodes(2) == 0
    num_shared_nodes = count_shared_nodes(forest.trees)
    assert 0 < num_shared_nodes < forest.trees
    assert (1 - 0.8**6) ** num_shared_nodes * (1 - 0.8**7) ** (
        forest.trees - num_shared_nodes
    ) < 1 - forest.recall


def test_raises_when_target_recall_is_unreachable(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_join(documents(spark, []), threshold=0.1)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, "long")
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        long_text,
        f"{long_text} end",
        long_text[:500_000],
    ]
    duplicate_rows = [(4, "Two words"), (None, "two"), (10, "one"), (10, "other")]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id long, text string", [*enumerate(texts), *duplicate_rows])
    )
    assert sorted(rows(jaccard_join(docs_df))) == brute_force_components(
        list(range(11)), [(4, 5), (7, 8)]
    )
    assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (5, 8)")
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_input_without_words_returns_no_links(spark, texts):
    assert sorted(
        rows(jaccard_join(documents(spark, texts)))
    ) == brute_force_components(list(range(len(texts))), [])


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.near_duplicate_documents(spark, medium_data)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, medium_data)
