import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotlens.llm import averaging, queries, tail_words
from slotlens.llm.pseudo_likelihood import (
    score_training_corpus,
    score_pseudo_likelihood,
    train_masked_model,
)
from slotlens.llm.window_network import NetworkShape, WindowNetwork
from slotlens.llm.word_network import Weights, WordNetwork, WordTree
from tests.builders import rows
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

TINY_SHAPE = NetworkShape(reach=2, embedding=3, hidden=5, classes=3, members=4)


def scores(spark, model, *texts) -> list:
    scored_df = score_pseudo_likelihood(
        documents(spark, texts).coalesce(1), model
    ).orderBy("doc_id")
    return [
        row[0] for row in scored_df.select(F.struct(*scored_df.columns[1:])).collect()
    ]


def generate_paired_text(num_pairs: int, seed: int) -> str:
    """Generate random pairs like `a3 b3`: the first word is predictable only from its right context, the second from its left."""
    return " ".join(
        f"a{number} b{number}"
        for number in random.Random(seed).choices(range(8), k=num_pairs)
    )


def make_random_network() -> WindowNetwork:
    num_weights = len(TINY_SHAPE.initial_weights(np.ones(TINY_SHAPE.symbols), 0))
    return WindowNetwork(
        TINY_SHAPE, np.random.default_rng(0).normal(0, 0.5, num_weights)
    )


def make_random_word_network(vocab_size: int) -> WordNetwork:
    counts = 1 / np.arange(1, vocab_size + 1)
    rng = np.random.default_rng(0)
    tree = WordTree.balanced(counts, TINY_SHAPE.symbols)
    weights = (
        rng.normal(0, 0.5, param.shape)
        for param in tree.initial_weights(counts, TINY_SHAPE, 0)
    )
    return WordNetwork(TINY_SHAPE, tree, Weights(*weights))


@pytest.fixture(scope="module")
def model(spark):
    texts = [None, "", *(generate_paired_text(100, seed // 2) for seed in range(600))]
    return train_masked_model(
        with_conflicting_columns(documents(spark, texts)).repartition(3)
    )


def test_window_network_probabilities_sum_to_one_and_ignore_masked_token():
    streams = (
        np.array([1, 5, symbol, 7, TINY_SHAPE.symbols])
        for symbol in range(TINY_SHAPE.symbols)
    )
    probs = [
        np.exp(make_random_network().log_probabilities(stream, np.array([2])))
        for stream in streams
    ]
    assert np.sum(probs) == pytest.approx(1)


def test_window_network_gradient_matches_finite_differences():
    network = make_random_network()
    stream = np.random.default_rng(1).integers(0, 12, 40)
    positions = np.arange(2, 38)

    def loss(delta: np.ndarray) -> float:
        return (
            -WindowNetwork(TINY_SHAPE, network.weights + delta)
            .log_probabilities(stream, positions)
            .mean()
        )

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    np.testing.assert_allclose(
        network.gradient(stream, positions), numerical_grad, atol=1e-5
    )


def test_word_network_probabilities_sum_to_one_with_more_words_than_symbols():
    network = make_random_word_network(100)
    log_probs = [
        network.log_probabilities(np.array([1, 55, word, 70, 100]), np.array([2]))
        for word in range(100)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_word_network_gradient_matches_finite_differences():
    network = make_random_word_network(40)
    stream = np.random.default_rng(1).integers(0, 40, 40)
    positions = np.arange(2, 38)
    gradients = [network.gradient(stream, positions) * len(positions)]
    for param in (network.embeddings, network.forks):
        gradients.append(np.zeros_like(param.values))
        gradients[-1][param.used] = param.slopes.T
    baseline = network.log_probabilities(stream, positions).sum()
    for weights, expected in zip(network.all_weights, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_grad = (
                baseline - network.log_probabilities(stream, positions).sum()
            ) / 1e-7
            weights[index] -= 1e-7
            assert numerical_grad == pytest.approx(expected[index], abs=1e-4)


@pytest.mark.parametrize("head_words", [1 << 15, 2], ids=["in the head", "in the tail"])
def test_rare_words_are_predicted_from_context(spark, head_words):
    """Each of 2,000 equally frequent words has only the markers of its own group in its context window."""

    def generate_marked_text(marker: str, group: str, seed: int) -> str:
        return " ".join(
            f"{marker} {group}{i} {marker}"
            for i in random.Random(seed).sample(range(1000), 1000)
        )

    texts = [
        generate_marked_text(group, group, seed) for seed in range(60) for group in "xy"
    ]
    trained_model = train_masked_model(
        documents(spark, texts).coalesce(2), head_words=head_words
    )
    matched, mismatched = scores(
        spark,
        trained_model,
        generate_marked_text("x", "x", -1),
        generate_marked_text("x", "y", -1),
    )
    assert mismatched.perplexity > 2 * matched.perplexity


def test_tokens_are_predicted_from_bidirectional_context(spark, model):
    """With one-sided context, every other token would be a one-in-eight guess, giving a perplexity of 2.8."""
    text = generate_paired_text(200, seed=-1)
    in_order, shuffled = scores(
        spark, model, text, " ".join(random.Random(0).sample(text.split(), 400))
    )
    assert in_order.perplexity < 1.2 and shuffled.perplexity > 16


def reference_log_prob(predictor, token_ids: list[int], position: int) -> float:
    """Compute one token's log probability directly from the weights, independently of the network's forward pass."""
    shape, tree, (shared, embeddings, node_weights) = (
        predictor.shape,
        predictor.tree,
        predictor.weights,
    )
    symbol_embeddings, hidden_weights, hidden_bias, class_weights, member_weights = (
        shape.layers(shared)
    )
    context_ids = [
        token_ids[position + offset] if 0 <= position + offset < len(token_ids) else -1
        for offset in (-2, -1, 1, 2)
    ]
    inputs = np.concatenate(
        [
            symbol_embeddings[tree.symbol[token_id]] + embeddings[token_id]
            for token_id in context_ids
        ]
    )
    hidden_state = np.append(
        np.maximum(hidden_weights @ inputs + hidden_bias[:, 0], 0), 1
    )
    symbol = int(tree.symbol[token_ids[position]])
    node = int(tree.leaf[token_ids[position]])
    class_id, member_id = divmod(symbol, shape.members)
    class_scores = np.exp(class_weights @ hidden_state)
    member_scores = np.exp(member_weights[class_id] @ hidden_state)
    prob = (
        class_scores[class_id]
        / class_scores.sum()
        * member_scores[member_id]
        / member_scores.sum()
    )
    while node > 1:
        right_prob = 1 / (
            1 + np.exp(-node_weights[tree.edges[symbol] + node // 2] @ hidden_state)
        )
        prob = prob * (right_prob if node % 2 else 1 - right_prob)
        node = node // 2
    return np.log(prob)


def test_score_matches_reference_sum_of_masked_token_log_probs(spark):
    vocabulary = [f"w{i}" for i in range(2000)]
    texts = [
        " ".join(random.Random(seed).sample(vocabulary, 2000)) for seed in range(10)
    ]
    trained_model = train_masked_model(documents(spark, [*texts, "once twice twice"]))
    text = "w1 W1500 unheard w7\nw8 twice"
    id_by_hash = {
        int(word_hash): token_id
        for token_id, word_hash in enumerate(
            trained_model.predictor.head.hashes.view(np.uint64), start=1
        )
    }
    token_ids = [
        id_by_hash.get(xxhash.xxh3_64_intdigest(word.encode()), 0)
        for word in text.lower().split()
    ]
    tail_fractions = [1, 1, 0.5 / 3.5, 1, 1, 2 / 3.5]
    log_probs = np.log(tail_fractions) + [
        reference_log_prob(trained_model.predictor, token_ids, i) for i in range(6)
    ]
    actual = scores(spark, trained_model, "w0", text, "w9")[1]
    assert tuple(actual) == pytest.approx(
        (6, log_probs.sum(), log_probs.mean(), np.exp(-log_probs.mean())), rel=1e-4
    )


def test_tail_word_probabilities_sum_to_tail_mass_across_shards(spark, monkeypatch):
    monkeypatch.setattr(tail_words, "_SHARD_TOKENS", 500)
    counts = Counter({f"w{i}": 1 + i % 20 for i in range(200)})
    trained_model = train_masked_model(
        documents(spark, counts.elements()), head_words=0
    )
    total_prob = sum(
        1 / score.perplexity for score in scores(spark, trained_model, *counts)
    )
    assert trained_model.shards.count() == 5
    assert np.log(total_prob) == pytest.approx(
        reference_log_prob(trained_model.predictor, [0], 0), abs=1e-3
    )


def test_scores_are_independent_of_partitioning_and_duplicates_score_highest(
    spark, monkeypatch
):
    monkeypatch.setattr(averaging, "_FAN_IN", 4)
    docs = documents(spark, [generate_text(200, seed) for seed in [0, *range(200)]])
    single_partition, multi_partition = (
        np.array(
            sorted(
                rows(
                    score_training_corpus(
                        train_masked_model(
                            partitioned_df, head_words=100, group_tokens=5000
                        )
                    )
                )
            )
        )
        for partitioned_df in (docs.coalesce(1), docs.repartition(16))
    )
    np.testing.assert_allclose(single_partition, multi_partition, rtol=1e-6)
    assert sorted(np.argsort(single_partition[:, 3])[-2:]) == [0, 1]


def test_words_are_scored_by_exact_count_in_large_vocabulary(spark):
    singleton_texts = [
        " ".join(f"w{doc_id}.{i}" for i in range(1000)) for doc_id in range(200)
    ]
    unigram_model = train_masked_model(
        documents(spark, [*singleton_texts, "thrice " * 3]), epochs=0
    )
    *singletons, thrice, unseen = (
        score.perplexity
        for score in scores(
            spark, unigram_model, *singleton_texts, "thrice thrice", "never"
        )
    )
    assert singletons == pytest.approx(
        [3 * thrice] * 200, rel=1e-5
    ) and unseen == pytest.approx(6 * thrice, rel=1e-5)


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    ids = [None, None, 1, 1, 1]
    texts = ["a1 b1 new", "new", "odd odd", "a2 b2 odd one", "a2 b2 odd one"]
    scored_df = score_pseudo_likelihood(
        with_conflicting_columns(
            table(spark, "doc_id long, text string", zip(ids, texts))
        ),
        model,
    )
    expected = [
        (doc_id, pytest.approx(score, rel=1e-4))
        for score, doc_id in sorted(zip(scores(spark, model, *texts), ids))
    ]
    assert [
        (row[0], row[1:]) for row in rows(scored_df.orderBy("n_tokens"))
    ] == expected


def test_handles_null_blank_and_long_texts(spark, model):
    *empty_scores, long_score = scores(
        spark, model, None, "", " \t", generate_paired_text(400_000, seed=-2)
    )
    assert [tuple(score) for score in empty_scores] == [(0, 0, None, None)] * 3
    assert long_score.n_tokens == 800_000 and long_score.perplexity < 1.2


def test_model_trained_on_empty_input_can_score(spark):
    model = train_masked_model(documents(spark, []))
    assert (
        -20 < scores(spark, model, "any words")[0].mean_log_likelihood < 0
        and scores(spark, model) == []
    )


def test_document_likelihoods_query_scores_all_documents_and_beats_unigram_baseline(
    spark, medium_data
):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    unigram_scores = rows(
        score_pseudo_likelihood(docs, train_masked_model(docs, epochs=0)),
        "log_likelihood",
    )
    result = (
        queries.document_likelihoods(spark, medium_data).orderBy("doc_id").toPandas()
    )
    assert list(result.n_tokens) == [
        len(row.text.split()) for row in docs.orderBy("doc_id").collect()
    ]
    assert (
        result.log_likelihood.sum()
        > np.sum(unigram_scores) + 0.75 * result.n_tokens.sum()
    )
