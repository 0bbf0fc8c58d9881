"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a window network trained on the corpus.

Tokens are lowercased words. Every task holds the network's layers and the weights of a bounded head vocabulary of
frequent words. For any other word, P(word | context) = P(tail | context) * P(word | tail, context). The weights and
counts for the second factor are stored in a table that grows with the corpus; see `tail_words`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.averaging import CHANGES, changes, apply_mean_updates
from slotlens.llm.tail_words import UNSEEN_COUNT, TailWordModel
from slotlens.llm.window_network import NetworkShape
from slotlens.llm.word_counts import (
    OOV_ID,
    FrequentVocabulary,
    TokenStream,
    build_frequent_vocabulary,
    encode,
)
from slotlens.llm.word_network import (
    EXAMPLES_PER_STEP,
    Weights,
    WordNetwork,
    WordTree,
    make_minibatches,
)
from slotlens.llm.words import BATCH_BYTES, split_batches_by_bytes
from slotlens.scratch import materialize

# The number of groups grows by this factor from one training round to the next.
_ROUND_GROWTH_FACTOR = 6
# The first group trains from scratch, so it benefits more from many small steps than from a few large ones.
_INITIAL_BATCH_SIZE = 512


@dataclass(frozen=True)
class Predictor:
    """The part of the model shipped to every task: about 120 bytes per head word, or 4 MB by default."""

    shape: NetworkShape
    head: FrequentVocabulary
    tree: WordTree
    weights: Weights

    def network(self) -> WordNetwork:
        return WordNetwork(self.shape, self.tree, Weights(*map(np.copy, self.weights)))

    def lay_out(self, texts: pa.Array) -> TokenStream:
        return TokenStream.of(texts, len(self.head.counts), self.shape.reach)


@dataclass(frozen=True)
class MaskedModel:
    """A trained model: the `predictor`, the `tail` model with its materialized `shards`, and the encoded training `corpus`."""

    predictor: Predictor
    tail: TailWordModel
    shards: DataFrame
    corpus: DataFrame


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    learning_rate: float = 0.02,
    min_count: int = 5,
    head_words: int = 1 << 15,
    group_tokens: int = 1 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> MaskedModel:
    """Count the words in `docs`, then train on every token of every document for `epochs` epochs.

    Every word that occurs at least `min_count` times gets its own output weights. The `head_words` most frequent words
    (ties broken by hash) are also distinguished as context inputs. Only head words are ever broadcast or collected.

    Documents are hash-partitioned by id and tokens into groups of about `group_tokens` tokens. In each round, a subset
    of the groups train local copies of the network, which are then averaged. Rounds start with one group and grow, so
    the network stabilizes before many copies are merged. The model does not depend on the partitioning of `docs` or on
    the cluster.

    Null and blank texts contribute nothing, long texts are not truncated, duplicate rows are each counted, and other
    columns are ignored. Empty input yields a model that still assigns every word a nonzero probability.
    """
    head = build_frequent_vocabulary(docs, head_words, min_count, text_col)
    corpus = encode(docs, head, id_col, text_col)
    smoothed_counts = head.counts + UNSEEN_COUNT * (
        np.arange(len(head.counts)) == OOV_ID
    )
    tree = WordTree.balanced(smoothed_counts, shape.symbols)
    predictor = Predictor(
        shape, head, tree, tree.initial_weights(smoothed_counts, shape, seed)
    )

    num_groups = math.ceil(head.counts.sum() / group_tokens)
    hashed_docs = corpus.select(
        "numbers", F.xxhash64("id", "numbers", F.lit(seed)).alias("lot")
    )
    for round_index, (first_group, group_count) in enumerate(
        _schedule_rounds(num_groups) * epochs
    ):
        group = F.pmod("lot", F.lit(num_groups)) - first_group
        round_docs = hashed_docs.filter(group.between(0, group_count - 1)).withColumn(
            "group", group
        )
        weights = _train_and_average(
            round_docs,
            group_count,
            predictor,
            round_index,
            learning_rate / (1 + round_index) ** 0.5,
        )
        predictor = replace(predictor, weights=weights)

    tail = TailWordModel(head, shape, predictor.network)
    shards = materialize(
        tail.train(corpus, min_count, epochs, learning_rate), as_table=True
    )
    return MaskedModel(predictor, tail, shards, corpus)


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Mask each token of the full text in turn and sum its natural-log probability given the context on both sides.

    Returns one row per input row, even for null or duplicate ids, with the id, `n_tokens`, the sum as `log_likelihood`,
    `mean_log_likelihood`, and the corresponding `perplexity`. A null or blank text has no tokens, a sum of 0, and a
    null mean and perplexity. Unseen words get a pseudocount of 1/2. Other columns are ignored, and empty input returns
    no rows.
    """
    return _score_corpus(
        encode(docs, model.predictor.head, id_col, text_col), model, id_col
    )


def score_training_corpus(model: MaskedModel, id_col: str = "doc_id") -> DataFrame:
    """Compute `score_pseudo_likelihood` for the model's training documents without rereading their texts."""
    return _score_corpus(model.corpus, model, id_col)


def _score_corpus(corpus: DataFrame, model: MaskedModel, id_col: str) -> DataFrame:
    tail = model.tail

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = tail.network()
        for batch in split_batches_by_bytes(batches, BATCH_BYTES // 2, "numbers"):
            token_ids, positions, doc_indices = TokenStream.of(
                batch["numbers"], len(tail.head.counts), tail.shape.reach
            )
            log_probs = np.concatenate(
                [
                    [],
                    *(
                        network.log_probabilities(token_ids, minibatch)
                        for minibatch in make_minibatches(positions)
                    ),
                ]
            )
            doc_totals = {
                "n_tokens": np.bincount(doc_indices, minlength=len(batch)),
                "head_log": np.bincount(doc_indices, log_probs, len(batch)).astype(
                    np.float64
                ),
            }
            yield pa.record_batch(
                {"row": batch["row"], "id": batch["id"], **doc_totals}
            )

    schema = f"row long, id {dict(corpus.dtypes)['id']}, n_tokens long, head_log double"
    head_scores = corpus.select("row", "id", "numbers").mapInArrow(
        score_batches, schema
    )
    total = F.col("head_log") + F.coalesce("tail_log", F.lit(0.0))
    mean = F.try_divide(total, F.col("n_tokens"))
    return head_scores.join(
        tail.log_probabilities(corpus, model.shards), "row", "left"
    ).select(
        F.col("id").alias(id_col),
        "n_tokens",
        total.alias("log_likelihood"),
        mean.alias("mean_log_likelihood"),
        F.exp(-mean).alias("perplexity"),
    )


def _schedule_rounds(num_groups: int) -> list[tuple[int, int]]:
    """Return the first group index and the number of groups for each training round."""
    rounds, first_group = [], 0
    while first_group < num_groups:
        rounds.append(
            (
                first_group,
                min(_ROUND_GROWTH_FACTOR ** len(rounds), num_groups - first_group),
            )
        )
        first_group += rounds[-1][1]
    return rounds


def _train_and_average(
    round_docs: DataFrame,
    num_groups: int,
    predictor: Predictor,
    round_index: int,
    learning_rate: float,
) -> Weights:
    batch_size = EXAMPLES_PER_STEP if round_index else _INITIAL_BATCH_SIZE

    def train_group(group: pa.Table) -> pa.Table:
        network = predictor.network()
        stream = predictor.lay_out(group.sort_by("lot")["numbers"])
        for positions in make_minibatches(stream.places, round_index, batch_size):
            network.learn(stream.numbers, positions, learning_rate)
        return changes(
            predictor.weights, network.all_weights, group["group"][0].as_py()
        )

    return Weights(
        *apply_mean_updates(
            predictor.weights,
            round_docs.groupBy("group").applyInArrow(train_group, CHANGES),
            num_groups,
        )
    )
