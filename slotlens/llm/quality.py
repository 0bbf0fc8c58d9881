"""Ordinal quality classifier trained on graded ratings, with shared hashed-feature weights and per-grade thresholds."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from slotlens.llm.words import (
    TokenizedTexts,
    split_batches_by_bytes,
    hash_strings,
    select_id_and_text,
    sanitize_utf8,
)

_NUM_WORD_SLOTS = 1 << 20
_PUNCTUATION = string.punctuation
# A word shape combines casing (four classes), trailing punctuation if any, and whether it repeats the previous word.
_NUM_WORD_SHAPES = 4 * (len(_PUNCTUATION) + 1) * 2
_SHAPE_SCALE = 4.0
# Word features have value 1 up to this many distinct words. Beyond that, they are scaled to keep the L2 norm constant.
_FULL_WORDS = 256


@dataclass(frozen=True)
class QualityModel:
    """Cumulative logit model: P(grade > grades[k]) = sigmoid(features @ weights - thresholds[k]).

    Only nonzero weights are stored; `slots` holds their feature indices.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and each grade g."""
        weights = np.zeros(_NUM_WORD_SLOTS + _NUM_WORD_SHAPES)
        weights[self.slots] = self.weights
        return sigmoid(
            _extract_features(texts).times(weights)[:, None]
            - np.append(-np.inf, self.thresholds)
        )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rated: int = 10_000,
    l1: float = 1.0,
    l2: float = 0.01,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit the model on at most `max_rated` rated documents, sampled by id hash. Higher grades are better.

    Features are hashed word presence and the relative frequencies of word shapes. Ratings with a null id, a null grade
    or no matching document are ignored. A document with multiple ratings gets its lowest grade, and documents are
    deduplicated by id. With only one distinct grade the model always predicts it; with no ratings it predicts null.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sampled_ratings = (
        ratings.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(grade_col).cast("double").alias("grade"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id", F.lit(seed)))
        .limit(max_rated)
    )
    training_data = (
        texts.join(F.broadcast(sampled_ratings), "id")
        .groupBy("id", "grade")
        .agg(F.max("text").alias("text"))
        .mapInArrow(
            _featurize_batches,
            "id long, grade double, slots array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("id")
    )
    grades, labels = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))

    rows = pc.list_parent_indices(training_data["slots"].combine_chunks()).to_numpy()
    feature_ids, values = (
        pc.list_flatten(training_data[name]).to_numpy() for name in ("slots", "values")
    )
    # Prune features whose values sum to at most the L1 penalty, since they can never get a nonzero weight.
    is_active = (np.bincount(feature_ids, values) > l1)[feature_ids]
    active_ids, columns = np.unique(feature_ids[is_active], return_inverse=True)
    features = SparseRows(
        len(training_data),
        rows[is_active],
        columns,
        values[is_active].astype(np.float64),
    )
    weights, thresholds = fit_cumulative_link(features, len(active_ids), labels, l1, l2)
    return QualityModel(
        grades, thresholds, active_ids[weights != 0], weights[weights != 0]
    )


def predict_quality(
    model: QualityModel, min_grade: float, text: Column | str = "text"
) -> Column:
    """Return a struct of the text's `expected_grade` and `tail_probability`, which is P(grade >= `min_grade`).

    Both fields are null if the text is null or has no words to score, or if the model has no grades. Very long texts
    are not truncated, and their word count alone neither raises nor lowers the score. Rows are scored independently,
    so duplicate rows get the same result and other columns have no effect.
    """

    @F.arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
        tail_probs = np.concatenate([model.tails(batch["text"]) for batch in batches])
        grade_probs = -np.diff(tail_probs, append=0)[:, : len(model.grades)]
        is_blank = pc.equal(pc.ascii_trim_whitespace(texts.fill_null("")), "").to_numpy(
            zero_copy_only=False
        )
        null_mask = is_blank | (len(model.grades) == 0)
        columns = grade_probs @ model.grades, np.clip(
            grade_probs @ (model.grades >= min_grade), 0, 1
        )
        return pa.StructArray.from_arrays(
            [pa.array(values, mask=null_mask) for values in columns],
            ["expected_grade", "tail_probability"],
        )

    return predict(sanitize_utf8(text))


def is_selected(prediction: Column, min_probability: float = 0.5) -> Column:
    """Return whether a `predict_quality` result has a tail probability of at least `min_probability`; false if null."""
    return F.coalesce(prediction["tail_probability"] >= min_probability, F.lit(False))


def _extract_features(texts: pa.Array) -> SparseRows:
    words = TokenizedTexts.split(texts)
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    word_buckets = hash_strings(pc.utf8_lower(stripped)) % _NUM_WORD_SLOTS
    case_masks = [
        predicate(stripped).to_numpy(False)
        for predicate in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    ]
    punct_ids = pc.index_in(
        pc.utf8_slice_codeunits(words.vocabulary, -1), pa.array(list(_PUNCTUATION))
    ).fill_null(len(_PUNCTUATION))
    base_shapes = np.select(case_masks, [1, 2, 3]) + 4 * punct_ids.to_numpy()
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )

    word_rows, buckets, _ = words.tally(word_buckets[words.codes])
    shape_rows, shape_ids, shape_counts = words.tally(
        2 * base_shapes[words.codes] + is_repeat
    )
    presence = np.sqrt(np.minimum(_FULL_WORDS / np.bincount(word_rows)[word_rows], 1))
    values = np.append(
        presence, _SHAPE_SCALE * np.sqrt(shape_counts / words.lengths[shape_rows])
    )
    return SparseRows(
        len(texts),
        np.append(word_rows, shape_rows),
        np.append(buckets, _NUM_WORD_SLOTS + shape_ids),
        values,
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        features = _extract_features(batch["text"])
        order = np.argsort(features.row, kind="stable")
        offsets = np.searchsorted(
            features.row[order], np.arange(len(batch) + 1)
        ).astype(np.int32)
        feature_ids = pa.ListArray.from_arrays(
            offsets, features.column[order].astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            offsets, features.value[order].astype(np.float32)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "grade": batch["grade"],
                "slots": feature_ids,
                "values": values,
            }
        )
