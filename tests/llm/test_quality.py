import math
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from slotlens.llm import queries
from slotlens.llm.ordinal import SparseRows, fit_cumulative_link
from slotlens.llm.quality import (
    QualityModel,
    fit_quality_model,
    is_selected,
    predict_quality,
)
from tests.builders import rows
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

RATINGS_SCHEMA = "doc_id long, grade double"


def graded(spark, model, min_grade: float, *texts) -> list[tuple]:
    return rows(
        documents(spark, texts)
        .select(predict_quality(model, min_grade).alias("found"))
        .select("found.*")
    )


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 4))
    weights = [2, -1, 0.5, 0]
    thresholds = [-2, -1.5, 1]
    labels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = SparseRows(
        len(features), *np.indices(features.shape).reshape(2, -1), features.ravel()
    )
    fitted = np.concatenate(fit_cumulative_link(sparse_features, 4, labels, l1=1, l2=0))
    assert fitted == pytest.approx([*weights, *thresholds], abs=0.06)
    assert fit_cumulative_link(sparse_features, 4, labels, l1=500, l2=0)[0][3] == 0


def test_learns_ordered_grades_and_handles_edge_case_rows(spark):
    markers = {1: "spam", 2: "plain", 5: "lucid"}
    grades = list(markers) * 60
    docs = documents(
        spark,
        [
            *(
                f"{generate_text(9, i)} {markers[grade]}"
                for i, grade in enumerate(grades)
            ),
            None,
            "",
        ],
    )
    edge_cases = [(0, 5), (None, 1), (1, None), (180, 1), (181, 1), (999, 7)]
    ratings = table(spark, RATINGS_SCHEMA, [*enumerate(grades), *edge_cases])
    model = fit_quality_model(
        with_conflicting_columns(docs.union(docs)), with_conflicting_columns(ratings)
    )
    assert list(model.grades) == [1, 2, 5] and model.thresholds[0] < model.thresholds[1]

    texts = [f"{generate_text(9, 'new')} {marker}" for marker in markers.values()]
    *marker_preds, long_pred, null_pred, blank_pred = graded(
        spark, model, 2, *texts, f"{'na ki ' * 200_000}spam", None, " \n"
    )
    assert np.array(marker_preds) == pytest.approx(
        np.array([(1, 0), (2, 1), (5, 1)]), abs=0.2
    )
    assert long_pred[1] < 0.5 and null_pred == blank_pred == (None, None)


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None)), ([(0, 4)], (4, 1))], ids=["none", "one"]
)
def test_fewer_than_two_grades_yield_constant_model(spark, ratings, expected):
    model = fit_quality_model(
        documents(spark, ["a"] * len(ratings)), table(spark, RATINGS_SCHEMA, ratings)
    )
    assert graded(spark, model, 3, "b") == [expected] and graded(spark, model, 3) == []


def test_quality_grades_query_keeps_clean_and_drops_toxic_or_junk_held_out_documents(
    spark, large_data
):
    labels = spark.read.parquet(f"{large_data}/labels.parquet")
    result = queries.quality_grades(spark, large_data).join(labels, "doc_id").toPandas()
    held_out = result[result.held_out]
    by_grade = held_out.groupby((1 - held_out.toxic) * (1 + held_out.quality))
    toxic_keep_rate, junk_keep_rate, clean_keep_rate = by_grade.kept.mean()
    assert toxic_keep_rate < 0.15 and junk_keep_rate < 0.05 and clean_keep_rate > 0.98
    assert list(by_grade.expected_grade.mean()) == pytest.approx([0, 1, 2], abs=0.5)


def test_predictions_match_reference_implementation(spark):
    feature_indices = np.arange((1 << 20) + 264)
    weights = np.random.default_rng(0).normal(0, 0.1, len(feature_indices))
    model = QualityModel(
        np.array([1.0, 2, 5]), np.array([-0.5, 1]), feature_indices, weights
    )

    def reference_predict(text: str) -> tuple[float, float]:
        words = text.split()
        word_buckets = set()
        shape_counts = Counter()
        for previous, word in zip([None, *words], words):
            stripped = word.strip(string.punctuation)
            word_buckets.add(
                xxhash.xxh3_64_intdigest(stripped.lower().encode()) % (1 << 20)
            )
            case = (
                1
                if stripped.islower()
                else 2 if stripped.istitle() else 3 * stripped.isupper()
            )
            shape_counts[
                2 * (case + 4 * (string.punctuation + word[-1]).index(word[-1]))
                + (word == previous)
            ] += 1
        score = sum(weights[bucket] for bucket in word_buckets) * min(
            1, math.sqrt(256 / len(word_buckets))
        )
        score += sum(
            weights[(1 << 20) + shape] * 4 * math.sqrt(n / len(words))
            for shape, n in shape_counts.items()
        )
        prob_above_one, prob_above_two = (
            1 / (1 + math.exp(threshold - score)) for threshold in (-0.5, 1)
        )
        return 1 + prob_above_one + 3 * prob_above_two, prob_above_one

    texts = [
        "Buy NOW now now!!! (42) Über-all, ...",
        generate_text(30, 0),
        generate_text(3000, 1),
    ]
    assert np.array(graded(spark, model, 2, *texts)) == pytest.approx(
        np.array([reference_predict(text) for text in texts])
    )


def test_is_selected_accepts_ties_and_rejects_nulls(spark):
    tied_model = QualityModel(
        np.array([0.0, 1]), np.zeros(1), np.zeros(0, np.int64), np.zeros(0)
    )
    docs = with_conflicting_columns(documents(spark, ["a", None]))
    assert rows(docs.select(is_selected(predict_quality(tied_model, 1)))) == [
        (True,),
        (False,),
    ]


def test_long_clean_texts_with_many_distinct_words_are_kept(spark, large_data):
    docs, labels = (
        spark.read.parquet(f"{large_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    ratings = labels.selectExpr("doc_id", "(1 - toxic) * (1 + quality) AS grade")
    model = fit_quality_model(docs, ratings.where(~queries.is_held_out()))
    clean_docs = (
        docs.join(ratings.where(queries.is_held_out()).where("grade = 2"), "doc_id")
        .orderBy("doc_id")
        .toPandas()
    )
    long_texts = [
        " ".join(clean_docs.text.sample(100, random_state=seed)) for seed in range(30)
    ]
    assert min(prob for _, prob in graded(spark, model, 2, *long_texts)) > 0.5
