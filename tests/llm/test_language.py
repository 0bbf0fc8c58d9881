from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotlens.llm import queries
from slotlens.llm.language import (
    _select_languages,
    identify_language,
    fit_language_profiles,
)
from tests.builders import rows
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns


@pytest.fixture(scope="module")
def identify(spark):
    aa_df = documents(spark, [None, "", *(generate_text(200, i) for i in range(20))])
    bb_df = documents(spark, [generate_text(900, 0, "bb")] * 2, "bb")
    unlabelled_df = documents(spark, ["жук"], None)
    profiles = fit_language_profiles(
        with_conflicting_columns(aa_df.union(bb_df).union(unlabelled_df))
    )
    return lambda *texts: [
        row[0]
        for row in documents(spark, texts).select(identify_language(profiles)).collect()
    ]


def test_estimates_language_proportions_of_mixed_text(identify):
    [prediction] = identify(
        f"{generate_text(150, 'x')}\n{generate_text(350, 'y', 'bb')}"
    )
    assert prediction.proportions == pytest.approx({"aa": 0.3, "bb": 0.7}, abs=0.04)
    assert prediction.lang == "bb" and prediction.score == pytest.approx(
        prediction.proportions["bb"]
    )


def test_single_foreign_word_does_not_add_a_language(identify):
    with_word, with_sentence = identify(
        f"{generate_text(200, 'x')} bergül",
        f"{generate_text(200, 'x')} {generate_text(8, 'y', 'bb')}",
    )
    assert with_word.proportions == {"aa": 1} and set(with_sentence.proportions) == {
        "aa",
        "bb",
    }


def test_long_text_is_not_truncated(identify):
    assert (
        identify(f"{generate_text(300_000, 'x')} {generate_text(400_000, 'y', 'bb')}")[
            0
        ].lang
        == "bb"
    )


def test_handles_edge_case_texts(identify):
    without_letters = identify(None, "", " \n", "12 ?! \u0301")
    unseen, partly_seen, uppercase = identify("жук", "kaki жук", "KAKI!")
    assert all(tuple(prediction) == ("und", 0, {}) for prediction in without_letters)
    assert tuple(unseen) == ("aa", 0, {})
    assert (partly_seen.lang, uppercase.lang) == ("aa", "aa")
    assert (partly_seen.score, uppercase.score) == pytest.approx((0.5, 1), abs=0.01)


def test_ties_are_broken_by_language_name(spark):
    docs_df = documents(spark, ["kaki"], "zz").union(documents(spark, ["kaki"], "yy"))
    result_df = docs_df.select(
        identify_language(fit_language_profiles(docs_df)).alias("found")
    )
    assert rows(result_df.select("found.lang", "found.score")) == [("yy", 0.5)] * 2


def test_distinguishes_300_languages(spark):
    labelled_rows = [(f"l{i}", f"{chr(0x4E00 + i) * 3} ka " * 5) for i in range(300)]
    docs_df = table(spark, "lang string, text string", labelled_rows).coalesce(2)
    result_df = docs_df.select(
        "lang", identify_language(fit_language_profiles(docs_df))["lang"].alias("found")
    )
    assert rows(result_df) == [(lang, lang) for lang, _ in labelled_rows]


@pytest.mark.parametrize("seed", range(12))
def test_greedy_language_selection_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    likelihoods = rng.uniform(1e-4, 0.05, (150, 5))
    weights = np.ones(150)
    likelihoods[np.arange(150), rng.choice(5, 150, p=rng.dirichlet([0.4] * 5))] = 1

    def compute_penalised_log_likelihood(languages: tuple) -> float:
        proportions = np.full(len(languages), 1 / len(languages))
        for _ in range(200):
            joint = likelihoods[:, languages] * proportions
            proportions = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return np.log(likelihoods[:, languages] @ proportions).sum() - len(
            languages
        ) * (8 + np.log(150) / 2)

    best_languages = max(
        (
            languages
            for size in range(1, 6)
            for languages in combinations(range(5), size)
        ),
        key=compute_penalised_log_likelihood,
    )
    assert sorted(_select_languages(likelihoods, weights, penalty=8)[0]) == list(
        best_languages
    )


def test_handles_invalid_utf8(spark):
    # The trailing bytes are intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT concat('kaki ', string(X'FF80')) AS text, 'aa' AS lang")
    assert rows(
        docs_df.select(identify_language(fit_language_profiles(docs_df))["lang"])
    ) == [("aa",)]


def test_empty_training_set_predicts_undetermined_language(spark):
    lang_col = identify_language(fit_language_profiles(documents(spark, [])))["lang"]
    assert rows(documents(spark, ["kaki"]).select(lang_col)) == [("und",)]
    assert rows(documents(spark, []).select(lang_col)) == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(queries.is_held_out(), "leaked").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_pdf = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (
        len(result_pdf) == docs_df.count()
        and len(held_out_pdf) > 200
        and result_pdf.score.between(0, 1).all()
    )
    assert (
        "leaked" not in set(result_pdf.lang_pred)
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.99
    )
