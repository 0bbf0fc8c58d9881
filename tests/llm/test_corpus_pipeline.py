"""Tests for the corpus pipeline. The credential in this file is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotlens.llm.queries import is_held_out
from slotlens.scratch import materialize
from tests.builders import collect_multiset, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LEAKED_SECRET = 'token = "9f2c41d07be85a3366c0de1f4a7b92e05d18c3ab"'


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(60, i, lang), lang, "ab"[i % 2], None)
        for i, lang in enumerate(["aa", "aa", "bb"] * 20)
    ]
    edge_case_rows = [
        (60, generate_text(100_000, "long"), None, None, 1),
        (None, generate_text(9, "no id"), "aa", "a", 9),
        clean_rows[0],
    ]
    secret_row = (
        61,
        f"{generate_text(60, 'leak')} {LEAKED_SECRET}",
        "aa",
        "web_sample",
        0,
    )
    unknown_lang_rows = [
        (70 + i, text, None, "a", 0)
        for i, text in enumerate([None, "", "12 34", "жук жук"])
    ]
    duplicate_rows = [
        (80, clean_rows[1][1], "aa", "a", 0),
        (81, f"{clean_rows[2][1]} end", "bb", "b", 0),
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [
                *clean_rows,
                *edge_case_rows,
                secret_row,
                *unknown_lang_rows,
                *duplicate_rows,
            ],
        )
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), as_table=True))
    _, known_lang_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert collect_multiset(known_lang_df) == collect_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 70 AND 79")
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id < 70")
    )
    redacted_text = secret_row[1].replace(LEAKED_SECRET, 'token = "[SECRET]"')
    assert redacted_df.count() == deduplicated_df.count()
    assert rows(redacted_df.exceptAll(deduplicated_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    is_small_source = F.col("source").isNotNull()
    assert collect_multiset(mixed_df.filter(is_small_source)) == {
        row: 3 * n
        for row, n in collect_multiset(redacted_df.filter(is_small_source)).items()
    }
    assert collect_multiset(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, name):
    texts = {
        0: None,
        1: "",
        2: generate_text(100_000, "long"),
        3: generate_text(30, "twice"),
        None: generate_text(9, "no id"),
    }
    edge_case_rows = [
        (doc_id, text, "aa" if doc_id == 3 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*edge_case_rows, edge_case_rows[3]])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    if name == "packing":
        assert collect_multiset(
            result_df.filter("start = 0"), "doc_id"
        ) == collect_multiset(docs_df, "doc_id")
    else:
        assert collect_multiset(result_df) == collect_multiset(
            docs_df.filter("text <> ''") if name == "language_id" else docs_df
        )


def test_keeps_language_labelled_only_in_held_out_documents(spark):
    held_out_id = spark.range(100, 200).filter(is_held_out("id")).first().id
    majority_lang_rows = [(i, generate_text(60, i), "aa", "a", None) for i in range(20)]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*majority_lang_rows, (held_out_id, "жук жужжит уже " * 20, "cc", "a", None)],
    )
    assert collect_multiset(
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    ) == collect_multiset(docs_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
