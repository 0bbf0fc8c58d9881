import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from slotlens.llm import queries
from slotlens.llm.mixing import mix_sources, compute_sampling_rates, word_count
from tests.builders import collect_multiset, rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, table, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, source string, words long"


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\r\n", " a\x0bb\x0cc ", "a\xa0b c\x1cd", "a " * 300_000]
    assert rows(documents(spark, texts).select(word_count("text"))) == [
        (0,),
        (0,),
        (0,),
        (3,),
        (1,),
        (300_000,),
    ]


def test_mix_sources_matches_reference_implementation(spark):
    def hash_to_uniform(doc_id: int) -> float:
        state = 42
        for part in (b"mix", (5).to_bytes(8, "little"), doc_id.to_bytes(8, "little")):
            state = xxhash.xxh64_intdigest(part, state)
        return (state >> 11) / 2**53

    docs = [(i, "aaaabbc"[i % 7], 1 + i % 11) for i in range(500)]
    weights = {"a": 1, "b": 3, "c": 2}
    sizes = {
        name: sum(words for _, source, words in docs if source == name)
        for name in weights
    }
    rates = {
        name: sum(sizes.values()) * weight / 6 / sizes[name]
        for name, weight in weights.items()
    }
    expected = Counter(
        {
            doc: int(rates[doc[1]]) + (hash_to_uniform(doc[0]) < rates[doc[1]] % 1)
            for doc in docs
        }
    )
    docs_df = table(spark, DOC_SIZES_SCHEMA, docs)
    assert (
        collect_multiset(
            mix_sources(
                docs_df,
                compute_sampling_rates(docs_df, weights, F.col("words"), seeds=[5]),
            )
        )
        == +expected
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, as_if_large
):
    """In code point order the weights are Z 1, a 2, b 3, é 1 and null 2. Capping b pushes a over its cap too."""
    sizes = {"Z": 500, "a": 80, "b": 10, "é": 0, None: 410}
    docs = table(
        spark, DOC_SIZES_SCHEMA, [(i, *entry) for i, entry in enumerate(sizes.items())]
    )
    targets = dict(
        rows(
            compute_sampling_rates(docs, (1, 2, 3), F.col("words")), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"Z": 730 / 3, "a": 240, "b": 30, "é": 0, None: 1460 / 3}
    )


def test_named_weights_exclude_unlisted_sources_and_cap_rates_when_budget_is_unreachable(
    spark,
):
    docs = table(
        spark,
        DOC_SIZES_SCHEMA,
        [(0, "a", 10), (1, None, 20), (2, "other", 1000), (3, "a", None)],
    )
    rates = compute_sampling_rates(docs, {"a": 1, None: 5, "absent": 9}, F.col("words"))
    assert set(rows(rates, "source", "rate")) == {("a", 3), (None, 3), ("other", 0)}


def test_fractional_rates_use_seeded_stochastic_rounding(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    rates = table(
        spark,
        "source string, rate double, seed int",
        [("0", 0.25, 0), ("1", 2.6, 0), ("2", 2.0, 0)],
    )
    mixed = collect_multiset(mix_sources(docs, rates))
    copy_histogram = Counter((source, count) for (_, source), count in mixed.items())
    assert copy_histogram == pytest.approx(
        {("0", 1): 2500, ("1", 2): 4000, ("1", 3): 6000, ("2", 2): 10_000}, abs=150
    )
    assert (
        mixed
        == collect_multiset(mix_sources(docs.repartition(5), rates))
        != collect_multiset(mix_sources(docs, rates.replace(0, 1, "seed")))
    )


def test_edge_case_rows_and_conflicting_columns_pass_through_unchanged(spark):
    input_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, None, None),
        (3, "", "silent"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", input_rows)
    )
    assert collect_multiset(
        mix_sources(docs, compute_sampling_rates(docs, [1]))
    ) == collect_multiset(docs.where("source IS NULL"))


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows(mix_sources(docs, compute_sampling_rates(docs, [1]))) == []


def test_source_mix_query_meets_sql_targets_without_python_udfs(
    spark, medium_data, capsys
):
    mix_df = queries.source_mix(spark, medium_data)
    assert_matches_sql(
        mix_df.select("doc_id", "size", "source_size", "target"),
        queries.SOURCE_TARGETS_SQL,
        medium_data,
    )
    result = mix_df.toPandas()
    by_source = result.groupby("source")
    assert (result.taken <= 3 * result["size"]).all()
    assert (by_source.taken.sum() / by_source.target.first()).between(0.95, 1.05).all()
    mix_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
