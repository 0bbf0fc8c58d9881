import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotlens.llm import phrase_counts, queries
from slotlens.llm.collocations import mine_collocations, rank_phrases
from slotlens.llm.multikey_sort import find_frequent_prefixes
from slotlens.llm.phrase_counts import count_phrases
from tests.builders import rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import table, with_conflicting_columns

TEXTS_SCHEMA = "lang string, text string"


def count_ngrams(texts: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in texts:
        lowered = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                counts.update(
                    (lang, *words[start:end])
                    for end in range(start, min(start + 4, len(words)) + 1)
                )
    return counts


def brute_force_collocations(texts: list[tuple], min_count: int) -> list[tuple]:
    counts, scored = count_ngrams(texts), []
    candidates = {
        (lang, " ".join(words)): n
        for (lang, *words), n in counts.items()
        if words[1:] and n >= min_count
    }
    for (lang, phrase), n in candidates.items():
        containing_counts = (
            m
            for (other_lang, other_phrase), m in candidates.items()
            if other_lang == lang and f" {phrase} " in f" {other_phrase} "
        )
        if sum(100 * m >= 80 * n for m in containing_counts) == 1:
            words = phrase.split(" ")
            splits = [
                (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            score, split_index, left, right = min(
                (2_000_000 * n // (left + right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (lang, phrase, n, left, right, counts[lang,], score, split_index)
            )
    scored.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    return [
        (row[0], [other[0] for other in scored[: i + 1]].count(row[0]), *row[1:])
        for i, row in enumerate(scored)
    ]


def generate_random_texts(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    fragments = [
        "a",
        "A",
        "a a a",
        "b",
        "É",
        "é",
        "😀",
        "￿",
        "new\tYork  city",
        "x y",
        "\0",
        "of,",
        "\x0c",
        "c.",
    ]
    return [
        (
            rng.choice(["", "a", "x y"]),
            " ".join(rng.choices(fragments, k=rng.randint(0, 60))),
        )
        for _ in range(count)
    ]


@given(
    st.lists(
        st.tuples(st.tuples(*[st.integers(0, 3)] * 3), st.integers(1, 4)), max_size=60
    ),
    st.integers(1, 9),
)
def test_sort_returns_exactly_the_frequent_and_exempt_prefixes(
    weighted_keys, min_count
):
    keys = np.array([row for row, _ in weighted_keys], np.int32).reshape(-1, 3)
    exempt_mask = np.logical_and.accumulate(keys == [1, 2, 3], axis=1)
    result = find_frequent_prefixes(
        keys,
        0,
        np.array([weight for _, weight in weighted_keys]),
        min_count,
        exempt_mask,
    )
    counts = Counter(
        row[:n]
        for row, weight in weighted_keys
        for n in [1, 2, 3] * weight
        if 0 not in row[:n]
    )
    expected = [
        (key, n)
        for key, n in counts.items()
        if n >= min_count or key == (1, 2, 3)[: len(key)]
    ]
    assert sorted(
        (tuple(keys[row, :length]), n) for row, length, n in zip(*result)
    ) == sorted(expected)


@pytest.mark.parametrize("range_suffixes", [50, 1 << 20])
def test_counts_are_independent_of_range_partitioning(spark, range_suffixes):
    texts = generate_random_texts(200, seed=0)
    result_df = count_phrases(
        table(spark, TEXTS_SCHEMA, texts),
        F.col("lang"),
        min_count=4,
        range_suffixes=range_suffixes,
    )
    expected = {key: n for key, n in count_ngrams(texts).items() if n >= 4}
    assert {(group, *words): n for group, words, n in rows(result_df)} == expected


def test_counts_are_correct_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        phrase_counts,
        "hash_strings",
        lambda words: np.array([len(w) % 2 for w in words.to_pylist()]),
    )
    texts = generate_random_texts(60, seed=1)
    result_df = count_phrases(
        table(spark, TEXTS_SCHEMA, texts), F.col("lang"), min_count=4, range_suffixes=50
    )
    expected = {key: n for key, n in count_ngrams(texts).items() if n >= 4}
    assert {(group, *words): n for group, words, n in rows(result_df)} == expected


def test_skewed_bigram_is_spread_across_range_partitions(spark):
    texts_df = table(
        spark,
        "group string, text string",
        [(".", " ".join(f"of the w{i}" for i in range(30_000)))],
    )
    bounds = phrase_counts._sample_range_bounds(texts_df, 4, range_suffixes=3000)
    [suffixes] = phrase_counts._iter_suffixes(texts_df.toArrow().to_batches(), 4)
    assert np.bincount(np.searchsorted(bounds, suffixes.routes())).max() < 4000


def test_ranking_matches_brute_force_without_broadcast(spark, as_if_large):
    texts = generate_random_texts(150, seed=2)
    expected = [
        row for row in brute_force_collocations(texts, min_count=6) if row[1] <= 40
    ]
    assert (
        sorted(
            rows(
                mine_collocations(
                    table(spark, TEXTS_SCHEMA, texts), min_count=6, top=40
                )
            )
        )
        == expected
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 4_000_000_000_000_000_000
    counts = [
        ("g", [], 2 * n),
        ("g", ["a"], n),
        ("g", ["b"], n),
        ("g", ["a", "b"], n - 1),
    ]
    assert rows(
        rank_phrases(
            table(spark, "group string, words array<string>, count long", counts)
        ),
        "score",
    ) == [(999_999,)]


def test_handles_edge_case_rows(spark):
    texts = [
        ("aa", None),
        ("aa", ""),
        ("aa", "c d. a b. " * 300_000),
        *[(None, "Ad hoc")] * 29,
        ("und", "ad hoc"),
    ]
    assert sorted(
        rows(
            mine_collocations(
                with_conflicting_columns(table(spark, TEXTS_SCHEMA, texts))
            )
        )
    ) == [
        ("aa", 1, "a b", 300_000, 300_000, 300_000, 1_200_000, 1_000_000, 1),
        ("aa", 2, "c d", 300_000, 300_000, 300_000, 1_200_000, 1_000_000, 1),
        ("und", 1, "ad hoc", 30, 30, 30, 60, 1_000_000, 1),
    ]


@pytest.mark.parametrize("texts", [[], [("aa", " .")]], ids=["no rows", "no words"])
def test_input_without_words_returns_no_phrases(spark, texts):
    assert rows(mine_collocations(table(spark, TEXTS_SCHEMA, texts))) == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.phrase_collocations(spark, medium_data),
        queries.PHRASE_COLLOCATIONS_SQL,
        medium_data,
    )
