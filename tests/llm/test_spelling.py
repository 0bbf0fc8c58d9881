import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slotlens.llm import spelling
from slotlens.llm.spelling import (
    extract_words,
    find_one_edit_pairs,
    find_spelling_variants,
)
from tests.builders import collect_multiset, rows
from tests.llm.corpus import documents, table, with_conflicting_columns


def is_one_edit_apart(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_corrections(counts: dict[str, int], dominance: int) -> Counter:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def make_dense_vocabulary(size: int, max_length: int) -> dict[str, int]:
    rng = random.Random(0)
    return {
        "".join(rng.choices("aé😀", k=rng.randint(1, max_length))): 2
        ** rng.randint(0, 7)
        for _ in range(size)
    }


def make_occurrences_df(spark, counts: dict[str, int]):
    return table(spark, "word string", [(word,) for word in Counter(counts).elements()])


@pytest.mark.parametrize("crowd", [2, 1000])
def test_variants_match_brute_force(spark, crowd):
    counts = make_dense_vocabulary(900, 8)
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts),
        min_length=1,
        min_count=1,
        dominance=2,
        crowd=crowd,
    )
    assert collect_multiset(variants_df) == brute_force_corrections(counts, dominance=2)


def test_variants_match_brute_force_without_broadcast_joins(spark, as_if_large):
    counts = make_dense_vocabulary(200, 5)
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts), min_length=1, min_count=1, crowd=8
    )
    assert collect_multiset(variants_df) == brute_force_corrections(
        counts, dominance=10
    )


def test_common_prefix_does_not_create_skewed_join_key(spark, monkeypatch):
    join_inputs = []
    original_verify = spelling._verified_pairs
    monkeypatch.setattr(
        spelling,
        "_verified_pairs",
        lambda signatures: join_inputs.append(signatures)
        or original_verify(signatures),
    )
    words = table(
        spark,
        "word string, n long",
        [(f"international{i:04}", 1) for i in range(10_000)],
    )
    assert find_one_edit_pairs(words, crowd=32).count() == 10_000 * 4 * 9 // 2
    assert (
        join_inputs[0]
        .groupBy("before", "after", "width")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )


def test_correction_chain_resolves_to_root(spark):
    counts = {"spelling" + "s" * i: 2**i for i in range(11)}
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts), min_count=1, dominance=2
    )
    assert collect_multiset(variants_df, "root") == {("spelling" + "s" * 10,): 11}


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 100_000
    tied_text = "spellinq " * 20 + "SPELLING, " * 20
    texts = [
        None,
        "",
        tied_text,
        *["spellin9short"] * 2,
        "onlyonce",
        f"{long_word} {long_word}c " * 2,
        "Éléphant " * 100_000,
    ]
    words = extract_words(with_conflicting_columns(documents(spark, texts)))
    assert sorted(rows(find_spelling_variants(with_conflicting_columns(words)))) == [
        (long_word, None, long_word, 2, 1, None),
        (f"{long_word}c", None, f"{long_word}c", 2, 1, None),
        ("spellin", "spelling", "spelling", 2, 2, 20),
        ("spelling", None, "spelling", 20, 2, None),
        ("spellinq", None, "spellinq", 20, 2, None),
        ("Éléphant", None, "Éléphant", 100_000, 0, None),
    ]


@pytest.mark.parametrize("counts", [{}, {None: 2, "": 2}], ids=["no rows", "no words"])
def test_input_without_words_returns_no_variants(spark, counts):
    assert (
        rows(find_spelling_variants(make_occurrences_df(spark, counts), min_length=0))
        == []
    )
