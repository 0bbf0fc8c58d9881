import random
import re
import string
from collections import Counter

import pytest

from slotlens.llm import queries
from slotlens.llm.decontamination import (
    PositionalIndex,
    build_index,
    measure_contamination,
    drop_contaminated,
    find_matches,
)
from tests.builders import collect_multiset, rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(
    texts: list[str], items: list[str], width: int, slop: int
) -> list[tuple]:
    def matches_window(words: list[str], window: list[str]) -> bool:
        remaining_words = iter(words)
        return words[0] == window[0] and all(term in remaining_words for term in window)

    matches = []
    for item_id, item_words in enumerate(map(words_of, items)):
        for item_start in range(
            max(len(item_words) - width + 1, 1) if item_words else 0
        ):
            window = item_words[item_start : item_start + width]
            for doc_id, words in enumerate(map(words_of, texts)):
                for start in range(len(words)):
                    min_end = start + len(window)
                    if ends := [
                        end
                        for end in range(min_end, min_end + slop + 1)
                        if matches_window(words[start:end], window)
                    ]:
                        matches.append(
                            (
                                doc_id,
                                start,
                                ends[0],
                                ends[0] - min_end,
                                item_id,
                                item_start,
                            )
                        )
    return matches


def generate_random_texts(count: int, max_words: int, seed: int) -> list[str]:
    """Generate texts from a small vocabulary so that windows repeat, overlap and contain duplicate words."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of,", "É", "é", "7", "x_😀"]
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_equal_brute_force(spark, slop):
    texts = generate_random_texts(30, 90, seed=0)
    items = [*generate_random_texts(12, 8, seed=1), "of", "the unheard"]
    matches_df = find_matches(
        build_index(documents(spark, texts)),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        4,
        slop,
    )
    assert collect_multiset(matches_df) == Counter(
        brute_force_contamination(texts, items, 4, slop)
    )


def test_report_matches_brute_force_without_broadcast(spark, as_if_large):
    texts = generate_random_texts(20, 70, seed=2)
    items = generate_random_texts(6, 9, seed=3)
    matches = brute_force_contamination(texts, items, 4, 0)
    report = measure_contamination(
        build_index(documents(spark, texts)),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
        4,
    ).collect()
    assert sorted(row.doc_id for row in report) == list(range(20))
    for row in report:
        doc_matches = [match for match in matches if match[0] == row.doc_id]
        hit_positions = sorted(
            {
                position
                for _, start, end, *_ in doc_matches
                for position in range(start, end)
            }
        )
        assert [
            position for span in row.spans for position in range(*span)
        ] == hit_positions
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words_of(texts[row.doc_id])),
            len(hit_positions),
            bool(hit_positions),
        )
        assert row.item_ids == sorted({match[4] for match in doc_matches})


def test_saved_index_can_be_reloaded_and_queried(spark, tmp_path):
    build_index(documents(spark, ["One, two and three."]), f"{tmp_path}/index")
    index = PositionalIndex(spark.read.parquet(f"{tmp_path}/index"))
    items_df = table(spark, ITEMS_SCHEMA, [(7, "one two three")])
    assert rows(find_matches(index, items_df)) == [] and rows(
        find_matches(index, items_df, slop=1)
    ) == [(0, 0, 4, 1, 7, 0)]


def test_postings_are_written_in_input_order_without_sorting(spark, tmp_path):
    build_index(
        documents(spark, ["b a c a b", None, "c b"]).coalesce(1), f"{tmp_path}/index"
    )
    postings = rows(spark.read.parquet(f"{tmp_path}/index"), "term", "position")
    assert postings == [
        *zip([*"bacab", None], range(6)),
        (None, 0),
        ("c", 0),
        ("b", 1),
        (None, 2),
    ]


def test_drops_documents_above_max_hit_share(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "a b c d", "c d", None])
    )
    report_df = measure_contamination(
        build_index(docs_df), table(spark, ITEMS_SCHEMA, [(0, "a b")])
    )
    assert collect_multiset(drop_contaminated(docs_df, report_df)) == collect_multiset(
        docs_df.filter("doc_id > 1")
    )
    assert collect_multiset(
        drop_contaminated(docs_df, report_df, max_hit_share=0.5)
    ) == collect_multiset(docs_df.filter("doc_id > 0"))


def test_handles_edge_case_rows(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [
        (0, None),
        (1, ""),
        (2, f"{generate_text(200_000, 0)} {passage}"),
        (3, "a b"),
        (3, "a b"),
        (3, "b"),
        (None, "c"),
    ]
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "?!"),
        (10, "A b"),
        (9, "a B"),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id long, text string", texts))
    report_df = measure_contamination(
        build_index(docs_df),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)),
    )
    assert sorted(
        rows(report_df, "doc_id", "n_words", "n_hit", "item_ids"), key=str
    ) == [
        (0, 0, 0, []),
        (1, 0, 0, []),
        (2, 200_012, 12, [1]),
        (3, 1, 0, []),
        (3, 2, 2, [9, 10]),
        (3, 2, 2, [9, 10]),
        (None, 1, 1, []),
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert (
        rows(
            measure_contamination(
                build_index(documents(spark, [])),
                table(spark, ITEMS_SCHEMA, [(0, "a")]),
            )
        )
        == []
    )
    report_df = measure_contamination(
        build_index(documents(spark, ["a"])), table(spark, ITEMS_SCHEMA, [])
    )
    assert rows(report_df) == [(0, 1, 0, False, [], [])]


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.benchmark_contamination(spark, medium_data)
    assert_matches_sql(result_df, queries.BENCHMARK_CONTAMINATION_SQL, medium_data)
    assert 0 < result_df.filter("contaminated").count() < 100
