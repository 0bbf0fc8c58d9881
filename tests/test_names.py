"""Tests for fuzzy matching of center names against a brute-force pairwise comparison."""

import random
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from slotlens.operators.names import match_center_names
from slotlens.plans import centers
from slotlens.sources.tables import read_appointments
from tests.builders import make_appointment, appointments, collect_multiset, rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force_name_matches(names: list[str | None]) -> Counter:
    counts = Counter(name for name in names if name and name.strip(" "))
    normalized = {
        name: unicodedata.normalize("NFC", name).lower().strip(" ") for name in counts
    }
    pairs, best_matches = [], {}
    for canonical, name in combinations(
        sorted(counts, key=lambda name: (-counts[name], name)), 2
    ):
        if (
            abs(len(normalized[canonical]) - len(normalized[name])) <= 2
            and (distance := edit_distance(normalized[canonical], normalized[name]))
            <= 2
        ):
            pairs.append((name, canonical, distance, counts[name], counts[canonical]))
            best_matches[name] = min(
                best_matches.get(name, pairs[-1]), pairs[-1], key=lambda pair: pair[2]
            )
    return Counter((*pair, pair == best_matches[pair[0]]) for pair in pairs)


@pytest.mark.parametrize("split_keys", [False, True])
def test_finds_all_matching_pairs_across_name_lengths(spark, request, split_keys):
    if split_keys:
        request.getfixturevalue("as_if_large")
    rng = random.Random(0)
    names = [None, "", "  ", "\t", "Café", " CAFÉ ", "ΟΔΟΣ", "οδος", "İx"]
    for length in [*range(1, 20), 33, 90]:
        base_chars = rng.choices("abé😀 ", k=length)
        for _ in range(12):
            chars = list(base_chars)
            for _ in range(rng.randint(0, 3)):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choices(
                    "abZ", k=rng.randint(0, 1)
                )
            names.append("".join(chars))
    matches_df = match_center_names(
        appointments(spark, [make_appointment(center=name) for name in names])
    )
    assert collect_multiset(matches_df) == brute_force_name_matches(names)


def test_query_matches_brute_force(spark, small_data):
    names = [
        name for (name,) in rows(read_appointments(spark, small_data), "service_center")
    ]
    assert (
        collect_multiset(centers.center_name_matches(spark, small_data))
        == brute_force_name_matches(names)
        != Counter()
    )
