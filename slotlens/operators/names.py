"""Fuzzy matching of center names, using blocking keys to avoid comparing all pairs.

The shorter of two names is split into eight segments. Two edits affect at most two of them, so removing those two gives
the same string as removing two substrings from the longer name, at offsets shifted by no more than the edits allow.
These remainders are the blocking keys, and their number does not grow with name length. Names are joined on them, and
the candidate pairs are then verified by exact Levenshtein distance.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import first_row
from slotlens.schema import CENTER
from slotlens.scratch import materialize

MAX_DISTANCE = 2

_NUM_SEGMENTS = 8
# Length changes that two edits can make to the first and second affected segments without shortening the name.
_SEGMENT_LENGTH_DELTAS = [
    (a, b)
    for a in range(-1, 3)
    for b in range(-1, 3)
    if abs(a) + abs(b) <= MAX_DISTANCE and a + b >= 0
]


def match_center_names(appointments: DataFrame) -> DataFrame:
    """Return every pair of distinct names whose normalized forms are within a Levenshtein distance of two code points.

    The `candidate` canonical name is the one with more appointments, with ties broken by code point order.
    `is_suggested` flags each name's best candidate: the closest, then the most frequent, then the first by code point.
    Normalization applies NFC, lowercases and trims spaces. Names that are null or normalize to empty are excluded.
    """
    name_counts = (
        appointments.filter(F.col(CENTER).isNotNull())
        .groupBy(F.col(CENTER).alias("name"))
        .count()
    )
    normalized = name_counts.withColumn("plain", _normalize_name(F.col("name")))
    # Each name explodes into a few hundred rows, so repartition even a short list across all tasks.
    names = materialize(
        normalized.repartition(
            settings.get_shuffle_partitions(appointments.sparkSession), "name"
        )
    )
    names = names.filter(F.col("plain") != "")

    shorter_keys = _blocking_keys(names, [(0, 0)]).toDF(
        "other", "other_count", "other_plain", "remainder"
    )
    joined = (
        Lookup(shorter_keys, ["remainder"])
        .join(_blocking_keys(names, _SEGMENT_LENGTH_DELTAS))
        .filter(F.col("name") != F.col("other"))
    )
    sort_keys = F.expr("struct(-count AS order, name)"), F.expr(
        "struct(-other_count AS order, other AS name)"
    )
    canonical = F.least(*sort_keys)
    variant = F.greatest(*sort_keys)
    distance = F.levenshtein("plain", "other_plain", MAX_DISTANCE)
    pairs = materialize(
        joined.select(
            variant["name"],
            canonical["name"],
            distance,
            -variant["order"],
            -canonical["order"],
        )
        .toDF(CENTER, "candidate", "distance", "n", "candidate_n")
        .filter(F.col("distance") >= 0)
        .distinct()
    )
    best_matches = first_row(
        pairs, ["distance", F.desc("candidate_n"), "candidate"], by=[CENTER]
    )
    suggestions = best_matches.select(
        CENTER, "candidate", F.lit(True).alias("is_suggested")
    )
    return pairs.join(suggestions, [CENTER, "candidate"], "left").fillna(
        {"is_suggested": False}
    )


def _normalize_name(name: Column) -> Column:
    """Apply NFC, lowercase and trim spaces. Spark has no Unicode normalization, so a UDF runs on the distinct names."""

    @F.arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        nfc_names = (unicodedata.normalize("NFC", value) for value in names.to_pylist())
        return pa.array([value.lower().strip(" ") for value in nfc_names], pa.string())

    return normalize(F.make_valid_utf8(name))


def _blocking_keys(names: DataFrame, length_deltas: list[tuple[int, int]]) -> DataFrame:
    """Explode each name into hashed `remainder` keys, assuming two segments of a shorter name grew by `length_deltas`."""
    segment_pairs = combinations(range(_NUM_SEGMENTS), MAX_DISTANCE)
    edit_patterns = F.expr(
        f"array({', '.join(f'array{(*pair, *deltas)}' for pair in segment_pairs for deltas in length_deltas)})"
    )

    def hash_remainder(pattern: Column) -> Column:
        first = pattern[0]
        second = pattern[1]
        first_delta = pattern[2]
        total_delta = pattern[2] + pattern[3]
        base_length = F.length("plain") - total_delta

        def slice_segments(start: Column, end: Column, offset: Column) -> Column:
            low, high = (
                (segment * base_length / _NUM_SEGMENTS).cast("int")
                for segment in (start, end)
            )
            return F.substring("plain", low + offset + 1, high - low)

        zero, last = F.lit(0), F.lit(_NUM_SEGMENTS)
        parts = (
            slice_segments(zero, first, zero),
            slice_segments(first + 1, second, first_delta),
            slice_segments(second + 1, last, total_delta),
        )
        return F.xxhash64(base_length, first, second, *parts)

    return names.withColumn(
        "remainder",
        F.explode(F.array_distinct(F.transform(edit_patterns, hash_remainder))),
    )
