"""Exact pairwise overlap between the bookings of each channel, or of any other column's values, computed with bitmaps."""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators.bookings import BOOKING_ID
from slotlens.operators.counts import sum_if
from slotlens.schema import CHANNEL


def booking_overlap(
    events: DataFrame, values: Collection[str], column: str = CHANNEL
) -> DataFrame:
    """Compute the booking overlap for each pair from a small set of `values`, where both occur in `column`.

    `n` and `other_n` count the bookings with an event for the first and second value, `both_n` is their intersection,
    `either_n` their union, and `jaccard` the ratio of the last two. Each task aggregates its events into bitmaps of
    32,768 consecutive ids, so dense ids are shuffled as bits rather than rows, and duplicate events add no shuffle data.
    """
    pairs = F.lit(list(map(list, combinations(sorted(set(values)), 2)))).cast(
        "array<array<string>>"
    )
    value = F.col(column)
    first = F.col("pair")[0]
    second = F.col("pair")[1]
    both_n = F.col("n") + F.col("other_n") - F.col("either_n")
    return (
        events.filter(value.isin(list(values)))
        .groupBy(column, F.bitmap_bucket_number(BOOKING_ID).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(BOOKING_ID)).alias("bits"))
        .withColumn("bookings", F.bitmap_count("bits"))
        .withColumn(
            "pair",
            F.explode(F.filter(pairs, lambda pair: F.array_contains(pair, value))),
        )
        .groupBy("pair", "bucket")
        .agg(
            sum_if(value == first, "bookings").alias("n"),
            sum_if(value == second, "bookings").alias("other_n"),
            F.bitmap_count(F.bitmap_or_agg("bits")).alias("either_n"),
        )
        .groupBy(first.alias(column), second.alias(f"other_{column}"))
        .agg(*(F.sum(name).alias(name) for name in ("n", "other_n", "either_n")))
        .filter(F.least("n", "other_n") > 0)
        .withColumns({"both_n": both_n, "jaccard": both_n / F.col("either_n")})
    )
