"""Percentages, rounding and number formatting."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part / total * 100`, or null if `total` is 0. The order of operations affects how near-ties round."""
    return F.try_divide(part, total) * 100


def round_half_even(value: Column, digits: int = 1) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, and scale back.

    `bround` uses the double's decimal representation instead and returns 0.9 for 17/2000 as a percentage, where this
    returns 0.8.
    """
    scale = 10**digits
    return F.rint(value * scale) / scale


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high]. Null and NaN return null, whereas `least` and `greatest` would return a bound."""
    return (
        F.when(F.isnan(value), None)
        .when(value <= low, float(low))
        .when(value > high, float(high))
        .otherwise(value)
    )


def exact_product(left: str, right: str) -> Column:
    """Multiply two count columns as decimals, since the product of two counts above three billion overflows bigint."""
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")


def array_literal(values: ArrayLike) -> Column:
    """Build a flat array literal of doubles, serialized as one string because `lit` makes a JVM call per element."""
    return F.split(F.lit(",".join(map(repr, np.ravel(values).tolist()))), ",").cast(
        "array<double>"
    )


def lot(seed: int, *values: Column | str) -> Column:
    """Hash `seed` and `values` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(2**53)


def format_percent(value: Column | str) -> Column:
    """Format a percentage with one decimal place, e.g. `31.0%`."""
    return F.concat(F.format_number(value, 1), F.lit("%"))


def format_count(value: Column | str) -> Column:
    """Format a count with thousands separators, e.g. `12,345`."""
    return F.format_number(value, 0)
