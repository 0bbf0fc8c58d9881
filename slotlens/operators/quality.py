"""Data quality checks and cleanup for values that would silently distort the rates or be excluded from them."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.binning import is_percentage
from slotlens.operators.counts import all_not_null
from slotlens.operators.joins import Lookup
from slotlens.operators.prepare import without_nan
from slotlens.schema import (
    APPOINTMENT_COLUMNS,
    APPOINTMENTS_SCHEMA,
    CHANNEL,
    DATE,
    OUTCOME,
    TYPE,
    UTILIZATION,
    require_schema,
)
from slotlens.scratch import materialize

GLOSSARY_FIELDS = (TYPE, CHANNEL, OUTCOME)


def _value_counts(group_counts: DataFrame) -> DataFrame:
    """Unpivot `n` per combination of the glossary fields into `n` per `field_name` and non-null `raw_value`."""
    values = group_counts.unpivot(
        ["n"], list(GLOSSARY_FIELDS), "field_name", "raw_value"
    ).filter(all_not_null("raw_value"))
    return values.groupBy("field_name", "raw_value").agg(F.sum("n").alias("n"))


def run_quality_checks(
    appointments: DataFrame, glossary: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Run twelve checks in one scan, returning the failed row count and the total row count for each.

    `missing` is null or NaN, but not an empty string. `unknown_term` is a value with no exact match in the glossary.
    `out_of_range` is utilization outside [0, 100] or a date outside [`start_date`, `end_date`]. `zero` is a utilization
    of exactly 0, which falls in no dashboard bucket. Raises `SchemaError` first if column names or types are wrong.
    """
    row_checks = {
        **{(name, "missing"): F.col(name).isNull() for name in APPOINTMENT_COLUMNS},
        (UTILIZATION, "out_of_range"): ~is_percentage(F.col(UTILIZATION)),
        (DATE, "out_of_range"): ~F.col(DATE).between(start_date, end_date),
        (UTILIZATION, "zero"): F.col(UTILIZATION) == 0,
    }
    group_counts = materialize(
        without_nan(require_schema(appointments, APPOINTMENTS_SCHEMA))
        .groupBy(*GLOSSARY_FIELDS)
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(is_invalid).alias("_".join(key))
                for key, is_invalid in row_checks.items()
            ),
        )
    )

    term_lookup = Lookup(
        glossary.select("field_name", F.col("term").alias("raw_value")),
        ["field_name", "raw_value"],
    )
    unknown_counts = term_lookup.join(_value_counts(group_counts), "left_anti").select(
        *(
            F.when(F.col("field_name") == name, F.col("n")).alias(
                f"{name}_unknown_term"
            )
            for name in GLOSSARY_FIELDS
        )
    )

    checks = [*row_checks, *((name, "unknown_term") for name in GLOSSARY_FIELDS)]
    results = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit(problem).alias("problem"),
            F.coalesce(F.sum(f"{name}_{problem}"), F.lit(0)).alias("failed_n"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        )
        for name, problem in checks
    ]
    failure_counts = group_counts.unionByName(unknown_counts, allowMissingColumns=True)
    return failure_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces and lowercase A-Z. Accented letters, inner spaces and other whitespace are left unchanged."""
    return F.translate(
        F.trim(column), string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")


def build_term_mapping(appointments: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return each distinct type, channel and outcome with its row count and matching glossary `term`, if any."""
    terms = glossary.groupBy("field_name", _normalize_text("term")).agg(
        F.min("term").alias("term")
    )
    values = _value_counts(
        appointments.groupBy(*GLOSSARY_FIELDS).agg(F.count("*").alias("n"))
    )
    matched = Lookup(terms, ["field_name", "folded"]).join(
        values.select("*", _normalize_text("raw_value")), "left"
    )
    return matched.select("field_name", "raw_value", "term", "n")


def apply_term_mapping(appointments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace values matched by `build_term_mapping` with their terms. All rows and unmatched values are preserved."""
    cleaned = appointments
    for name in GLOSSARY_FIELDS:
        corrections = mapping.filter(
            (F.col("field_name") == name) & (F.col("raw_value") != F.col("term"))
        )
        term_lookup = Lookup(
            corrections.select(F.col("raw_value").alias(name), "term"), [name]
        )
        cleaned = (
            term_lookup.join(cleaned, "left")
            .withColumn(name, F.coalesce("term", name))
            .drop("term")
        )
    return cleaned


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile any table in one scan: one row per column with its 1-based position and row, null and distinct counts."""
    profiles = []
    for position, name in enumerate(df.columns, start=1):
        column = F.col(f"`{name}`")
        counts = {
            "row_n": F.count("*"),
            "null_n": F.count_if(column.isNull()),
            "distinct_n": F.count_distinct(column),
        }
        stats = {"column_name": F.lit(name), "column_no": F.lit(position), **counts}
        profiles.append(
            F.struct(*(stat.alias(stat_name) for stat_name, stat in stats.items()))
        )
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))
