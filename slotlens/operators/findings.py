"""Render the dashboard's findings as rows of text.

Each metric is computed once and shared by every template that references it, so the headline, KPI cards and insights
stay consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.numbers import format_count, format_percent
from slotlens.operators.counts import MIN_BUCKET_N, MIN_CELL_N, all_not_null, tally
from slotlens.operators.matrix import riskiest_cell
from slotlens.operators.rates import channel_extremes, kpi_summary
from slotlens.operators.workload import workload_effect
from slotlens.schema import BUCKET, BUCKET_ORD, CHANNEL, RATE, TYPE
from slotlens.scratch import materialize

FINDING_KEYS = (TYPE, CHANNEL, BUCKET_ORD)
UNNAMED_LABEL = "(unnamed)"

_CELL_TEMPLATE = "{cell_type} at {cell_bucket}% utilization"
_LOW_BUCKET_TEMPLATE = (
    "{low_rate} of appointments are cancelled at {low_bucket}% utilization"
)

# Templates for each finding, keyed by (section, kind). The first template whose condition is true is used.
_FINDING_TEMPLATES = {
    ("headline", "headline"): {
        "rises": "Cancellations go up with technician workload, from {low_rate} to {high_rate}",
        "always": "Cancellations peak at {cell_rate}, for " + _CELL_TEMPLATE,
    },
    ("headline", "sub_line"): {
        "rises": "The peak is {cell_rate}, for " + _CELL_TEMPLATE + ".",
        "one_bucket": "Only {low_bucket}% utilization is observed here, so workloads cannot be compared.",
        "always": "In this selection the busiest technicians see no more cancellations than the least busy.",
    },
    ("kpi", "total_appointments"): {"always": "Appointments: {total}"},
    ("kpi", "cancellation_rate"): {"always": "Cancellation rate: {rate} ({severity})"},
    ("kpi", "avg_utilization"): {
        "always": "Mean technician utilization: {utilization}"
    },
    ("kpi", "riskiest_cell"): {
        "always": "Riskiest combination: {cell_rate} (" + _CELL_TEMPLATE + ")"
    },
    ("caption", "matrix_caption"): {
        "rises": "Rates go up with workload and are highest for {cell_type}.",
        "one_bucket": "At {cell_bucket}% utilization, the only workload here, the rate is highest for {cell_type}.",
        "always": "Rates do not rise with workload overall and are highest for "
        + _CELL_TEMPLATE
        + ".",
    },
    ("insight", "workload_effect"): {
        "rises": _LOW_BUCKET_TEMPLATE + ", rising to {high_rate} at {high_bucket}%.",
        "one_bucket": _LOW_BUCKET_TEMPLATE
        + ", and there is no other workload to compare that with.",
        "always": _LOW_BUCKET_TEMPLATE
        + " and {high_rate} at {high_bucket}%, so there is no rise with workload.",
    },
    ("insight", "riskiest_cell"): {
        "always": _CELL_TEMPLATE
        + " loses {cell_rate} of its {cell_n} appointments, so it is the first place to add slack.",
    },
    ("insight", "channel_effect"): {
        "no_channel": "None of these appointments names its channel.",
        "one_channel": "The only channel here, {worst_channel}, has a rate of {worst_rate}.",
        "always": "By channel, {worst_channel} cancels most ({worst_rate}) and {best_channel} least ({best_rate}).",
    },
    ("insight", "bottom_line"): {
        "rises": "Overall {rate} of appointments are cancelled; fewer bookings at peak load is the first thing to try.",
        "one_bucket": "Overall {rate} of appointments are cancelled; whether workload plays a part cannot be told.",
        "always": "Overall {rate} of appointments are cancelled; workload alone does not explain them.",
    },
}


def kpi_cards(
    counts: DataFrame, min_cell_n: int = MIN_CELL_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return the metrics for the four KPI cards: `kpi_summary` plus the riskiest cell. Scans `counts` twice."""
    kpis = kpi_summary(counts, by)
    cell = F.col("cell")
    return _join_as_structs(
        kpis, by, cell=riskiest_cell(counts, min_cell_n, by)
    ).select(
        *kpis.columns,
        cell[TYPE].alias("riskiest_type"),
        cell[BUCKET].alias("riskiest_bucket"),
        cell["rate"].alias("riskiest_rate"),
        cell["n"].alias("riskiest_n"),
    )


def findings(
    df: DataFrame,
    min_cell_n: int = MIN_CELL_N,
    min_bucket_n: int = MIN_BUCKET_N,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return eleven rows, overall or per group: the headline, sub-line, four KPIs, matrix caption and four insights.

    A group with no matrix cells has no headline and produces no rows.
    """
    counts = materialize(tally(df, *by, *FINDING_KEYS))
    metrics = _join_as_structs(
        kpi_cards(counts, min_cell_n, by),
        by,
        effect=workload_effect(counts, min_bucket_n, by),
        channels=channel_extremes(counts, by),
    )
    conditions = {
        "has_cell": all_not_null("riskiest_type"),
        "rises": F.col("effect.rises_with_workload"),
        "one_bucket": F.col("effect.low_bucket") == F.col("effect.high_bucket"),
        "no_channel": F.isnull("channels"),
        "one_channel": F.col("channels.worst_channel")
        == F.col("channels.best_channel"),
        "always": F.lit(True),
    }
    template_inputs = metrics.select(
        *by,
        *(
            column.alias(name)
            for name, column in (conditions | _placeholder_columns()).items()
        ),
    )
    finding_structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(position).alias("position"),
            F.lit(kind).alias("kind"),
            F.coalesce(
                *(
                    F.when(F.col(condition), _render_template(text))
                    for condition, text in templates.items()
                )
            ).alias("text"),
        )
        for position, ((section, kind), templates) in enumerate(
            _FINDING_TEMPLATES.items(), start=1
        )
    ]
    return template_inputs.select(
        *by, F.inline(F.when(F.col("has_cell"), F.array(*finding_structs)))
    )


def _join_as_structs(
    df: DataFrame, by: Sequence[str], **results: DataFrame
) -> DataFrame:
    """Left-join each of `results` as a struct column, null where unmatched. Each must have at most one row per group."""
    for name, result in results.items():
        struct_df = result.select(*by, F.struct(*result.columns[len(by) :]).alias(name))
        df = (
            df.join(struct_df, list(by), "left")
            if by
            else df.withColumn(name, struct_df.scalar())
        )
    return df


def _placeholder_columns() -> dict[str, Column]:
    effect = F.col("effect")
    channels = F.col("channels")
    return {
        "total": format_count("total_appointments"),
        "rate": format_percent(RATE),
        "severity": F.col("severity"),
        "utilization": format_percent("avg_utilization_pct"),
        "cell_type": _display_name(F.col("riskiest_type")),
        "cell_bucket": F.col("riskiest_bucket"),
        "cell_rate": format_percent("riskiest_rate"),
        "cell_n": format_count("riskiest_n"),
        "low_bucket": effect["low_bucket"],
        "high_bucket": effect["high_bucket"],
        "low_rate": format_percent(effect["low_rate"]),
        "high_rate": format_percent(effect["high_rate"]),
        "worst_channel": _display_name(channels["worst_channel"]),
        "worst_rate": format_percent(channels["worst_rate"]),
        "best_channel": _display_name(channels["best_channel"]),
        "best_rate": format_percent(channels["best_rate"]),
    }


def _display_name(name: Column) -> Column:
    """Replace an empty or blank name with `UNNAMED_LABEL`. Such names are valid but would leave a gap in the rendered text."""
    return F.when(name.rlike(r"(?U)\S"), name).otherwise(UNNAMED_LABEL)


def _render_template(template: str) -> Column:
    """Build a string column from `template`, replacing each `{name}` placeholder with the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.col(name))
    return F.concat(*parts)
