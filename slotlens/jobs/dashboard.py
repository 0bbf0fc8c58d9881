"""Dashboard refresh: compute all panels for a selection in a single scan and publish them as one snapshot."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotlens import settings
from slotlens.functions.numbers import round_half_even
from slotlens.jobs.inbox_reports import aggregate_intake
from slotlens.operators import matrix, rates
from slotlens.operators.counts import MEASURES, SUMMARY_KEYS, add_count_columns
from slotlens.operators.findings import findings, kpi_cards
from slotlens.operators.prepare import Selection
from slotlens.schema import (
    APPOINTMENTS_SCHEMA,
    BUCKET,
    CENTER,
    CHANNEL,
    RATE,
    TYPE,
    require_schema,
)
from slotlens.scratch import materialize_with_metrics, on_few_rows
from slotlens.sources.inbox import Inbox
from slotlens.sources.intake import ValidationReport, all_columns_named
from slotlens.sources.stored import VersionLog

log = logging.getLogger(__name__)

# The headline, KPI card and heatmap all pick the highest-risk cell using `matrix.risk_sort_keys` on the same counts.
_NETWORK_PANELS = {
    "kpis": kpi_cards,
    "channel_rates": lambda counts: rates.flag_worst(
        rates.rate_by_channel(counts), CHANNEL
    ),
    "bucket_rates": rates.rate_by_bucket,
    "channel_mix": rates.channel_mix,
    "trend": lambda counts: rates.add_trend_annotations(rates.rate_trend(counts)),
    "heatmap": matrix.heatmap_cells,
    "findings": findings,
    "notice": lambda counts: rates.chart_notices(counts).select(
        F.col("message").alias("text")
    ),
}


class Dashboard:
    """Reader for the latest dashboard snapshot in an output directory."""

    def __init__(self, spark: SparkSession, output: str):
        version_log = VersionLog(spark, output)
        commit = version_log.latest()
        self._spark = spark
        self._schemas = commit["panels"]
        self.path = version_log.path(commit["folder"])

    @property
    def panel_names(self) -> list[str]:
        return list(self._schemas)

    def panel(self, name: str) -> DataFrame:
        return self._spark.read.schema(
            StructType.fromJson(self._schemas[name])
        ).parquet(f"{self.path}/{name}")

    def overview(self) -> DataFrame:
        """Return the union of the bar chart and heatmap groups, with each panel's worst group flagged."""
        cells = self.panel("heatmap").withColumnsRenamed(
            {TYPE: "item", "rate": RATE, "is_highest": "is_worst"}
        )
        combined = self._stacked(bucket=self.panel("bucket_rates"), cell=cells)
        return combined.select("panel", "item", BUCKET, "n", RATE, "is_worst")

    def chart_points(self) -> DataFrame:
        """Return the overall rate and every bar chart and trend data point, labelled by `item`."""
        combined = self._stacked(
            bucket=self.panel("bucket_rates").withColumnRenamed(BUCKET, "item"),
            trend=self.panel("trend").withColumnsRenamed(
                {"label": "item", "rate": RATE}
            ),
        )
        return combined.select(
            "panel", F.coalesce("item", F.lit("all")).alias("item"), "n", RATE
        )

    def _stacked(self, **extra_panels: DataFrame) -> DataFrame:
        panels = {
            "overall": self.panel("kpis")
            .filter(F.col("total_appointments") > 0)
            .withColumns(
                {
                    "n": F.col("total_appointments"),
                    RATE: round_half_even(F.col(RATE)),
                    "is_worst": F.lit(True),
                }
            ),
            "center": self.panel("center_rates").withColumnRenamed(CENTER, "item"),
            "channel": self.panel("channel_rates").withColumnRenamed(CHANNEL, "item"),
            **extra_panels,
        }
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (df.withColumn("panel", F.lit(name)) for name, df in panels.items()),
        )


def refresh_dashboard(
    appointments: DataFrame, selection: Selection, output: str
) -> Dashboard:
    """Compute all panels for `selection` from `appointments` and replace the snapshot at `output`.

    The `notice` panel has a row if the trend cannot be plotted, or if the selection is empty and so has no findings.
    Raises `SchemaError` if `appointments` does not have the six required columns.
    """
    return refresh_from_summary(
        add_count_columns(require_schema(appointments, APPOINTMENTS_SCHEMA)),
        selection,
        output,
    )


def refresh_from_inbox(
    inbox: Inbox, selection: Selection, output: str
) -> tuple[Dashboard, ValidationReport]:
    """Refresh the dashboard from the latest version of each CSV file, resolving columns by header name.

    Returns the dashboard and the validation report. The snapshot has an extra panel, `refused_files`, that lists the
    missing columns of each rejected file.
    """
    batch = inbox.newest(all_columns_named)
    summary, report = aggregate_intake(batch, *SUMMARY_KEYS, measures=MEASURES)
    return (
        refresh_from_summary(
            summary, selection, output, refused_files=batch.missing_columns
        ),
        report,
    )


def refresh_from_summary(
    summary: DataFrame, selection: Selection, output: str, **extra_panels: DataFrame
) -> Dashboard:
    """Refresh the dashboard from additive counts, such as the summary table, without scanning raw appointments."""
    spark = summary.sparkSession
    counts, metrics = materialize_with_metrics(
        _aggregate_panel_counts(summary, selection), rows=F.count("*")
    )
    # If the counts fit in one task, each panel can be computed without a shuffle or intermediate materialization.
    is_small = metrics["rows"] <= settings.rows_per_task(spark)
    counts = counts.coalesce(1) if is_small else counts
    by_center = counts.filter("is_selected AND by_center")
    network = counts.filter("is_selected AND NOT by_center")
    panel_specs = {
        "filter_options": (rates.dimension_values, counts),
        "center_rates": (
            lambda df: rates.flag_worst(rates.rate_by_center(df), CENTER),
            by_center,
        ),
        **{name: (compute, network) for name, compute in _NETWORK_PANELS.items()},
        **{name: (lambda df: df, panel) for name, panel in extra_panels.items()},
    }

    version_log = VersionLog(spark, output)
    folder = version_log.new_folder()

    def write_panel(name: str) -> dict:
        compute, panel_counts = panel_specs[name]
        with on_few_rows(is_small):
            panel = compute(panel_counts)
        panel.write.parquet(f"{version_log.path(folder)}/{name}")
        return panel.schema.jsonValue()

    # Write panels concurrently, since each is a small job that would leave most of the cluster idle.
    with ThreadPoolExecutor(len(panel_specs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_panel), name)
            for name in panel_specs
        }
    schemas = {name: future.result() for name, future in futures.items()}
    version_log.publish(folder, "dashboard", panels=schemas)
    log.info("Published %d panels at %s", len(panel_specs), version_log.path(folder))
    return Dashboard(spark, output)


def _aggregate_panel_counts(summary: DataFrame, selection: Selection) -> DataFrame:
    """Aggregate two grouping sets in one pass: by center, and by all other keys.

    No panel needs their much larger cross product. Unselected rows are grouped separately rather than filtered out,
    because the filter options come from all rows.
    """
    other_keys = [key for key in SUMMARY_KEYS if key != CENTER]
    return (
        summary.withColumn("is_selected", selection.condition())
        .groupingSets(
            [["is_selected", CENTER], ["is_selected", *other_keys]],
            "is_selected",
            *SUMMARY_KEYS,
        )
        .agg(
            (F.grouping(CENTER) == 0).alias("by_center"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )
