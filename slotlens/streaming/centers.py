"""Per-center metrics and alerts computed from a stream of appointments.

Neither query uses a watermark: appointments must be counted no matter how late they arrive, and a single far-future
placeholder date would make Spark drop all subsequent rows. State holds only counts per center or per center and week,
never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlens.functions.outcomes import WATCH_MAX_RATE, is_cancelled
from slotlens.operators.centers import center_kpis
from slotlens.operators.counts import MIN_CELL_N, exact_rate, all_not_null
from slotlens.schema import CENTER, DATE, RATE
from slotlens.streaming.runner import UpsertTable, start_aggregation_stream


class CenterSeverity:
    """Maintains each center's cancellation rate, severity and mean utilization, updated after every micro-batch."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self._centers = UpsertTable(spark, f"{output}/centers", [CENTER])

    def start(
        self, appointments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_aggregation_stream(
            center_kpis(appointments), self._centers.update, self.output, interval
        )

    def read(self) -> DataFrame:
        return self._centers.read()


class HighRiskAlerts:
    """Flags sliding windows in which a center has a high cancellation rate.

    A window spans `days` days and raises an alert if it has at least `min_n` appointments and a rate above `threshold`.
    Every window updated by a micro-batch is re-evaluated, so an alert is retracted if later rows invalidate it.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: int = 7,
        min_n: int = MIN_CELL_N,
        threshold: float = WATCH_MAX_RATE,
    ):
        self.output = output
        self.days = days
        is_alert = (F.col("n") >= min_n) & (F.col(RATE) > threshold)
        self._alerts = UpsertTable(
            spark, f"{output}/alerts", [CENTER, "window_end"], is_live=is_alert
        )

    def start(
        self, appointments: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_aggregation_stream(
            compute_sliding_window_counts(appointments, self.days),
            self._alerts.update,
            self.output,
            interval,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


def compute_sliding_window_counts(appointments: DataFrame, days: int) -> DataFrame:
    """Compute counts and the cancellation rate per center for every non-empty window of `days` consecutive days.

    Spark's sliding `window` would duplicate each row once per window. Instead, windows are grouped into blocks of
    `days`, with separate counters for each window, so a row belongs to only two groups and state has far fewer keys.
    """
    epoch_day = F.unix_date(DATE)
    block_start = epoch_day - F.pmod(epoch_day, F.lit(days))
    exploded_df = appointments.filter(all_not_null(CENTER, DATE)).select(
        CENTER,
        epoch_day.alias("day"),
        is_cancelled().alias("cancelled"),
        F.explode(F.array(block_start, block_start + days)).alias("first_end"),
    )

    def aggregate_window(end_day: Column) -> Column:
        in_window = F.col("day").between(end_day - (days - 1), end_day)
        return F.struct(
            F.date_from_unix_date(end_day).alias("window_end"),
            F.count_if(in_window).alias("n"),
            F.count_if(in_window & F.col("cancelled")).alias("cancelled_n"),
        )

    return (
        exploded_df.groupBy(CENTER, "first_end")
        .agg(
            F.array(
                *(
                    aggregate_window(F.col("first_end") + offset)
                    for offset in range(days)
                )
            ).alias("windows")
        )
        .select(CENTER, F.inline("windows"))
        .filter(F.col("n") > 0)
        .withColumn(RATE, exact_rate())
    )
