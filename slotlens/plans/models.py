"""Statistical and machine learning models of cancellation risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotlens.jobs import scoring
from slotlens.models import (
    change_points,
    drilldown,
    forecast,
    logistic,
    monotone,
    multipliers,
    peers,
    rules,
    stability,
)
from slotlens.plans import sql_parts as sql
from slotlens.plans.preparation import FIRST_BUSINESS_DAY, LAST_BUSINESS_DAY
from slotlens.scratch import new_folder
from slotlens.sources.tables import read_appointments, read_events

TEST_PERIOD_START = date(2025, 6, 1)


def center_logistic_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of cancellation on technician utilization for each center."""
    return logistic.fit_center_logistic_models(read_appointments(spark, data_dir))


def separated_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate risk multipliers for center, type, channel and workload, each controlling for the other three."""
    return multipliers.fit_risk_factor_multipliers(read_appointments(spark, data_dir))


def risk_segment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily drill down, one filter at a time, to a high-cancellation segment with a sufficient sample size."""
    return drilldown.risk_segment_drilldown(read_appointments(spark, data_dir))


RISK_SEGMENT_DRILLDOWN_SQL = f"""
WITH RECURSIVE tagged AS (
    SELECT outcome_status, [['appointment_type', appointment_type], ['channel', channel],
                            ['service_center', service_center], ['utilization_bucket', utilization_bucket]] AS tags
    FROM {sql.APPOINTMENTS}
), path AS (
    SELECT 0 AS step, []::VARCHAR[][] AS chosen, count(*) AS n, {sql.EXACT_RATE} AS rate FROM tagged HAVING n > 0
    UNION ALL (
        SELECT step + 1, list_append(chosen, tag) AS next, count(*) AS next_n, {sql.EXACT_RATE} AS next_rate
        FROM path JOIN (SELECT *, unnest(tags) AS tag FROM tagged) ON list_has_all(tags, chosen)
        WHERE tag[2] IS NOT NULL
        GROUP BY step, chosen, tag, rate HAVING next_n >= 100 AND next_rate > rate
        ORDER BY next_rate DESC, next LIMIT 1))
SELECT step, chosen[-1][1] AS dimension, chosen[-1][2] AS value, n, rate AS cancellation_rate_pct FROM path"""


def monotone_risk_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of cancellation rate on utilization for each appointment type."""
    return monotone.fit_monotone_risk_curve(read_appointments(spark, data_dir))


# Max-min formula for isotonic regression: fit(x) = max over s <= x of min over e >= x of the pooled rate on [s, e].
MONOTONE_RISK_CURVE_SQL = f"""
WITH points AS (
    SELECT *, sum(n) OVER so_far AS all_n, sum(hits) OVER so_far AS all_hits
    FROM (SELECT appointment_type, floor(u)::INT AS x, count(*) AS n, {sql.CANCELLED_COUNT} AS hits
          FROM {sql.VALID_APPOINTMENTS} WHERE appointment_type IS NOT NULL GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY appointment_type ORDER BY x)
), spans AS (
    SELECT e.*, min((e.all_hits - s.all_hits + s.hits) / (e.all_n - s.all_n + s.n) * 100)
                OVER (PARTITION BY s.appointment_type, s.x ORDER BY e.x DESC) AS least_rate
    FROM points s JOIN points e ON e.appointment_type = s.appointment_type AND e.x >= s.x)
SELECT appointment_type, x AS utilization_point, n, hits / n * 100 AS observed_rate_pct,
       max(least_rate) AS fitted_rate_pct
FROM spans GROUP BY ALL"""


def cancellation_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a few interpretable rules on workload, type and channel that separate high- and low-risk appointments."""
    return rules.fit_risk_rules(read_appointments(spark, data_dir))


def center_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster centers into four peer groups by workload distribution."""
    return peers.cluster_peer_groups(read_appointments(spark, data_dir))


def center_workload_forecast(
    spark: SparkSession, data_dir: str, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Return day-ahead forecasts of appointment count and utilization per center, alongside the actuals."""
    appointments = read_appointments(spark, data_dir)
    return forecast.forecast_workload(
        appointments, FIRST_BUSINESS_DAY, test_start, LAST_BUSINESS_DAY
    ).forecasts


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Train and save a model of cancellation and reschedule probabilities, and score the test period's appointments."""
    return scoring.train_and_test(
        read_appointments(spark, data_dir), test_start, new_folder(spark, "model")
    ).scored


def score_open_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a risk score for each open booking, ranked within its center."""
    model = scoring.train_on_closed(read_appointments(spark, data_dir))
    return scoring.score_open_bookings(
        model, read_events(spark, data_dir), new_folder(spark, "scores")
    )


def riskiest_cell_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each (type, bucket) cell is the highest-risk cell across bootstrap resamples."""
    return stability.riskiest_cell_stability(read_appointments(spark, data_dir))


def center_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges between statistically significant change points in each center's cancellation rate."""
    return change_points.detect_rate_change_points(read_appointments(spark, data_dir))
