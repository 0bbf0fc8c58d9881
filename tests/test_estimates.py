import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotlens.jobs.publish import PARQUET_ROW_ID, publish_sample
from slotlens.operators import estimates
from slotlens.plans import estimates as queries
from slotlens.schema import CENTER, OUTCOME, TYPE, UTILIZATION
from slotlens.sources.stored import VersionedTable
from slotlens.sources.tables import read_appointments
from tests.builders import (
    appointments,
    collect_multiset,
    make_event,
    events,
    group,
    rows,
)


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    appointments_pdf = pd.read_parquet(f"{data_dir}/appointments.parquet")
    utilization_by_center = dict(
        list(
            appointments_pdf[appointments_pdf[UTILIZATION].between(0, 100)].groupby(
                CENTER
            )[UTILIZATION]
        )
    )
    result = rows(queries.approx_utilization_quantiles(spark, data_dir))
    assert {center: n for center, n, *_ in result} == {
        center: len(values) for center, values in utilization_by_center.items()
    }
    for center, n, *quantiles in result:
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (utilization_by_center[center] == estimate).any()
            assert (utilization_by_center[center] < estimate).sum() <= (
                q + 0.01
            ) * n + 1
            assert (utilization_by_center[center] <= estimate).sum() >= (
                q - 0.01
            ) * n - 1


def test_approx_distinct_bookings_are_close_to_exact_counts(spark, data_dir):
    events_pdf = pd.read_parquet(f"{data_dir}/booking_events.parquet")
    groups = {None: events_pdf, **dict(list(events_pdf.groupby(CENTER)))}
    result = rows(queries.approx_distinct_bookings(spark, data_dir))
    assert len(result) == len(groups)
    for center, booking_n, cancelled_n in result:
        booking_ids = groups[center].booking_id
        is_cancelled = groups[center][OUTCOME] == "Cancelled"
        assert booking_n == pytest.approx(booking_ids.nunique(), rel=0.05, abs=2)
        assert cancelled_n == pytest.approx(
            booking_ids[is_cancelled].nunique(), rel=0.05, abs=2
        )


def test_moved_booking_counts_at_both_centers_but_once_in_total(spark):
    moved_events = [
        make_event(1, 1, center="A"),
        make_event(2, 1, center="B", outcome="Cancelled"),
    ]
    events_df = events(
        spark, *moved_events, *moved_events, make_event(3, 2, center=None)
    )
    assert set(rows(estimates.estimate_distinct_bookings(events_df))) == {
        ("A", 1, 0),
        ("B", 1, 1),
        (None, 2, 1),
    }


def test_preview_is_exact_for_small_cells_and_approximate_for_large_cells(
    spark, data_dir
):
    appointments_pdf = pd.read_parquet(f"{data_dir}/appointments.parquet")
    bucket = pd.cut(appointments_pdf[UTILIZATION], [0, 40, 60, 80, 100]).map(
        lambda b: f"{b.left}-{b.right}", na_action="ignore"
    )
    cells = dict(
        list(
            (appointments_pdf[OUTCOME] == "Cancelled").groupby(
                [appointments_pdf[TYPE], bucket.astype(object)]
            )
        )
    )
    result = rows(queries.sampled_rate_preview(spark, data_dir))
    assert len(result) == len(cells)
    for appointment_type, bucket_label, n, sample_n, rate in result:
        is_cancelled = cells[appointment_type, bucket_label]
        assert (n, sample_n) == (len(is_cancelled), min(len(is_cancelled), 2000))
        assert rate == pytest.approx(
            100 * is_cancelled.mean(), abs=6 if n > 2000 else 1e-9
        )


def test_published_sample_fills_each_stratum_and_weights_sum_to_population(
    spark, odd_data, tmp_path
):
    publish_sample(read_appointments(spark, odd_data), str(tmp_path), per_cell=20)
    strata = (
        VersionedTable(spark, tmp_path).read().groupBy(TYPE, "utilization_bucket", "n")
    )
    for _, _, n, sample_n, total_weight in strata.agg(
        F.count("*"), F.sum("weight")
    ).collect():
        assert sample_n == min(n, 20) and total_weight == pytest.approx(n)


def test_sample_depends_only_on_seed(spark, odd_data, request):
    def collect_sample(**options):
        return collect_multiset(
            estimates.stratified_sample(
                read_appointments(spark, odd_data), PARQUET_ROW_ID, 20, **options
            )
        )

    baseline = collect_sample(seed=1)
    assert collect_sample(seed=2) != baseline
    request.getfixturevalue("as_if_large")
    assert collect_sample(seed=1, spare=0) == baseline


def test_estimated_rates_are_independent_of_file_layout(spark, odd_data, tmp_path):
    source_df = read_appointments(spark, odd_data)
    source_df.repartition(3).write.parquet(str(tmp_path / "appointments.parquet"))
    original_rates, repartitioned_rates = (
        collect_multiset(
            estimates.estimate_rates_from_sample(
                estimates.stratified_sample(df, PARQUET_ROW_ID, per_cell=20)
            )
        )
        for df in (source_df, read_appointments(spark, str(tmp_path)))
    )
    assert original_rates == repartitioned_rates


def test_estimate_mean_and_standard_error_match_simple_random_sampling(spark):
    cells = (group(30, 100, kind=f"type {i}") for i in range(400))
    source_df = appointments(spark, *cells).withColumn(
        "id", F.monotonically_increasing_id()
    )
    rates = (
        estimates.estimate_rates_from_sample(
            estimates.stratified_sample(source_df, ["id"], 50)
        )
        .toPandas()
        .estimated_rate_pct
    )
    standard_error = 100 * np.sqrt(0.3 * 0.7 / 50 * (100 - 50) / (100 - 1))
    assert rates.mean() == pytest.approx(30, abs=4 * standard_error / np.sqrt(400))
    assert rates.std() == pytest.approx(standard_error, rel=0.15)


def test_duplicate_appointments_are_sampled_independently(spark, odd_data):
    cell_filter = (
        (F.col(TYPE) == "Seasonal Wheel Swap")
        & (F.col(UTILIZATION) > 60)
        & (F.col(UTILIZATION) <= 80)
    )
    duplicate_share = F.avg((F.col(UTILIZATION) == 80).cast("int"))
    source_df = read_appointments(spark, odd_data)
    sample_df = estimates.stratified_sample(source_df, PARQUET_ROW_ID, per_cell=400)
    true_share, sample_share = (
        df.where(cell_filter).agg(duplicate_share).first()[0]
        for df in (source_df, sample_df)
    )
    assert abs(sample_share - true_share) < 4 * np.sqrt(
        true_share * (1 - true_share) / 400
    )
