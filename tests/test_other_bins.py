"""Tests that counts retain their bin definitions, so custom bins are labelled correctly and mismatches are rejected."""

import pytest

from slotlens.functions.binning import Bins
from slotlens.jobs.dashboard import refresh_from_summary
from slotlens.operators import centers, matrix, rates, statistics, workload
from slotlens.operators.counts import add_count_columns, summarize
from slotlens.operators.prepare import Selection
from slotlens.schema import BUCKET
from slotlens.sources.stored import VersionedTable
from tests.builders import appointments, group, rows

TWO_BINS = Bins.between((0, 50, 100))


@pytest.fixture
def source(spark):
    return appointments(spark, group(20, 200, load=45.0), group(80, 200, load=95.0))


@pytest.fixture
def counts(spark, source, tmp_path):
    table = VersionedTable(spark, tmp_path / "summary")
    table.replace(
        summarize(
            add_count_columns(
                source, buckets=TWO_BINS, bands=Bins.equal_width(width=25)
            )
        )
    )
    return table.read()


def test_operators_use_bin_labels_from_counts(counts):
    bucket_operators = (
        matrix.reliable_cells,
        matrix.heatmap_cells,
        rates.rate_by_bucket,
        rates.rate_subtotals,
    )
    for operator in (
        *bucket_operators,
        centers.top_risk_cells,
        statistics.factor_counts,
    ):
        assert set(rows(operator(counts), BUCKET)) - {(None,)} == {
            ("0-50",),
            ("50-100",),
        }
    assert rows(matrix.riskiest_cell(counts), BUCKET) == [("50-100",)]
    assert rows(workload.workload_effect(counts), "low_bucket", "high_bucket") == [
        ("0-50", "50-100")
    ]
    assert rows(rates.fraction_by_bucket(counts), BUCKET) == [("0-50%",), ("50-100%",)]
    assert rows(matrix.count_pivot(counts), "b_0_50", "b_50_100") == [(200, 200)]


def test_dashboard_and_findings_use_bin_labels_from_counts(counts, tmp_path):
    snapshot = refresh_from_summary(counts, Selection(), str(tmp_path / "dashboard"))
    assert rows(snapshot.panel("trend"), "label") == [("25-50%",), ("75-100%",)]
    assert rows(
        snapshot.panel("findings").filter("kind = 'workload_effect'"), "text"
    ) == [
        (
            "10.0% of appointments are cancelled at 0-50% utilization, rising to 40.0% at 50-100%.",
        )
    ]


def test_operators_reject_bins_that_do_not_match_counts(source):
    for operator in (matrix.count_pivot, matrix.rate_pivot, rates.rate_by_bucket):
        with pytest.raises(ValueError, match="count the appointments again"):
            operator(summarize(source), buckets=TWO_BINS)
    with pytest.raises(ValueError, match="count the appointments again"):
        rates.rate_trend(summarize(source), bands=TWO_BINS)
