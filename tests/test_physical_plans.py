"""Tests for Spark physical plans: column pruning, predicate pushdown and partial aggregation before shuffles."""

import re
from types import SimpleNamespace

import pytest

from slotlens import scratch
from slotlens.plans import centers, dashboard, inbox, preparation, selections, workload
from slotlens.schema import CSV_FILES_SCHEMA, CSV_LINES_SCHEMA
from slotlens.sources.inbox import TableInbox, read_latest_files
from slotlens.sources.intake import HEADER_LINE, parse_header_layouts
from slotlens.sources.tables import read_table
from tests.builders import DEFAULT_TIMESTAMP, rows, write_parquet

# The JVM interprets methods larger than this many bytes of bytecode instead of JIT-compiling them.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query) -> str:
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_rate_query_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(dashboard.rate_by_center)
    assert "ReadSchema: struct<service_center:string,outcome_status:string>" in plan
    assert "partial_sum" in plan or "partial_count" in plan


def test_selection_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of(preparation.filter_appointments)
    ).group()
    assert all(
        f"In({column}" in pushed_filters
        for column in ("service_center", "appointment_type", "channel")
    )


def test_header_filter_is_pushed_down(plan_of):
    plan = plan_of(
        lambda spark, data_dir: parse_header_layouts(
            read_table(spark, data_dir, "csv_lines")
        )
    )
    assert "EqualTo(line_no,1)" in re.search(r"PushedFilters: .*", plan).group()


def test_pushed_filters_skip_lines_of_superseded_files(
    spark, tmp_path, configure, capsys
):
    files = [
        (file_id, "daily.csv" if file_id > 1 else "once.csv", DEFAULT_TIMESTAMP)
        for file_id in range(1, 51)
    ]
    write_parquet(tmp_path / "csv_files.parquet", CSV_FILES_SCHEMA, files)
    write_parquet(
        tmp_path / "csv_lines.parquet",
        CSV_LINES_SCHEMA,
        [(file_id, 1, HEADER_LINE) for file_id, _, _ in files],
    )
    configure({"spark.sql.maxMetadataStringLength": 1000})
    lines_df = read_latest_files(TableInbox.read(spark, str(tmp_path))).lines
    lines_df.explain("formatted")
    pushed_filters = re.search(r"PushedFilters: .*", capsys.readouterr().out).group()
    assert re.findall(r"OrEqual\(file_id,(\d+)\)", pushed_filters) == [
        "1",
        "1",
        "50",
        "50",
    ]
    assert sorted(rows(lines_df, "file_id")) == [(1,), (50,)]


@pytest.mark.parametrize(
    "query", [preparation.label_appointments, preparation.conform_bookings]
)
def test_narrow_transformations_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_riskiest_cell_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(dashboard.riskiest_cell)


def test_event_deduplication_uses_partial_window_limit_and_prunes_notes(plan_of):
    plan = plan_of(preparation.conform)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "desk_note" not in plan


@pytest.mark.parametrize(
    "query",
    [
        dashboard.dashboard_findings,
        selections.saved_filter_kpis,
        workload.booking_cap_sweep,
        workload.booking_cap_savings,
        centers.mix_adjusted_center_rates,
        inbox.csv_scan_typed,
    ],
)
def test_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(query))


def test_csv_parsing_codegen_stays_below_jit_limit(spark, small_data, capsys):
    parsed_df = inbox.csv_scan_typed(spark, small_data)
    parsed_df.collect()
    parsed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_data_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_folder(cluster_session, "sample").startswith(
        "hdfs:///shared/sample-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(make_stub_session(master, {}))
