"""Tests that validate each fitted model by its defining property or its accuracy on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotlens.jobs import scoring
from slotlens.models import logistic, monotone, multipliers, peers, proportional, rules
from slotlens.models.outcomes import OutcomeModel, build_training_examples
from slotlens.models.proportional import NotConvergedError, Tolerance
from slotlens.operators.statistics import FACTORS
from slotlens.plans import models as queries
from slotlens.schema import (
    APPOINTMENT_COLUMNS,
    BUCKET,
    CENTER,
    CHANNEL,
    DATE,
    OUTCOME,
    TYPE,
    UTILIZATION,
)
from slotlens.sources.tables import read_appointments
from tests.builders import (
    NAN,
    make_appointment,
    appointments,
    collect_multiset,
    make_event,
    events,
    group,
    rows,
)

JUNE_START = date(2025, 6, 1)


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assign_buckets(utilization: pd.Series) -> pd.Series:
    labels = np.array([None, "0-40", "40-60", "60-80", "80-100", None])
    return pd.Series(
        labels[np.searchsorted([0, 40, 60, 80, 100], utilization)], utilization.index
    )


def read_appointments_pdf(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/appointments.parquet")
    return pdf.assign(
        hit=pdf[OUTCOME] == "Cancelled", **{BUCKET: assign_buckets(pdf[UTILIZATION])}
    )


def assert_maximizes_likelihood(
    fit, utilization: np.ndarray, is_cancelled: np.ndarray
) -> None:
    """Assert that another Newton step on the unaggregated rows is near zero, as it is at the maximum."""
    prob_at_80 = fit.fitted_rate_at_80 / 100
    x = np.column_stack([np.ones(len(utilization)), (utilization - 80) / 10])
    prob = 1 / (
        1
        + np.exp(
            -x @ [np.log(prob_at_80 / (1 - prob_at_80)), np.log(fit.odds_ratio_per_10)]
        )
    )
    step = np.linalg.solve((x.T * prob * (1 - prob)) @ x, x.T @ (is_cancelled - prob))
    assert fit.n == len(utilization) and np.abs(step).max() < 1e-7


def test_logistic_fits_maximize_likelihood_per_center(spark, data_dir):
    appointments_pdf = read_appointments_pdf(data_dir)
    valid_pdf = appointments_pdf[appointments_pdf[UTILIZATION].between(0, 100)]
    pdf_by_center = {
        center: center_pdf
        for center, center_pdf in valid_pdf.groupby(CENTER)
        if len(center_pdf) >= 100
    }
    fits = queries.center_logistic_fits(spark, data_dir).collect()
    assert sorted(fit[CENTER] for fit in fits) == sorted(pdf_by_center)
    for fit in fits:
        assert_maximizes_likelihood(
            fit,
            pdf_by_center[fit[CENTER]][UTILIZATION].values,
            pdf_by_center[fit[CENTER]].hit.values,
        )


def test_logistic_fits_handle_steep_slopes_and_skip_unfittable_centers(spark):
    counts_by_center = {
        "steep": [(0, 200, 70.0), (1, 50, 79.9), (49, 50, 80.1), (200, 200, 90.0)],
        "overshoots": [(1, 2000, 10.0), (9, 10, 100.0)],
        "separated": [(0, 60, 20.0), (1, 2, 50.0), (60, 60, 90.0)],
        "never cancels": [(0, 60, 20.0), (0, 60, 90.0)],
        "one load": [(60, 120, 50.0)],
        "small": [(10, 49, 20.0), (20, 50, 90.0)],
    }
    source_df = appointments(
        spark,
        *(
            group(k, n, center=c, load=u)
            for c, counts in counts_by_center.items()
            for k, n, u in counts
        ),
    )
    appointments_pdf = source_df.toPandas()
    fits = logistic.fit_center_logistic_models(source_df).collect()
    assert sorted(fit[CENTER] for fit in fits) == ["overshoots", "steep"]
    for fit in fits:
        center_pdf = appointments_pdf[appointments_pdf[CENTER] == fit[CENTER]]
        assert_maximizes_likelihood(
            fit,
            center_pdf[UTILIZATION].values,
            (center_pdf[OUTCOME] == "Cancelled").values,
        )


def assert_reproduces_margins(
    result_pdf: pd.DataFrame, appointments_pdf: pd.DataFrame
) -> None:
    valid_pdf = appointments_pdf.dropna(subset=list(FACTORS)).assign(base="all")
    levels_by_factor = {
        name: factor_pdf.set_index("value").sort_index()
        for name, factor_pdf in result_pdf.groupby("dimension")
    }
    valid_pdf["risk"] = np.prod(
        [
            valid_pdf[name].map(levels_by_factor[name].multiplier)
            for name in (*FACTORS, "base")
        ],
        axis=0,
    )
    for name, levels in levels_by_factor.items():
        margins = valid_pdf.groupby(name).agg(
            n=("hit", "size"), cancelled_n=("hit", "sum"), fitted=("risk", "sum")
        )
        pd.testing.assert_frame_equal(
            levels[["n", "cancelled_n"]],
            margins[["n", "cancelled_n"]],
            check_names=False,
        )
        assert (
            (margins.fitted - margins.cancelled_n).abs()
            <= np.maximum(0.001 * margins.cancelled_n, 0.1)
        ).all()
        assert name == "base" or np.average(
            levels.multiplier, weights=levels.n
        ) == pytest.approx(1, abs=1e-9)
    assert (result_pdf.multiplier >= 0).all() and np.isfinite(
        result_pdf.multiplier
    ).all()


def test_multipliers_reproduce_marginal_cancellation_counts(spark, data_dir):
    assert_reproduces_margins(
        queries.separated_risk_factors(spark, data_dir).toPandas(),
        read_appointments_pdf(data_dir),
    )


def test_multipliers_match_between_default_and_large_data_plans(
    spark, request, medium_data
):
    def fit() -> pd.DataFrame:
        return (
            queries.separated_risk_factors(spark, medium_data)
            .orderBy("dimension", "value")
            .toPandas()
        )

    default_pdf = fit()
    request.getfixturevalue("as_if_large")
    assert_reproduces_margins(
        large_plan_pdf := fit(), read_appointments_pdf(medium_data)
    )
    pd.testing.assert_frame_equal(large_plan_pdf, default_pdf, rtol=1e-9)


def test_fits_raise_when_not_converged_within_max_passes(spark, small_data):
    source_df = read_appointments(spark, small_data)
    single_pass_tolerance = Tolerance(max_passes=1)
    with pytest.raises(NotConvergedError):
        multipliers.fit_risk_factor_multipliers(source_df, single_pass_tolerance)
    with pytest.raises(NotConvergedError):
        OutcomeModel.train(
            build_training_examples(source_df), tolerance=single_pass_tolerance
        )
    with pytest.raises(NotConvergedError):
        peers.cluster_peer_groups(source_df, max_passes=1)


def test_blended_updates_converge_in_few_passes(spark, medium_data):
    result_df = multipliers.fit_risk_factor_multipliers(
        read_appointments(spark, medium_data), Tolerance(max_passes=9)
    )
    assert_reproduces_margins(result_df.toPandas(), read_appointments_pdf(medium_data))


@pytest.mark.parametrize(
    "pace",
    [proportional._PACE, 5],
    ids=["blended", "in short steps after overshooting"],
)
def test_multipliers_recover_known_effects(spark, monkeypatch, pace):
    monkeypatch.setattr(proportional, "_PACE", pace)
    cells = [
        ("A", "x", 10, 100),
        ("A", "y", 60, 200),
        ("B", "x", 40, 200),
        ("B", "y", 60, 100),
        ("B", "z", 0, 5),
    ]
    source_df = appointments(
        spark,
        *(
            group(k, n, center=center, kind=appointment_type)
            for center, appointment_type, k, n in cells
        ),
    )
    fitted = dict(
        rows(multipliers.fit_risk_factor_multipliers(source_df), "value", "multiplier")
    )
    assert [
        fitted["B"] / fitted["A"],
        fitted["y"] / fitted["x"],
        fitted["z"],
    ] == pytest.approx([2, 3, 0], rel=0.01)


def test_multipliers_stay_neutral_without_cancellations(spark):
    fitted = dict(
        rows(
            multipliers.fit_risk_factor_multipliers(appointments(spark, group(0, 5))),
            "dimension",
            "multiplier",
        )
    )
    assert fitted == {"base": 0, **dict.fromkeys(FACTORS, 1)}


def test_monotone_curve_pools_only_where_rate_decreases(spark):
    counts = [(1, 10, 10.0), (6, 10, 20.9), (2, 30, 30.0), (9, 10, 100.0)]
    curve_df = monotone.fit_monotone_risk_curve(
        appointments(
            spark, *(group(k, n, load=utilization) for k, n, utilization in counts)
        )
    )
    assert rows(curve_df, "utilization_point", "fitted_rate_pct") == [
        (10, 10),
        (20, 20),
        (30, 20),
        (100, 90),
    ]


def impurity(n: pd.Series, cancelled_n: pd.Series) -> float:
    return (cancelled_n * (n - cancelled_n) / n).sum()


def test_rules_cover_each_appointment_once_with_lower_impurity_than_buckets(
    spark, data_dir
):
    valid_pdf = read_appointments_pdf(data_dir).dropna(subset=[TYPE, CHANNEL, BUCKET])
    rules_pdf = rules.fit_risk_rules(read_appointments(spark, data_dir)).toPandas()
    rule_masks = [
        valid_pdf[UTILIZATION].between(rule.low, rule.high, inclusive="right")
        & valid_pdf[TYPE].isin(rule.appointment_types)
        & valid_pdf[CHANNEL].isin(rule.channels)
        for rule in rules_pdf.itertuples()
    ]
    assert (np.sum(rule_masks, axis=0) == 1).all()
    assert [(mask.sum(), valid_pdf.hit[mask].sum()) for mask in rule_masks] == list(
        zip(rules_pdf.n, rules_pdf.cancelled_n)
    )
    assert list(rules_pdf.rule_no) == list(range(1, 9)) and rules_pdf.n.min() >= 100
    assert (rules_pdf.cancelled_n / rules_pdf.n).is_monotonic_decreasing
    cancelled_by_bucket = valid_pdf.groupby(BUCKET).hit
    assert impurity(rules_pdf.n, rules_pdf.cancelled_n) < 0.99 * impurity(
        cancelled_by_bucket.size(), cancelled_by_bucket.sum()
    )


def test_rules_separate_rare_types_at_high_cardinality(spark, as_if_large):
    common_type_rows = [group(30, 150, kind=f"common {i}") for i in range(110)]
    source_df = appointments(
        spark,
        *common_type_rows,
        group(100, 100, kind="always"),
        group(0, 100, kind="never"),
    )
    first, middle, last = rules.fit_risk_rules(source_df).collect()
    assert (first.appointment_types, last.appointment_types) == (["always"], ["never"])
    assert (len(middle.appointment_types), middle.n, middle.cancelled_n) == (
        110,
        16_500,
        3300,
    )


def test_too_few_appointments_produce_single_rule(spark):
    source_df = appointments(
        spark, group(9, 9, kind="b", load=99.0), group(0, 9, kind="a", load=1.0)
    )
    assert rows(rules.fit_risk_rules(source_df)) == [
        (1, 0, 100, ["a", "b"], ["Desk"], 18, 9)
    ]


def test_peer_groups_have_low_inertia_and_report_distance_to_centroid(
    spark, medium_data
):
    appointments_pdf = read_appointments_pdf(medium_data)
    appointments_pdf = appointments_pdf[appointments_pdf[UTILIZATION].between(0, 100)]
    counts = pd.crosstab(
        appointments_pdf[CENTER],
        np.ceil(appointments_pdf[UTILIZATION] / 10).clip(lower=1),
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 100]

    clusters_pdf = (
        queries.center_workload_clusters(spark, medium_data)
        .toPandas()
        .set_index(CENTER)
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(profiles.index) and set(
        clusters_pdf.peer_group
    ) == {1, 2, 3, 4}
    centroid_offsets = profiles - profiles.groupby(clusters_pdf.peer_group).transform(
        "mean"
    )
    np.testing.assert_allclose(
        clusters_pdf.distance, np.linalg.norm(centroid_offsets, axis=1), atol=1e-9
    )
    assert (clusters_pdf.distance**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_identical_profiles_share_peer_group_even_if_other_groups_are_empty(spark):
    center_specs = [
        ("a", 100, 5.0),
        ("b", 300, 0.0),
        ("c", 100, 95.0),
        ("thin", 99, 50.0),
        (None, 100, 50.0),
        ("d", 100, NAN),
    ]
    source_df = appointments(
        spark,
        *(
            group(0, n, center=center, load=utilization)
            for center, n, utilization in center_specs
        ),
    )
    group_by_center = dict(
        rows(peers.cluster_peer_groups(source_df), CENTER, "peer_group")
    )
    assert (
        set(group_by_center) == {"a", "b", "c"}
        and group_by_center["a"] == group_by_center["b"] != group_by_center["c"]
    )


def test_outcome_model_outperforms_baseline_on_holdout_period(
    spark, medium_data, tmp_path
):
    source_df = read_appointments(spark, medium_data)
    backtest = scoring.train_and_test(source_df, JUNE_START, str(tmp_path))
    scored_pdf = backtest.scored.toPandas()
    appointments_pdf = read_appointments_pdf(medium_data).dropna(subset=[DATE])
    is_cancelled = scored_pdf[OUTCOME] == "Cancelled"

    def log_loss(prob) -> float:
        return -np.log(np.where(is_cancelled, prob, 1 - prob)).mean()

    assert len(scored_pdf) == (appointments_pdf[DATE] >= JUNE_START).sum()
    assert backtest.log_loss == pytest.approx(log_loss(scored_pdf.p_cancelled))
    assert backtest.baseline_log_loss == pytest.approx(
        log_loss(appointments_pdf.hit[appointments_pdf[DATE] < JUNE_START].mean())
    )
    assert backtest.log_loss < 0.985 * backtest.baseline_log_loss
    assert scored_pdf.p_cancelled.mean() == pytest.approx(is_cancelled.mean(), abs=0.04)
    assert scored_pdf.p_rescheduled.mean() == pytest.approx(
        (scored_pdf[OUTCOME] == "Rescheduled").mean(), abs=0.04
    )

    reloaded_model = OutcomeModel.load(spark, str(tmp_path))
    assert collect_multiset(
        reloaded_model.score(backtest.scored.select(*APPOINTMENT_COLUMNS))
    ) == collect_multiset(backtest.scored)


def test_outcome_model_separates_center_and_utilization_effects_at_high_cardinality(
    spark,
):
    """Odd-numbered centers have triple the cancellation rate of even ones; high utilization doubles both rates."""
    cells_df = spark.range(40_000).selectExpr(
        f"string(id div 2) AS {CENTER}",
        f"'Check' AS {TYPE}",
        f"'Desk' AS {CHANNEL}",
        f"if(id % 2 = 0, 30D, 90D) AS {UTILIZATION}",
        f"string(NULL) AS {OUTCOME}",
        "0.05D * if(id % 2 = 0, 1, 2) * if(id % 4 < 2, 1, 3) AS planted",
    )
    count_columns = {
        "n": F.lit(10_000),
        "cancelled_n": F.rint(10_000 * F.col("planted")),
        "rescheduled_n": F.lit(1000),
    }
    model = OutcomeModel.train(
        build_training_examples(cells_df, F.col("planted")).withColumns(count_columns)
    )
    scored_pdf = model.score(cells_df).toPandas()
    np.testing.assert_allclose(scored_pdf.p_cancelled, scored_pdf.planted, rtol=0.06)


def test_holdout_outcomes_do_not_leak_into_training(spark, odd_data, tmp_path):
    source_df = read_appointments(spark, odd_data)
    altered_df = source_df.withColumn(
        OUTCOME, F.when(F.col(DATE) < JUNE_START, F.col(OUTCOME)).otherwise("Cancelled")
    )
    original_scores = queries.cancellation_risk_model(spark, odd_data).toPandas()
    altered_scores = scoring.train_and_test(
        altered_df, JUNE_START, str(tmp_path)
    ).scored.toPandas()
    np.testing.assert_allclose(
        original_scores.p_cancelled, altered_scores.p_cancelled, rtol=1e-9
    )
    assert (original_scores.p_cancelled > 0).all() and (
        original_scores.p_rescheduled > 0
    ).all()
    assert (original_scores.p_cancelled + original_scores.p_rescheduled < 1).all()


def test_open_booking_scores_match_historical_rates_and_are_ranked_per_center(
    spark, medium_data
):
    events_pdf = pd.read_parquet(f"{medium_data}/booking_events.parquet").sort_values(
        ["changed_at", "event_id"]
    )
    latest_pdf = events_pdf.drop_duplicates("booking_id", keep="last").set_index(
        "booking_id"
    )
    scores_pdf = (
        queries.score_open_bookings(spark, medium_data)
        .toPandas()
        .set_index("booking_id")
    )
    assert sorted(scores_pdf.index) == sorted(
        latest_pdf.index[latest_pdf[OUTCOME].isna()]
    )

    ranked_pdf = scores_pdf.sort_values(
        ["p_fall_through", "booking_id"], ascending=[False, True]
    )
    assert (
        ranked_pdf.groupby(CENTER, dropna=False).cumcount() + 1
        == ranked_pdf.center_position
    ).all()

    history_pdf = read_appointments_pdf(medium_data).dropna(subset=[OUTCOME])
    historical_rates = (
        history_pdf[OUTCOME]
        .isin(["Cancelled", "Rescheduled"])
        .groupby(history_pdf[BUCKET])
        .mean()
    )
    scores_by_bucket = scores_pdf.p_fall_through.groupby(
        assign_buckets(latest_pdf.utilization_raw.clip(0, 100))
    )
    mean_scores = scores_by_bucket.mean()[scores_by_bucket.size() >= 50]
    assert len(mean_scores) >= 2 and mean_scores.is_monotonic_increasing
    assert (mean_scores - historical_rates[mean_scores.index]).abs().max() < 0.06


def test_unseen_values_and_outcomes_get_nonzero_probability(spark, tmp_path):
    model = scoring.train_on_closed(
        appointments(spark, group(0, 50), [make_appointment(outcome=None)])
    )
    events_df = events(
        spark,
        make_event(1, 1, center="New", kind=None, load=NAN),
        make_event(2, 2, center=None, load=500.0),
    )
    scores = scoring.score_open_bookings(model, events_df, str(tmp_path)).collect()
    assert len(scores) == 2 and all(
        0 < row.p_fall_through < 1 and row.center_position == 1 for row in scores
    )
