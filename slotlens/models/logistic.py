"""Per-center logistic regressions of cancellation on utilization, fitted in parallel.

Newton's method needs only six sums per center and iteration. Spark aggregates them over distinct (center, utilization)
pairs, so a center's rows never have to be gathered in one task. Converged centers are excluded from later iterations,
and their data points are pruned whenever that at least halves the number of centers to scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.operators.counts import (
    MIN_BUCKET_N,
    tally_non_null,
    filter_valid_utilization,
)
from slotlens.operators.joins import Lookup
from slotlens.schema import CENTER, UTILIZATION
from slotlens.scratch import materialize

# Step size limit, in log odds across a center's utilization range. Once the slope exceeds it, a step may at most
# double the slope.
_FIRST_STEP_LIMIT = 8.0


def fit_center_logistic_models(
    appointments: DataFrame,
    min_n: int = MIN_BUCKET_N,
    tolerance: float = 1e-5,
    max_passes: int = 200,
) -> DataFrame:
    """Return each center's maximum likelihood odds ratio per 10 utilization points and fitted rate at 80% utilization.

    A center needs at least `min_n` appointments, and its cancelled and non-cancelled appointments must overlap in
    utilization, because no finite estimate exists under separation. A fit converges when its step size falls below
    `tolerance`, which leaves an error of about `tolerance` squared.
    """
    points = materialize(
        tally_non_null(
            filter_valid_utilization(appointments), CENTER, UTILIZATION
        ).select(
            CENTER,
            UTILIZATION,
            F.col("n").alias("trials"),
            F.col("cancelled_n").alias("hits"),
        )
    )
    state = _initialize_fit_state(points, min_n)
    converged_dfs = []
    aggregations = _likelihood_sums()
    state_updates = _next_newton_state(tolerance)
    stored_center_count = 0
    for _ in range(max_passes):
        fits = Lookup(state, [CENTER], open=F.count_if(~F.col("converged")))
        converged_dfs.append(fits.table.filter("converged"))
        if not fits.metrics["open"]:
            return reduce(DataFrame.unionByName, converged_dfs).select(
                CENTER,
                "n",
                F.exp(10 * F.col("slope") / F.col("span")).alias("odds_ratio_per_10"),
                (
                    100
                    * _sigmoid(
                        F.col("level") + F.col("slope") * _scale_utilization(F.lit(80))
                    )
                ).alias("fitted_rate_at_80"),
            )
        stored_center_count = max(stored_center_count, fits.metrics["rows"])
        if 2 * fits.metrics["open"] <= stored_center_count:
            points = materialize(
                fits.join(points).filter(~F.col("converged")).select(*points.columns)
            )
            stored_center_count = fits.metrics["open"]
        active_points = fits.join(points).filter(~F.col("converged"))
        state = (
            active_points.groupBy(*state.columns)
            .agg(*aggregations)
            .withColumns(state_updates)
            .select(*state.columns)
        )
    raise RuntimeError(
        f"{fits.metrics['open']} centers did not converge in {max_passes} passes"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _scale_utilization(utilization: Column) -> Column:
    """Normalize utilization by the center's mean and range, giving the `x` in the log odds `level + slope * x`."""
    return (utilization - F.col("mean")) / F.col("span")


def _damping_factor(step_size: Column, slope: Column) -> Column:
    """Return the fraction of a Newton step to take. A full step can saturate all probabilities and stall the fit."""
    max_step = F.greatest(F.abs(slope), F.lit(_FIRST_STEP_LIMIT))
    return max_step / F.greatest(step_size, max_step)


def _initialize_fit_state(points: DataFrame, min_n: int) -> DataFrame:
    """Return the initial state of each eligible center, one Newton step from its intercept-only model."""
    utilization = F.col(UTILIZATION)
    trials = F.col("trials")
    cancellations = F.col("hits")
    cancelled = F.when(cancellations > 0, utilization)
    not_cancelled = F.when(cancellations < trials, utilization)
    base_rate = F.col("share")
    variance = F.col("mean_square") - F.col("mean") ** 2
    step = F.try_divide(
        (F.col("cancelled_mean") - F.col("mean")) * F.col("span"),
        (1 - base_rate) * variance,
    )
    slope = F.when(
        variance > 0, step * _damping_factor(F.abs(step), F.lit(0.0))
    ).otherwise(0.0)
    return (
        points.groupBy(CENTER)
        .agg(
            F.sum(trials).alias("n"),
            (F.sum(cancellations) / F.sum(trials)).alias("share"),
            (F.sum(trials * utilization) / F.sum(trials)).alias("mean"),
            (F.sum(trials * utilization * utilization) / F.sum(trials)).alias(
                "mean_square"
            ),
            F.try_divide(
                F.sum(cancellations * utilization), F.sum(cancellations)
            ).alias("cancelled_mean"),
            (F.max(utilization) - F.min(utilization)).alias("span"),
            (
                (F.min(cancelled) < F.max(not_cancelled))
                & (F.min(not_cancelled) < F.max(cancelled))
            ).alias("overlaps"),
        )
        .filter((F.col("n") >= min_n) & F.col("overlaps"))
        .select(
            CENTER,
            "n",
            "mean",
            "span",
            F.log(base_rate / (1 - base_rate)).alias("level"),
            slope.alias("slope"),
            F.lit(0.0).alias("level_step"),
            slope.alias("slope_step"),
            (
                -F.col("n")
                * (base_rate * F.log(base_rate) + (1 - base_rate) * F.log1p(-base_rate))
            ).alias("best_loss"),
            F.lit(False).alias("converged"),
        )
    )


def _likelihood_sums() -> list[Column]:
    """Return aggregates for the negative log-likelihood, its negated gradient (`r`, `rx`) and Hessian (`w`, `wx`, `wxx`)."""
    x = _scale_utilization(F.col(UTILIZATION))
    trials = F.col("trials")
    cancellations = F.col("hits")
    log_odds = F.col("level") + F.col("slope") * x
    # Compute q = 1 - p with its own sigmoid, since subtracting from 1 would lose all precision on a steep curve.
    non_cancellations = trials - cancellations
    p = _sigmoid(log_odds)
    q = _sigmoid(-log_odds)
    residual = cancellations * q - non_cancellations * p
    weight = trials * p * q
    misclassified_n = F.when(log_odds > 0, non_cancellations).otherwise(cancellations)
    return [
        F.sum(
            misclassified_n * F.abs(log_odds)
            + trials * F.log1p(F.exp(-F.abs(log_odds)))
        ).alias("loss"),
        F.sum(residual).alias("r"),
        F.sum(residual * x).alias("rx"),
        F.sum(weight).alias("w"),
        F.sum(weight * x).alias("wx"),
        F.sum(weight * x * x).alias("wxx"),
    ]


def _next_newton_state(tolerance: float) -> dict[str, Column]:
    """Return column updates that take the next Newton step, or backtrack by half of the last if it worsened the fit."""
    r, rx, w, wx, wxx = (F.col(name) for name in ("r", "rx", "w", "wx", "wxx"))
    determinant = w * wxx - wx * wx
    numerators = {"level": wxx * r - wx * rx, "slope": w * rx - wx * r}
    newton_steps = {
        name: F.try_divide(numerator, determinant)
        for name, numerator in numerators.items()
    }
    step_size = F.abs(newton_steps["level"]) + F.abs(newton_steps["slope"])
    is_accepted = (F.col("loss") <= F.col("best_loss") * (1 + 1e-10)) & (
        determinant > 0
    )
    updates = {
        "best_loss": F.when(is_accepted, F.col("loss")).otherwise(F.col("best_loss")),
        "converged": F.when(is_accepted, step_size < tolerance).otherwise(False),
    }
    for name, full_step in newton_steps.items():
        step = full_step * _damping_factor(step_size, F.col("slope"))
        half_step = F.col(f"{name}_step") / 2
        updates[name] = F.col(name) + F.when(is_accepted, step).otherwise(-half_step)
        updates[f"{name}_step"] = F.when(is_accepted, step).otherwise(half_step)
    return updates
