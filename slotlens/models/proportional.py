"""Iterative proportional fitting of multiplicative count models, with factors of any cardinality.

The fitted probability of an outcome is a base share times one multiplier per factor. The multipliers are stored in a
table. Each iteration joins them to the cells, sums the fitted counts by level, and updates all multipliers so that the
fitted counts approach the actual counts. Only a few aggregate metrics are collected to the driver.

Fitting starts with Anderson acceleration (Anderson, 1965): each factor proposes an update that corrects most of its
error, and the last few proposals are combined to minimize the residual. This usually converges in a few iterations. If
an iteration increases the error, fitting falls back to the damped steps of generalized iterative scaling, which do not
overshoot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens import settings
from slotlens.operators.joins import Lookup

LEVEL = "level"

# Lags of the previous iterations whose proposals and residuals are retained.
_AGES = (1, 2, 3)
# Step size: the fraction of a factor's error that each proposal corrects.
_PACE = 0.75


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit, instead of returning a model less accurate than requested."""


@dataclass(frozen=True)
class Tolerance:
    """Allowed difference between a level's fitted and actual counts: the larger of a relative and an absolute bound."""

    relative: float = 0.0008
    absolute: float = 0.08
    max_passes: int = 1000


def level_key(factor: str) -> Column:
    """Return the join key into the levels table for the row's value of `factor`. Null is its own level."""
    return F.xxhash64(F.lit(factor), F.isnull(factor), factor)


def fit_multipliers(
    cells: DataFrame,
    factors: Sequence[str],
    shares: Mapping[str, float],
    tolerance: Tolerance,
    prior: float = 0.0,
) -> Lookup:
    """Fit the model and return one row per `level` with `dimension`, `value`, `n`, `<outcome>_n` and `<outcome>_multiplier`.

    `cells` is scanned on every iteration. It must contain the factor columns, `n`, and `<outcome>_n` for each outcome
    with a base share in `shares`. `prior` is a pseudocount of outcomes added to every level at the base share, which
    shrinks the multipliers of rare levels towards 1.
    """
    count_cols = ["n", *(f"{outcome}_n" for outcome in shares)]
    level_structs = (
        F.struct(level_key(name), F.lit(name), F.col(name).cast("string"))
        for name in factors
    )
    level_array = F.array(
        *(
            level.cast(f"struct<{LEVEL} long, dimension string, value string>")
            for level in level_structs
        )
    )
    state = (
        cells.select(F.inline(level_array), *count_cols)
        .groupBy(LEVEL, "dimension", "value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    for outcome, share in shares.items():
        initial_values = {
            "multiplier": F.lit(1.0),
            "last_step": F.lit(1.0),
            "fitted": F.col("n") * share,
        }
        initial_values |= {
            f"{name}_{lag}": F.lit(1.0)
            for name in ("proposal", "residual")
            for lag in _AGES
        }
        state = state.withColumns(
            {f"{outcome}_{name}": column for name, column in initial_values.items()}
        )

    members = cells.select("n", *(level_key(name).alias(name) for name in factors))
    metrics = _convergence_metrics(factors, shares, tolerance, prior)
    best, gram_matrix, damped_steps = None, np.zeros((0, 0)), 0
    for _ in range(tolerance.max_passes):
        levels = Lookup(state, [LEVEL], as_table=True, **metrics)
        if not levels.metrics["misfits"]:
            return levels
        if not damped_steps and (
            best is None or levels.metrics["product_0"] < best.metrics["product_0"]
        ):
            best, gram_matrix = levels, np.pad(
                gram_matrix[: len(_AGES), : len(_AGES)], (1, 0)
            )
            gram_matrix[0] = gram_matrix[:, 0] = [
                levels.metrics[f"product_{lag}"] for lag in range(len(gram_matrix))
            ]
            updates = [
                _accelerated_update(outcome, levels, gram_matrix, prior, len(factors))
                for outcome in shares
            ]
        else:
            levels = levels if damped_steps else best
            updates = [
                _damped_update(outcome, damped_steps, prior, len(factors))
                for outcome in shares
            ]
            damped_steps += 1
        state = _apply_updates(
            members,
            levels,
            {name: column for update in updates for name, column in update.items()},
            shares,
        )
    raise NotConvergedError(
        f"{levels.metrics['misfits']} multipliers did not settle in {tolerance.max_passes} passes"
    )


def _actual_and_fitted(outcome: str, prior: float) -> tuple[Column, Column]:
    return F.col(f"{outcome}_n") + prior, F.col(f"{outcome}_fitted") + prior * F.col(
        f"{outcome}_multiplier"
    )


def _convergence_metrics(
    factors: Sequence[str],
    shares: Mapping[str, float],
    tolerance: Tolerance,
    prior: float,
) -> dict[str, Column]:
    """Return aggregates for the number of multipliers outside tolerance (`misfits`), the inner `product` of the current
    residuals with those at each lag, each outcome's actual-to-fitted `ratio`, and each factor's cardinality (`values`).
    """
    metrics = dict.fromkeys(["misfits", *(f"product_{lag}" for lag in (0, *_AGES))], 0)
    for outcome in shares:
        actual, fitted = _actual_and_fitted(outcome, prior)
        max_error = F.greatest(tolerance.relative * actual, F.lit(tolerance.absolute))
        metrics["misfits"] += F.count_if(F.abs(fitted - actual) > max_error)
        residuals = _residuals(outcome, prior)
        for lag, residual in enumerate(residuals):
            metrics[f"product_{lag}"] += F.sum(residuals[0] * residual)
        metrics[f"{outcome}_ratio"] = F.try_divide(F.sum(actual), F.sum(fitted))
    return metrics | {
        f"{name}_values": F.count_if(F.col("dimension") == name) for name in factors
    }


def _ratio(outcome: str, prior: float) -> Column:
    return F.coalesce(F.try_divide(*_actual_and_fitted(outcome, prior)), F.lit(1.0))


def _residuals(outcome: str, prior: float) -> list[Column]:
    """Return the current standardized residual, followed by the residual at each lag in `_AGES`."""
    actual, fitted = _actual_and_fitted(outcome, prior)
    return [
        (actual - fitted) / F.sqrt(actual + 1),
        *(F.col(f"{outcome}_residual_{lag}") for lag in _AGES),
    ]


def _accelerated_update(
    outcome: str,
    levels: Lookup,
    gram_matrix: np.ndarray,
    prior: float,
    num_factors: int,
) -> dict[str, Column]:
    """Update to the weighted geometric mean of recent proposals. `gram_matrix` holds their residuals' inner products."""
    # The error in the grand total appears in every factor, so split its correction evenly across them.
    total_adjustment = (levels.metrics[f"{outcome}_ratio"] or 1.0) ** (
        1 / num_factors - _PACE
    )
    latest_proposal = (
        F.col(f"{outcome}_multiplier")
        * _ratio(outcome, prior) ** _PACE
        * total_adjustment
    )
    proposals = [
        latest_proposal,
        *(F.col(f"{outcome}_proposal_{lag}") for lag in _AGES),
    ]
    weights = np.linalg.solve(
        gram_matrix + 1e-6 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    weighted_logs = (
        weight * F.log(proposal)
        for weight, proposal in zip((weights / weights.sum()).tolist(), proposals)
    )
    return {
        f"{outcome}_multiplier": F.coalesce(F.exp(sum(weighted_logs)), F.lit(0.0)),
        **{
            f"{outcome}_proposal_{lag}": proposal
            for lag, proposal in zip(_AGES, proposals)
        },
        **{
            f"{outcome}_residual_{lag}": residual
            for lag, residual in zip(_AGES, _residuals(outcome, prior))
        },
    }


def _damped_update(
    outcome: str, iteration: int, prior: float, num_factors: int
) -> dict[str, Column]:
    """Take a damped step with increasing momentum, sized to stay stable even if all factors correct the same error."""
    momentum = min(0.9, max(0.3, round(iteration / (iteration + 25), 1)))
    step = (
        _ratio(outcome, prior) ** (1.85 * (1 + momentum) / num_factors)
        * F.col(f"{outcome}_last_step") ** momentum
    )
    return {
        f"{outcome}_last_step": step,
        f"{outcome}_multiplier": F.col(f"{outcome}_multiplier") * step,
    }


def _apply_updates(
    members: DataFrame,
    levels: Lookup,
    updates: dict[str, Column],
    shares: Mapping[str, float],
) -> DataFrame:
    """Apply `updates` to the levels and recompute their fitted counts. `members` holds each cell's `n` and level keys."""
    updated_levels = levels.table.withColumns(updates)
    multiplier_cols = [f"{outcome}_multiplier" for outcome in shares]
    fitted_cols = {
        f"{outcome}_fitted": F.col("n") * share for outcome, share in shares.items()
    }
    factors = members.columns[1:]
    cells = members.withColumns(fitted_cols)
    scaled_cols = [
        (F.col(name) * F.col(multiplier)).alias(name)
        for name, multiplier in zip(fitted_cols, multiplier_cols)
    ]
    max_broadcast_rows = (
        settings.broadcast_limit(members.sparkSession)
        * levels.metrics["rows"]
        / levels.metrics["bytes"]
    )
    for factor in factors:
        # Reuse one broadcast for all factors when possible. Only high-cardinality factors require shuffling the cells.
        lookup_df = (
            updated_levels
            if levels.is_small
            else updated_levels.filter(F.col("dimension") == factor)
        )
        lookup_df = lookup_df.select(F.col(LEVEL).alias(factor), *multiplier_cols)
        lookup_df = (
            F.broadcast(lookup_df)
            if levels.metrics[f"{factor}_values"] <= max_broadcast_rows
            else lookup_df.hint("merge")
        )
        cells = cells.join(lookup_df, factor).select(*factors, *scaled_cols)

    contributions = cells.select(
        F.explode(F.array(*factors)).alias(LEVEL), *fitted_cols
    )
    aggregations = [
        (F.sum if name in fitted_cols else F.max)(name).alias(name)
        for name in updated_levels.columns
        if name != LEVEL
    ]
    return (
        updated_levels.drop(*fitted_cols)
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy(LEVEL)
        .agg(*aggregations)
    )
