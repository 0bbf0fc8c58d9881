"""Smoothed log-linear model of the probability that an appointment is cancelled or rescheduled.

Each feature value has its own multiplier per outcome, stored in a lookup table that is joined at scoring time. A center
therefore never shares a parameter with another center or a workload feature, regardless of the size of the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.functions.binning import BUCKETS, Bins
from slotlens.functions.outcomes import CANCELLED, RESCHEDULED, has_outcome
from slotlens.models.proportional import LEVEL, Tolerance, fit_multipliers, level_key
from slotlens.operators.joins import Lookup
from slotlens.schema import DIMENSIONS, TYPE, UTILIZATION
from slotlens.sources.stored import VersionLog

# Bins are narrower near full utilization, where risk changes fastest.
_LOAD_BINS = Bins.between((0, 25, 40, 50, 60, 70, 80, 85, 90, 95, 100))
_FEATURES = [*DIMENSIONS, "load_step", "type_and_bucket"]
_OUTCOMES = ("cancelled", "rescheduled", "other")
_MIN_PROBABILITY = 1e-9


def _derived_features() -> dict[str, Column]:
    return {
        "load_step": _LOAD_BINS.ordinal(UTILIZATION),
        "type_and_bucket": F.xxhash64(TYPE, BUCKETS.ordinal(UTILIZATION)),
    }


def build_training_examples(
    appointments: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Aggregate appointments to one row per feature combination, with `n`, `cancelled_n` and `rescheduled_n`.

    All features are categorical, so training on these aggregated rows gives the same model as training on individual
    appointments.
    """
    return (
        appointments.withColumns(_derived_features())
        .groupBy(*_FEATURES, *extra_group_cols)
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_outcome(CANCELLED)).alias("cancelled_n"),
            F.count_if(has_outcome(RESCHEDULED)).alias("rescheduled_n"),
        )
    )


@dataclass(frozen=True)
class OutcomeModel:
    """Predicts outcomes from center, type, channel and utilization. Null is its own level; unseen levels have no effect."""

    shares: dict[str, float]
    levels: Lookup

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        prior: float = 20.0,
        tolerance: Tolerance = Tolerance(relative=0.005, absolute=0.25),
    ) -> OutcomeModel:
        """Fit the model to the output of `build_training_examples`, which is scanned multiple times.

        The `prior` does not scale with the data, so it regularizes rare levels and barely affects frequent ones.
        Raises `NotConvergedError` instead of returning an unconverged model.
        """
        examples = examples.withColumn(
            "other_n", F.col("n") - F.col("cancelled_n") - F.col("rescheduled_n")
        )
        # Add-one smoothing gives every outcome a nonzero probability, even if it was never observed.
        totals = [
            (total or 0) + 1
            for total in examples.agg(
                *(F.sum(f"{name}_n") for name in _OUTCOMES)
            ).first()
        ]
        shares = {name: total / sum(totals) for name, total in zip(_OUTCOMES, totals)}
        return cls(
            shares, fit_multipliers(examples, _FEATURES, shares, tolerance, prior)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> OutcomeModel:
        versions = VersionLog(spark, location)
        record = versions.latest()
        return cls(
            record["shares"],
            Lookup(spark.read.parquet(versions.path(record["folder"])), [LEVEL]),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        versions = VersionLog(spark, location)
        folder = versions.new_folder()
        multiplier_cols = [f"{name}_multiplier" for name in _OUTCOMES]
        self.levels.table.select(
            LEVEL, "dimension", "value", "n", *multiplier_cols
        ).write.parquet(versions.path(folder))
        versions.publish(folder, "model", shares=self.shares)

    def score(self, appointments: DataFrame) -> DataFrame:
        """Add `p_cancelled` and `p_rescheduled`, which are both positive and sum to less than 1."""
        derived_cols = _derived_features()
        return self.score_examples(appointments.withColumns(derived_cols)).drop(
            *derived_cols
        )

    def score_examples(self, examples: DataFrame) -> DataFrame:
        """Add outcome probabilities, computed once per feature combination so that `examples` needs only one join."""
        weights = (
            examples.select(*_FEATURES)
            .distinct()
            .withColumns({name: F.lit(1.0) for name in _OUTCOMES})
        )
        for feature in _FEATURES:
            scaled_cols = [
                (F.col(name) * F.coalesce(f"{name}_multiplier", F.lit(1.0))).alias(name)
                for name in _OUTCOMES
            ]
            weights = self.levels.join(
                weights.withColumn(LEVEL, level_key(feature)), "left"
            ).select(*_FEATURES, *scaled_cols)
        rates = {name: F.col(name) * share for name, share in self.shares.items()}
        scale = (1 - len(rates) * _MIN_PROBABILITY) / sum(rates.values())
        probabilities = [
            (_MIN_PROBABILITY + rates[name] * scale).alias(f"p_{name}")
            for name in _OUTCOMES[:-1]
        ]
        return Lookup(weights.select(*_FEATURES, *probabilities), _FEATURES).join(
            examples
        )
