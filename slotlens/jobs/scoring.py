"""Train and evaluate the outcome model, and use it to score open bookings."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions.numbers import clamp
from slotlens.models.outcomes import OutcomeModel, build_training_examples
from slotlens.operators.bookings import BOOKING_ID, latest_events
from slotlens.operators.counts import all_not_null
from slotlens.operators.prepare import without_nan
from slotlens.operators.ranking import overall, with_row_number
from slotlens.schema import CENTER, DATE, OUTCOME, UTILIZATION
from slotlens.scratch import materialize
from slotlens.sources.stored import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """The scored test set, with the log loss of `p_cancelled` and of a baseline predicting the training base rate."""

    scored: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None


def train_and_test(
    appointments: DataFrame, test_from: date, model_location: str
) -> Backtest:
    """Train on appointments before `test_from`, save the model, and score the rest. Rows with no date are ignored."""
    is_test = F.col(DATE) >= test_from
    examples = materialize(
        build_training_examples(
            appointments.filter(all_not_null(DATE)), is_test.alias("is_test")
        )
    )
    train_df = examples.filter(~F.col("is_test"))
    model = OutcomeModel.train(train_df)
    model.save(appointments.sparkSession, model_location)

    base_rate = overall(train_df, F.try_divide(F.sum("cancelled_n"), F.sum("n")))
    predictions = model.score_examples(examples.filter("is_test")).withColumn(
        "share", base_rate
    )
    loss, baseline_loss = predictions.agg(
        _log_loss(F.col("p_cancelled")), _log_loss(F.col("share"))
    ).first()
    log.info(
        "Test log loss %s; always predicting the training share gives %s",
        loss,
        baseline_loss,
    )
    return Backtest(
        model.score(without_nan(appointments.filter(is_test))), loss, baseline_loss
    )


def _log_loss(probability: Column) -> Column:
    """Return the mean log loss of a cancellation probability over aggregated examples.

    The loss is infinite if an observed outcome was assigned zero probability.
    """

    def class_loss(count: Column, class_prob: Column) -> Column:
        return (
            F.when(count == 0, 0.0)
            .when(class_prob == 0, float("inf"))
            .otherwise(-count * F.log(class_prob))
        )

    cancelled_n = F.col("cancelled_n")
    return F.try_divide(
        F.sum(
            class_loss(cancelled_n, probability)
            + class_loss(F.col("n") - cancelled_n, 1 - probability)
        ),
        F.sum("n"),
    )


def train_on_closed(appointments: DataFrame) -> OutcomeModel:
    """Train on all appointments that have an outcome."""
    return OutcomeModel.train(
        materialize(build_training_examples(appointments.filter(all_not_null(OUTCOME))))
    )


def score_open_bookings(
    model: OutcomeModel, events: DataFrame, output: str
) -> DataFrame:
    """Overwrite `output` with each open booking's cancel-or-reschedule probability and its rank within its center."""
    open_bookings = latest_events(events).filter(F.col(OUTCOME).isNull())
    scored = model.score(
        open_bookings.withColumn(UTILIZATION, clamp(F.col("utilization_raw"), 0, 100))
    ).select(
        BOOKING_ID,
        CENTER,
        (F.col("p_cancelled") + F.col("p_rescheduled")).alias("p_fall_through"),
    )
    table = VersionedTable(events.sparkSession, output)
    table.replace(
        with_row_number(
            scored,
            [F.desc("p_fall_through"), BOOKING_ID],
            by=[CENTER],
            name="center_position",
        )
    )
    return table.read()
