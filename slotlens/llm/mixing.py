"""Mix sources to target weights by upsampling and downsampling documents, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import overall, with_row_number, with_running_totals
from slotlens.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(32),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weight`, `target`, and sampling `rate` and `seed`.

    The budget, `budget_share` of the total size, is allocated to sources by weight. Each target is capped at `max_rate`
    times its source's size, and the excess is redistributed until none exceeds its cap; if all are capped, the budget
    is not reached. `size` defaults to the word count of `text`. `weights` is either a mapping from source to weight
    (0 for unlisted sources) or a list that is cycled over the sources in code point order, with the null source last.

    Independent sampling can miss a small source's target by half, so each source uses the seed in `seeds` whose sample
    size is closest to its target, with ties going to the smallest seed. Pass a single seed to skip this search.

    Null is treated as a regular source, and a null size counts as 0. A source with zero size or weight has rate 0.
    Duplicate rows are all counted, and an empty table returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not seeds
        or min(weight_values) < 0
        or budget_share < 0
        or max_rate <= 0
    ):
        raise ValueError(
            "weights and seeds must be given, max_rate must be positive, and nothing may be negative"
        )
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0))
    doc_sizes = materialize(
        docs.select(id_col, source_col, size).toDF("id", "source", "size"),
        as_table=True,
    )
    sources = _add_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    rates = Lookup(_add_target_sizes(sources, budget_share, max_rate), ["source"])

    sample_sizes = F.array(
        *(F.sum(F.col("size") * _copy_count(F.lit(seed))) for seed in sorted(seeds))
    )
    errors = F.transform(
        "taken", lambda sample_size: F.abs(sample_size - F.col("target"))
    )
    best_seed = F.element_at(
        F.lit(sorted(seeds)), F.array_position(errors, F.array_min(errors)).cast("int")
    )
    seed_trials = (
        rates.join(doc_sizes)
        .groupBy(*rates.table.columns)
        .agg(sample_sizes.alias("taken"))
    )
    return seed_trials.withColumn("seed", best_seed).drop("taken")


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row floor(rate) times, plus once more if a draw seeded by its id is below the rate's fractional part.

    `rates` has `source`, `rate` and `seed`, as returned by `compute_sampling_rates`; rows from other sources are
    dropped. The result has exactly the columns of `docs`, whatever their names, and is deterministic across runs and
    partitionings. Rows with the same id, including null, get the same draw. An empty table returns no rows.
    """
    return (
        Lookup(rates.select("source", "rate", "seed"), ["source"])
        .join(
            docs.select(id_col, source_col, F.struct("*")).toDF("id", "source", "row")
        )
        .select(
            "row",
            F.explode(
                F.array_repeat(F.lit(True), _copy_count(F.col("seed")).cast("int"))
            ),
        )
        .select("row.*")
    )


def _copy_count(seed: Column) -> Column:
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), seed.cast("long"), "id"), 11)
        / 2.0**53
    )
    return F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("long")


def _add_target_sizes(
    sources: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier ones are
    # capped and compute the size per unit weight left for the rest. Wrong cutoffs underestimate it, so take the maximum.
    cap = F.col("source_size") * float(max_rate)
    weight = F.col("weight")
    order_by = [cap / weight, "source"]
    running_totals = with_running_totals(
        sources.filter(weight > 0), {"limits": cap, "weights": weight}, order_by
    )
    remaining_budget = budget_share * (totals["size"] or 0) - (F.col("limits") - cap)
    size_per_weight = overall(
        running_totals,
        F.max(remaining_budget / (F.lit(totals["weight"]) - F.col("weights") + weight)),
    )
    return sources.withColumn(
        "target", F.least(cap, F.coalesce(size_per_weight, F.lit(0.0)) * weight)
    ).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_source)).cast("array<string>"),
            F.lit(list(by_source.values())),
        )
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            F.try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    cycle = F.lit([float(weight) for weight in weights])
    numbered = with_row_number(sources, [F.asc_nulls_last("source")])
    return numbered.withColumn(
        "weight", cycle[((F.col("position") - 1) % len(weights)).cast("int")]
    ).drop("position")
