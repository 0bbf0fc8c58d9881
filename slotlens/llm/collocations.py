"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.phrase_counts import count_phrases
from slotlens.operators.joins import Lookup
from slotlens.operators.ranking import with_row_number
from slotlens.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# Scores are Dice coefficients in millionths.
_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_pct: int = 80,
    top: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Rank each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    See `count_phrases` for tokenization and counting, and `rank_phrases` for the output columns and tie-breaking. A null
    language is treated as `und`. Null and empty texts contribute no words, long texts are not truncated, duplicate rows
    are each counted, other columns are ignored, and empty input returns no rows.
    """
    language = F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE))
    counts = materialize(
        count_phrases(docs, language, min_count, max_words, text_col=text_col),
        as_table=True,
    )
    return rank_phrases(counts, subsumption_pct, top).withColumnRenamed("group", "lang")


def rank_phrases(
    counts: DataFrame, subsumption_pct: int = 80, top: int | None = None
) -> DataFrame:
    """Score the phrases from `count_phrases` by their lowest-scoring split, and keep the `top` per group (all if None).

    Splitting a `phrase` after `cut` words gives two parts that occur `left_count` and `right_count` times. The `score`
    is the Dice coefficient, 2 * `count` / (`left_count` + `right_count`), in millionths, using exact integer division.
    If splits tie for the lowest score, the earliest is used. A phrase is dropped if a longer phrase containing it has
    at least `subsumption_pct` percent of its count. `rank` starts at 1 and is ordered by score descending, then count
    descending, then phrase in byte order. `n_words` is the group's total word count.
    """
    phrase_len = F.size("words")
    splits = _drop_subsumed_phrases(counts, subsumption_pct).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), phrase_len - 1))
    )
    parts = {
        "left_count": F.slice("words", 1, F.col("cut")),
        "right_count": F.slice("words", F.col("cut") + 1, phrase_len),
    }
    part_keys = splits.select(
        "group",
        F.explode(F.array(*(F.array_join(part, " ") for part in parts.values()))),
    )
    phrase_counts = counts.select(
        "group",
        F.array_join("words", " ").alias("part"),
        F.col("count").alias("part_count"),
    )
    part_counts = phrase_counts.join(
        part_keys.toDF("group", "part").distinct(), ["group", "part"], "left_semi"
    )
    part_lookup = Lookup(part_counts, ["group", "part"], as_table=True)
    for count_col, part in parts.items():
        splits = part_lookup.join(
            splits.withColumn("part", F.array_join(part, " "))
        ).withColumnRenamed("part_count", count_col)

    score = F.call_function(
        "div",
        2 * _SCALE * _to_decimal("count"),
        _to_decimal("left_count") + _to_decimal("right_count"),
    )
    scored = (
        splits.groupBy("group", F.array_join("words", " ").alias("phrase"), "count")
        .agg(F.min(F.struct(score.alias("score"), "cut", *parts)).alias("weakest"))
        .select("group", "phrase", "count", "weakest.*")
    )
    ranked = with_row_number(
        scored, [F.desc("score"), F.desc("count"), "phrase"], ["group"], "rank"
    )
    totals = Lookup(
        counts.filter(phrase_len == 0).select("group", F.col("count").alias("n_words")),
        ["group"],
    )
    return totals.join(
        ranked if top is None else ranked.filter(F.col("rank") <= top)
    ).select("group", "rank", "phrase", "count", *parts, "n_words", "score", "cut")


def _drop_subsumed_phrases(counts: DataFrame, subsumption_pct: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `subsumption_pct` percent of their count.

    Counts never increase as a phrase grows, so only phrases one word longer need to be checked.
    """
    phrase_len, zero = F.size("words"), F.lit(0)
    subphrases = F.explode(
        F.array(F.slice("words", 1, phrase_len - 1), F.slice("words", 2, phrase_len))
    )
    candidates = counts.filter(phrase_len > 1).select(
        "group", "words", "count", zero.alias("longer")
    )
    phrases = (
        candidates.union(
            counts.filter(phrase_len > 2).select("group", subphrases, zero, "count")
        )
        .groupBy("group", "words")
        .agg(F.max("count").alias("count"), F.max("longer").alias("longer"))
    )
    filtered = phrases.filter(
        100 * _to_decimal("longer") < subsumption_pct * _to_decimal("count")
    )
    return materialize(filtered.drop("longer"), as_table=True)


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return F.col(count_col).cast("decimal(19, 0)")
