"""Detect benchmark contamination in a corpus with a positional inverted index, using only built-in Spark functions.

The index is partitioned by document: each shard holds the postings of its own documents. Building it therefore needs no
shuffle, and a frequent term's posting list is spread across all shards. A search intersects the posting lists of each
window's two rarest terms, shifted by their distance, and reads the other terms' postings only near those candidates.

A word is a sequence of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are 0-based word offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.llm.words import lower_ascii
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize, new_folder

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]++"
# Postings are fetched for verification in buckets of 2^5 word positions.
_POSITION_BUCKET_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index whose `postings` hold the `term`, `doc` (a surrogate row key) and `position` of every word.

    Each document ends with a sentinel posting that has a null term, the word count as its position, and the `doc_id`.
    """

    postings: DataFrame

    @property
    def documents(self) -> DataFrame:
        return self.postings.filter(F.col("term").isNull()).select(
            "doc", "doc_id", F.col("position").alias("n_words")
        )

    @property
    def words(self) -> DataFrame:
        return self.postings.filter(F.col("term").isNotNull()).select(
            "term", "doc", "position"
        )


def build_index(
    docs: DataFrame,
    location: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PositionalIndex:
    """Index every word in `docs` and write the postings to a new directory at `location` (temporary by default).

    Reload the index with `PositionalIndex(spark.read.parquet(location))` to reuse it for other benchmarks.

    Each row is a separate document, even if its id is null or duplicated. Null or empty texts have no words, long
    texts are not truncated, other columns are ignored, and an empty input produces an index that matches nothing.
    """
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        F.col(id_col).alias("doc_id"),
        F.concat(_words(text_col), F.array(F.lit(None))).alias("words"),
    )
    postings = tokenized.select(
        "doc", "doc_id", F.posexplode("words").alias("position", "word")
    ).select(
        lower_ascii(F.col("word")).alias("term"),
        "doc",
        "position",
        F.when(F.col("word").isNull(), F.col("doc_id")).alias("doc_id"),
    )
    location = location or new_folder(docs.sparkSession, "index")
    # Write unsorted: joins on the term need no ordering, and a sort would make each task hold many times its input size.
    postings.write.parquet(location, compression="zstd")
    return PositionalIndex(
        docs.sparkSession.read.schema(postings.schema).parquet(location)
    )


def find_matches(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all occurrences of each item's windows: `window_words` consecutive words, or the whole item if shorter.

    With `slop` 0, only exact phrases match. Otherwise a total of up to `slop` extra words may appear between the
    window's words, and the shortest match is returned for each start position.

    Returns `doc_id`, `start`, `end` (exclusive), the number of `inserted` words, `item_id` and `item_start`. Matches
    may overlap. Items without words have no windows, duplicate items count once, a null id is treated like any other
    id, and other columns are ignored. The result does not depend on how ties between equally rare terms are broken.
    """
    windows, window_items = _build_windows(items, window_words, id_col, text_col)
    matches = window_items.join(_find_occurrences(index, windows, slop)).join(
        index.documents, "doc"
    )
    return matches.select("doc_id", "start", "end", "inserted", "item_id", "item_start")


def measure_contamination(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate the matches from `find_matches` into one row per indexed document, including clean documents.

    `spans` lists the matched word ranges [`start`, `end`), with overlapping or adjacent ranges merged. `n_hit` is how
    many of the document's `n_words` they cover, and `contaminated` is true if it is nonzero. `item_ids` holds the
    sorted ids of the matched items. An item with a null id counts toward `n_hit` but is not listed.
    """
    windows, window_items = _build_windows(items, window_words, id_col, text_col)
    occurrences = materialize(_find_occurrences(index, windows, slop), as_table=True)
    item_ids_by_doc = (
        window_items.join(occurrences.select("doc", "window").distinct())
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(
        _merge_spans(occurrences).join(item_ids_by_doc, "doc"), "doc", "left"
    ).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    report: DataFrame,
    max_hit_share: float = 0.0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Drop rows whose fraction of matched words in the `measure_contamination` report exceeds `max_hit_share`.

    All columns are preserved. Rows that share an id, including null, are all dropped if any of them exceeds the limit.
    """
    contaminated_ids = report.filter(
        F.col("n_hit") > max_hit_share * F.col("n_words")
    ).select("doc_id")
    keyed_docs = docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row"))
    return (
        Lookup(contaminated_ids, ["doc_id"])
        .join(keyed_docs, "left_anti")
        .select("row.*")
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN), 0
    )


def _build_windows(
    items: DataFrame, window_words: int, id_col: str, text_col: str
) -> tuple[Lookup, Lookup]:
    """Build two lookups keyed by `window`: its `terms`, and the `item_id` and `item_start` of each of its sources."""
    if window_words < 1:
        raise ValueError("a window must have at least one word")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    windows = (
        items.select(
            F.col(id_col).alias("item_id"),
            F.transform(_words(text_col), lower_ascii).alias("words"),
        )
        .select(
            "item_id",
            "words",
            F.explode(F.when(F.size("words") > 0, starts)).alias("item_start"),
        )
        .select(
            "item_id",
            "item_start",
            F.slice("words", F.col("item_start") + 1, window_words).alias("terms"),
        )
        .withColumn("window", F.unhex(F.md5(F.array_join("terms", " "))))
    )
    windows = materialize(windows.distinct(), as_table=True)
    return Lookup(windows.select("window", "terms").distinct(), ["window"]), Lookup(
        windows.drop("terms"), ["window"]
    )


def _find_occurrences(index: PositionalIndex, windows: Lookup, slop: int) -> DataFrame:
    """Return one row per matching `doc`, `window` and `start`, with its `end` and the number of `inserted` words."""
    if slop < 0:
        raise ValueError("the slop cannot be negative")
    terms = windows.table.select(
        "window",
        F.size("terms").alias("size"),
        F.posexplode("terms").alias("offset", "term"),
    )
    postings = Lookup(terms.select("term").distinct(), ["term"]).join(
        index.words, "left_semi"
    )
    frequencies = Lookup(postings.groupBy("term").count(), ["term"])
    candidates = _intersect_postings(
        index.words, _select_rarest_term_pairs(frequencies.join(terms), slop), slop
    )
    return _verify_candidates(
        postings, materialize(candidates, as_table=True), windows, slop
    )


def _select_rarest_term_pairs(terms: DataFrame, slop: int) -> DataFrame:
    """Select each window's two rarest terms, `first` (at `offset`) and `second`, with one row per allowed `distance`.

    A single-word window pairs its term with itself. Windows with a term not in the corpus cannot match and are dropped.
    """
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "term", "offset")))
    first = F.col("ranked")[0]
    second = F.col("ranked")[F.least(F.col("size") - 1, F.lit(1))]
    distance = second["offset"] - first["offset"]
    return (
        terms.groupBy("window", "size")
        .agg(by_rarity.alias("ranked"))
        .filter(F.size("ranked") == F.col("size"))
        .select(
            "window",
            "size",
            first["offset"].alias("offset"),
            first["term"].alias("first"),
            second["term"].alias("second"),
            F.explode(
                F.sequence(distance, distance + slop * F.signum(distance).cast("int"))
            ).alias("distance"),
        )
    )


def _intersect_postings(
    postings: DataFrame, rarest_pairs: DataFrame, slop: int
) -> DataFrame:
    """Find candidate `start` positions, where a window's two rarest terms occur at an allowed distance.

    Each posting list is shifted once per distance, not once per window, so its cost does not grow with the window count.
    """
    pairs = Lookup(rarest_pairs, ["first", "second", "distance"])
    shifts = Lookup(pairs.table.select("first", "distance").distinct(), ["first"])
    second_terms = Lookup(pairs.table.select("second").distinct(), ["second"])
    first_postings = shifts.join(postings.withColumnRenamed("term", "first"))
    pair_matches = first_postings.withColumn(
        "position", F.col("position") + F.col("distance")
    ).join(
        second_terms.join(postings.withColumnRenamed("term", "second"), "left_semi"),
        ["doc", "position"],
    )
    max_start = F.col("position") - F.col("distance") - F.col("offset")
    start = F.explode(F.sequence(max_start - slop, max_start)).alias("start")
    candidates = (
        pairs.join(pair_matches)
        .select("doc", "window", "size", start)
        .filter(F.col("start") >= 0)
    )
    return candidates.distinct() if slop else candidates


def _verify_candidates(
    postings: DataFrame, candidates: DataFrame, windows: Lookup, slop: int
) -> DataFrame:
    """Keep the candidates where all of the window's terms occur in order."""
    max_position = F.col("start") + F.col("size") + slop - 1
    buckets = F.sequence(
        F.shiftright("start", _POSITION_BUCKET_BITS),
        F.shiftright(max_position, _POSITION_BUCKET_BITS),
    )
    candidate_buckets = candidates.withColumn("stretch", F.explode(buckets))
    bucket_postings = (
        Lookup(
            candidate_buckets.select("doc", "stretch").distinct(), ["doc", "stretch"]
        )
        .join(
            postings.withColumn(
                "stretch", F.shiftright("position", _POSITION_BUCKET_BITS)
            ),
            "left_semi",
        )
        .groupBy("doc", "stretch")
        .agg(F.collect_list(F.struct("position", "term")).alias("posted"))
    )
    postings_in_range = F.filter(
        "posted", lambda posting: posting.position.between(F.col("start"), max_position)
    )
    candidate_postings = (
        candidate_buckets.join(bucket_postings, ["doc", "stretch"])
        .groupBy("doc", "window", "start", "size")
        .agg(F.sort_array(F.flatten(F.collect_list(postings_in_range))).alias("posted"))
    )

    def match_next_term(acc: Column, posting: Column) -> Column:
        is_next_term = posting.term == F.get("terms", acc.matched)
        next_acc = F.struct(
            (acc.matched + 1).alias("matched"), (posting.position + 1).alias("end")
        )
        return F.when(
            is_next_term & ((acc.matched > 0) | (posting.position == F.col("start"))),
            next_acc,
        ).otherwise(acc)

    match_state = F.aggregate(
        "posted",
        F.struct(F.lit(0).alias("matched"), F.col("start").alias("end")),
        match_next_term,
    )
    return (
        windows.join(candidate_postings)
        .select("doc", "window", "start", "size", F.inline(F.array(match_state)))
        .filter(F.col("matched") == F.col("size"))
        .select(
            "doc",
            "window",
            "start",
            "end",
            (F.col("end") - F.col("start") - F.col("size")).alias("inserted"),
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each `doc`'s overlapping or adjacent occurrences into `spans`, and count the covered words as `n_hit`."""
    window_spec = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
