"""Group spelling variants with an edit-distance join on asymmetric chunk and q-gram signatures (Qin et al., 2011).

For two words at edit distance 1, the shorter is split into two chunks. The edit leaves one chunk intact, so that chunk
is a q-gram of the other word: at the same position if it precedes the edit, or shifted by the length difference (zero
or one) if it follows the edit. Q-grams at any other position cannot match and are not shuffled.

Common prefixes and suffixes create skewed join keys. Words sharing such a key must still be one edit apart in their
remaining substring, so it is split recursively until few words share a key. No pair is missed or compared twice.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.words import lower_ascii
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize, materialize_with_metrics

LATIN_LETTERS = r"a-zA-ZÀ-ÿ"

# Join key: the shared prefix, the shared suffix, and the length of the shorter word's `rest` between them.
_KEY = ["before", "after", "width"]
# Edit distance is quadratic in length, so a longer `rest` is split further even if only two words share its key.
_LONGEST_REST = 256


def extract_words(
    docs: DataFrame,
    min_length: int = 7,
    letters: str = LATIN_LETTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one (`doc_id`, `word`) row per maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts produce no rows. Long texts are not truncated, duplicates are kept, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        text_col, F.lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    words_df = docs.select(
        F.col(id_col).alias("doc_id"), F.explode(tokens).alias("word")
    )
    return words_df.withColumn("word", lower_ascii(F.col("word")))


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    crowd: int = 128,
    word_col: str = "word",
) -> DataFrame:
    """Map spelling variants to their dominant form.

    Returns one row per `word` of at least `min_length` code points that has `n` >= `min_count` rows in `occurrences`.
    `n_near` counts its neighbours: words that differ by one inserted, deleted or substituted code point. `form` is the
    most frequent neighbour, with ties broken by code point order, provided its count `form_n` >= `dominance` * `n`;
    otherwise both are null. `root` is the end of the chain of forms, and is shared by all variants of a word.

    Null and empty words are dropped, long words are compared in full, other columns are ignored, and empty input
    gives empty output. See `find_one_edit_pairs` for `crowd`.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    word_counts_df, metrics = materialize_with_metrics(
        occurrences.groupBy(F.col(word_col).alias("word"))
        .agg(F.count("*").alias("n"))
        .filter((F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count)),
        as_table=True,
        least=F.coalesce(F.min("n"), F.lit(1)),
        most=F.coalesce(F.max("n"), F.lit(1)),
    )

    def make_form_candidate(word: str, n: str, other: str, other_n: str) -> Column:
        form = F.struct((-F.col(other_n)).alias("order"), F.col(other).alias("word"))
        return F.struct(
            F.col(word).alias("word"),
            F.when(F.col(other_n) >= dominance * F.col(n), form).alias("form"),
        )

    form_candidates = F.array(
        make_form_candidate("word", "n", "other", "other_n"),
        make_form_candidate("other", "other_n", "word", "n"),
    )
    neighbours_df = (
        find_one_edit_pairs(word_counts_df, crowd)
        .select(F.inline(form_candidates))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("form").alias("form"))
    )
    forms_df = word_counts_df.join(neighbours_df, "word", "left").select(
        "word",
        F.col("form.word").alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("form.order")).alias("form_n"),
    )
    forms_df = materialize(forms_df, as_table=True)
    max_chain_length = math.log(metrics["most"] / metrics["least"], dominance)
    root_lookup = _resolve_root_forms(
        forms_df.filter(F.col("n") >= dominance * metrics["least"]), max_chain_length
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return root_lookup.join(forms_df, "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, crowd: int = 128) -> DataFrame:
    """Return each pair of words at edit distance exactly 1, once, as `word`, `n`, `other` and `other_n`.

    `word` is the shorter of the two, or the one that sorts first if their lengths are equal.

    `words` must be a materialized table of distinct, non-empty `word` values with an arbitrary number `n`. `crowd` is
    the skew threshold: the maximum number of words per join key, except for words that differ in a single position,
    which are bounded by the alphabet size. It does not affect the result.
    """
    empty_string = F.lit("")
    key_hash = F.xxhash64(*_KEY).alias("key")
    pending_df = words.select(
        empty_string, empty_string, F.length("word"), "word", "n"
    ).toDF(*_KEY, "rest", "n")
    max_rows_per_key = (
        F.when(F.col("width") > _LONGEST_REST, 1).otherwise(crowd).alias("room")
    )
    unskewed_dfs = []
    while True:
        signatures = _split_signatures(pending_df).select("*", key_hash)
        key_counts_df = (
            signatures.filter(F.col("width") > 1)
            .groupBy("key", max_rows_per_key)
            .count()
        )
        skewed_keys = Lookup(
            key_counts_df.filter(F.col("count") > F.col("room")).select("key"), ["key"]
        )
        if not skewed_keys.metrics["rows"]:
            return _verified_pairs(
                reduce(DataFrame.union, unskewed_dfs, signatures).drop("key")
            )
        unskewed_dfs.append(skewed_keys.join(signatures, "left_anti"))
        pending_df = materialize(
            skewed_keys.join(signatures, "left_semi").drop("key"), as_table=True
        )


def _split_signatures(signatures: DataFrame) -> DataFrame:
    """Split each signature in two, moving either the first or the second chunk of its `rest` into the join key.

    A row whose `rest` is longer than `width` represents the longer word of a pair, and emits the q-grams that those
    chunks can match. An unsplit word is expanded in both roles; as the shorter word, its chunks double as its q-grams.
    """
    rest = F.col("rest")
    length = F.length("rest")
    width = F.col("own_width")
    is_unsplit = (F.col("before") == "") & (F.col("after") == "") & (length > 1)
    widths = F.when(is_unsplit, F.array(length, length - 1)).otherwise(F.array("width"))
    left_width = F.shiftright(width, 1)
    right_width = width - left_width

    def make_signature(
        before: Column, after: Column, remaining_width: Column, remaining: Column
    ) -> Column:
        values = before, after, remaining_width, remaining
        return F.struct(
            *(value.alias(name) for name, value in zip([*_KEY, "rest"], values))
        )

    child_signatures = F.array(
        make_signature(
            F.concat("before", F.left(rest, left_width)),
            F.col("after"),
            right_width,
            F.substr(rest, left_width + 1),
        ),
        make_signature(
            F.col("before"),
            F.concat(F.right(rest, right_width), "after"),
            left_width,
            F.left(rest, length - right_width),
        ),
    )
    return signatures.withColumn("own_width", F.explode(widths)).select(
        F.inline(child_signatures), "n"
    )


def _verified_pairs(signatures: DataFrame) -> DataFrame:
    rest, other = F.col("rest"), F.col("other")
    chunks_df = signatures.filter(F.length(rest) == F.col("width"))
    grams_df = signatures.withColumnsRenamed({"rest": "other", "n": "other_n"})
    # An insertion directly after `rest` also matches in the next chunk, so skip it here to avoid a duplicate pair.
    is_canonical_match = F.when(
        F.length(other) == F.col("width"), rest < other
    ).otherwise((F.col("after") == "") | ~other.startswith(rest))
    pairs_df = chunks_df.join(grams_df, _KEY).filter(
        is_canonical_match & (F.levenshtein(rest, other, 1) == 1)
    )
    word, other_word = (F.concat("before", middle, "after") for middle in (rest, other))
    return pairs_df.select(
        word.alias("word"), "n", other_word.alias("other"), "other_n"
    )


def _resolve_root_forms(forms_df: DataFrame, max_chain_length: float) -> Lookup:
    """Resolve the `root` of every `form` that has a form of its own. Uses pointer jumping: each pass doubles the hops."""
    edges_df = (
        forms_df.filter(F.col("form").isNotNull())
        .select("word", "form")
        .toDF("form", "root")
    )
    root_lookup = Lookup(edges_df, ["form"], as_table=True)
    hops = 1
    while hops + 1 < max_chain_length and root_lookup.metrics["rows"]:
        ancestors_df = root_lookup.join(
            root_lookup.table.toDF("word", "form"), "left"
        ).select("word", F.coalesce("root", "form"))
        root_lookup = Lookup(ancestors_df.toDF("form", "root"), ["form"], as_table=True)
        hops = 2 * hops
    return root_lookup
