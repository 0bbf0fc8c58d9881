"""Pipeline from raw documents to packed training sequences. Each stage is materialized as Parquet for the next.

Every stage processes long texts without truncation and returns an empty table for empty input. Extra columns pass
through unchanged, regardless of name, until the final packing stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.jaccard_join import drop_near_duplicates
from slotlens.llm.language import identify_language, fit_language_profiles
from slotlens.llm.mixing import mix_sources, compute_sampling_rates
from slotlens.llm.queries import SOURCE_WEIGHTS, compute_piece_digests
from slotlens.llm.secret_scan import fit_secret_forest, scan_secrets
from slotlens.llm.starter_findings import generate_synthetic_findings
from slotlens.scratch import materialize
from slotlens.sources.tables import read_table

# Low enough to keep a text that is evenly split between three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, contains no letters, or has a low language score.

    Language profiles are fitted on the documents' own labels, so unlabeled input yields no rows. The score threshold
    is inclusive, and duplicate rows are kept or dropped together.
    """
    prediction = identify_language(fit_language_profiles(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    The similarity threshold is inclusive, and rows that share an id are kept or dropped together. Documents with no
    words or a null id are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and update `n_chars`. Null texts and rows without secrets are unchanged.

    No rows are dropped, and duplicate rows get the same result. A tied vote in the forest counts as a secret.
    """
    scan_result = scan_secrets(fit_secret_forest(generate_synthetic_findings(spark)))
    redacted = F.col("text.redacted")
    n_chars = F.when(F.size("text.secrets") > 0, F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumn("text", scan_result).withColumns(
        {"text": redacted, "n_chars": n_chars}
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight. Copies keep their id.

    Null and empty texts add nothing to their source's size but are sampled at its rate. Duplicate rows each count.
    """
    return mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per chunk, with its token ids. Null text counts as empty.

    The `copy` column distinguishes duplicate rows. A text longer than one sequence is split into several chunks.
    """
    return compute_piece_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`. Empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), as_table=True)
    return docs
