"""Predefined corpus queries. Each takes a SparkSession and a data directory, and applies an operator to a full table.

The `_SQL` constant next to a query is a DuckDB reference query for its result, or for the deterministic part of it.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.collocations import mine_collocations
from slotlens.llm.decontamination import build_index, measure_contamination
from slotlens.llm.embedding_dedup import find_embedding_near_duplicates
from slotlens.llm.jaccard_join import jaccard_join
from slotlens.llm.knn_join import top_k_inner_product
from slotlens.llm.language import identify_language, fit_language_profiles
from slotlens.llm.main_text import fit_main_text_model, extract_main_blocks
from slotlens.llm.mixing import mix_sources, compute_sampling_rates, word_count
from slotlens.llm.packing import pack_sequences, explode_pieces
from slotlens.llm.pseudo_likelihood import score_training_corpus, train_masked_model
from slotlens.llm.quality import fit_quality_model, is_selected, predict_quality
from slotlens.llm.secret_scan import fit_secret_forest, scan_secrets
from slotlens.llm.spelling import extract_words, find_spelling_variants
from slotlens.llm.starter_findings import generate_synthetic_findings
from slotlens.llm.starter_pages import generate_synthetic_pages
from slotlens.llm.vectors import is_finite
from slotlens.operators.joins import Lookup
from slotlens.scratch import materialize
from slotlens.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
CLEAN_GRADE = 2


def resolve_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the tokenizer file used for packing, under `folder` or else under $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product after quantizing to integers."""
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_inner_product(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""


def compute_piece_digests(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each piece's position, token `ids` and their checksum."""
    pieces = explode_pieces(
        pack_sequences(docs, resolve_tokenizer_file(), END_OF_DOCUMENT, max_tokens=4096)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return compute_piece_digests(read_table(spark, data_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size")),
        as_table=True,
    )
    rates = Lookup(
        compute_sampling_rates(doc_sizes, SOURCE_WEIGHTS, size=F.col("size")),
        ["source"],
    )
    copy_rows = (
        mix_sources(doc_sizes, rates.table)
        .withColumn("copies", F.lit(1))
        .union(doc_sizes.withColumn("copies", F.lit(0)))
    )
    copy_counts = copy_rows.groupBy(*doc_sizes.columns).agg(
        F.sum("copies").alias("copies")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return rates.join(copy_counts).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), passes(pass, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT pass + 1, (sum(source_size) - sum(if(3 * source_size < level * weight, 3 * source_size, 0)))
                     / sum(if(3 * source_size < level * weight, 0, weight))
    FROM passes, sources GROUP BY pass HAVING pass <= count(*)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM passes))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and cluster, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       min(other) AS class_id, doc_id = min(other) AS kept
FROM reach GROUP BY doc_id"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices, ads and comments."""
    text = F.array_join(
        extract_main_blocks(fit_main_text_model(generate_synthetic_pages(spark))), " "
    )
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, and flag it as `kept` if its probability of being clean is at least 0.5.

    The `toxic` and `quality` labels map to three grades: 0 is toxic, 1 is non-toxic but low quality, and 2 is clean.
    """
    documents = read_table(spark, data_dir, "documents")
    grade = (1 - F.col("toxic")) * (1 + F.col("quality"))
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    prediction = predict_quality(
        fit_quality_model(documents, ratings), CLEAN_GRADE
    ).alias("graded")
    return documents.select("doc_id", prediction).select(
        "doc_id",
        "graded.*",
        is_selected(F.col("graded")).alias("kept"),
        is_held_out().alias("held_out"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the full corpus.

    Noisy text scores low and repetitive text scores high.
    """
    return score_training_corpus(
        train_masked_model(read_table(spark, data_dir, "documents"))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component, at cosine similarity >= 0.9."""
    return find_embedding_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions, training on labels outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    prediction = identify_language(
        fit_language_profiles(documents.filter(~is_held_out()))
    )
    return documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.proportions",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text.

    No file path is passed to the scanner: documents have none, and `source` is not a path.
    """
    scan = scan_secrets(fit_secret_forest(generate_synthetic_findings(spark)))
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scan.alias("scan")
    )
    return scanned.select("doc_id", F.size("scan.secrets").alias("n_secrets"), "scan.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matching items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    contamination = measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), window_words=10
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_TERMS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT *, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the language's word count.
    """
    collocations = mine_collocations(
        read_table(spark, data_dir, "documents"), min_count=30, max_words=4, top=2000
    )
    return collocations.drop("cut").withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[i:i + size - 1], ' ') AS phrase, split(phrase, ' ') AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS i
          FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces))
    GROUP BY 1, 2 HAVING a >= 30
), around AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS longer
    FROM counts, range(1, 4) firsts(first), range(2, 5) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words) GROUP BY 1, 2
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) LEFT JOIN around USING (lang, phrase)
    WHERE 100 * coalesce(longer, 0) < 80 * a
), scored AS (
    SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts JOIN (SELECT lang, phrase AS head, a AS l FROM counts) USING (lang, head)
              JOIN (SELECT lang, phrase AS tail, a AS r FROM counts) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word of seven or more letters to a much more frequent spelling at edit distance 1, if one exists."""
    return find_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"))
    )
