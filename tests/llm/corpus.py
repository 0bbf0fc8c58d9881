"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id item row rate seed size count group copy lot text_hash fingerprint payload n_links class_id kept rank score "
    "vector cell grade value position features label page node doc term word words window start n form rest block"
).split()

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni".split(),
    "bb": "ber gül sch erz üms wel dre".split(),
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, StructType.fromDDL(schema), list(rows))


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Build a DataFrame with one document per text and sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (i, text, lang, "web", text and len(text) or None)
            for i, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(num_words: int, seed: object, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def brute_force_components(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int, bool]]:
    """Find connected components and return (ID, degree, minimum ID in its component, is that minimum) per node."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return [
        (node, len(adjacency[node]), component_ids[node], component_ids[node] == node)
        for node in sorted(ids)
    ]
