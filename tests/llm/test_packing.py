import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotlens.llm import queries
from slotlens.llm.packing import CapacityTree, pack_sequences, explode_pieces
from slotlens.llm.tokens import TOKEN, TextEncoder
from tests.builders import rows
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

CHARACTERS = "aB.,' \t\n\x0b\x1c\x85\xa0\u0301\u2028éÀÿµªİΣß7-\0\U0001f527"
FRAGMENTS = [*CHARACTERS, "'s", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_ways(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    encoder = TextEncoder(tokenizer_json)
    assert encoder.works_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_capacity_tree_selects_first_fit_bin(sizes):
    tree = CapacityTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


def test_packing_matches_first_fit_decreasing_regardless_of_partitioning(spark, ids_of):
    texts = ["a " * (i * 7 % 90) for i in range(200)]
    bins = []
    sizes = [
        min(64, len(ids) - start)
        for ids in map(ids_of, texts)
        for start in range(0, len(ids), 64)
    ]
    for size in sorted(sizes, reverse=True):
        if (
            target_bin := next(
                (candidate for candidate in bins if sum(candidate) + size <= 64), None
            )
        ) is None:
            bins.append(target_bin := [])
        target_bin.append(size)
    single_partition, multi_partition = (
        sorted(
            pack_sequences(
                documents(spark, texts).repartition(num_partitions),
                queries.resolve_tokenizer_file(),
                2,
                64,
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert [
        [piece.length for piece in row.pieces] for row in single_partition
    ] == bins and single_partition == multi_partition


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    texts = [
        None,
        "",
        " ",
        "a " * 63,
        "a " * 64,
        generate_text(100_000, "long"),
        *(generate_text(i % 40, i) for i in range(200)),
    ]
    input_rows = [*enumerate(texts), (7, texts[7]), (7, texts[7]), (None, "no id")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows)
    )
    sequences = pack_sequences(
        docs, queries.resolve_tokenizer_file(), 2, max_tokens=64, group_bytes=200_000
    ).cache()

    for row in sequences.collect():
        lengths = [piece.length for piece in row.pieces]
        assert (
            lengths == sorted(lengths, reverse=True)
            and sum(lengths) == row.n_tokens <= 64
        )
        assert [piece.offset for piece in row.pieces] == list(
            np.cumsum(lengths) - lengths
        )
        assert row.padding == (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )
    unpacked = defaultdict(list)
    for piece in explode_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(unpacked[piece.doc_id, piece.copy])
        unpacked[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, TOKEN).tolist()
    sequences.unpersist()
    expected = Counter((doc_id, *ids_of(text)) for doc_id, text in input_rows)
    assert Counter((doc_id, *ids) for (doc_id, _), ids in unpacked.items()) == expected


def test_grouping_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [generate_text(10, i) for i in range(100)])

    def collect_packed_rows(df, seed: int) -> list[tuple]:
        return sorted(
            rows(
                pack_sequences(
                    df,
                    queries.resolve_tokenizer_file(),
                    2,
                    128,
                    group_bytes=5000,
                    seed=seed,
                )
            )
        )

    assert (
        collect_packed_rows(docs, 0)
        == collect_packed_rows(docs.repartition(7), 0)
        != collect_packed_rows(docs, 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(pack_sequences(documents(spark, []), queries.resolve_tokenizer_file(), 2))
        == []
    )


def test_packed_pieces_query_covers_every_token_once_with_low_padding(
    spark, medium_data, ids_of
):
    texts = pd.read_parquet(f"{medium_data}/documents.parquet").set_index("doc_id").text
    ids = texts.map(lambda text: np.array(ids_of(text), TOKEN))
    pieces = queries.packed_pieces(spark, medium_data).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
    assert pieces.groupby("doc_id").length.sum().to_dict() == ids.map(len).to_dict()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.99 * 4096
