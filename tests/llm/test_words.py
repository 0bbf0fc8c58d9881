import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotlens.llm.language import _count_ngrams
from slotlens.llm.words import (
    ARROW_BATCH_SETTING,
    BATCH_BYTES,
    slice_by_bytes,
    limit_arrow_batches,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 60))
def test_slices_cover_every_text_once_and_respect_byte_limit(texts, max_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(chunks, []) == texts and all(chunks)
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= max_bytes
        for chunk in chunks
    )


def test_arrow_batches_of_long_texts_respect_byte_limit(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    limit_arrow_batches(spark)
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('a', 100000 + id) AS text")
    batch_sizes = [
        row.bytes
        for row in texts_df.mapInArrow(measure_batches, "bytes long").collect()
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 1.1 * BATCH_BYTES


def test_existing_session_batch_limit_is_preserved(spark, configure):
    configure({ARROW_BATCH_SETTING: 12345})
    limit_arrow_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "12345"


def test_ngram_counting_uses_bounded_memory_for_many_distinct_words():
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    batch = pa.record_batch(
        {
            "text": [" ".join(map(str, range(400_000))).translate(digits_to_letters)],
            "lang": ["aa"],
        }
    )
    tracemalloc.start()
    try:
        assert list(_count_ngrams([batch]))
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()
