import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from touchline.llm import batches
from touchline.llm.batches import TextBuffer, map_texts, offsets_to_parent_indices


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n é端")), max_size=5
    )
)
def test_words_and_offsets_match_regex_tokenization(strings):
    buffer = TextBuffer(pa.array(["skipped", *strings], pa.string())[1:])
    words = buffer.words(buffer.kinds() != batches.SPACE)
    text_indices = offsets_to_parent_indices(words.offsets)
    actual = zip(
        text_indices,
        buffer.characters_before(words.starts, text_indices),
        words.vocabulary.take(words.codes).to_pylist(),
    )
    expected = [
        (i, match.start(), match[0])
        for i, text in enumerate(strings)
        for match in re.finditer(r"\S+", text)
    ]
    assert list(actual) == expected


def test_map_texts_preserves_row_alignment_across_slices(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 8)
    raw_texts = [b"a much longer text", None, b"short", b"\xff", b"", b"middling"]
    df = spark.createDataFrame([(text,) for text in raw_texts], "raw binary").coalesce(
        1
    )
    actual = map_texts(
        df.select(col("raw").cast("string")),
        "raw",
        lambda texts: texts,
        "raw",
        "string",
    ).collect()
    assert [text for (text,) in actual] == [
        (text or b"").decode(errors="replace") for text in raw_texts
    ]


def test_existing_arrow_batch_limit_is_not_overridden(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "100m")
    for session in (default_session, configured_session):
        batches.limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == (str(batches.BATCH_BYTES), "100m")
