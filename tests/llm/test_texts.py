"""The vectorised helpers match plain Python on arbitrary text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words
from threadmill.llm import shards
from threadmill.llm.texts import Texts, split_batches_by_bytes

texts_strategy = st.lists(
    st.text("ab\0é😀 \t\n\r\v\f\x1c\x85", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(texts_strategy)
def test_word_and_line_spans_match_reference_and_hash_consistently(strings):
    texts = Texts(pa.array(["skipped", *strings]).slice(1))
    lines = [[line for line in text.split("\n") if words(line)] for text in strings]
    for spans, expected in (
        (texts.words, list(map(words, strings))),
        (texts.lines, lines),
    ):
        actual = [
            texts.data[start:end].decode()
            for start, end in zip(spans.starts, spans.ends)
        ]
        assert [
            actual[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])
        ] == expected
        assert (
            len(set(actual))
            == len(set(spans.hashes))
            == len(set(zip(actual, spans.hashes)))
        )


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 50))
def test_splits_batches_by_size_without_dropping_rows(strings, n_bytes):
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": strings})], "text", n_bytes
        )
    ]
    assert sum(batches, []) == strings
    assert all(len("".join(batch[:-1]).encode()) <= n_bytes for batch in batches)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=9),
        min_size=1,
        max_size=4,
    )
)
def test_pack_unpack_round_trip(columns):
    packed = shards.pack([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in shards.unpack(packed)] == columns
