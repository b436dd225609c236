"""Test token alignment against a reference that encodes each full text and computes cumulative byte offsets."""

import hashlib
import itertools
import os
from collections import Counter
from dataclasses import replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_rows,
    write_corpus_tables,
)
from threadmill.llm import alignment, token_spans
from threadmill.llm.alignment import TokenAlignment
from threadmill.llm.queries import token_links
from threadmill.llm.token_spans import Aligner, TokenizerPair, Tokens

EDGE_CASE_TEXTS = [
    "漢字 and 😀🦩, naïve  façade\u00a0 \u00a0x\u3000 y ",
    "<|endoftext|> <s> </s> <unk> <0x41> don't",
    " ",
    "  lead\n\n trail \t ",
    "no tokens ▁ here",
    "\0\ufffd\x85 ꙮ",
    "x" + "=" * 1_001,
]


@cache
def pair() -> TokenizerPair:
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return TokenizerPair.read(
        tokenizer_dir / "byte_bpe_50k.json", tokenizer_dir / "piece_bpe_32k.model"
    )


@cache
def tokenizers() -> tuple:
    byte_tokenizer = Tokenizer.from_str(pair().a_json)
    byte_tokenizer.encode_special_tokens = True
    vocab_bytes = pair().a_bytes.to_pylist(), pair().b_bytes.to_pylist()
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_proto=pair().b_model),
        vocab_bytes,
    )


def plain_groups(text: str | None) -> list[tuple]:
    """Return the reference alignment groups as (start offset, end offset, A token IDs, B token IDs) tuples."""
    if not text:
        return []
    byte_tokenizer, sp_tokenizer, vocab_bytes = tokenizers()
    encodings = byte_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, sp_tokenizer.encode(text)
    token_bytes = [
        [vocab[token_id] for token_id in ids]
        for ids, vocab in zip(encodings, vocab_bytes)
    ]
    if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
        return []
    a_index, b_index = (
        {
            end: n
            for n, end in enumerate(itertools.accumulate(map(len, tokens), initial=0))
        }
        for tokens in token_bytes
    )
    spans = itertools.pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (
            start,
            end,
            encodings[0][a_index[start] : a_index[end]],
            encodings[1][b_index[start] : b_index[end]],
        )
        for start, end in spans
    ]


def reference_statistics(rows: list[tuple]) -> list[tuple]:
    groups_by_doc = [[group[2:] for group in plain_groups(text)] for _, text in rows]
    links_by_doc = [
        [link for group in groups for link in itertools.product(*group)]
        for groups in groups_by_doc
    ]
    doc_freq = Counter(link for links in links_by_doc for link in set(links))
    max_doc_freq = Counter()
    for (a_id, _), n in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], n)
    expected = []
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        freq_stats = sum(
            doc_freq[link] == max_doc_freq[link[0]] for link in links
        ), sum(doc_freq[link] for link in links)
        expected.append(
            (
                doc_id,
                *sizes,
                *freq_stats,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return expected


def test_token_bytes_match_tokenizer_decoding():
    byte_tokenizer, sp_tokenizer, (a_bytes, b_bytes) = tokenizers()
    decoded = byte_tokenizer.decode_batch(
        [[token_id] for token_id in range(len(a_bytes))], skip_special_tokens=False
    )
    assert [token.decode(errors="replace") for token in a_bytes] == decoded
    assert [
        b_bytes[sp_tokenizer.piece_to_id(piece)] for piece in ("<0xE6>", "▁the", "▁▁")
    ] == [b"\xe6", b" the", b"  "]
    assert not pair().spans_words


@pytest.fixture(scope="module", params=[False, True], ids=["by word", "whole"])
def aligner(request) -> Aligner:
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(token_spans, "REMEMBERED_BYTES", 400)
        yield Aligner(replace(pair(), spans_words=request.param))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("   \n\tsa'.1é漢🦩\0\x1c\x85\xa0\u2003▁\u3000", max_size=30)
        | st.text(),
        min_size=1,
    )
)
def test_alignment_matches_full_text_reference(aligner, texts):
    for side, tokens in enumerate(aligner.align(pa.array(texts)), 2):
        expected = [
            [
                2 * token_id + (n == len(group[side]))
                for group in groups
                for n, token_id in enumerate(group[side], 1)
            ]
            for groups in map(plain_groups, texts)
        ]
        assert [
            tokens.codes[start:end].tolist()
            for start, end in itertools.pairwise(tokens.bounds)
        ] == expected


def test_query_matches_python_reference(spark, sample_dir, tmp_path):
    rows = (
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
        + make_edge_case_rows(2000)
        + [*enumerate(EDGE_CASE_TEXTS, 3000)]
    )
    assert_same_rows(
        token_links(spark, write_corpus_tables(tmp_path, rows)).collect(),
        reference_statistics(rows),
    )


@pytest.mark.parametrize("n_broadcast", [0, 500])
def test_pairs_over_broadcast_limit_fall_back_to_join(
    spark, sample_dir, monkeypatch, as_if_large, n_broadcast
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", n_broadcast)
    rows = [(row["doc_id"] % 7, row["text"]) for row in read_rows(sample_dir)[:40]] + [
        *enumerate(EDGE_CASE_TEXTS)
    ]
    actual_df = TokenAlignment.of(documents(spark, rows), pair()).link_statistics()
    assert_same_rows(
        actual_df.collect(), [row[:-1] for row in reference_statistics(rows)]
    )


def test_groups_contain_byte_offsets_and_token_ids(spark):
    rows = [*enumerate([None, "", *EDGE_CASE_TEXTS])]
    actual = collect_sorted_rows(
        TokenAlignment.of(documents(spark, rows), pair()).groups()
    )
    assert [list(map(tuple, groups)) for _, groups in actual] == [
        plain_groups(text) for _, text in rows
    ]


def test_large_group_is_counted_without_materializing_links(spark):
    def make_single_group(*ids: int) -> pa.Array:
        codes = 2 * np.tile(np.array(ids, np.int32), 100_000)
        codes[-1] += 1
        return Tokens(codes, np.array([0, len(codes)])).column()

    aligned_df = spark.createDataFrame(
        pa.table(
            {
                "row": [0],
                "doc_id": [1],
                "a": make_single_group(5, 6),
                "b": make_single_group(7, 8, 9),
            }
        )
    )
    assert collect_sorted_rows(
        TokenAlignment(aligned_df, pair()).link_statistics()
    ) == [(1, 200_000, 300_000, 1, *[6 * 10**10] * 3)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert token_links(spark, write_corpus_tables(tmp_path, [])).isEmpty()
