"""Removing repeated windows with a radix sort matches a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    random_prose,
    read_rows,
)
from threadmill.llm import repeated_windows
from threadmill.llm.queries import repeated_bytes
from threadmill.llm.repeated_windows import remove_repeated_windows
from threadmill.llm.suffix_sort import find_tied_suffixes


def reference_repeated_windows(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return expected


@settings(deadline=None)
@given(st.text("\0a", min_size=20, max_size=90), st.integers(1, 20))
def test_find_tied_suffixes_returns_duplicate_windows_in_sorted_order(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    tied_starts = find_tied_suffixes(
        text.encode(), np.arange(len(windows)), np.zeros(len(windows), np.int64), depth
    )
    assert sorted(tied_starts) == [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[start] for start in tied_starts] == sorted(
        windows[start] for start in tied_starts
    )


def test_query_matches_brute_force_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir)]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeated_windows(rows, 200)
    ]
    assert_same_rows(repeated_bytes(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("window", [1, 40])
def test_handles_skewed_buckets_periodic_text_boundaries_and_edge_cases(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeated_windows, "MAX_BUCKET_PIECES", 3)
    rng = random.Random(7)
    passage = random_prose(rng, 12, "xb")
    boundary_text = random_prose(rng, 30)[:40]
    texts = [
        f"{random_prose(rng, 9)}{passage[rng.randrange(30) :]}{random_prose(rng, 9)}"
        for _ in range(60)
    ]
    texts += [edited(rng, texts[0], 0.1) for _ in range(9)] + [
        "z" * 41,
        "y" * 40,
        "ab" * 3000,
        "é" * 21,
    ]
    texts += [
        boundary_text,
        boundary_text[:20],
        boundary_text[20:],
        f"<{boundary_text[:39]}>",
    ]
    rows = [
        *enumerate(texts),
        (0, "the same id with another text"),
        *(make_edge_case_rows() if window > 1 else []),
    ]
    actual = remove_repeated_windows(documents(spark, rows), window).collect()
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual],
        reference_repeated_windows(rows, window),
    )
