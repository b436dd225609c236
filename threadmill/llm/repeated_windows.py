"""Exact substring deduplication by a depth-limited, most-significant-digit radix sort of all suffixes.

Whether a window repeats depends only on the first ``window`` bytes of its suffix, so the sort stops at
that depth. The groups that are still tied at that point are exactly the repeated windows.

The leading digit is the window's signature (see ``suffix_sort``) rather than its first bytes: it
distributes any text evenly, and adjacent suffixes share it, so they are shuffled as one record.

1. The first pass shuffles signatures without text. Most buckets hold a single run and need no more work.
2. The remaining runs are joined with their bytes to form *pieces*. Identical pieces are pre-aggregated,
   so a passage with a million copies is shuffled only once per task.
3. Tasks sort the suffixes of each bucket by their bytes. Oversized buckets are first split by
   additional signatures, the last of which hashes the whole window.

Each pass emits the suffixes it proves unique; all others are repeated. This avoids enumerating the
members of any duplicate group. Hashes are only used for partitioning; equality is always checked on bytes.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import factorize, ranges
from threadmill.llm.frames import ROW_KEY, StepScratch, keep, map_batches, row_key
from threadmill.llm.suffix_sort import signature_runs, find_tied_suffixes
from threadmill.llm.texts import to_buffer
from threadmill.operators.skew import lookup, get_shuffle_partitions

MAX_BUCKET_PIECES = 1_000

# Signatures are computed on segments that roughly fit a core's cache; suffixes are sorted in larger blocks.
_SEGMENT_BYTES = 64 << 10
_SORT_BYTES = 2 << 20
_MAX_OFFSET = 2**31 - 1

_POSITION_SCHEMA = "row_id bigint, row_hash int, start int"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_windows(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or share a text, but never span two texts.
    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end`` in UTF-8 bytes), and the remaining bytes as ``kept``, which may contain partial characters.
    Null text is treated as empty, and text shorter than the window is unchanged. Every row counts as an
    occurrence regardless of its id, so duplicate rows match each other. Very long texts are searched in full,
    in segments of bounded size. Empty input produces empty output.
    """
    text_bytes = (
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("bytes")
    )
    rows = documents.select(F.col("doc_id").cast("long"), *row_key(), text_bytes)
    max_gram_offset = window - math.ceil(window / 3)
    with StepScratch(documents.sparkSession) as steps:
        tied_ranges = steps.save(
            _find_signature_ties(rows, window, window - max_gram_offset)
        )
        segments = _extract_segments(
            rows.join(tied_ranges, ROW_KEY, "left"),
            F.coalesce("tied", _full_range()),
            window,
        )
        unique_ranges = _find_unique_suffix_ranges(
            segments, window, max_gram_offset, steps
        )
        unique_edges = unique_ranges.groupBy(*ROW_KEY).agg(_edges().alias("edges"))
        ranges_by_row = keep(tied_ranges.join(unique_edges, ROW_KEY, "full"))

    # Each range boundary toggles between repeated and unique, so sorting all boundaries subtracts the ranges.
    candidates = F.coalesce("tied", _full_range())
    edges = F.concat(
        candidates.start,
        candidates.end,
        F.coalesce("edges", F.array().cast("array<int>")),
    )
    joined = rows.join(ranges_by_row, ROW_KEY, "left").select(
        "doc_id", "bytes", F.sort_array(edges).alias("edges")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(
        joined, partial(_remove_repeats_batch, window=window), schema, sized_by="bytes"
    )


def _full_range() -> Column:
    return F.array(F.struct(F.lit(0).alias("start"), F.lit(_MAX_OFFSET).alias("end")))


def _edges() -> Column:
    return F.concat(F.collect_list("start"), F.collect_list("end"))


def _extract_segments(rows: DataFrame, suffix_ranges: Column, window: int) -> DataFrame:
    """Extract the ``bytes`` of the windows in the given suffix ranges, as segments of bounded length."""
    end = F.least("end", F.length("bytes") - window + 1)
    start = F.explode(F.sequence("start", F.col("end") - 1, F.lit(_SEGMENT_BYTES)))
    size = F.least(F.col("end") - F.col("start"), F.lit(_SEGMENT_BYTES)) + window - 1
    return (
        rows.select(*ROW_KEY, "bytes", F.inline(suffix_ranges))
        .withColumn("end", end)
        .filter("start < end")
        .withColumn("start", start)
        .select(
            *ROW_KEY,
            "start",
            F.col("bytes").substr(F.col("start") + 1, size).alias("bytes"),
        )
        .withColumn("copies", F.lit(1).cast("long"))
    )


def _merge_duplicates(
    df: DataFrame, key: list[str], value_cols: list[str]
) -> DataFrame:
    """Aggregate to one row per key. ``value_cols`` are only meaningful when ``copies`` is 1."""
    return df.groupBy(*key).agg(
        F.sum("copies").alias("copies"),
        *(F.max(name).alias(name) for name in value_cols),
    )


def _find_signature_ties(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the suffix ranges still ``tied`` after the first radix digit. Fully tied texts are omitted."""
    signature_fn = partial(_compute_signatures, window=window, gram=gram)
    schema = f"{_POSITION_SCHEMA}, copies bigint, signature bigint, n_windows int"
    segments = _extract_segments(rows, _full_range(), window)
    runs = map_batches(
        segments, signature_fn, schema, sized_by="bytes", batch_bytes=_SEGMENT_BYTES
    )
    unique_runs = _merge_duplicates(
        runs, ["signature"], [*ROW_KEY, "start", "n_windows"]
    ).filter("copies = 1")
    unique_runs = unique_runs.repartition(*ROW_KEY).withColumn(
        "end", F.col("start") + F.col("n_windows")
    )
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(F.collect_list("end")), 0).alias("start"),
        F.array_append(F.sort_array(F.collect_list("start")), _MAX_OFFSET).alias("end"),
    )
    gaps_by_row = unique_runs.groupBy(*ROW_KEY).agg(gaps.alias("gaps"))
    return gaps_by_row.select(
        *ROW_KEY, F.filter("gaps", lambda gap: gap.start < gap.end).alias("tied")
    )


def _find_unique_suffix_ranges(
    stretches: DataFrame, window: int, max_gram_offset: int, steps: StepScratch
) -> DataFrame:
    """Return the ranges (``start`` to ``end``) of suffixes that are unique across the given segments."""
    schema = (
        f"{_POSITION_SCHEMA}, copies bigint, signature bigint, anchor int, bytes binary"
    )
    results = []
    while stretches is not None:
        split_fn = partial(
            _split_segments, window=window, gram=window - max_gram_offset
        )
        pieces = map_batches(
            stretches, split_fn, schema, sized_by="bytes", batch_bytes=_SEGMENT_BYTES
        )
        pieces = _merge_duplicates(
            pieces, ["signature", "anchor", "bytes"], [*ROW_KEY, "start"]
        )
        pieces, totals = steps.save_measured(
            pieces, n_bytes=F.sum(F.length("bytes")), n_pieces=F.count("*")
        )

        stretches = None
        if max_gram_offset and totals["n_pieces"] > MAX_BUCKET_PIECES:
            bucket_sizes = (
                pieces.groupBy("signature")
                .count()
                .filter(F.col("count") > MAX_BUCKET_PIECES)
            )
            oversized_buckets, metrics = steps.save_measured(
                bucket_sizes, n_buckets=F.count("*")
            )
            if metrics["n_buckets"]:
                joined = lookup(
                    pieces,
                    oversized_buckets,
                    ["signature"],
                    spread_by=[*ROW_KEY, "start"],
                )
                pieces = joined.filter("count IS NULL")
                stretches = joined.filter("count > 0")
                max_gram_offset = max_gram_offset // 8

        n_blocks = max(
            (totals["n_bytes"] or 0) // _SORT_BYTES,
            get_shuffle_partitions(pieces.sparkSession),
        )
        blocks = pieces.withColumn(
            "block", F.pmod(F.xxhash64("signature"), F.lit(n_blocks))
        ).groupBy("block")
        results.append(
            blocks.applyInArrow(
                lambda block: _find_unique_in_block(block, window),
                f"{_POSITION_SCHEMA}, end int",
            )
        )
    return reduce(DataFrame.union, results)


def _position_columns(
    source: pa.RecordBatch | pa.Table,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
) -> dict:
    """Convert offsets in the ``source`` buffer to row keys and offsets in the original text."""
    text_offsets = source["start"].to_numpy()[rows] + starts - bounds[rows]
    return {name: source[name].take(rows) for name in ROW_KEY} | {
        "start": text_offsets.astype(np.int32)
    }


def _compute_signatures(
    stretches: pa.RecordBatch, window: int, gram: int
) -> pa.RecordBatch:
    data, bounds = to_buffer(stretches["bytes"])
    runs = signature_runs(data, bounds, window, gram)
    signature_ids, first_idx = factorize(runs.signature)
    sizes = runs.n_windows[first_idx].astype(np.int32)
    columns = {
        "copies": np.bincount(signature_ids),
        "signature": runs.signature[first_idx],
        "n_windows": sizes,
    }
    return pa.record_batch(
        _position_columns(stretches, bounds, runs.row[first_idx], runs.start[first_idx])
        | columns
    )


def _split_segments(
    stretches: pa.RecordBatch, window: int, gram: int
) -> pa.RecordBatch:
    data, bounds = to_buffer(stretches["bytes"])
    runs = signature_runs(data, bounds, window, gram)
    ends = runs.start + runs.n_windows + window - 1
    pieces = pa.array(
        [data[start:end] for start, end in zip(runs.start.tolist(), ends.tolist())],
        pa.binary(),
    )
    _, first_idx, piece_ids = np.unique(
        pieces.dictionary_encode().indices, return_index=True, return_inverse=True
    )
    columns = {
        "copies": np.bincount(
            piece_ids, stretches["copies"].to_numpy()[runs.row]
        ).astype(np.int64),
        "signature": runs.signature[first_idx],
        "anchor": runs.anchor[first_idx].astype(np.int32),
        "bytes": pieces.take(first_idx),
    }
    return pa.record_batch(
        _position_columns(stretches, bounds, runs.row[first_idx], runs.start[first_idx])
        | columns
    )


def _find_unique_in_block(pieces: pa.Table, window: int) -> pa.Table:
    """Find a block's unique suffix ranges. Equal windows share an anchor offset, so it is the second radix digit."""
    data, bounds = to_buffer(pieces["bytes"].combine_chunks())
    n_windows = np.diff(bounds) - window + 1
    buckets, _ = factorize(pieces["signature"].to_numpy())
    n_candidates = n_windows * (np.bincount(buckets)[buckets] > 1)
    anchor_keys = ranges(buckets * window - pieces["anchor"].to_numpy(), n_candidates)

    is_unique = np.zeros(len(data), bool)
    is_unique[ranges(bounds[:-1], n_windows * (pieces["copies"].to_numpy() == 1))] = (
        True
    )
    is_unique[
        find_tied_suffixes(data, ranges(bounds[:-1], n_candidates), anchor_keys, window)
    ] = False

    edges = np.union1d(np.flatnonzero(np.diff(is_unique)) + 1, bounds)
    starts = edges[:-1][is_unique[edges[:-1]]]
    sizes = np.diff(edges)[is_unique[edges[:-1]]]
    positions = _position_columns(
        pieces, bounds, np.searchsorted(bounds, starts, "right") - 1, starts
    )
    return pa.table(positions | {"end": (positions["start"] + sizes).astype(np.int32)})


def _remove_repeats_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = batch["bytes"].to_pylist()
    all_spans = []
    deduped_texts = []
    for text, edges in zip(texts, batch["edges"].to_pylist()):
        bounds: list[int] = []
        for start, end in zip(edges[::2], edges[1::2]):
            if start < (end := min(end, len(text) - window + 1)):
                if bounds and start <= bounds[-1]:
                    bounds[-1] = end + window - 1
                else:
                    bounds += [start, end + window - 1]
        all_spans.append(list(zip(bounds[::2], bounds[1::2])))
        deduped_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
            )
        )
    columns = {
        "n_bytes": list(map(len, texts)),
        "spans": pa.array(all_spans, pa.list_(_SPAN_TYPE)),
        "kept": deduped_texts,
    }
    return pa.record_batch({"doc_id": batch["doc_id"]} | columns)
