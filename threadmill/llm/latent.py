"""Latent semantic analysis of passages using hashed TF-IDF and distributed randomised SVD (Halko et al., 2011)."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    sizes_to_bounds,
    list_array_to_matrix,
    group_indices,
    positions_in_group,
    ranges,
    matrix_to_list_array,
)
from threadmill.llm.frames import StepScratch, map_batches
from threadmill.llm.scripts import UNSPACED, WideCharacters, interleave_spans
from threadmill.llm.texts import Spans, Texts, split_batches_by_bytes

# Number of hashed term features; feature 0 is padding. This bounds the size of every matrix collected to the driver.
N_FEATURES = 1 << 14

STRIDE = 16
PASSAGE_TERMS = 2 * STRIDE

# Vectors are summed in column bands of this many floats, or twice as many 16-bit integers. Unlike full vectors,
# one band across all features fits in the CPU cache, and NumPy gathers rows of this size fastest.
BAND_FLOATS = 8

_SVD_OVERSAMPLING = 16
_FEATURE_BLOCK_SIZE = 1 << 7
_ROWS_PER_CHUNK = 1 << 11
_CELLS_PER_CHUNK = 1 << 14
_SEPARATORS = bytes(
    set(range(0x80)) - set((string.ascii_letters + string.digits).encode())
)

# Non-ASCII punctuation and symbols: those up to U+00BF share a UTF-8 lead byte, and the rest fall in these ranges.
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2
_WIDE_SYMBOL_RANGES = [
    (0x2000, 0x3004),
    (0x3008, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]

# Passages are stored as runs of strides. Each stride except the last has the weight of the passage starting there,
# or 0 if there is none. A run's ``weight`` column scales all of these weights.
_RUN_SCHEMA = "n_strides bigint, strides binary, weights binary"
_STRIDES_PER_RUN = 1 << 15
_RUN_TEXT_BYTES = 3 << 20

# Each SVD task shuffles a full-size partial product, so prefer large tasks unless that would leave cores idle.
_MIN_STRIDES_PER_TASK = 1 << 15
_MAX_STRIDES_PER_TASK = 1 << 21


def extract_terms(strings: pa.Array | pa.ChunkedArray) -> Spans:
    """Extract lowercase alphanumeric terms, so that duplicates match regardless of case, punctuation and layout.

    Scripts without spaces are split into overlapping character bigrams; an isolated character is its own term.
    """
    texts = Texts(pc.utf8_lower(strings))
    is_separator = texts.is_among(_SEPARATORS).copy()
    wide_chars = WideCharacters(texts)
    is_separator[
        np.flatnonzero(np.frombuffer(texts.data, np.uint8) == _LATIN1_SYMBOL_LEAD_BYTE)[
            :, None
        ]
        + np.arange(2)
    ] = True
    is_unspaced = wide_chars.are_in(UNSPACED)
    is_separator[
        wide_chars.bytes_of(is_unspaced | wide_chars.are_in(_WIDE_SYMBOL_RANGES))
    ] = True
    ends_bigram = is_unspaced & wide_chars.follow(is_unspaced)
    starts_bigram = np.roll(ends_bigram, -1)
    is_isolated = is_unspaced & ~starts_bigram & ~ends_bigram
    return interleave_spans(
        texts,
        texts.split(is_separator),
        wide_chars.starts[starts_bigram | is_isolated],
        wide_chars.ends[ends_bigram | is_isolated],
    )


class Passages:
    """Sliding windows, two strides long and one stride apart, covering every text that has at least one term.

    ``strides`` holds each stride's distinct features, so a term's frequency in a passage is 1 or 2.
    Each passage has a ``text`` index, an ``offset`` in terms, and the row index of its ``first`` stride.
    """

    def __init__(self, terms: Spans):
        n_strides = np.where(
            terms.per_text > 0, np.maximum(-(-terms.per_text // STRIDE), 2), 0
        )
        bounds = sizes_to_bounds(n_strides)
        n_passages = np.maximum(n_strides - 1, 0)
        feature_ids = np.zeros(bounds[-1] * STRIDE, np.int32)
        feature_ids[ranges(bounds[:-1] * STRIDE, terms.per_text)] = np.maximum(
            terms.hashes & (N_FEATURES - 1), 1
        )
        self.strides = np.sort(feature_ids.reshape(-1, STRIDE), axis=1)
        self.strides[:, 1:][self.strides[:, 1:] == self.strides[:, :-1]] = 0
        self.text = group_indices(n_passages)
        self.offset = positions_in_group(n_passages) * STRIDE
        self.first = ranges(bounds[:-1], n_passages)

    @cached_property
    def features(self) -> np.ndarray:
        return _features(self.strides, self.first)


def _features(strides: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the sorted features of the passages starting at the given stride indices."""
    features = (
        strides.take(starts[:, None] + np.arange(2), axis=0)
        .reshape(-1, PASSAGE_TERMS)
        .astype(np.int32)
    )
    features.sort(axis=1)
    return features


def _find_shared_features(
    strides: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the features present in both strides of a passage. Returns indices into ``starts`` and feature IDs."""
    features = _features(strides, starts).ravel()
    is_duplicate = (features[:-1] == features[1:]) & (features[:-1] > 0)
    is_duplicate[PASSAGE_TERMS - 1 :: PASSAGE_TERMS] = False
    indices = np.flatnonzero(is_duplicate)
    return indices // PASSAGE_TERMS, features[indices]


def build_passage_runs(texts: DataFrame) -> DataFrame:
    """Pack the passages of each ``text`` into runs, with its optional ``weight``. Existing runs pass through unchanged.

    Saved runs can replace the texts as input to the IDF and SVD, which avoids tokenizing them again.
    """
    if "text" not in texts.columns:
        return texts
    weight = (
        F.col("weight") if "weight" in texts.columns else F.lit(1.0).alias("weight")
    )
    return (
        texts.select("text", weight)
        .mapInArrow(_texts_to_runs, _RUN_SCHEMA)
        .withColumn("weight", F.lit(1.0))
    )


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's IDF over the passages of every ``text``, and the total passage count."""
    partial_counts = build_passage_runs(texts.drop("weight")).mapInArrow(
        _count_passages, "feature int, n bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.bincount(
        total_counts["feature"].to_numpy(), total_counts["n"].to_numpy(), N_FEATURES
    )
    idf = np.log((counts[0] + 1) / (counts + 0.5)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


def _count_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the passages in this task that contain each feature. Feature 0 holds the total passage count."""
    counts = np.zeros(N_FEATURES, np.int64)
    n_passages = 0
    for strides, weights in chain.from_iterable(map(_unpack_runs, batches)):
        starts = np.flatnonzero(weights)
        for stride_indices in (starts, starts + 1):
            counts += np.bincount(
                strides.take(stride_indices, axis=0).ravel(), minlength=N_FEATURES
            )
        counts -= np.bincount(
            _find_shared_features(strides, starts)[1], minlength=N_FEATURES
        )
        n_passages += len(starts)
    counts[0] = n_passages
    nonzero = np.flatnonzero(counts)
    yield pa.record_batch({"feature": nonzero.astype(np.int32), "n": counts[nonzero]})


def extract_passages(texts: DataFrame) -> DataFrame:
    """Return one row of ``features`` for each passage of every ``text``."""

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "features": matrix_to_list_array(
                    Passages(extract_terms(batch["text"])).features
                )
            }
        )

    return map_batches(texts.select("text"), extract_features, "features array<int>")


def right_singular_vectors(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    n_passes: int = 2,
    texts: DataFrame | None = None,
) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors of the passage TF-IDF matrix, with rows scaled to norm ``weight``.

    Each ``text`` in ``texts`` contributes all its passages, with its own ``weight``. Each pass multiplies a thin
    basis by the matrix and its transpose on the executors; the last pass only needs that product projected
    onto the basis. Only the fixed-size sum of the partial products is collected to the driver.
    """
    spark = passages.sparkSession
    basis = None
    width = min(rank + _SVD_OVERSAMPLING, N_FEATURES)
    with StepScratch(spark) as steps:
        runs = steps.save(
            passages.mapInArrow(_passages_to_runs, _RUN_SCHEMA).withColumn(
                "weight", F.lit(1.0)
            )
        )
        if texts is not None:
            runs = (
                steps.save(build_passage_runs(texts))
                if "text" in texts.columns
                else texts
            ).unionByName(runs)
        n_strides = runs.agg(F.sum("n_strides")).first()[0] or 0
        n_cores = spark.sparkContext.defaultParallelism
        n_waves = n_strides // (n_cores * _MAX_STRIDES_PER_TASK) + 1
        runs = runs.coalesce(
            min(n_strides // _MIN_STRIDES_PER_TASK + 1, n_waves * n_cores)
        )
        for _ in range(max(n_passes - 1, 1)):
            basis = _orthonormalize(
                _distributed_product(
                    runs, _gram_product, idf, basis, (N_FEATURES, width)
                )
            )
        inner_products = _distributed_product(
            runs, _inner_products, idf, basis, (width, width)
        )
    return _blockwise_matmul(
        basis, np.linalg.eigh(inner_products).eigenvectors[:, ::-1][:, :rank]
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-padded orthonormal basis of the column space. Using the Gram matrix takes far less memory than QR."""
    blocks = (
        block.astype(np.float64)
        for block in np.split(matrix, N_FEATURES // _FEATURE_BLOCK_SIZE)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in blocks))
    norms = np.sqrt(np.where(eigenvalues > 1e-9 * eigenvalues[-1], eigenvalues, np.inf))
    return _blockwise_matmul(matrix, eigenvectors / norms)


def _blockwise_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``matrix @ weights`` as float16, computed in blocks to avoid a full higher-precision copy."""
    product = np.empty((len(matrix), weights.shape[1]), np.float16)
    weights = weights.astype(np.float32, order="C")
    for start in range(0, len(matrix), _FEATURE_BLOCK_SIZE):
        product[start : start + _FEATURE_BLOCK_SIZE] = (
            matrix[start : start + _FEATURE_BLOCK_SIZE] @ weights
        )
    return product


def _passages_to_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack passages into runs, alternating the sorted features between two strides so that neither has duplicates."""
    for batch in batches:
        stride_pairs = (
            list_array_to_matrix(batch["features"], PASSAGE_TERMS)
            .reshape(-1, STRIDE, 2)
            .transpose(0, 2, 1)
        )
        weights = np.zeros(2 * len(batch), np.float32)
        weights[::2] = batch["weight"].to_numpy()
        yield from _pack_runs(stride_pairs.reshape(-1, STRIDE), weights[:-1])


def _texts_to_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _RUN_TEXT_BYTES):
        passages = Passages(extract_terms(batch["text"]))
        weights = np.zeros(len(passages.strides), np.float32)
        weights[passages.first] = batch["weight"].to_numpy()[passages.text]
        yield from _pack_runs(passages.strides, weights[:-1])


def _pack_runs(strides: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(weights), _STRIDES_PER_RUN):
        end = start + _STRIDES_PER_RUN
        run_strides = strides[start : end + 1].astype(np.int16)
        run_weights = weights[start:end]
        yield pa.record_batch(
            {
                "n_strides": [len(run_strides)],
                "strides": [run_strides.tobytes()],
                "weights": [run_weights.tobytes()],
            }
        )


def _unpack_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed_strides, packed_weights in zip(batch["strides"], batch["weights"]):
        strides = np.frombuffer(packed_strides.as_buffer(), np.int16).reshape(
            -1, STRIDE
        )
        yield strides, np.frombuffer(packed_weights.as_buffer(), np.float32)


def _with_scale_factors(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each run's strides and the factors that scale the L2 norm of each passage's TF-IDF row to its weight."""
    squared_idf = np.square(idf)
    for batch in batches:
        for (strides, weights), run_weight in zip(
            _unpack_runs(batch), batch["weight"].to_pylist()
        ):
            starts = np.flatnonzero(weights)
            factors = np.zeros((len(weights), 1), np.float32)
            squared_norms, (rows, features) = np.einsum(
                "ij->i", squared_idf.take(strides)
            ), _find_shared_features(strides, starts)
            cross_terms = np.bincount(rows, squared_idf[features], len(starts))
            factors[starts, 0] = (
                run_weight
                * weights[starts]
                / np.sqrt(
                    squared_norms[starts] + squared_norms[starts + 1] + 2 * cross_terms
                )
            )
            yield strides, factors


def _distributed_product(
    runs: DataFrame,
    multiply: Callable,
    idf: np.ndarray,
    basis: np.ndarray | None,
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``multiply`` to each task's runs and sum the results. Without a basis, all tasks use the same random one."""

    def compute_partial_product(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (local_basis := broadcast_basis.value) is None:
            local_basis = np.random.RandomState(0).standard_normal(
                (N_FEATURES, shape[1])
            )
        partial_product = multiply(
            _with_scale_factors(batches, idf), idf, local_basis.astype(np.float32)
        )
        for block in range(
            0, len(partial_product) if partial_product.any() else 0, _FEATURE_BLOCK_SIZE
        ):
            yield pa.record_batch(
                {
                    "block": [block],
                    "share": [
                        partial_product[block : block + _FEATURE_BLOCK_SIZE].tobytes()
                    ],
                }
            )

    schema = "block bigint, share binary"
    product = np.zeros(shape, np.float32)
    broadcast_basis = runs.sparkSession.sparkContext.broadcast(basis)
    with StepScratch(runs.sparkSession) as steps:
        totals = steps.save(
            runs.mapInArrow(compute_partial_product, schema)
            .repartition("block")
            .mapInArrow(_sum_partial_blocks, schema)
        )
        broadcast_basis.destroy()
        for block, total in totals.toLocalIterator():
            product[block : block + _FEATURE_BLOCK_SIZE] = np.frombuffer(
                total, np.float32
            ).reshape(-1, shape[1])
    return product


def _sum_partial_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each block's partial products incrementally, so memory use does not grow with their number."""
    totals = {}
    for batch in batches:
        for block, partial_product in zip(batch["block"].to_pylist(), batch["share"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                partial_product.as_buffer(), np.float32
            )
    for block, total in totals.items():
        yield pa.record_batch({"block": [block], "share": [total.tobytes()]})


def _gram_product(
    runs: Iterable[tuple], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the passage TF-IDF matrix."""
    term_vectors, scales = _to_fixed_point(idf[:, None] * basis)
    product = np.zeros((2 * len(term_vectors), N_FEATURES, BAND_FLOATS), np.float32)
    for strides, factors in runs:
        (postings, feature_positions), squared_factors = _build_inverted_index(
            strides
        ), np.square(factors).repeat(BAND_FLOATS, axis=1)
        half_bands = (
            half
            for sums in passage_sums(term_vectors, strides)
            for half in np.hsplit(sums, 2)
        )
        # Zero rows cover the out-of-range passages at both ends and the empty stride that pads the posting lists.
        projected = np.zeros((len(strides) + 2, BAND_FLOATS), np.float32)
        for band, sums in zip(product, half_bands):
            np.multiply(sums, squared_factors, out=projected[1:-2])
            band += _sum_rows_by_group(projected[:-1] + projected[1:], postings).take(
                feature_positions, axis=0
            )
    return from_bands(product, len(scales)) * idf[:, None] * scales


def _inner_products(
    runs: Iterable[tuple], idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the inner products between the columns of ``A @ basis``, where ``A`` is the passage TF-IDF matrix."""
    term_vectors, scales = _to_fixed_point(idf[:, None] * basis)
    product = np.zeros((len(scales), len(scales)))
    for strides, factors in runs:
        bands = list(passage_sums(term_vectors, strides))
        for start in range(0, len(factors), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            projected = (
                from_bands([band[chunk] for band in bands], len(scales))
                * factors[chunk]
            )
            product += projected.T @ projected
    return (product * np.outer(scales, scales)).astype(np.float32)


def _to_fixed_point(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize to int16 bands with per-column scales, so passage sums fit in 16 bits and run twice as fast."""
    max_abs = np.abs(vectors).max(axis=0)
    scales = np.where(max_abs > 0, max_abs, 1) / (
        np.iinfo(np.int16).max // PASSAGE_TERMS
    )
    return to_bands(np.rint(vectors / scales).astype(np.int16), 2 * BAND_FLOATS), scales


def to_bands(vectors: np.ndarray, width: int) -> np.ndarray:
    """Split the vectors into bands of ``width`` columns, zero-padding the last band."""
    bands = np.zeros(
        (-(-vectors.shape[1] // width), len(vectors), width), vectors.dtype
    )
    for band, columns in zip(
        bands, np.hsplit(vectors, range(width, vectors.shape[1], width))
    ):
        band[:, : columns.shape[1]] = columns
    return bands


def from_bands(bands: Sequence[np.ndarray], n_columns: int) -> np.ndarray:
    """Reassemble the vectors split by ``to_bands``. Each row of a band is copied as a single value."""
    row_dtype = np.dtype((np.void, bands[0].shape[1] * bands[0].itemsize))
    return np.hstack([band.view(row_dtype) for band in bands]).view(bands[0].dtype)[
        :, :n_columns
    ]


def passage_sums(
    bands: Iterable[np.ndarray], strides: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the sums of the term vectors over each pair of adjacent strides, one band at a time."""
    groups = _split_for_cache(strides.T)
    for band in bands:
        sums = _sum_rows_by_group(band, groups)
        yield sums[:-1] + sums[1:]


def _split_for_cache(groups: np.ndarray) -> list[np.ndarray]:
    """Split columns of row indices into chunks small enough for the referenced rows to fit in the CPU cache."""
    step = max(_CELLS_PER_CHUNK // max(len(groups), 1), 1)
    return [
        groups[:, start : start + step].astype(np.intp, order="C")
        for start in range(0, groups.shape[1], step)
    ]


def _sum_rows_by_group(table: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each column in ``groups``. Floats use BLAS, which is faster."""
    bounds = (
        table.shape[1] * sizes_to_bounds([chunk.shape[1] for chunk in groups])
    ).tolist()
    sums = np.empty(bounds[-1], table.dtype)
    ones = np.ones(max(map(len, groups)), table.dtype)
    for chunk, start, end in zip(groups, bounds, bounds[1:]):
        rows = table.take(chunk, axis=0, mode="clip").reshape(len(chunk), end - start)
        if table.dtype.kind == "f":
            np.dot(ones[: len(rows)], rows, out=sums[start:end])
        else:
            rows.sum(axis=0, out=sums[start:end])
    return sums.reshape(-1, table.shape[1])


def _build_inverted_index(strides: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return posting lists of stride indices, one column per feature, and the position of each feature's column.

    Lengths are rounded up to three significant bits so that many columns have the same length.
    Columns are padded with the index one past the last stride.
    """
    postings = np.argsort(strides.ravel(), kind="stable") // STRIDE
    counts = np.bincount(strides.ravel(), minlength=N_FEATURES)
    starts = sizes_to_bounds(counts)
    counts[0] = 0
    granularity = 1 << np.maximum(np.frexp(counts)[1] - 3, 0)
    padded_lengths = -(-counts // granularity) * granularity
    groups = []
    feature_order = []
    for length in np.unique(padded_lengths):
        features = np.flatnonzero(padded_lengths == length)
        rows = np.arange(length)[:, None]
        stride_indices = postings.take(starts[features] + rows, mode="clip")
        groups += _split_for_cache(
            np.where(rows < counts[features], stride_indices, len(strides))
        )
        feature_order.append(features)
    return groups, np.argsort(np.concatenate(feature_order))
