"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into shards of bounded size. Each shard quantizes every dimension into
equal-frequency cells and stores each component's cell index alongside the exact vectors. Scanning the cells
gives a lower and an upper bound for each score. Candidates are then rescored with their exact vectors, highest
upper bound first, until no remaining bound can beat the k-th score. With the negated score as the distance, this
is the same as ordering by lower bound. Duplicate vectors tie, so only the first few in each group can reach the
top k, and the scan skips the rest.

Queries are broadcast a few blocks at a time, and the index is scanned in place. Each task carries every query's
k-th score across shards as a pruning threshold, so it reads progressively fewer exact vectors, and emits at most
k results per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.arrays import group_indices, positions_in_group, is_run_start
from threadmill.llm.frames import StepScratch, keep, write_table
from threadmill.operators.keys import union_all
from threadmill.operators.skew import spread
from threadmill.workspace import new_folder

# Approximate maximum number of components per shard or query block, and the preferred minimum per shard.
MOST_COMPONENTS = 1 << 21
_MIN_COMPONENTS = 1 << 16

# Number of query blocks handled by one index scan. Limits the broadcast size.
BLOCKS_PER_SCAN = 8

_BOUNDS_BATCH_SIZE = 1 << 21

_VECTORS_SCHEMA = "ids binary, exact binary, number_type string"
_SHARD_SCHEMA = f"shard int, {_VECTORS_SCHEMA}, cells binary, lows binary, highs binary, copy_numbers binary"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def to_fixed_point(
    vectors: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, converting each component x to ``floor(scale * x)``.

    Drops vectors that are null or contain a null or non-finite component.
    """
    values = F.col(column).cast("array<double>")
    finite_df = vectors.filter(F.forall(values, lambda x: F.abs(x) < math.inf))
    return finite_df.select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index over a table's ``vec_id`` and integer ``vector`` columns, stored as one row per shard.

    For both indexed vectors and queries, rows containing any null are dropped, duplicate ids keep only
    their smallest vector, and shorter vectors are zero-padded.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 6, uri: str | None = None
    ) -> VectorIndex:
        """Build an index with ``2 ** bits`` cells per dimension and write it to ``uri``.

        The location defaults to a new directory under the shared folder.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell's number has to fit a byte")
        spark = vectors.sparkSession
        with StepScratch(spark) as steps:
            deduped_df, n_components = _deduplicate_vectors(vectors, steps)
            min_shards = min(
                spark.sparkContext.defaultParallelism, n_components // _MIN_COMPONENTS
            )
            sharded_df = deduped_df.withColumn(
                "shard", _lot(max(min_shards, n_components // MOST_COMPONENTS + 1))
            )
            index_df = sharded_df.groupBy("shard").applyInArrow(
                lambda shard: _quantize_shard(shard, 1 << bits), _SHARD_SCHEMA
            )
            return cls(
                write_table(index_df, uri or new_folder(spark, "vector-file").uri)
            )

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> VectorIndex:
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(uri))

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product for each query, breaking ties by smaller id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, which must fit in 64 bits.
        ``skip_own`` excludes matches on the query's own id. The result is empty if there are no queries or vectors.
        """
        if k < 1:
            raise ValueError("k must be positive")
        with StepScratch(queries.sparkSession) as steps:
            deduped_df, n_components = _deduplicate_vectors(queries, steps)
            n_blocks = n_components // MOST_COMPONENTS + 1
            by_block = deduped_df.withColumn("block", _lot(n_blocks)).groupBy("block")
            blocks_df = steps.save(
                by_block.applyInArrow(_pack_block, f"block int, {_VECTORS_SCHEMA}")
            )
            scan_results = [
                self._scan(
                    blocks_df.filter(
                        F.col("block").between(start, start + BLOCKS_PER_SCAN - 1)
                    ),
                    k,
                    skip_own,
                    steps,
                )
                for start in range(0, n_blocks, BLOCKS_PER_SCAN)
            ]
            return keep(union_all(scan_results))

    def _scan(
        self, blocks: DataFrame, k: int, skip_own: bool, steps: StepScratch
    ) -> DataFrame:
        """Search the index for these query blocks. Results are saved so task retries don't need the broadcast."""
        broadcast_blocks = blocks.sparkSession.sparkContext.broadcast(
            blocks.toArrow().to_pylist()
        )
        search = partial(
            _search_shards, blocks=broadcast_blocks, k=k, skip_own=skip_own
        )
        matches_df = spread(self.shards, "shard").mapInArrow(search, _RESULT_SCHEMA)
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        try:
            return steps.save(
                matches_df.select(
                    "query_id", rank.alias("rank"), "vec_id", "score"
                ).filter(F.col("rank") <= k)
            )
        finally:
            broadcast_blocks.destroy()


def _deduplicate_vectors(
    vectors: DataFrame, steps: StepScratch
) -> tuple[DataFrame, int]:
    """Return one null-free vector per id, and the total component count after padding to the longest vector."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    saved_df, metrics = steps.save_measured(
        deduped_df, n=F.count("*"), width=F.max(F.size("vector"))
    )
    return saved_df, metrics["n"] * (metrics["width"] or 1)


def _lot(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, using the smallest dtype that fits."""
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dtype_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    matrix = np.zeros(
        (len(rows), sizes.max(initial=1)), np.min_scalar_type(dtype_bound)
    )
    matrix[group_indices(sizes), positions_in_group(sizes)] = values
    return rows["vec_id"].to_numpy(), matrix


def _pack_vectors(ids: np.ndarray, exact: np.ndarray) -> dict[str, list]:
    return {
        "ids": [ids.tobytes()],
        "exact": [exact.tobytes()],
        "number_type": [exact.dtype.name],
    }


def _unpack_vectors(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["exact"], row["number_type"]).reshape(len(ids), -1)


def _pack_block(rows: pa.Table) -> pa.Table:
    return pa.table({"block": rows["block"][:1]} | _pack_vectors(*_as_matrix(rows)))


def _quantize_shard(rows: pa.Table, n_cells: int) -> pa.Table:
    shard = Shard.of(*_as_matrix(rows), n_cells)
    index_columns = {
        name: [getattr(shard, name).tobytes()]
        for name in ("cells", "lows", "highs", "copy_numbers")
    }
    return pa.table(
        {"shard": rows["shard"][:1]}
        | _pack_vectors(shard.ids, shard.exact)
        | index_columns
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], blocks: Broadcast, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    searches = [
        BlockSearch(*_unpack_vectors(block), k, skip_own) for block in blocks.value
    ]
    for shard in (Shard.of_row(row) for batch in batches for row in batch.to_pylist()):
        for search in searches:
            search.visit(shard)
    for search in searches:
        yield pa.record_batch(list(search.best.T), ["query_id", "vec_id", "score"])


class BlockSearch:
    """Tracks a query block's running top k across shards, as (query id, vector id, score) rows in ``best``."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self._kth_scores: dict[int, int] = {}
        self.best = np.empty((0, 3), np.int64)

    def visit(self, shard: Shard) -> None:
        matches = shard.search(
            self._query_ids, self._queries, self._k, self._skip_own, self._kth_scores
        )
        rows = np.vstack([self.best, np.fromiter(matches, (np.int64, 3))])
        rows = rows[np.lexsort((rows[:, 1], ~rows[:, 2], rows[:, 0]))]
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.best, self._kth_scores = rows[ranks <= self._k], dict(
            rows[ranks == self._k, ::2].tolist()
        )


@dataclass(frozen=True)
class Shard:
    """One shard of the index, with vectors sorted by ``ids``.

    ``copy_numbers`` holds the number of duplicates that precede each vector. ``lows`` and ``highs`` hold the
    cell boundaries, with one row per cell and one column per dimension.
    """

    ids: np.ndarray
    exact: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    copy_numbers: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, exact: np.ndarray, n_cells: int) -> Shard:
        n_cells = min(n_cells, len(ids))
        order = np.argsort(exact, axis=0, kind="stable")
        sorted_values = np.take_along_axis(exact, order, 0)
        offsets = np.arange(n_cells + 1) * len(ids) // n_cells
        cells = np.empty(exact.shape, np.uint8)
        np.put_along_axis(cells, order, group_indices(np.diff(offsets))[:, None], 0)
        return cls(
            ids,
            exact,
            cells,
            sorted_values[offsets[:-1]],
            sorted_values[offsets[1:] - 1],
            _rank_duplicates(exact),
        )

    @classmethod
    def of_row(cls, row: dict) -> Shard:
        ids, exact = _unpack_vectors(row)
        lows, highs = (
            np.frombuffer(row[name], exact.dtype).reshape(-1, exact.shape[1])
            for name in ("lows", "highs")
        )
        cells = np.frombuffer(row["cells"], np.uint8).reshape(exact.shape)
        return cls(
            ids, exact, cells, lows, highs, np.frombuffer(row["copy_numbers"], np.int32)
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own: bool,
        thresholds: dict[int, int] | None = None,
    ) -> Iterator[tuple]:
        """Yield (query id, vector id, score) for the top ``k`` matches of each query.

        If a query has a score in ``thresholds``, vectors whose upper bound is below it are pruned.
        """
        n_dims = self.cells.shape[1]
        thresholds = thresholds or {}
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        queries = queries.astype(self._exact_type(queries))
        rows = np.flatnonzero(self.copy_numbers < k + skip_own)
        ids = self.ids[rows]
        bounds = self._doubled_bounds(rows, queries)
        for query_id, query, (upper_bounds, slack, max_bound) in zip(
            query_ids.tolist(), queries, bounds
        ):
            if query_id in thresholds and max_bound < 2 * thresholds[query_id]:
                continue
            own_index = np.searchsorted(ids, query_id)
            if skip_own and own_index < len(ids) and ids[own_index] == query_id:
                upper_bounds[own_index] = -np.inf
            cutoff = (
                2 * thresholds[query_id]
                if query_id in thresholds
                else _kth_highest(upper_bounds - 2 * slack, k)
            )
            candidates = np.flatnonzero(upper_bounds >= cutoff)
            candidates = candidates[upper_bounds[candidates] > -np.inf]
            for row, score in zip(
                *self._read_until_certain(
                    query, rows[candidates], upper_bounds[candidates], k
                )
            ):
                yield query_id, int(self.ids[row]), int(score)

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that can score these queries without rounding error."""
        max_abs = np.abs([self.lows[0], self.highs[-1]], dtype=float).max(axis=0)
        sum_bound = 4 * ((np.abs(queries, dtype=float) + 1) @ (max_abs + 1)).max()
        return (
            np.float32
            if sum_bound < 2**24
            else np.float64 if sum_bound < 2**53 else object
        )

    def _doubled_bounds(
        self, rows: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield, per query, the rows' doubled score upper bounds, their slack, and the largest doubled bound.

        A row's slack is the difference between the upper and lower bounds of its score.
        """
        lows = self.lows.astype(queries.dtype)
        highs = self.highs.astype(queries.dtype)
        cells = self.cells[rows]
        doubled_midpoints, widths = (
            np.take_along_axis(grid, cells, 0).T
            for grid in (highs + lows, highs - lows)
        )
        batch_size = max(_BOUNDS_BATCH_SIZE // len(rows), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            upper_bounds = batch @ doubled_midpoints
            slack = np.abs(batch) @ widths
            upper_bounds += slack
            yield from zip(upper_bounds, slack, upper_bounds.max(axis=1).tolist())

    def _read_until_certain(
        self, query: np.ndarray, rows: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their exact scores. Each batch doubles the number of vectors rescored."""
        order = np.argsort(-upper_bounds, kind="stable")
        queue = rows[order]
        upper_bounds = upper_bounds[order]
        scores = query[:0]
        while len(batch := queue[len(scores) : max(2 * len(scores), k)]):
            if len(scores) and 2 * _kth_highest(scores, k) > upper_bounds[len(scores)]:
                break
            scores = np.append(scores, self.exact[batch].astype(query.dtype) @ query)
        id_order = np.argsort(queue[: len(scores)], kind="stable")
        top_k = id_order[np.argsort(-scores[id_order], kind="stable")[:k]]
        return queue[top_k], scores[top_k]


def _kth_highest(values: np.ndarray, k: int):
    index = max(len(values) - k, 0)
    return np.partition(values, index)[index]


def _rank_duplicates(exact: np.ndarray) -> np.ndarray:
    row_bytes = np.ascontiguousarray(exact).view(f"V{exact[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    ranks = np.empty(len(exact), np.int32)
    ranks[order] = positions_in_group(
        np.diff(np.flatnonzero(is_run_start(row_bytes[order])), append=len(order))
    )
    return ranks
