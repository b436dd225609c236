"""Partition-local preprocessing for the graph operators, run on bounded blocks of rows.

Subsequent joins handle anything left unresolved within a block, so results never depend on partitioning.
This module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1_000_000


def climb_within_blocks(nodes: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the furthest in-block ancestor of each (``id``, ``parent``, ``top``, ``step``) row by pointer jumping.

    Yields each ``id`` with that ancestor's ``top``, the hop count as ``depth``, the sum of ``step`` along
    the path (including both ends) as ``distance``, and the ancestor's parent as ``next``.
    """
    for block in _coalesce_batches(nodes):
        parent = pc.index_in(block["parent"], block["id"]).fill_null(-1).to_numpy()
        steps = block["step"].to_numpy()
        depth = (parent >= 0).astype(np.int64)
        path_sum = depth * steps
        ancestor = np.where(parent >= 0, parent, np.arange(len(block)))
        for _ in range(len(block).bit_length()):
            depth = depth + depth[ancestor]
            path_sum = path_sum + path_sum[ancestor]
            ancestor = ancestor[ancestor]
        distance = path_sum + steps[ancestor]
        columns = [
            block["id"],
            block["top"].take(ancestor),
            depth,
            distance,
            block["parent"].take(ancestor),
        ]
        yield from pa.table(
            columns, ["id", "top", "depth", "distance", "next"]
        ).to_batches()


def lead_within_blocks(edges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each ``node`` a ``leader``: the node with the smallest priority (``lot``) in its block-local component."""
    for block in _coalesce_batches(edges):
        endpoints = pa.concat_arrays(
            block["source"].chunks + block["target"].chunks
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[indices] = np.concatenate(
            [block["source_lot"].to_numpy(), block["target_lot"].to_numpy()]
        )
        sort_order = np.argsort(priorities)
        leaders = sort_order[
            _label_components(
                *np.split(np.argsort(sort_order)[indices], 2), n_nodes=len(priorities)
            )
        ]
        columns = [
            endpoints.dictionary.take(sort_order),
            endpoints.dictionary.take(leaders),
            priorities[leaders],
        ]
        yield pa.record_batch(columns, ["node", "leader", "lot"])


def _label_components(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        unmerged = labels[sources] != labels[targets]
        sources = labels[sources[unmerged]]
        targets = labels[targets[unmerged]]
    return labels


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
