"""Distributed sums and lookups by integer key, for tables with roughly one row per word in the corpus.

One Spark row per n-gram would make the shuffles several times larger than the corpus. Instead, each row
is a *part*: an ID plus compressed integer columns holding a block of text or a shard of a table. A task
deduplicates a part's keys and emits one message per shard, which Spark then shuffles. Shards are
hash-partitioned on the full key, so even a hot key reaches its shard only once per part.

With more than ``FAN_OUT`` shards, messages would shrink to a few keys each. They are then addressed to a *span*
of shards, and relay stages merge and repartition them, which keeps message size independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    sizes_to_bounds,
    cache_sized_slices,
    hash_columns,
    argsort_high_bits,
    sort_hashes,
    is_run_start,
)

if TYPE_CHECKING:
    from threadmill.workspace import ScratchSpace

Columns = list[np.ndarray]

# Must be a power of two.
FAN_OUT = 1 << 10

PART_SCHEMA = "part bigint, packed binary"
MESSAGE_SCHEMA = "part bigint, packed binary, sender bigint"

# The columns have few repeated sequences worth searching for; the compression comes from entropy coding.
_COMPRESSION = {"strategy": zstandard.STRATEGY_FAST, "hash_log": 6, "min_match": 7}


def pack_slices(columns: Columns, bounds: Sequence[int | None]) -> list[bytes]:
    """Compress consecutive slices of 64-bit columns by byte plane, omitting high-order planes that are all zero."""
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION)
    )
    widths = [
        (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    planes = [
        _to_byte_matrix(column)[:, byte].copy()
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    slices = []
    for start, end in pairwise(bounds):
        lengths = [len(column[start:end]) for column in columns]
        stream = compressor.compressobj(
            sum(width * length for width, length in zip(widths, lengths))
        )
        blocks = [np.array([len(columns), *widths, *lengths], np.uint32).tobytes()]
        for plane in planes:
            blocks += [
                stream.compress(plane[start:end]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        slices.append(b"".join([*blocks, stream.flush()]))
    return slices


def pack(columns: Columns) -> bytes:
    return pack_slices(columns, [0, None])[0]


def shape_of(packed: bytes) -> list[list[int]]:
    """Read the byte width and length of each column from the header."""
    return (
        np.frombuffer(packed, np.uint32, 2 * int.from_bytes(packed[:4], "little"), 4)
        .reshape(2, -1)
        .T.tolist()
    )


def unpack(*slices: bytes) -> Columns:
    """Decompress the slices and concatenate each column. Returns an empty list if there are no slices."""
    decompressor = zstandard.ZstdDecompressor()
    shapes = list(map(shape_of, slices))
    bounds = [
        sizes_to_bounds([length for _, length in column_shapes]).tolist()
        for column_shapes in zip(*shapes)
    ]
    columns = [np.zeros(column_bounds[-1], np.int64) for column_bounds in bounds]
    for i, (packed, shape) in enumerate(zip(slices, shapes)):
        planes = np.frombuffer(
            decompressor.decompress(memoryview(packed)[4 + 8 * len(shape) :]), np.uint8
        )
        for column, starts, (width, length) in zip(columns, bounds, shape):
            byte_matrix = _to_byte_matrix(column)[starts[i] : starts[i + 1]]
            for byte in range(width):
                byte_matrix[:, byte], planes = planes[:length], planes[length:]
    return columns


def unpack_all(rows: pa.Table) -> Columns:
    # Arrow's pool would otherwise retain memory from earlier groups that NumPy is about to need.
    pa.default_memory_pool().release_unused()
    return unpack(*rows["packed"].to_pylist())


def _to_byte_matrix(column: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8)


def sum_by(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def match_keys(keys: Columns, table_keys: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in a shard and the indices of the matching shard rows."""
    order, key_hashes = sort_hashes(hash_columns(keys))
    table_order, table_hashes = sort_hashes(hash_columns(table_keys))
    rows = np.searchsorted(table_hashes, key_hashes)
    matched = np.flatnonzero(
        (np.append(table_hashes, np.uint64(0)).take(rows) == key_hashes)
        & (rows < len(table_hashes))
    )
    return order.take(matched), table_order.take(rows.take(matched))


class Routes:
    """One part's deduplicated keys, partitioned by shard in a deterministic order that any task can recompute."""

    def __init__(self, keys: Columns, n_shards: int, span: int | None = None):
        span = span or _top_level_span(n_shards)
        target_bits = min(n_shards, FAN_OUT - 1).bit_length()
        targets = np.empty(len(keys[0]), np.uint32)
        sort_keys = np.empty(len(keys[0]), np.uint64)
        for rows in cache_sized_slices(len(sort_keys)):
            hashes = hash_columns(key[rows] for key in keys)
            targets[rows] = slice_targets = (
                (hashes & 0xFFFFFFFF) * np.uint64(n_shards) >> 32
            ) // span
            # Sort by target, then the first column clamped to 16 bits (sorted columns compress well), then hash.
            key_prefix = np.minimum(keys[0][rows].view(np.uint64), 0xFFFF)
            sort_keys[rows] = (
                slice_targets << (64 - target_bits)
                | (key_prefix << 48 | hashes >> 16) >> target_bits
            )
        self._order = argsort_high_bits(sort_keys)
        self._keys = [key.take(self._order) for key in keys]
        self._firsts = np.flatnonzero(is_run_start(*self._keys))
        self._targets = targets

    def messages(self, sender: int, *sum_columns: np.ndarray | None) -> pa.Table:
        """Build one ``MESSAGE_SCHEMA`` row per target with its keys and per-key sums. A None column counts rows."""
        targets, sizes = np.unique(self._targets, return_counts=True)
        columns = [key.take(self._firsts) for key in self._keys]
        columns += [
            (
                self._repeats()
                if values is None
                else np.add.reduceat(values.take(self._order), self._firsts)
            )
            for values in sum_columns
        ]
        packed = pack_slices(
            columns, np.searchsorted(self._firsts, sizes_to_bounds(sizes)).tolist()
        )
        return _build_messages(
            targets.astype(np.int64), packed, np.full(len(targets), sender)
        )

    def answers(self, replies: pa.Table) -> tuple[np.ndarray, Columns]:
        """Unpack the shards' replies. Returns each original key's row index and the value columns it indexes."""
        rows = np.empty(len(self._order), np.int32)
        rows[self._order] = np.repeat(
            np.arange(len(self._firsts), dtype=np.int32), self._repeats()
        )
        return rows, unpack_all(replies.sort_by("sender")) or [np.zeros(0, np.int64)]

    def _repeats(self) -> np.ndarray:
        return np.diff(self._firsts, append=len(self._order))


def _top_level_span(n_shards: int) -> int:
    return (
        1 if n_shards <= FAN_OUT else FAN_OUT * _top_level_span(-(-n_shards // FAN_OUT))
    )


def _build_messages(
    targets: Sequence[int], packed: list[bytes], senders: Sequence[int]
) -> pa.Table:
    return pa.table(
        {"part": targets, "packed": pa.array(packed, pa.binary()), "sender": senders}
    )


def _count_keys_per_message(messages: pa.Table) -> np.ndarray:
    return np.array(
        [shape_of(packed)[0][1] for packed in messages["packed"].to_pylist()], np.int64
    )


def map_parts(
    parts: DataFrame, func: Callable[[int, Columns], pa.Table], schema: str
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, packed in zip(batch["part"], batch["packed"]):
                yield from func(part_id.as_py(), unpack(packed.as_py())).to_batches()

    return parts.select("part", "packed").mapInArrow(map_batches, schema)


def map_parts_with_messages(
    parts: DataFrame,
    messages: DataFrame,
    func: Callable[[int, Columns, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``map_parts``, but also pass ``func`` the messages addressed to each part."""

    def map_cogroup(part: pa.Table, part_messages: pa.Table) -> pa.Table:
        return func(part["part"][0].as_py(), unpack_all(part), part_messages)

    return (
        parts.select("part", "packed")
        .groupBy("part")
        .cogroup(messages.groupBy("part"))
        .applyInArrow(map_cogroup, schema)
    )


def _group_by_salted_part(messages: DataFrame, n_salts: int) -> GroupedData:
    return messages.withColumn(
        "lane", F.pmod(F.hash("sender"), F.lit(n_salts))
    ).groupBy("part", "lane")


def _merge_into_relays(messages: DataFrame, n_salts: int) -> DataFrame:
    """Merge each span's messages into ``n_salts`` parts, appending per-message sender, target and size columns."""

    def merge_messages(group: pa.Table) -> pa.Table:
        group = group.sort_by("sender")
        routing_columns = [
            group["sender"].to_numpy(),
            group["part"].to_numpy(),
            _count_keys_per_message(group),
        ]
        relay_id = group["part"][0].as_py() * n_salts + group["lane"][0].as_py()
        return pa.table(
            {"part": [relay_id], "packed": [pack(unpack_all(group) + routing_columns)]}
        )

    return _group_by_salted_part(messages, n_salts).applyInArrow(
        merge_messages, PART_SCHEMA
    )


def deliver(messages: DataFrame, n_shards: int, n_summed: int) -> DataFrame:
    """Route the ``Routes.messages`` of about ``n_shards`` parts through any relays, which partially aggregate them."""

    def forward(span: int, relay_id: int, columns: Columns) -> pa.Table:
        return Routes(columns[: -3 - n_summed], n_shards, span).messages(
            relay_id, *columns[-3 - n_summed : -3]
        )

    span = _top_level_span(n_shards)
    while span > 1:
        messages, span = (
            map_parts(
                _merge_into_relays(messages, span),
                partial(forward, span // FAN_OUT),
                MESSAGE_SCHEMA,
            ),
            span // FAN_OUT,
        )
    return messages


def _split_relay_replies(
    keys: Columns, routing_columns: Columns, replies: pa.Table, n_shards: int, span: int
) -> pa.Table:
    """Split the replies to a relay among the senders of the messages it merged."""
    senders, targets, sizes = routing_columns
    rows, values = Routes(keys, n_shards, span // FAN_OUT).answers(replies)
    return _build_messages(
        senders,
        pack_slices([column.take(rows) for column in values], sizes_to_bounds(sizes)),
        targets,
    )


def count_keys(
    parts: DataFrame,
    extract_counts: Callable[[Columns], Columns],
    n_shards: int,
    build_shard: Callable[[int, Columns, np.ndarray], tuple[pa.Table, np.ndarray]],
    schema: str,
    scratch: ScratchSpace,
    span: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sum the last column from ``extract_counts``, grouped by the others. Returns the shards and their replies.

    ``build_shard`` turns keys and sums into a shard's row and one value per key. The replies carry those
    values back to the parts for ``Routes.answers``, so no part has to resend its keys to look them up. Keys
    that sum to zero are not stored and get a value of zero. Both DataFrames are backed by ``scratch``.
    """
    span = span or _top_level_span(n_shards)

    def emit_partial_counts(part_id: int, columns: Columns) -> pa.Table:
        *keys, counts = extract_counts(columns)
        return Routes(keys, n_shards, span).messages(part_id, counts)

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        keys, totals, group_ids = _sum_by_key(unpack_all(messages))
        nonzero = np.flatnonzero(totals)
        # Sort by the first key column, since a sorted column compresses to almost nothing.
        nonzero = nonzero.take(
            argsort_high_bits(keys[0].take(nonzero).view(np.uint64) << 32)
        )
        keys, values = [key.take(nonzero) for key in keys], np.zeros_like(totals)
        shard, values[nonzero] = build_shard(
            messages["part"][0].as_py(), keys, totals.take(nonzero)
        )
        packed = pack_slices(
            [values.take(group_ids)],
            sizes_to_bounds(_count_keys_per_message(messages)).tolist(),
        )
        replies = _build_messages(messages["sender"], packed, messages["part"])
        return pa.concat_tables(
            [shard if len(nonzero) else shard.slice(0, 0), replies],
            promote_options="default",
        )

    def route_replies(_relay_id: int, columns: Columns, replies: pa.Table) -> pa.Table:
        return _split_relay_replies(columns[:-4], columns[-3:], replies, n_shards, span)

    partial_counts = map_parts(parts, emit_partial_counts, MESSAGE_SCHEMA)
    if span > 1:
        relays = scratch.save(_merge_into_relays(partial_counts, span))
        next_span = span // FAN_OUT
        table, replies = count_keys(
            relays,
            lambda columns: columns[:-3],
            n_shards,
            build_shard,
            schema,
            scratch,
            next_span,
        )
        return table, map_parts_with_messages(
            relays, replies, route_replies, MESSAGE_SCHEMA
        )
    combined = scratch.save(
        partial_counts.groupBy("part").applyInArrow(
            aggregate_shard, f"{schema}, sender bigint"
        )
    )
    is_reply = F.col("sender").isNotNull()
    return combined.filter(~is_reply).drop("sender"), combined.filter(is_reply).select(
        "part", "packed", "sender"
    )


def _sum_by_key(columns: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Return the distinct keys, the per-key sums of the last column, and each row's index into the distinct keys."""
    *keys, counts = columns
    order, hashes = sort_hashes(hash_columns(keys))
    is_first = is_run_start(hashes)
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_first, dtype=np.int32) - 1
    first_indices = order[is_first]
    return (
        [key.take(first_indices) for key in keys],
        sum_by(group_ids, counts, len(first_indices)),
        group_ids,
    )


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table with one ``PART_SCHEMA`` row per non-empty shard: key columns, then ``n_values`` value columns."""

    shards: DataFrame
    n_shards: int
    n_values: int

    def ask(
        self,
        parts: DataFrame,
        extract_keys: Callable[[Columns], Columns],
        n_parts: int,
        span: int | None = None,
    ) -> DataFrame:
        """Look up each part's keys and return the replies for ``Routes.answers``. Missing keys get zeros.

        If parts far outnumber shards, each shard is replicated across several salt values to spread its requests.
        """
        n_shards, span = self.n_shards, span or _top_level_span(self.n_shards)
        n_salts = max(round(n_parts * span / n_shards), 1)

        def build_requests(part_id: int, columns: Columns) -> pa.Table:
            return Routes(extract_keys(columns), n_shards, span).messages(part_id)

        def route_replies(
            _relay_id: int, columns: Columns, replies: pa.Table
        ) -> pa.Table:
            return _split_relay_replies(
                columns[:-3], columns[-3:], replies, n_shards, span
            )

        requests = map_parts(parts, build_requests, MESSAGE_SCHEMA)
        if span > 1:
            relays = _merge_into_relays(requests, n_salts)
            replies = self.ask(
                relays, lambda columns: columns[:-3], n_parts, span // FAN_OUT
            )
            return map_parts_with_messages(
                relays, replies, route_replies, MESSAGE_SCHEMA
            )
        replicas = self.shards.select(
            "part",
            "packed",
            F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("lane"),
        )
        cogrouped = _group_by_salted_part(requests, n_salts).cogroup(
            replicas.groupBy("part", "lane")
        )
        n_values = self.n_values
        return cogrouped.applyInArrow(
            lambda shard_requests, shard: _serve_lookups(
                shard_requests, shard, n_values
            ),
            MESSAGE_SCHEMA,
        )


def _serve_lookups(requests: pa.Table, shard: pa.Table, n_values: int) -> pa.Table:
    replies = []
    if keys := unpack_all(requests):
        shard_columns = unpack_all(shard) or [np.zeros(0, np.int64)] * (
            len(keys) + n_values
        )
        matched, rows = match_keys(keys, shard_columns[: len(keys)])
        values = np.zeros((len(keys[0]), n_values), np.int64)
        values[matched] = np.column_stack(shard_columns[len(keys) :]).take(rows, axis=0)
        replies = pack_slices(
            list(values.T.copy()),
            sizes_to_bounds(_count_keys_per_message(requests)).tolist(),
        )
    return _build_messages(requests["sender"], replies, requests["part"])
