"""Summarize an incoming batch as a few key ranges for Parquet predicate pushdown.

Ids increase over time, so a batch consists of a few dense id ranges plus some late-arriving records. When
files are sorted by key, the scan skips every row group and page outside those ranges.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.skew import can_broadcast

MOST_RANGES = 64

# Keys are grouped into blocks by prefix. The prefix is shortened until there are at most this many blocks.
MOST_BLOCKS = 20_000
_FREE_CHARACTERS = (2, 4, 2**30)
_MAX_KEY_BYTES = 256

Range = tuple[Any, Any]


class PruningBounds(NamedTuple):
    """The partitions and inclusive key ranges covering a set of rows. ``ranges`` is None if a bound is too long."""

    column: str
    partitions: set[int]
    ranges: list[Range] | None

    @classmethod
    def of(cls, rows: DataFrame, column: str, partition: str = "0") -> PruningBounds:
        """Compute the bounds of ``rows``. ``partition`` is a SQL expression with fewer than ``MOST_BLOCKS`` values."""
        agg_exprs = (f"{agg}({column})" for agg in ("min", "max"))
        bounds = [
            F.expr(
                f"IF(octet_length(string({expr})) <= {_MAX_KEY_BYTES}, {expr}, NULL)"
            )
            for expr in agg_exprs
        ]
        for suffix_length in _FREE_CHARACTERS:
            prefix_expr = f"left(string({column}), length(string({column})) - {suffix_length}) AS _block"
            keys = rows.selectExpr(column, f"{partition} AS _partition", prefix_expr)
            blocks = (
                keys.groupBy("_partition", "_block")
                .agg(*bounds)
                .drop("_block")
                .take(MOST_BLOCKS + 1)
            )
            if len(blocks) <= MOST_BLOCKS:
                ranges = [(low, high) for _, low, high in blocks]
                is_bounded = not any(None in key_range for key_range in ranges)
                return cls(
                    column,
                    {partition_id for partition_id, _, _ in blocks},
                    coalesce_ranges(ranges) if is_bounded else None,
                )
        raise ValueError(f"{partition} has more than {MOST_BLOCKS} values")

    def narrow(self, existing: DataFrame) -> DataFrame:
        """Prune ``existing`` to a superset of the rows with matching keys. Small tables are not worth filtering."""
        if self.ranges is None or can_broadcast(existing):
            return existing
        return existing.filter(in_ranges(self.column, self.ranges))


def prune_by_key_range(existing: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Prune ``existing`` to a superset of the rows whose ``column`` value appears in ``rows``."""
    return (
        existing
        if can_broadcast(existing)
        else PruningBounds.of(rows, column).narrow(existing)
    )


def coalesce_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge ranges into at most ``MOST_RANGES`` sorted ranges that cover them, preserving the widest gaps."""
    ranges = sorted(ranges)
    lows = [low for low, _ in ranges]
    running_max = list(accumulate((high for _, high in ranges), max))
    gaps = {
        i: _key_to_ordinal(lows[i]) - _key_to_ordinal(running_max[i - 1])
        for i in range(1, len(ranges))
    }
    widest_gaps = sorted((i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True)[
        : MOST_RANGES - 1
    ]
    split_points = sorted({0, *widest_gaps, len(ranges)})
    return [
        (lows[start], running_max[end - 1]) for start, end in pairwise(split_points)
    ]


def in_ranges(column: str, ranges: Iterable[Range]) -> Column:
    return reduce(
        or_, (F.col(column).between(low, high) for low, high in ranges), F.lit(False)
    )


def _key_to_ordinal(key: str | int) -> int:
    """Map a key to an order-preserving integer, treating strings as fixed-width base-256 numbers."""
    return (
        int.from_bytes(key.encode().ljust(_MAX_KEY_BYTES, b"\0"))
        if isinstance(key, str)
        else key
    )
