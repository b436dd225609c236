"""Set-based primary key operations: deduplication, excluding existing keys, and upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.skew import get_broadcastable_values, can_broadcast


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_kind(dfs_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per record kind, adding ``kind`` as the first column."""
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order``. Nulls sort first."""
    return _one_per_key(df, key_cols, order, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order``. Nulls sort first."""
    return _one_per_key(df, key_cols, order, F.max_by)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable,
) -> DataFrame:
    # Unlike a window, partial aggregation shuffles only one row per key per task, however many duplicates there are.
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    return (
        df.groupBy(*key_cols)
        .agg(agg_fn(values, F.struct(*order)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def split_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing``, without shuffling it, into rows that may match an incoming key and rows that cannot.

    Ids increase over time, so even a large batch has few distinct key prefixes (all but the last two
    characters). If the prefixes can be broadcast, a load only needs to shuffle the existing rows that
    share one, regardless of table size. Otherwise all rows are treated as candidate matches.
    """
    if not can_broadcast(existing):
        prefix_hash = F.expr(
            f"xxhash64(left({key_cols[0]}, length({key_cols[0]}) - 2))"
        )
        if (
            prefixes := get_broadcastable_values(
                incoming.select(prefix_hash.alias("_block"))
            )
        ) is not None:
            candidates, unaffected = (
                existing.join(prefixes, prefix_hash == F.col("_block"), how)
                for how in ("left_semi", "left_anti")
            )
            return candidates, unaffected
    return existing, existing.limit(0)


def exclude_existing_keys(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing``. Deduplicate ``incoming`` by key before calling."""
    candidates, _ = split_by_incoming_keys(
        existing.select(*key_cols), incoming, key_cols
    )
    return incoming.join(candidates, list(key_cols), "left_anti")


def merge(
    existing: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    preserved_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. The updates must have the same columns and one row per key.

    An update overwrites every column except ``preserved_cols``, even when the new value is null.
    """
    candidates, unaffected = split_by_incoming_keys(existing, updates, key_cols)
    values = F.struct(*(name for name in existing.columns if name not in key_cols))
    merged_row = F.coalesce("new", "old")
    for name in preserved_cols:
        merged_row = merged_row.withField(name, F.coalesce("old", "new")[name])
    joined = candidates.select(*key_cols, values.alias("old")).join(
        updates.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    return (
        joined.select(*key_cols, merged_row.alias("_row"))
        .select(*key_cols, "_row.*")
        .unionByName(unaffected)
    )
