"""Incrementally load small batches into large Parquet tables, at a cost that scales with batch size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.times import timestamps_to_seconds
from threadmill.layouts import COMMENTS, LINEAGE_COLUMNS, SUBMISSIONS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.keys import first_per_key, union_by_kind
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.updates import split_in_file_order
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import run_concurrently


def load_incrementally(
    warehouse: Warehouse, allow_list: AllowList, batches: Iterable[DataFrame]
) -> None:
    """Load each batch of lines in order, recording receipts and reading only row groups that may contain its ids."""
    warehouse.sort_by_id()
    loader = Loader(warehouse, allow_list, LoadOptions(receipts=True))
    with warehouse.as_only_writer():
        for lines in batches:
            loader.load(lines)
            warehouse.merge_small_writes()


def get_first_deliveries(warehouse: Warehouse, columns: Sequence[str]) -> DataFrame:
    """Return the first source line per ``kind`` and ``id``, with its ``inserted`` flag and the given table columns."""

    def get_first_receipts(kind: str) -> DataFrame:
        receipts = warehouse.receipts[kind].read()
        existing = warehouse.by_kind[kind].read_near(receipts, ["id", *columns])
        return first_per_key(receipts, ["id"], LINEAGE_COLUMNS).join(
            existing, "id", "left"
        )

    return union_by_kind(
        run_concurrently(
            warehouse.spark,
            {kind: partial(get_first_receipts, kind) for kind in warehouse.by_kind},
        )
    )


def table_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the existing tables by id, load the dumps in batches, and report whether each id was new."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS)
    load_incrementally(
        warehouse, data.allow_list, split_in_file_order(data.lines, n_deliveries=2)
    )
    return timestamps_to_seconds(
        get_first_deliveries(warehouse, ["author", "score", "retrieved_on"])
    )
