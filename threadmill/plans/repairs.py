"""Repair and backfill warehouse tables from the dumps and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community
from threadmill.functions.times import (
    is_plausible_time,
    is_too_early,
    timestamps_to_seconds,
)
from threadmill.layouts import COMMENTS, LEDGER, LINEAGE_COLUMNS, SUBMISSIONS
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import UNKNOWN_FIELD, decode, field
from threadmill.operators.keys import (
    first_per_key,
    last_per_key,
    union_all,
    exclude_existing_keys,
)
from threadmill.operators.normalize import storable_records, to_table_rows
from threadmill.operators.progress import is_pending, with_progress
from threadmill.operators.screen import quarantine_rows, quarantined_lines
from threadmill.operators.skew import lookup
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.results import Additions
from threadmill.records import SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize

# Appended to the source path of summary rows added by a replay.
REPLAYED_SUFFIX = "#replayed"


def recover_missing_records(
    lines: DataFrame, allow_list: AllowList, warehouse: Warehouse
) -> DataFrame:
    """Load already checkpointed lines whose ids are missing from the tables. The ledger is not modified.

    Returns the inserted rows with a ``cause``: ``never_read`` if the file was marked done before the
    line was reached, otherwise ``not_stored``.
    """
    ledger = warehouse.ledger.read()
    additions = Additions(warehouse)
    checkpointed_lines = (
        with_progress(lines, ledger).filter(~is_pending()).select(*lines.columns)
    )
    Loader(warehouse, allow_list).load(checkpointed_lines)
    return with_progress(additions.rows(), ledger).selectExpr(
        "kind",
        "id",
        "subreddit",
        *LINEAGE_COLUMNS,
        "IF(line_no > after_line_no, 'never_read', 'not_stored') AS cause",
    )


def replay(
    allow_list: AllowList, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Reprocess quarantined lines with unknown fields ignored. Only lines that are still rejected stay quarantined.

    ``options`` controls whether the summary is written and subreddit ids are kept. Existing rows are not modified.
    Returns the ``outcome`` of each line: ``still_rejected``, ``filtered_out``, ``duplicate`` or ``inserted``.
    """
    replay_options = LoadOptions(
        summary=options.summary,
        keep_subreddit_id=options.keep_subreddit_id,
        ignore_unknown_fields=True,
    )
    loader = Loader(warehouse, allow_list, replay_options)
    quarantine = warehouse.quarantine.read()
    with loader.stage(quarantined_lines(quarantine)) as batch:
        outcomes = warehouse.publish(
            "last_replay", _predict_outcomes(batch.lines, warehouse)
        )
        Loader(warehouse, allow_list).write(batch)
        if options.summary:
            # Originally valid lines are already in the summary. The rest fall below their file's high-water
            # mark, so a path suffix gives them a separate mark, which keeps repeated replays idempotent.
            unknown_field_rows = quarantine.filter(F.col("reason") == UNKNOWN_FIELD)
            replayed = batch.lines.join(
                unknown_field_rows, list(LINEAGE_COLUMNS), "left_semi"
            )
            loader.write_summary(
                replayed.withColumn("path", F.concat("path", F.lit(REPLAYED_SUFFIX))),
                resumed=True,
            )
        warehouse.quarantine.replace(quarantine_rows(batch.lines))
    return outcomes


def _predict_outcomes(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    def find_new_lines(kind: str) -> DataFrame:
        loadable = staged.filter(F.col("loadable") & (F.col("kind") == kind)).select(
            "id", *LINEAGE_COLUMNS
        )
        return exclude_existing_keys(
            first_per_key(loadable, ["id"], LINEAGE_COLUMNS),
            warehouse.by_kind[kind].read_near(loadable),
            ["id"],
        )

    inserts = union_all(map(find_new_lines, warehouse.by_kind)).selectExpr(
        *LINEAGE_COLUMNS, "true AS is_added"
    )
    outcome = (
        F.when(F.col("rejected"), "still_rejected")
        .when(~F.col("loadable"), "filtered_out")
        .when(F.col("is_added"), "inserted")
        .otherwise("duplicate")
    )
    valid_id = F.when(~F.col("rejected"), F.col("id")).alias("id")
    return staged.join(inserts, list(LINEAGE_COLUMNS), "left").select(
        *LINEAGE_COLUMNS, "kind", valid_id, outcome.alias("outcome")
    )


def repair_dates(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each submission with an implausibly early date using its last dump record with a plausible date.

    Returns the current state of the originally invalid rows, with a ``repaired`` flag.
    """
    table = warehouse.submissions
    ids_to_repair = table.read().filter(is_too_early()).select("id")
    valid_rows = to_table_rows(
        storable_records(lines, SUBMISSION).filter(is_plausible_time()), SUBMISSION
    )
    table.upsert(
        last_per_key(valid_rows, ["id"], LINEAGE_COLUMNS).join(
            ids_to_repair, "id", "left_semi"
        )
    )
    return (
        table.read()
        .join(ids_to_repair, "id", "left_semi")
        .withColumn("repaired", ~is_too_early())
    )


def infer_community_ids(lines: DataFrame) -> DataFrame:
    """Return the most frequent subreddit id in the valid lines of each ``community`` as ``known_id``.

    Ties are broken by the smallest id.
    """
    records_with_id = decode(lines).filter(
        F.col("valid") & (field("subreddit_id") != "")
    )
    id_counts = records_with_id.groupBy(
        community("record.subreddit"), field("subreddit_id").alias("known_id")
    ).count()
    return first_per_key(id_counts, ["community"], [-F.col("count"), "known_id"]).drop(
        "count"
    )


def fill_subreddit_ids(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill null subreddit ids in submissions and label each row ``kept``, ``filled`` or ``unknown``."""
    existing = warehouse.submissions.read_for_rewrite().withColumn(
        "community", community()
    )
    outcome = (
        F.when(F.col("subreddit_id").isNotNull(), "kept")
        .when(F.col("known_id").isNotNull(), "filled")
        .otherwise("unknown")
    )
    joined = lookup(
        existing,
        materialize(infer_community_ids(lines)),
        ["community"],
        spread_by=["id"],
    )
    backfilled = joined.withColumns(
        {"outcome": outcome, "subreddit_id": F.coalesce("subreddit_id", "known_id")}
    )
    warehouse.submissions.replace(backfilled)
    return backfilled.select("id", "subreddit", "subreddit_id", "outcome")


def recover_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records that the ledger marks as processed but that are missing from the tables."""
    data = Dataset(spark, data_dir)
    return recover_missing_records(
        data.lines, data.allow_list, data.working_copy(SUBMISSIONS, COMMENTS, LEDGER)
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps, then replay the quarantine to accept records rejected only for unknown fields."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_copy(SUBMISSIONS, COMMENTS)
    Loader(warehouse, data.allow_list).load(data.lines)
    return replay(data.allow_list, warehouse)


def repair_broken_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload submissions stored with a date before 1990 when the dumps contain a valid record."""
    data = Dataset(spark, data_dir)
    return timestamps_to_seconds(
        repair_dates(data.lines, data.working_copy(SUBMISSIONS))
    )


def backfill_subreddit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``subreddit_id``, which loads leave null by default, using ids inferred from the dumps."""
    data = Dataset(spark, data_dir)
    return fill_subreddit_ids(data.lines, data.working_copy(SUBMISSIONS))
