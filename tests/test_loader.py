"""Tests for loader output, idempotency, crash recovery and handling of invalid lines."""

import pytest
from pyspark import TaskContext

from tests.helpers import (
    COMMENT_FILE,
    JULY,
    SUBMISSION_FILE,
    comment,
    make_df,
    make_lines_df,
    collect_sorted_rows,
    submission,
)
from threadmill import AllowList, Loader, LoadOptions, RejectedLinesError, Warehouse
from threadmill.layouts import LEDGER, SUBMISSIONS
from threadmill.plans.ingest import (
    load_summary,
    simulate_crash_recovery,
    count_written_per_file,
)
from threadmill.plans.repairs import recover_missing_records, replay
from threadmill.plans.upkeep import compact_summary
from threadmill.sinks.database import session_database

LINES_SCHEMA = "path string, line_no bigint, line string"


@pytest.fixture(params=["parquet", "database"])
def any_warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        yield Warehouse(spark, str(tmp_path))
    else:
        with session_database(spark) as database:
            yield Warehouse(spark, str(tmp_path), database)


def make_loader(warehouse: Warehouse, **options) -> Loader:
    return Loader(warehouse, AllowList(["science"]), LoadOptions(**options))


@pytest.mark.parametrize(
    ("options", "scores"),
    [
        ({}, [5, 1, 3]),
        ({"skip_existing": True}, [5, 1, 3]),
        ({"on_conflict": "update"}, [5, 2, 6]),
        ({"on_conflict": "newest"}, [5, 1, 4]),
    ],
)
def test_duplicate_ids_are_resolved_by_conflict_policy(
    spark, any_warehouse, options, scores
):
    load = make_loader(any_warehouse, kind="submission", **options).load
    existing_row = {
        "id": "a",
        "score": 1,
        "retrieved_on": JULY,
        "subreddit_id": "t5_kept",
    }
    any_warehouse.submissions.insert_new(make_df(spark, SUBMISSIONS, [existing_row]))
    records = [
        ("a", 2, JULY),
        ("b", 3, JULY),
        ("b", 4, JULY + 9),
        ("B", 5, JULY),
        ("b", 6, JULY + 9),
    ]
    lines = [
        submission(id=key, score=score, retrieved_on=ts, subreddit_id="t5_new")
        for key, score, ts in records
    ]
    for _ in range(2):
        load(make_lines_df(spark, {SUBMISSION_FILE: lines}))
        rows = collect_sorted_rows(
            any_warehouse.submissions.read(), "id", "score", "subreddit_id"
        )
        assert rows == list(zip("Bab", scores, [None, "t5_kept", None]))


@pytest.mark.parametrize(
    "options",
    [
        {"on_conflict": "update", "skip_existing": True},
        {"on_conflict": "merge"},
        {"on_error": "refuse_file", "max_lines_per_file": 5},
        {"max_lines_per_file": 0},
        {"kind": "thread"},
    ],
)
def test_invalid_options_raise_value_error(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


def test_fail_mode_writes_nothing_on_invalid_line(spark, warehouse):
    lines_df = make_lines_df(
        spark,
        {
            SUBMISSION_FILE: [submission()],
            COMMENT_FILE: [comment(), comment(subreddit="x", foo=1)],
        },
    )
    with pytest.raises(RejectedLinesError, match="'line_no': 2, 'field': 'foo'"):
        make_loader(warehouse, on_error="fail").resume(lines_df)
    assert [
        table.locations() for table in (*warehouse.by_kind.values(), warehouse.ledger)
    ] == [[], [], []]


def test_rejected_file_loads_after_being_fixed(spark, warehouse):
    strict_loader = make_loader(warehouse, on_error="refuse_file")
    strict_loader.resume(
        make_lines_df(spark, {"c/1": [comment(id="a"), "{"], "c/2": [comment(id="b")]})
    )
    assert collect_sorted_rows(warehouse.ledger.read(), "path", "is_done") == [
        ("c/2", True)
    ]
    strict_loader.resume(
        make_lines_df(
            spark,
            {"c/1": [comment(id="a")], "c/2": [comment(id="b"), comment(id="grown")]},
        )
    )
    assert collect_sorted_rows(warehouse.comments.read(), "id") == [("a",), ("b",)]


def test_resume_increments_ledger_counts_and_preserves_other_entries(spark, warehouse):
    ledger_rows = [
        ("begun", 3, 100, False),
        ("beyond", 9, 100, False),
        ("done", 1, 100, True),
        ("gone", 2, 100, False),
    ]
    warehouse.ledger.replace(make_df(spark, LEDGER, ledger_rows))
    files = {
        path: [comment(id=f"{path[:3]}{line_no}") for line_no in range(1, 6)]
        for path in ("begun", "beyond", "done", "new")
    }
    line_length = len(files["new"][0])
    assert make_loader(warehouse).resume(make_lines_df(spark, files)).processed == 7
    assert make_loader(warehouse).resume(make_lines_df(spark, files)).processed == 0
    assert collect_sorted_rows(warehouse.comments.read().filter("id < 'n'"), "id") == [
        ("beg4",),
        ("beg5",),
    ]
    assert collect_sorted_rows(warehouse.ledger.read().drop("last_line_no")) == [
        ("begun", 5, 100 + 2 * line_length, True),
        ("beyond", 9, 100, True),
        *ledger_rows[2:],
        ("new", 5, 5 * line_length, True),
    ]


def test_loading_one_kind_leaves_the_other_kind_pending(spark, warehouse):
    lines_df = make_lines_df(
        spark, {SUBMISSION_FILE: [submission()], COMMENT_FILE: [comment()]}
    )
    make_loader(warehouse, kind="comment").resume(lines_df)
    assert make_loader(warehouse).resume(lines_df).written == {
        "submissions": 1,
        "comments": 0,
    }


def test_upsert_does_not_rewrite_table_without_incoming_rows(spark, warehouse):
    make_loader(warehouse, on_conflict="update").load(
        make_lines_df(spark, {SUBMISSION_FILE: [submission()]})
    )
    assert (warehouse.submissions.version(), warehouse.comments.version()) == (1, 0)


def test_incremental_load_handles_line_number_gaps(spark, warehouse):
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        [(SUBMISSION_FILE, line_no, submission()) for line_no in (2, 10, 21)],
    )
    loader = make_loader(warehouse, summary=True, max_lines_per_file=10)
    assert [loader.resume(lines_df).processed for _ in range(3)] == [2, 0, 1]
    assert collect_sorted_rows(warehouse.ledger.read(), "total_lines", "is_done") == [
        (3, True)
    ]


@pytest.mark.parametrize(
    ("table", "write"),
    [("comments", "insert_new"), ("summary", "append"), ("ledger", "append")],
)
def test_resume_recovers_from_failure_at_any_write(
    spark, any_warehouse, monkeypatch, table, write
):
    files = {
        SUBMISSION_FILE: [submission(), submission(), "{"],
        COMMENT_FILE: [comment()],
    }

    def fail_write(_df):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(getattr(any_warehouse, table), write, fail_write)
        make_loader(any_warehouse, summary=True).resume(make_lines_df(spark, files))
    make_loader(any_warehouse, summary=True).resume(
        make_lines_df(spark, files | {"later/RS_": [submission(id="s2")]})
    )

    expected_counts = {
        "submissions": 2,
        "comments": 1,
        "summary": 3,
        "quarantine": 1,
        "ledger": 3,
    }
    assert {
        name: getattr(any_warehouse, name).read().count() for name in expected_counts
    } == expected_counts


def test_task_retries_do_not_change_rows_or_counts(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    lines_df = make_lines_df(
        spark, {COMMENT_FILE: [comment(id=f"c{i % 50}") for i in range(100)] + ["{"]}
    )
    report = make_loader(warehouse).resume(
        lines_df.mapInArrow(fail_first_attempt, LINES_SCHEMA)
    )
    assert (report.processed, report.rejected, report.written["comments"]) == (
        101,
        1,
        50,
    )
    assert (
        warehouse.comments.read().count(),
        collect_sorted_rows(warehouse.ledger.read(), "total_lines"),
    ) == (50, [(101,)])


def test_summary_allows_duplicates_and_quarantines_invalid_creation_times(
    spark, warehouse
):
    lines = [
        submission(subreddit="any", edited=2**62),
        submission(created_utc=2**62),
        submission(title=None),
    ]
    for _ in range(2):
        assert (
            load_summary(
                make_lines_df(spark, {SUBMISSION_FILE: lines, COMMENT_FILE: ["{"]}),
                warehouse,
            )
            == 1
        )
    assert collect_sorted_rows(warehouse.summary.read(), "subreddit") == [
        ("any",),
        ("any",),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "line_no", "reason") == [
        (2, "out_of_range"),
        (3, "wrong_type"),
    ]


def test_replay_leaves_only_rejected_lines_in_quarantine(spark, any_warehouse):
    warehouse = any_warehouse
    lines = [
        comment(id="a"),
        comment(id="a", new=1, score=9),
        comment(id="b", new=1),
        comment(new=1, body=None),
    ]
    make_loader(warehouse).load(make_lines_df(spark, {COMMENT_FILE: lines}))
    outcomes_df = replay(AllowList(["science"]), warehouse)
    assert collect_sorted_rows(outcomes_df, "line_no", "outcome") == [
        (2, "duplicate"),
        (3, "inserted"),
        (4, "still_rejected"),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "field", "line") == [
        ("body", lines[3])
    ]
    assert collect_sorted_rows(warehouse.comments.read(), "id", "score") == [
        ("a", -3),
        ("b", -3),
    ]


def test_replay_respects_load_options_and_is_idempotent(
    spark, any_warehouse, monkeypatch
):
    lines = [
        submission(id="a", new=1, subreddit_id="t5_a"),
        submission(id="unsound", edited=2**62),
        submission(id="z"),
    ]
    loader = make_loader(any_warehouse, summary=True, keep_subreddit_id=True)
    loader.resume(make_lines_df(spark, {SUBMISSION_FILE: lines}))
    with monkeypatch.context() as patch:
        patch.setattr(any_warehouse.quarantine, "replace", lambda _df: 0)
        replay(loader.allow_list, any_warehouse, loader.options)
    replay(loader.allow_list, any_warehouse, loader.options)
    assert collect_sorted_rows(
        any_warehouse.submissions.read(), "id", "subreddit_id"
    ) == [("a", "t5_a"), ("z", None)]
    assert collect_sorted_rows(any_warehouse.summary.read(), "id") == [
        ("a",),
        ("unsound",),
        ("z",),
    ]


def test_summary_compaction_between_crash_and_restart_creates_no_duplicates(
    spark, warehouse
):
    lines_df = make_lines_df(
        spark, {SUBMISSION_FILE: [submission(), submission(id="s2")]}
    )
    interrupted_loader = make_loader(warehouse, summary=True)
    with interrupted_loader.stage(lines_df) as batch:
        interrupted_loader.write(batch, resumed=True)
    for _ in range(2):
        compact_summary(warehouse)
    make_loader(warehouse, summary=True).resume(lines_df)
    assert collect_sorted_rows(warehouse.summary.read(), "id") == [("s1",), ("s2",)]


def test_recovery_is_idempotent_and_leaves_ledger_unchanged(spark, warehouse):
    warehouse.ledger.replace(make_df(spark, LEDGER, [(COMMENT_FILE, 1, 5, True)]))
    lines_df = make_lines_df(
        spark,
        {
            COMMENT_FILE: [comment(id="a"), comment(id="b")],
            "c/pending": [comment(id="c")],
        },
    )
    assert collect_sorted_rows(
        recover_missing_records(lines_df, AllowList(["science"]), warehouse),
        "id",
        "cause",
    ) == [("a", "not_stored"), ("b", "never_read")]
    assert (
        recover_missing_records(lines_df, AllowList(["science"]), warehouse).count()
        == 0
    )
    assert warehouse.ledger.version() == 1


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def make_mixed_lines_df(spark):
    # Synthetic data: valid, non-allow-listed, duplicate, corrupt and missing lines, plus null path or line_no values.
    rows = [
        (COMMENT_FILE, line_no, comment(id=f"c{line_no}")) for line_no in range(1, 7)
    ]
    rows += [
        rows[-1],
        (COMMENT_FILE, 7, "{"),
        (COMMENT_FILE, 8, None),
        (COMMENT_FILE, 9, ""),
    ]
    rows += [
        (COMMENT_FILE, 10, comment(id="huge", score=2**40)),
        (COMMENT_FILE, None, "{"),
        (None, 1, "{"),
    ]
    rows += [
        (SUBMISSION_FILE, 1, submission(id="s1")),
        (SUBMISSION_FILE, 5, submission(id="s2", subreddit="other")),
    ]
    return make_df(spark, LINES_SCHEMA, rows).coalesce(1)


def test_staging_by_target_preserves_rows_and_prunes_scans(spark, warehouse):
    loader = make_loader(warehouse, summary=True)
    lines_df = make_mixed_lines_df(spark)
    with loader.stage(lines_df) as baseline_batch, loader.stage(
        lines_df, by_target=True
    ) as batch:
        assert batch.counts == baseline_batch.counts
        assert sorted(map(repr, batch.lines.collect())) == sorted(
            map(repr, baseline_batch.lines.collect())
        )
        assert (
            count_scanned_rows(batch.lines.filter("loadable AND kind = 'submission'"))
            == 1
        )
        assert (
            count_scanned_rows(batch.lines.filter("loadable AND kind = 'comment'")) == 7
        )
        assert count_scanned_rows(batch.lines.filter("in_summary")) == 2
        assert (
            count_scanned_rows(batch.suspect_lines)
            == baseline_batch.lines.filter("size(violations) > 0").count()
        )
    with loader.stage(lines_df.filter("line_no < 0"), by_target=True) as empty_batch:
        assert empty_batch.lines.collect() == []


def test_crash_recovery_on_mixed_input_matches_uninterrupted_load(
    spark, warehouse, tmp_path
):
    lines_df = make_mixed_lines_df(spark)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    simulate_crash_recovery(
        lines_df, AllowList(["science"]), warehouse, first_stage_lines=3
    )
    make_loader(baseline_warehouse, summary=True).load(lines_df)
    columns = ("path", "loaded_rows", "summary_rows", "quarantined_lines")
    assert collect_sorted_rows(
        count_written_per_file(warehouse), *columns
    ) == collect_sorted_rows(count_written_per_file(baseline_warehouse), *columns)
