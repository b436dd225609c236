"""Tests for reports on small synthetic inputs, with hand-computed results covering ties, nulls and boundaries."""

import math
from datetime import date

import pytest

from tests.awkward import write_tables
from tests.helpers import (
    JULY,
    assert_same_rows,
    comment,
    enumerate_lines,
    collect_sorted_rows,
    submission,
)
from threadmill.cli import discover_jobs
from threadmill.layouts import COMMENTS, SUBMISSIONS, SUMMARY
from threadmill.plans.deletions import apply_deletion_notices
from threadmill.sources.dataset import Dataset

DAY = 86_400
YEAR_1990, YEAR_2100 = 631_152_000, 4_102_444_800
JUNE_1 = date(2023, 6, 1)
JULY_1 = date(2023, 7, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts keyed by the space-separated ``columns``, defaulting ``id`` to the row index."""
    return [
        {"id": str(i)} | dict(zip(columns.split(), row)) for i, row in enumerate(rows)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(
        job: str,
        expected: list[tuple],
        columns: str = "*",
        where: str = "true",
        **tables,
    ) -> None:
        result_df = discover_jobs()[job](
            spark, write_tables(tmp_path, {"allow_list": [("SCIENCE",)]} | tables)
        )
        assert_same_rows(
            result_df.filter(where).select(*columns.split()).collect(), expected
        )

    return assert_job_output


def test_archive_discover(expect):
    paths = ["a/rs_1", "a/Z", "a/é", "USERS_/x", "in the root", "a/too/deep"]
    expect(
        "archive_discover",
        [
            ("a/Z", "a", 1, 1, "comment", "done", 4),
            ("a/rs_1", "a", 2, 0, "comment", "begun", 2),
            ("a/é", "a", 3, 2, "comment", "new", 0),
            ("USERS_/x", "USERS_", 1, 3, "submission", "new", 0),
        ],
        archive_files=[(path, JULY, b"x" * size) for size, path in enumerate(paths)],
        load_ledger=[("a/Z", 4, 9, True), ("a/rs_1", 2, 9, False), ("a/É", 1, 9, True)],
    )


def test_broken_dates(expect):
    rows = [
        ("last", YEAR_1990 - 0.5),
        ("sound", YEAR_1990, 0),
        ("unknown", None),
        ("before 1970", -0.5),
    ]
    stored = table("id created_utc edited", *rows)
    expect(
        "broken_dates",
        [("last", YEAR_1990 - 1), ("before 1970", -1)],
        "id created_utc",
        stored_submissions=stored,
    )


def test_run_metrics(expect):
    files = {
        "c/1": [
            comment(id="old"),
            comment(id="a"),
            comment(id="A"),
            comment(id="b", score=2**31),
            "{",
        ],
        "c/2": [
            comment(id="old"),
            comment(id="a"),
            comment(id="b"),
            comment(subreddit="other", score=2**31),
        ],
        "s/RS_": [submission(id="old"), comment()],
    }
    expected = [
        ("c/1", "comment", 5, 2, 0, 1, 0, 2),
        ("c/2", "comment", 4, 0, 1, 1, 1, 1),
        ("s/RS_", "submission", 2, 1, 0, 0, 0, 1),
    ]
    expect(
        "run_metrics",
        expected,
        dump_lines=enumerate_lines(files),
        stored_comments=[{"id": "old"}],
    )


def test_upsert_preview(expect):
    base = {
        "author": "bo",
        "body": "hi",
        "link_id": "t3_s1",
        "parent_id": "",
        "permalink": "",
        "subreddit": "science",
    }
    base |= {
        "created_utc": JULY + 100.9,
        "edited": 0,
        "retrieved_on": JULY + 300,
        "score": -3,
    }
    lines = [
        comment(id="a", score=9),
        comment(id="a"),
        comment(id="b", score=4, body="Hi"),
        comment(id="c"),
        comment(id="C"),
    ]
    expect(
        "upsert_preview",
        [
            ("comment", "a", "unchanged", "", 0),
            ("comment", "b", "update", "body,score", 7),
            ("comment", "c", "update", "permalink,score", None),
            ("comment", "C", "insert", "", None),
        ],
        dump_lines=enumerate_lines({"c/1": lines}),
        stored_comments=[
            base | {"id": "a"},
            base | {"id": "b"},
            base | {"id": "c", "score": None, "permalink": None},
        ],
    )


def test_normalization_report(expect):
    lines = [
        comment(
            edited=0, created_utc="+5", retrieved_on=1.5, permalink="", parent_id=""
        ),
        comment(edited=True, created_utc=" 5", permalink=None, parent_id=7),
        comment(),
        comment(subreddit="other"),
    ]
    expected = [
        ("edited", "boolean_true", 1, 2),
        ("edited", "boolean_false", 1, 3),
        ("created_utc", "unreadable_string", 1, 2),
        ("permalink", "defaulted", 2, 2),
        ("parent_id", "numeric_parent", 1, 2),
        ("parent_id", "defaulted", 1, 3),
    ]
    expect(
        "normalization_report",
        [("c/1", *row) for row in expected],
        dump_lines=enumerate_lines({"c/1": lines}),
    )


def test_daily_coverage(expect):
    ids_by_day = ["aab", "ab", "abc", "abcd", "", "", "", "a", "", "", "a"]
    events = [
        (key, JULY + day * DAY + DAY - 1)
        for day, ids in enumerate(ids_by_day)
        for key in ids
    ] + [("z", 0)]
    expected = [(count, None, None) for count in (2, 2, 3, 4, 0, 0, 0)]
    expected += [(1, 2, 0.5), (0, 1, 0), (0, 0, None), (1, 0, None)]
    expect(
        "daily_coverage",
        [("comment", date(2023, 7, day), *row) for day, row in enumerate(expected, 1)],
        dump_lines=enumerate_lines(
            {
                "c/1": [
                    comment(id=key, created_utc=ts, subreddit="any")
                    for key, ts in events
                ]
            }
        ),
    )


def test_duplicate_ids(expect):
    files = {
        "c/2": [comment(subreddit="Science"), comment(score=2**31), comment(id="C1")],
        "c/10": ["{", comment(), comment(created_utc=str(JULY + 100), gilded=5)],
        "s/RS_": [submission(id="c1")],
    }
    expect(
        "duplicate_ids",
        [("comment", "c1", 3, 2, 2, "c/10", 2, "c/2", 1)],
        dump_lines=enumerate_lines(files),
    )


def test_ledger_audit(expect):
    ledger = {
        "done": (2, 5, True),
        "done_mismatch": (2, 4, True),
        "resumable": (1, 3, False),
        "resume_mismatch": (2, 3, False),
    }
    expect(
        "ledger_audit",
        [(name, name, 2, 5, *entry[:2]) for name, entry in ledger.items()]
        + [
            ("new", "new", 2, 5, None, None),
            ("gone", "absent", None, None, 1, 1),
            ("idle", "resumable", 2, 5, 0, 0),
        ],
        dump_lines=[
            (path, *line)
            for path in (*ledger, "new", "idle")
            for line in ((1, "\0é"), (3, "ab"))
        ],
        load_ledger=[(name, *entry) for name, entry in ledger.items()]
        + [("gone", 1, 1, True), ("idle", 0, 0, False)],
    )


def test_subreddit_catalog(expect):
    science_lines = [comment(), comment(created_utc=YEAR_2100), submission(id="c1")]
    other_line = comment(subreddit="Öl ", created_utc=0)
    expect(
        "subreddit_catalog",
        [
            (
                "science",
                True,
                1,
                1,
                3,
                len("".join(science_lines)),
                2,
                JULY,
                JULY + 100,
            ),
            ("öl ", False, 0, 1, 1, len(other_line) + 1, 1, None, None),
            ("öl", True, 0, 0, 0, 0, 0, None, None),
        ],
        dump_lines=enumerate_lines(
            {"c/1": [*science_lines[:2], other_line, "{"], "s/RS_": science_lines[2:]}
        ),
        allow_list=[("science",), ("Science",), ("ÖL",)],
    )


def test_column_profile(expect):
    expect(
        "column_profile",
        [
            ("id", 3, 0, 0, 2, 1),
            ("author", 3, 0, 1, 3, 2),
            ("created_utc", 3, 1, 1, 2, None),
            ("subreddit", 3, 3, 0, 0, None),
        ],
        "column_name n_rows n_null n_default n_distinct max_bytes",
        "table_name = 'stored_summary' OR n_rows + n_null + n_default + n_distinct > 0",
        stored_summary=[("a", "", 0), ("a", " ", 1), ("A", "é", None)],
    )


def test_summary_reconcile(expect):
    expect(
        "summary_reconcile",
        [("science", 4, 2, 2, 1, 0.5), ("empty", 0, 0, 0, 0, None)],
        stored_summary=table(
            "id subreddit",
            *((key, "Science") for key in ("a", "a", "b", "c", "d", None)),
        ),
        stored_submissions=table(
            "id subreddit", ("a", "science"), ("b", "science "), ("C", "SCIENCE")
        ),
        allow_list=[("science",), ("SCIENCE",), ("Empty",)],
    )


def test_subreddit_activity(expect):
    expect(
        "subreddit_activity",
        [("a", JUNE_1, 1, 0, 0, 0, 0, None), ("a", JULY_1, 1, 3, 2, 1, 2, 2.5)],
        stored_submissions=table(
            "subreddit created_utc author edited selftext score",
            ("A", JULY - 1, "[deleted]"),
            ("a", JULY, "ann", 0, "[removed]", 99),
            ("a", YEAR_1990 - 1),
        ),
        stored_comments=table(
            "subreddit created_utc author edited body score",
            ("a", JULY, "ann", 1, "[deleted]", 1),
            ("a", JULY, "Ann", -1, "[Deleted]", 4),
            ("a", JULY, ""),
            (None, JULY),
        ),
    )


def test_author_profiles(expect):
    columns = "author subreddit created_utc score"
    expect(
        "author_profiles",
        [
            ("ann", 1, 2, 1.5, 2, "z", JULY - 1, JULY, 2),
            ("Ann", 0, 1, None, 0, None, None, None, 0),
        ],
        stored_submissions=table(
            columns, ("ann", "É", JULY - 1, 1), ("[deleted]", "a", JULY, 1)
        ),
        stored_comments=table(
            columns,
            ("ann", "Z", JULY, 2),
            ("ann", None, YEAR_2100),
            ("Ann",),
            ("",),
            (None,),
        ),
    )


def test_author_retention(expect):
    columns = "author subreddit created_utc"
    expect(
        "author_retention",
        [
            ("a", JUNE_1, 0, 2, 2, 1.0),
            ("a", JUNE_1, 2, 1, 2, 0.5),
            ("b", JULY_1, 0, 1, 1, 1.0),
        ],
        stored_submissions=table(
            columns, ("ann", "A", JULY - 1), ("ann", "a", 0), ("[deleted]", "a", JULY)
        ),
        stored_comments=table(
            columns,
            ("bo", "a", JULY - DAY),
            ("bo", "b", JULY),
            *[("ann", "a", JULY + 31 * DAY)] * 2,
        ),
    )


def test_top_submissions(expect):
    rows = [(key, "A", JULY, 5) for key in "kjihgfedcB"] + [
        ("z", "a", JULY, 6),
        ("june", "a", JULY - 1, -1),
    ]
    expected = [
        ("a", JULY_1, rank, key) for rank, key in enumerate("zBcdefghij", 1)
    ] + [("a", JUNE_1, 1, "june")]
    stored = table(
        "id subreddit created_utc score",
        *rows,
        ("no score", "a", JULY - 1),
        ("undated", "a", 0, 9),
    )
    expect(
        "top_submissions",
        expected,
        "community created_month rank_no id",
        stored_submissions=stored,
    )


def test_domain_ranking(expect):
    links = [
        ("X.org", 1),
        ("x.org", 4),
        ("y.org", 7),
        ("y.org", None),
        ("www.x.org", None),
        ("", 1),
        (None, 1),
    ]
    rows = [("A", False, *link) for link in links] + [
        ("a", None, "x.org", 1),
        ("a", True, "x.org", 1),
    ]
    expect(
        "domain_ranking",
        [
            ("a", "x.org", 2, 0.4, 2.5, 1),
            ("a", "y.org", 2, 0.4, 7.0, 1),
            ("a", "www.x.org", 1, 0.2, None, 3),
        ],
        stored_submissions=table("subreddit is_self domain score", *rows),
    )


def test_reposted_links(expect):
    links = [
        ("b", "u", JULY + 0.1, "X"),
        ("B", "u", JULY + 0.9, None),
        ("c", "u", JULY + 5, "Y"),
        ("a", "u", 0, "Z"),
    ]
    links += [("d", "U", JULY, "x"), ("e", "", JULY, "x"), ("f", "", JULY, "x")]
    stored = table(
        "id url created_utc subreddit is_self",
        *((*link, False) for link in links),
        ("g", "u", JULY, "x"),
    )
    expect(
        "reposted_links",
        [("b", "u", "x", "B", None, 0), ("c", "u", "y", "B", None, 5)],
        stored_submissions=stored,
    )


def test_keyword_search(expect):
    expect(
        "keyword_search",
        [
            ("submission", "0", "mitrelam", 3, "a", -1),
            ("comment", "0", "зазо", 1, None, None),
        ],
        stored_submissions=table(
            "title selftext subreddit created_utc",
            ("MITRELAM", "mitrelam_mitrelam mitrelam2", "A", -0.5),
        ),
        stored_comments=table("body", ("biretil-ЗАЗО",), (None,)),
    )


def test_distinctive_terms(expect):
    letters = "abcdefghijklmnopqrstuv"
    bodies = [
        ("A", "The é, é z"),
        ("b", f"the {' '.join(letters)}"),
        ("b", "V"),
        ("c", "[removed]"),
        ("d", "?!"),
        (None, "z"),
    ]
    idf = math.log(2)
    expected = [
        ("a", 1, "é", 2, 2 * idf),
        ("a", 2, "z", 1, idf),
        ("a", 3, "the", 1, 0.0),
        ("b", 1, "v", 2, 2 * idf),
    ]
    expected += [
        ("b", rank, letter, 1, idf) for rank, letter in enumerate(letters[:19], 2)
    ]
    expect(
        "distinctive_terms", expected, stored_comments=table("subreddit body", *bodies)
    )


THREAD = table(
    "id author title selftext created_utc", ("s", "ann", "Title", "Text", JULY)
)
REPLIES = table(
    "id link_id parent_id author created_utc body",
    ("top", "t3_s", "t3_s", "bo", JULY - 5, "first"),
    ("reply", "t3_s", "t1_top", "ann", 0),
    ("astray", "t3_S", "t1_top", "ann", JULY),
    ("no link", None, "t1_top", "ann"),
    ("self", "t3_s", "t1_self", "cy", JULY),
    ("lost", "t3_s", "t1_s", "cy", JULY),
    ("numeric", "s", "unknown-7", "cy", JULY),
    ("cased", "t3_s", "t1_top", "Bo"),
    ("nameless", "t3_s", "t1_top", "[deleted]"),
)


def test_comments_in_context(expect):
    expect(
        "comments_in_context",
        [
            ("top", "Title", "submission", "ann", "Text", -5),
            ("astray", None, "comment", "bo", "first", 5),
            ("no link", None, "comment", "bo", "first", None),
            ("self", "Title", "comment", "cy", None, 0),
            ("lost", "Title", None, None, None, None),
            ("numeric", None, None, None, None, None),
            *(
                (key, "Title", "comment", "bo", "first", None)
                for key in ("reply", "cased", "nameless")
            ),
        ],
        "id thread_title parent_kind parent_author parent_text reply_seconds",
        stored_submissions=THREAD,
        stored_comments=REPLIES,
    )


def test_dangling_comments(expect):
    expected = [
        ("astray", "missing", "other_thread"),
        ("no link", "unusable", "ok"),
        ("lost", "ok", "missing"),
        ("numeric", "unusable", "unusable"),
    ]
    columns = "id link_status parent_status"
    expect(
        "dangling_comments",
        expected,
        columns,
        stored_submissions=THREAD,
        stored_comments=REPLIES,
    )


def test_reply_graph(expect):
    expected = [
        ("bo", "ann", 1, 1, True),
        ("ann", "bo", 3, 2, True),
        ("Bo", "bo", 1, 1, False),
    ]
    expect("reply_graph", expected, stored_submissions=THREAD, stored_comments=REPLIES)


def test_subreddit_mentions(expect):
    expect(
        "subreddit_mentions",
        [
            ("a", "science", 2, 1, True),
            ("a", "öl_2", 1, 1, False),
            ("a", "r", 1, 0, False),
        ],
        stored_submissions=table(
            "subreddit author title selftext",
            ("A", "ann", "R/Science or r/", "x.org/r/ÖL_2/top (r/science) r/a"),
        ),
        stored_comments=table(
            "subreddit author body",
            ("a", "", "r/r/b for/c _r/d 𝒳r/e r/SCIENCE"),
            (None, "bo", "r/f"),
        ),
    )


def test_propagate_deletions(spark, tmp_path, expect):
    submissions = [
        submission(id="a", selftext="[removed]"),
        submission(id="a", selftext="[deleted]", author="[deleted]"),
    ]
    comments = [comment(id=key, body="[removed]", subreddit="other") for key in "bcd"]
    comments += [
        comment(id="d", author="[deleted]"),
        comment(id="a", author="[deleted]", gilded=None),
    ]
    expect(
        "propagate_deletions",
        [
            ("stored_submissions", "a", 1, True, "[deleted]"),
            ("stored_summary", "a", 2, True, None),
            ("stored_comments", "b", 1, False, "[removed]"),
        ],
        dump_lines=enumerate_lines({"s/RS_": submissions, "c/1": comments}),
        stored_submissions=table(
            "id author selftext title", ("a", "ann", "text", "stays")
        ),
        stored_comments=table(
            "id author body",
            ("a", "bo", "x"),
            ("b", "bo", "x"),
            ("c", "bo", "[deleted]"),
            ("d", ""),
        ),
        stored_summary=[("a", "ann"), ("a", "ann"), ("a", None), (None, "ann")],
    )
    dataset = Dataset(spark, str(tmp_path))
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS, SUMMARY)
    apply_deletion_notices(dataset.lines, warehouse)
    assert all(
        changes.isEmpty()
        for changes in apply_deletion_notices(dataset.lines, warehouse).values()
    )
    assert collect_sorted_rows(
        warehouse.submissions.read(), "author", "selftext", "title"
    ) == [("[deleted]", "[deleted]", "stays")]
    assert collect_sorted_rows(warehouse.comments.read(), "id", "body") == [
        ("a", "x"),
        ("b", "[removed]"),
        ("c", "[deleted]"),
        ("d", None),
    ]
    assert collect_sorted_rows(warehouse.summary.read(), "author") == [
        (None,),
        ("[deleted]",),
        ("[deleted]",),
        ("ann",),
    ]
