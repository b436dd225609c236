"""Tests for the CLI and its configuration file."""

import json

import pytest

from tests.helpers import comment, packed, collect_sorted_rows, submission, write_files
from threadmill import Warehouse
from threadmill.cli import main, discover_jobs


def write_config_file(tmp_path, **overrides) -> str:
    files = {
        "s/RS_1.zst": packed([submission(), submission(id="s2", subreddit="other")]),
        "c/RC_1.zst": packed([comment()]),
    }
    settings = {
        "archive": write_files(tmp_path / "archive", files),
        "warehouse": str(tmp_path / "tables"),
        "subreddits": ["SCIENCE"],
    }
    (tmp_path / "load.json").write_text(json.dumps(settings | overrides))
    return str(tmp_path / "load.json")


def test_load_then_run_report_on_warehouse(spark, tmp_path, capsys):
    main(["load", write_config_file(tmp_path)])
    assert json.loads(capsys.readouterr().out)["written"] == {
        "submissions": 1,
        "comments": 1,
    }
    main(
        [
            "run",
            "thread_summary",
            str(tmp_path / "tables"),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "id", "n_comments"
    ) == [("s1", 1)]


def test_watch_with_summary_enabled(spark, tmp_path):
    main(["watch", write_config_file(tmp_path, options={"summary": True})])
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "tables")).summary.read(), "id"
    ) == [("s1",), ("s2",)]


def test_replay_accepts_lines_with_new_fields(spark, tmp_path, capsys):
    write_files(
        tmp_path / "archive", {"c/RC_2.zst": packed([comment(id="c2", novel=1), "{"])}
    )
    for command in ("load", "replay"):
        main([command, write_config_file(tmp_path)])
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {
        "inserted": 1,
        "still_rejected": 1,
    }


def test_adopt_imports_json_progress_only_once(spark, tmp_path, capsys):
    entry = {"total_lines": 1, "total_read": 9, "is_done": False}
    files = {
        "/old/s/RS_1.zst": entry,
        "/old/c/RC_1.zst": entry | {"is_done": True},
        "moved/c/RC_1.zst": entry,
    }
    (tmp_path / "progress.json").write_text(json.dumps({"files": files}, indent=2))
    adopt_args = ["adopt", write_config_file(tmp_path), str(tmp_path / "progress.json")]
    main(adopt_args)
    main(["load", write_config_file(tmp_path)])
    assert json.loads(capsys.readouterr().out)["processed"] == 1
    with pytest.raises(SystemExit, match="already has a ledger"):
        main(adopt_args)


def test_superseded_directories_are_listed_but_not_deleted(spark, tmp_path, capsys):
    config_path = write_config_file(
        tmp_path, options={"on_conflict": "update"}, keep_versions=0
    )
    main(["load", config_path])
    write_files(tmp_path / "archive", {"c/RC_2.zst": packed([comment(score=1)])})
    main(["load", config_path])
    main(["superseded", config_path])
    first_update = tmp_path / "tables/comments/00000001-update"
    assert (
        capsys.readouterr().out.splitlines()[2:] == [str(first_update)]
        and first_update.exists()
    )


def test_every_job_is_listed_with_its_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())
    assert all(description.endswith(".") for description in descriptions.values())
