"""Tests that a long-running decode step logs its progress before it completes."""

import logging
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import comment
from threadmill import AllowList, Loader, LoadOptions
from threadmill.sources import live_counts

PROGRESS_PATTERN = re.compile(
    r"decoding has finished 1 of 2 tasks in [\d.]+ s, about \d+ s to go"
)


@pytest.mark.parametrize("group", [None, "of the caller"])
def test_decode_logs_task_progress_and_preserves_job_group(
    spark, warehouse, tmp_path, caplog, request, group
):
    @F.udf("string")
    def delay_last_line(line_no: int) -> str:
        deadline = time.monotonic() + 60
        while line_no == 2 and not marker_file.exists() and time.monotonic() < deadline:
            time.sleep(0.05)
        return line

    def unblock_on_progress(record: logging.LogRecord) -> bool:
        if PROGRESS_PATTERN.search(record.getMessage()):
            marker_file.touch()
        return True

    sc = spark.sparkContext
    line = comment()
    marker_file = tmp_path / "reported"
    sc.setLocalProperty("spark.jobGroup.id", group)
    request.addfinalizer(lambda: sc.setLocalProperty("spark.jobGroup.id", None))
    ids_df = spark.range(1, 3, numPartitions=2)
    lines_df = ids_df.select(
        F.lit("c/a").alias("path"),
        F.col("id").alias("line_no"),
        delay_last_line("id").alias("line"),
    )
    with caplog.at_level(logging.INFO, live_counts.log.name), caplog.filtering(
        unblock_on_progress
    ):
        report = Loader(
            warehouse, AllowList(["science"]), LoadOptions(report_seconds=0.2)
        ).load(lines_df)

    assert report.processed == 2 and PROGRESS_PATTERN.search(caplog.text)
    assert sc.getLocalProperty("spark.jobGroup.id") == group
