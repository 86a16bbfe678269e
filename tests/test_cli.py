"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from snaptrail import cli


def test_run_writes_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "changes")
    assert cli.main(["track_changes_range", sf0001, "--param", "start=2024-03-10",
                     "--param", "end=2024-03-12", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[-2:] == ["change", "change_date"]
    days = {r["change_date"].isoformat() for r in written.select("change_date").distinct().collect()}
    assert days <= {"2024-03-10", "2024-03-11", "2024-03-12"}
