"""A run that arrives late corrects the stored log to that of the whole history."""

from __future__ import annotations

from collections import Counter

from snaptrail.operators import diff
from snaptrail.plans import issues
from snaptrail.sinks import tables as sink
from snaptrail.sources.tables import ISSUE_CHANGES, read_table
from snaptrail.spec import ISSUES


def test_corrections_lead_to_the_log_of_the_whole_history(spark, sf0001, tmp_path):
    history = read_table(spark, sf0001, "issues_raw")
    late = history.where("fetch_timestamp = '2024-03-12 00:00:00'")
    assert not late.isEmpty()
    found = issues.late_run_correction(spark, sf0001, folder=str(tmp_path)).collect()
    rows = {action: Counter(tuple(r)[1:] for r in found if r.action == action) for action in ("withdrawn", "added")}
    early = Counter(map(tuple, diff.track_changes(history.subtract(late), ISSUES).collect()))
    whole = Counter(map(tuple, diff.track_changes(history, ISSUES).collect()))
    assert rows["withdrawn"] <= early and early - rows["withdrawn"] + rows["added"] == whole
    assert Counter(map(tuple, sink.read_current(spark, f"{tmp_path}/log", ISSUE_CHANGES, "change_date").collect())) == whole
    assert len({r.change_date for r in found}) == 2
    assert issues.late_run_correction(spark, sf0001, folder=str(tmp_path)).isEmpty()  # the same run again
