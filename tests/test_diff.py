"""The diff rules on small hand-made histories, including the odd cases."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st

from snaptrail.operators import diff
from snaptrail.operators import snapshots as snap
from snaptrail.sources.tables import ISSUES_RAW, ROADMAP_RAW
from snaptrail.spec import ISSUES, ISSUES_LEGACY, ROADMAP


def ts(day: int, hour: int = 6, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute)


def issue(i, status="Active", url="u", fixed=None, t=ts(1), title=None, item=0):
    return (i, dt.date(2024, 1, 1), status, fixed, title or f"Issue {i}", "d", url, "p", item, t)


def history(spark, rows):
    return spark.createDataFrame(rows, ISSUES_RAW)


def labels(df):
    return sorted((r["issue_id"], r["change"], str(r["change_date"])) for r in df.collect())


def test_first_snapshot_is_all_new(spark):
    h = history(spark, [issue(1), issue(2)])
    assert labels(diff.track_changes(h, ISSUES)) == [(1, "NEW", "2024-03-01"), (2, "NEW", "2024-03-01")]


def test_day_without_rows_logs_nothing(spark):
    h = history(spark, [issue(1), issue(2, t=ts(3))])
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == []
    assert labels(diff.track_changes(h, ISSUES, "2024-03-02", "2024-03-02")) == []


def test_skipped_day_compares_with_last_snapshot(spark):
    h = history(spark, [issue(1), issue(2), issue(1, t=ts(3))])
    assert labels(diff.diff_day(h, ISSUES, "2024-03-03")) == [(2, "DELETED", "2024-03-03")]
    # the calendar rule sees an empty day before and calls everything new
    assert labels(diff.diff_day(h, ISSUES, "2024-03-03", previous="calendar")) == [(1, "NEW", "2024-03-03")]


def test_later_run_of_a_day_wins(spark):
    h = history(spark, [issue(1), issue(2, t=ts(2, 6)), issue(3, t=ts(2, 18))])
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == [(1, "DELETED", "2024-03-02"), (3, "NEW", "2024-03-02")]


def test_midnight_fetch_belongs_to_its_day(spark):
    h = history(spark, [issue(1, t=ts(1)), issue(2, t=ts(2, 0, 0))])
    assert [r["snapshot_date"] for r in snap.daily_snapshots(h).collect() if r["issue_id"] == 2] == [dt.date(2024, 3, 2)]


def test_null_comparisons(spark):
    rows = [issue(1, fixed=None), issue(2, fixed=None), issue(3, fixed=dt.date(2024, 2, 1)),
            issue(1, fixed=None, t=ts(2)), issue(2, fixed=dt.date(2024, 2, 2), t=ts(2)),
            issue(3, fixed=None, t=ts(2))]
    h = history(spark, rows)
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == [(2, "CHANGED", "2024-03-02"), (3, "CHANGED", "2024-03-02")]


def test_legacy_rules_flag_null_urls_every_day(spark):
    rows = [issue(1, url=None), issue(2, url="a"), issue(1, url=None, t=ts(2)), issue(2, url="a", t=ts(2))]
    h = history(spark, rows)
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == []
    # plain equality: NULL = NULL is unknown, but CHANGED also needs a url, so nothing is reported
    assert labels(diff.diff_day(h, ISSUES_LEGACY, "2024-03-02")) == []
    rows2 = [issue(1, url="a", title="x"), issue(1, url="a", title=None, t=ts(2))]
    assert labels(diff.diff_day(history(spark, rows2), ISSUES_LEGACY, "2024-03-02")) == [(1, "CHANGED", "2024-03-02")]


def test_legacy_rules_leave_out_keys_whose_rows_differ_in_the_fixed_date_alone(spark):
    twice = [issue(1), issue(1, fixed=dt.date(2024, 3, 1))]
    h = history(spark, [*twice, issue(2), issue(1, "Fixed", t=ts(2)), issue(2, "Fixed", t=ts(2))])
    assert labels(diff.diff_day(h, ISSUES_LEGACY, "2024-03-02")) == [(2, "CHANGED", "2024-03-02")]


def test_null_ids_never_take_part(spark):
    h = history(spark, [issue(None), issue(1), issue(None, t=ts(2), title="other")])
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == [(1, "DELETED", "2024-03-02")]


def test_conflicting_key_is_left_out_without_fan_out(spark):
    rows = [issue(7, title="a"), issue(7, title="b"), issue(8),
            issue(7, title="a", t=ts(2)), issue(8, status="Fixed", t=ts(2))]
    h = history(spark, rows)
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == [(8, "CHANGED", "2024-03-02")]
    v = diff.key_violations(snap.daily_snapshots(h), ISSUES).collect()
    assert [(r["issue_id"], r["n_rows"], r["n_variants"]) for r in v] == [(7, 2, 2)]


def test_exact_repeats_count_once(spark):
    h = history(spark, [issue(1), issue(1), issue(1, status="Fixed", t=ts(2))])
    assert labels(diff.diff_day(h, ISSUES, "2024-03-02")) == [(1, "CHANGED", "2024-03-02")]


def test_all_null_date_column_stays_a_date(spark):
    h = history(spark, [issue(1, fixed=None)])
    assert dict(diff.track_changes(h, ISSUES).dtypes)["fixed_date"] == "date"


def test_roadmap_move_is_changed_and_null_title_is_a_key(spark):
    r = spark.createDataFrame([
        ("A", "Q1 2025", "x", ts(1)), (None, "Q2 2025", "x", ts(1)),
        ("A", "Q2 2025", "x", ts(2)), (None, "Q2 2025", "x", ts(2))], ROADMAP_RAW)
    got = sorted((x["title"], x["change"]) for x in diff.diff_day(r, ROADMAP, "2024-03-02").collect())
    assert got == [("A", "CHANGED")]
    cur, prev = snap.snapshot_pair(r, "2024-03-02")
    ident = ["title", "area", "deadline"]
    assert [x["title"] for x in diff.new_rows(cur, prev, ident).collect()] == ["A"]
    assert [x["title"] for x in diff.deleted_rows(cur, prev, ident).collect()] == ["A"]
    assert [x["title"] for x in diff.moved_rows(cur, prev, ["title", "area"], ["deadline"]).collect()] == ["A"]
    # plain equality never matches a NULL title, so it is both new and deleted
    assert sorted(x["title"] or "" for x in diff.unmatched_rows(cur, prev, ident).collect()) == ["", "A"]


snapshot_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["Active", "Fixed", None]), st.sampled_from(["u", None])),
    max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=snapshot_rows, b=snapshot_rows)
def test_diff_properties(spark, a, b):
    assume(a and b)   # both days have a snapshot
    rows = [issue(i, status=s, url=u, t=ts(1)) for i, s, u in a] + \
           [issue(i, status=s, url=u, t=ts(2)) for i, s, u in b]
    h = history(spark, rows)
    forward = labels(diff.diff_day(h, ISSUES, "2024-03-02"))
    # the same history with the two days swapped swaps NEW and DELETED
    swapped_rows = [issue(i, status=s, url=u, t=ts(2)) for i, s, u in a] + \
                   [issue(i, status=s, url=u, t=ts(1)) for i, s, u in b]
    backward = labels(diff.diff_day(history(spark, swapped_rows), ISSUES, "2024-03-02"))
    flip = {"NEW": "DELETED", "DELETED": "NEW", "CHANGED": "CHANGED"}
    assert sorted((i, flip[c], d) for i, c, d in forward) == backward
    # a range run equals the one-day runs
    assert labels(diff.track_changes(h, ISSUES, "2024-03-02", "2024-03-02")) == forward
    # applying the changes to the old snapshot gives the new one (usable keys)
    def state(day_rows):
        keyed = {}
        for i, st_, u in day_rows:
            keyed.setdefault(i, set()).add((st_, u))
        return {i: v.pop() for i, v in keyed.items() if len(v) == 1}
    old, new = state(a), state(b)
    applied = dict(old)
    for r in diff.diff_day(h, ISSUES, "2024-03-02").collect():
        if r["change"] == "DELETED":
            applied.pop(r["issue_id"], None)
        else:
            applied[r["issue_id"]] = (r["status"], r["url"])
    conflicted = {i for i, *_ in a if i not in old} | {i for i, *_ in b if i not in new}
    assert {i: v for i, v in applied.items() if i not in conflicted} == \
        {i: v for i, v in new.items() if i not in conflicted}
    # a snapshot has no changes against itself
    same = [issue(i, status=s, url=u, t=ts(1)) for i, s, u in a] + \
           [issue(i, status=s, url=u, t=ts(2)) for i, s, u in a]
    assert labels(diff.diff_day(history(spark, same), ISSUES, "2024-03-02")) == []
