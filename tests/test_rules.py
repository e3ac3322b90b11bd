"""Hand-built cases for the lateness rule and profile versioning."""

from __future__ import annotations

import datetime

from campaignstar.operators import users as user_ops
from campaignstar.streaming import events as streams
from rows import D, UTC, event, events, user, users


def _at(day, hour, minute=0):
    return datetime.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def test_lateness_uses_strictly_earlier_arrivals(spark):
    base = D(2025, 3, 20)
    rows = [
        event(user_id=1, day=base, received=_at(base, 9)),
        event(user_id=2, day=base - datetime.timedelta(days=10), received=_at(base, 9)),   # same instant
        event(user_id=3, day=base - datetime.timedelta(days=3), received=_at(base, 10, 5)),  # exactly 3 days
        event(user_id=4, day=base - datetime.timedelta(days=4), received=_at(base, 10, 30)),  # same hour bucket
        event(user_id=5, day=base - datetime.timedelta(days=5), received=_at(base, 23)),
    ]
    marked = streams.latest_date_before(events(spark, rows), None).collect()
    prior = {r.user_id: r._prior for r in marked}
    assert prior[1] is None and prior[2] is None
    assert prior[3] == base and prior[4] == base and prior[5] == base
    carried = streams.latest_date_before(events(spark, rows[:1]), base + datetime.timedelta(days=2)).first()
    assert carried._prior == base + datetime.timedelta(days=2)


def test_late_rows_quarantined_with_lag(spark, scratch):
    base = D(2025, 3, 20)
    rows = [event(user_id=1, day=base, received=_at(base, 9)),
            event(user_id=3, day=base - datetime.timedelta(days=3), received=_at(base, 10)),
            event(user_id=4, day=base - datetime.timedelta(days=4), received=_at(base, 11)),
            event(user_id=6, day=None, received=_at(base, 12))]
    events(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/part-0")
    late = streams.streaming_late_event_quarantine(spark, f"{scratch}/landing/*", f"{scratch}/out").collect()
    assert [(r.user_id, r.lag_days) for r in late] == [(4, 4)]


def test_versions_follow_changes_not_values(spark):
    rows = [user(1, "Ann", feed=D(2025, 1, 6)), user(1, "Bob", feed=D(2025, 1, 13)),
            user(1, "Ann", feed=D(2025, 1, 20)), user(1, "Ann", feed=D(2025, 1, 27), activity=99),
            user(1, "Ann", email=None, feed=D(2025, 2, 3)), user(1, "Ann", email=None, feed=D(2025, 2, 3))]
    versions = sorted(user_ops.user_history_versions(users(spark, rows)).collect(), key=lambda r: r.version)
    assert [(v.version, v.user_name, v.valid_from, v.valid_to, v.is_current) for v in versions] == [
        (1, "Ann", D(2025, 1, 6), D(2025, 1, 13), False),
        (2, "Bob", D(2025, 1, 13), D(2025, 1, 20), False),
        (3, "Ann", D(2025, 1, 20), D(2025, 2, 3), False),
        (4, "Ann", D(2025, 2, 3), None, True),
    ]
    assert versions[3].user_email is None


def test_delivery_diff_classes(spark):
    rows = [user(1, "Ann", feed=D(2025, 1, 6)), user(2, "Bob", feed=D(2025, 1, 6)),
            user(1, "Ann", feed=D(2025, 1, 13), activity=50), user(2, "Rob", feed=D(2025, 1, 13)),
            user(3, "Cy", feed=D(2025, 1, 13)), user(3, "Cy", feed=D(2025, 1, 13))]
    diff = {r.feed_date: r for r in user_ops.user_delivery_diff(users(spark, rows)).collect()}
    assert (diff[D(2025, 1, 6)].rows, diff[D(2025, 1, 6)].new_users) == (2, 2)
    second = diff[D(2025, 1, 13)]
    assert (second.rows, second.new_users, second.changed_users, second.unchanged_users) == (4, 1, 1, 1)


def test_snapshot_tie_break_prefers_last_sorting_row(spark):
    rows = [user(1, "Ann", feed=D(2025, 1, 6)), user(1, None, feed=D(2025, 1, 13)),
            user(1, "Zed", feed=D(2025, 1, 13))]
    snap = user_ops.user_current_snapshot(users(spark, rows)).first()
    assert (snap.user_name, snap.feed_date) == ("Zed", D(2025, 1, 13))
