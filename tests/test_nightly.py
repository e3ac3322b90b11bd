"""Runs night after night: each equals a whole run over what has arrived."""

from __future__ import annotations

import datetime
import threading

import compare
from campaignstar.operators import reports
from campaignstar.plans import nightly, refresh
from campaignstar.sources.tables import campaign_details, campaign_events, feed_lines, user_details
from rows import D, campaign, campaigns, events, funnel, user, users

LINES = "file_name string, line_number long, line string"


def test_nights_with_a_stop_equal_whole_runs(spark, odd, scratch):
    inputs = [read(spark, odd) for read in (feed_lines, user_details, campaign_events, campaign_details)]
    night, root = datetime.date(2025, 6, 30), f"{scratch}/out"
    nightly.nightly_run(spark, *inputs, root, night, stop_after=5)
    first = nightly.nightly_run(spark, *inputs, root, night).collect()
    members = {n: set(map(tuple, refresh.DimensionStore(spark, f"{root}/dimensions").read(n).collect())) for n in refresh.DIMENSION_ORDER}
    second = nightly.nightly_run(spark, *inputs, root).collect()
    con = compare.duck(odd)
    want = set(con.sql(nightly.counts_by_night_sql((night, None))).fetchall())
    assert {(1, *r) for r in map(tuple, first)} | {(2, *r) for r in map(tuple, second)} == want
    for name, before in members.items():  # members keep their keys
        assert before <= set(map(tuple, refresh.DimensionStore(spark, f"{root}/dimensions").read(name).collect()))
    for name, sql in (("campaign_scorecard", reports.CAMPAIGN_SCORECARD_SQL), ("audience_breakdown", reports.AUDIENCE_BREAKDOWN_SQL)):
        assert compare.diff(spark.read.parquet(f"{root}/reports/{name}"), con, sql) == ""


def test_a_night_without_new_input_writes_nothing(spark, scratch):
    lines = spark.createDataFrame([("inbound/users/2025-03-03/users-a.csv", i, "10,Ann,a@b.c,US,Ohio,UTC,3,mobile") for i in (1, 2)], LINES)
    rows = funnel(1, "email_a_1", {s: [1, 1] for s in ("sent", "open", "click", "unsubscribe")})
    inputs = [lines, users(spark, [user(10), user(11)]), events(spark, rows), campaigns(spark, [campaign()])]
    first = nightly.nightly_run(spark, *inputs, scratch).collect()
    log = spark.read.parquet(f"{scratch}/_nights").count()
    assert nightly.nightly_run(spark, *inputs, scratch).collect() == first and spark.read.parquet(f"{scratch}/_nights").count() == log
    # A later file of the same day and a new profile are taken in.
    inputs[0] = lines.union(spark.createDataFrame([("inbound/users/2025-03-03/users-b.csv", 2, "11,Bo,b@b.c,US,Ohio,UTC,3,tv")], LINES))
    inputs[1] = users(spark, [user(10), user(11), user(11, device=None, feed=D(2025, 1, 13))])
    counts = {r.stored_table: r.row_count for r in nightly.nightly_run(spark, *inputs, scratch).collect()}
    assert (counts["user_feed"], counts["fact_campaign"]) == (2, 4)


def test_nights_without_any_input(spark, scratch):
    inputs = [spark.createDataFrame([], LINES), users(spark, []), events(spark, []), campaigns(spark, [])]
    assert {r.row_count for r in nightly.nightly_run(spark, *inputs, scratch).collect()} == {0}


def test_steps_that_do_not_need_each_other_run_at_the_same_time(spark, scratch, monkeypatch):
    inputs = [spark.createDataFrame([], LINES), users(spark, []), events(spark, []), campaigns(spark, [])]
    both = threading.Barrier(2)
    monkeypatch.setattr(nightly, "ingest_new_files", lambda *_: both.wait(60))
    nightly.nightly_run(spark, *inputs, scratch, stop_after=2)
    assert {row.step for row in spark.read.parquet(f"{scratch}/_nights").collect()} == {"user_feed", "event_feed"}


def test_fact_and_breakdown_do_not_search_the_stored_users_for_current_ones(spark, scratch, monkeypatch):
    inputs = [spark.createDataFrame([], LINES), users(spark, [user(10), user(10, device="tablet", feed=D(2025, 1, 13))]),
              events(spark, funnel(1, "email_a_1", {s: [1, 1] for s in ("sent", "open", "click", "unsubscribe")})), campaigns(spark, [campaign()])]
    nightly.nightly_run(spark, *inputs, scratch, stop_after=5)
    for module in (reports, nightly.facts):
        monkeypatch.setattr(module, "current_users", None)
    counts = {r.stored_table: r.row_count for r in nightly.nightly_run(spark, *inputs, scratch).collect()}
    assert counts["fact_campaign"] > 0 and counts["audience_breakdown"] == 1
