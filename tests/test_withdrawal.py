"""Deliveries taken back: the stored tables end as if they had never come."""

from __future__ import annotations

import datetime

import compare
from campaignstar.operators import reports
from campaignstar.plans import batch, catalog, refresh
from campaignstar.sources.tables import campaign_details, campaign_events, feed_lines, user_details
from rows import D, campaign, campaigns, event, events, ts, user, users

FIRST, LAST = catalog.WITHDRAWN_DAYS


def _members(spark, root):
    store = refresh.DimensionStore(spark, f"{root}/dimensions")
    return {name: compare.spark_rows(store.read(name)) for name in refresh.DIMENSION_ORDER}


def test_a_stopped_withdrawal_is_completed(spark, odd, scratch):
    inputs = [read(spark, odd) for read in (feed_lines, user_details, campaign_events, campaign_details)]
    batch.batch_run(spark, *inputs, scratch)
    members = _members(spark, scratch)
    batch.withdraw_deliveries(spark, *inputs, scratch, FIRST, LAST, stop_after=2)
    counts = batch.withdraw_deliveries(spark, *inputs, scratch, FIRST, LAST)
    con = compare.duck(odd)
    assert compare.diff(counts, con, batch.withdrawal_counts_sql(FIRST, LAST)) == ""
    assert _members(spark, scratch) == members
    for name, column in (("user_details", "feed_date"), ("campaign_events", "received_at")):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet') "
                    f"WHERE strftime({column}, '%Y-%m') <> '2025-06'")
    for name, sql in (("campaign_scorecard", reports.CAMPAIGN_SCORECARD_SQL), ("audience_breakdown", reports.AUDIENCE_BREAKDOWN_SQL)):
        assert compare.diff(spark.read.parquet(f"{scratch}/reports/{name}"), con, sql) == ""
    # Once complete, the same days change nothing, and later runs leave them out too.
    after = {row.stored_table: row.rows_after for row in counts.collect()}
    again = batch.withdraw_deliveries(spark, *inputs, scratch, FIRST, LAST).collect()
    assert all(row.rows_before == row.rows_after == after[row.stored_table] for row in again)
    assert {row.stored_table: row.row_count for row in batch.batch_run(spark, *inputs, scratch).collect()} == after


def test_users_fall_back_to_their_previous_profile(spark, scratch):
    lines = spark.createDataFrame([(f"inbound/users/{day}/users-a.csv", 2, "10,Ann,a@b.c,US,Ohio,UTC,3,mobile")
                                   for day in ("2025-05-31", "2025-06-01", "2025-06-30", "2025-07-01")],
                                  "file_name string, line_number long, line string")
    profiles = [user(10, feed=D(2025, 5, 31)), user(10, device="tablet", feed=D(2025, 6, 30)), user(11, feed=D(2025, 6, 1))]
    sent = [event(user_id=10, received=ts(D(2025, 5, 31), 23)), event(user_id=10, received=ts(D(2025, 6, 1), 0)),
            event(user_id=10, received=ts(D(2025, 6, 30), 23)), event(user_id=10, received=ts(D(2025, 7, 1), 0)),
            event(user_id=11, received=ts(D(2025, 7, 1), 0))]
    inputs = [lines, users(spark, profiles), events(spark, sent), campaigns(spark, [campaign()])]
    batch.batch_run(spark, *inputs, scratch)
    assert {row.device_type for row in batch.read_fact(spark, f"{scratch}/fact_campaign").collect()} == {"tablet", "mobile"}
    counts = {row.stored_table: (row.rows_before, row.rows_after)
              for row in batch.withdraw_deliveries(spark, *inputs, scratch, FIRST, LAST).collect()}
    assert (counts["user_feed"], counts["fact_campaign"], counts["dim_device_type"]) == ((4, 2), (5, 2), (2, 2))
    fact = batch.read_fact(spark, f"{scratch}/fact_campaign").collect()
    assert {(row.user_id, row.device_type, row.event_count) for row in fact} == {(10, "mobile", 2)}


def test_withdrawal_before_any_run(spark, scratch):
    inputs = [spark.createDataFrame([], "file_name string, line_number long, line string"), users(spark, [user()]),
              events(spark, [event()]), campaigns(spark, [campaign()])]
    counts = batch.withdraw_deliveries(spark, *inputs, scratch, datetime.date(2025, 1, 1), datetime.date(2025, 1, 2))
    assert {row.stored_table: row.rows_after for row in counts.collect()}["fact_campaign"] == 1
