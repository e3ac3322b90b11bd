"""Feeds that go on growing: later rows of a day already read, files in any
order, first deliveries without members, and runs night after night."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from campaignstar.operators import engagement
from campaignstar.plans import batch, catalog, incremental, refresh
from campaignstar.sources import feeds
from campaignstar.streaming import events as streams
from rows import D, campaign, campaigns, event, events, ts, user, users

DAY = D(2025, 3, 3)


def _land(df, path):
    df.coalesce(1).write.parquet(path)


def test_second_run_of_a_day_adds_its_later_events(spark, scratch):
    first, second = [event(user_id=1)], [event(user_id=1), event(user_id=2, received=ts(DAY, 20))]
    incremental.merge_event_deliveries(spark, events(spark, first), f"{scratch}/totals")
    for _ in range(2):  # reading the day again doesn't count it twice
        row = incremental.merge_event_deliveries(spark, events(spark, second), f"{scratch}/totals").first()
        assert (row.rows, row.successes) == (2, 2)
    later = [*second, event(user_id=3, day=D(2025, 3, 4))]
    assert incremental.merge_event_deliveries(spark, events(spark, later), f"{scratch}/totals").first().rows == 3


def test_second_run_of_a_day_adds_its_new_members(spark, scratch):
    people, table = users(spark, [user()]), campaigns(spark, [campaign()])
    refresh.refresh_dimensions(spark, people, events(spark, [event(team="org_a_x")]), table, scratch)
    both = events(spark, [event(team="org_a_x"), event(team="org_b_x", received=ts(DAY, 20))])
    counts = {r.dimension: r.members for r in refresh.refresh_dimensions(spark, people, both, table, scratch).collect()}
    assert counts["dim_marketing_team"] == 2 and counts["dim_country"] == 1


def test_first_delivery_without_members(spark, scratch):
    table, mails = campaigns(spark, [campaign()]), events(spark, [event()])
    none = users(spark, [user(device=None)])
    counts = {r.dimension: r.members for r in refresh.refresh_dimensions(spark, none, mails, table, scratch).collect()}
    assert counts["dim_device_type"] == 0
    some = users(spark, [user(device=None), user(device="tv", feed=D(2025, 1, 13))])
    counts = {r.dimension: r.members for r in refresh.refresh_dimensions(spark, some, mails, table, scratch).collect()}
    assert counts["dim_device_type"] == 1


def test_dedup_keeps_distinct_rows_whatever_the_order_of_files(spark, scratch):
    for i, day in enumerate((D(2025, 3, 20), D(2025, 3, 1), D(2025, 3, 10))):
        _land(events(spark, [event(day=day), event(day=day), event(day=D(2025, 3, 20))]), f"{scratch}/in/part-{i}")
    assert streams.streaming_event_dedup(spark, f"{scratch}/in/*", f"{scratch}/out").count() == 3


def test_stream_adds_a_team_of_a_day_already_seen(spark, scratch):
    for i, team in enumerate(("org_a_x", "org_b_x")):
        _land(events(spark, [event(team=team)]), f"{scratch}/in/part-{i}")
    fact = streams.streaming_fact_append(spark, f"{scratch}/in/*", users(spark, [user()]),
                                         campaigns(spark, [campaign()]), f"{scratch}/out")
    assert sorted((r.fact_campaign_key, r.marketing_place) for r in fact.collect()) == [(1, "A"), (2, "B")]


def test_streams_read_a_table_of_part_files_and_report_no_late_rows(spark, scratch):
    events(spark, [event(user_id=i) for i in range(6)]).repartition(3).write.parquet(f"{scratch}/campaign_events.parquet")
    assert catalog.streaming_event_dedup(spark, scratch).count() == 6
    assert catalog.streaming_late_event_quarantine(spark, scratch).count() == 0
    assert catalog.streaming_daily_opens(spark, scratch).first().opens == 6


def test_lateness_refuses_files_out_of_order(spark, scratch):
    for i, day in enumerate((D(2025, 3, 20), D(2025, 3, 1))):
        _land(events(spark, [event(day=day)]), f"{scratch}/in/part-{i}")
        if i == 0:
            streams.streaming_daily_opens(spark, f"{scratch}/in/*", f"{scratch}/out")
    with pytest.raises(Exception, match="out of order"):
        streams.streaming_daily_opens(spark, f"{scratch}/in/*", f"{scratch}/out")


def test_next_batch_run_takes_in_new_events(spark, scratch):
    lines = spark.createDataFrame([], "file_name string, line_number long, line string")
    people, table = users(spark, [user()]), campaigns(spark, [campaign()])
    for count in (1, 3):
        mails = events(spark, [event(user_id=10, received=ts(DAY, i + 1)) for i in range(count)])
        stored = batch.batch_run(spark, lines, people, mails, table, f"{scratch}/run").collect()
        assert {r.stored_table: r.row_count for r in stored}["fact_campaign"] == count


def test_reactivated_recipients(spark):
    people = users(spark, [user(1, activity=90), user(2, activity=89), user(3, activity=200), user(3, activity=200)])
    mails = [event(user_id=1, day=D(2025, 1, 6), team="org_a_x"),  # same day: not afterwards
             event(user_id=1, day=D(2025, 2, 1), team="org_a_x"), event(user_id=1, day=D(2025, 2, 1), team="ORG_A_X"),
             event(user_id=1, day=D(2025, 2, 1), team=None), event(user_id=1, day=D(2025, 3, 1), team="org_b_x"),
             event(user_id=2, day=D(2025, 2, 1)), event(user_id=3, day=D(2025, 2, 9), status=0),
             event(user_id=3, day=D(2025, 2, 10), team="org_a_x")]
    found = {(r.team, r.month): r.recipients
             for r in engagement.recipient_reactivation(events(spark, mails), people).collect()}
    assert found == {("ORG_A_X", D(2025, 2, 1)): 2, (None, D(2025, 2, 1)): 1}


def test_open_rate_by_local_send_hour(spark):
    def at(hour):
        return datetime.datetime(2025, 3, 3, hour, 30, tzinfo=datetime.timezone.utc)

    rows = [(1, 1, 1, "sent", at(2), -300), (1, 1, 1, "sent", at(9), 0), (1, 1, 1, "open", None, None),
            (1, 1, 1, "open", at(12), 0), (2, 1, 1, "sent", at(21), 0), (3, 1, 1, "sent", at(5), None),
            (4, 1, 1, "open", at(5), 0), (5, 1, 1, "Sent", at(5), 0)]
    log = spark.createDataFrame(rows, "message_id long, campaign_id long, user_id long, event_type string, "
                                      "event_time timestamp, utc_offset_minutes int")
    found = {r.send_hour: (r.messages, r.opened, r.open_rate) for r in engagement.send_hour_open_rates(log).collect()}
    assert found == {21: (2, 1, 0.5), None: (1, 0, 0.0)}


def test_schemas_of_both_feeds_are_inferred(spark):
    # Made-up feed lines; one header holds a quoted comma.
    rows = [("inbound/users/2025-01-06/a.csv", 1, 'user_id,"name, full"'), ("inbound/users/2025-01-06/a.csv", 2, "4000000000,Ann"),
            ("inbound/events/2025-01-06/a.csv", 1, "day,rate\r"), ("inbound/events/2025-01-06/a.csv", 2, "2025-01-06,1.5\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    assert [tuple(r) for r in feeds.inferred_schemas(lines).orderBy(F.desc("feed"), "position").collect()] == [
        ("users", 1, "user_id", "bigint"), ("users", 2, "name, full", "string"),
        ("events", 1, "day", "date"), ("events", 2, "rate", "double")]


def test_line_break_after_an_address_is_an_issue(spark):
    from campaignstar.operators.users import user_feed_issues

    found = user_feed_issues(users(spark, [user(email="a@b.org\n"), user(email="a@b.org")])).collect()
    assert [r.issues for r in found] == [["bad_email"]]


def test_rows_that_arrive_together_in_two_files_are_not_late(spark, scratch):
    seam = ts(D(2025, 3, 10))
    _land(events(spark, [event(day=D(2025, 3, 1), received=ts(D(2025, 3, 2))), event(day=D(2025, 3, 10), received=seam)]), f"{scratch}/in/a")
    assert streams.streaming_late_event_quarantine(spark, f"{scratch}/in/*", f"{scratch}/out").count() == 0
    _land(events(spark, [event(day=D(2025, 3, 2), received=seam), event(day=D(2025, 3, 3), received=ts(D(2025, 3, 11)))]), f"{scratch}/in/b")
    late = streams.streaming_late_event_quarantine(spark, f"{scratch}/in/*", f"{scratch}/out").collect()
    assert [(r.campaign_date, r.lag_days) for r in late] == [(D(2025, 3, 3), 7)]
