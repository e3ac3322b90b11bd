"""Scorecard and breakdown semantics on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaignstar.operators import reports
from campaignstar.schemas import BREAKDOWN_COLUMNS, SCORECARD_COLUMNS
from campaignstar.sources.storage import write_report
from rows import D, campaign, campaigns, event, events, funnel, user, users

ALL_ONE = {"sent": [1], "open": [1], "click": [1], "unsubscribe": [0]}


def _card(spark, event_rows, campaign_rows, **kw):
    return reports.campaign_scorecard(events(spark, event_rows), campaigns(spark, campaign_rows), **kw)


def test_rounding_is_half_away_from_zero_after_dividing(spark):
    # 10 of 16 = 62.5 -> 63; 2 of 3 -> 67; 23 of 40 -> 57 (57.49999... in doubles)
    rows = []
    for cid, (ok, n) in enumerate([(10, 16), (2, 3), (23, 40)], start=1):
        rows += funnel(cid, f"c{cid}", {"sent": [1] * ok + [0] * (n - ok), "open": [1], "click": [1],
                                        "unsubscribe": [0]})
    card = _card(spark, rows, [campaign(i, f"c{i}") for i in (1, 2, 3)])
    got = dict(card.select("campaign_id", "campaign_actual_sent_percent").collect())
    assert got == {1: 63, 2: 67, 3: 57}


def test_goal_operators_on_target(spark):
    rows = funnel(1, "c1", {"sent": [1] * 98 + [0] * 2, "open": [1] * 20 + [0] * 80,
                            "click": [1] * 10 + [0] * 90, "unsubscribe": [1] * 3 + [0] * 97})
    r = _card(spark, rows, [campaign(1, "c1", sent=98, open_=20, click=10, unsub=3)]).first()
    assert (r.campaign_sent_positive, r.campaign_open_positive) == (True, True)
    assert (r.campaign_click_positive, r.campaign_unsubscribe_positive) == (False, False)


def test_null_statuses(spark):
    rows = funnel(1, "c1", {"sent": [1, 0, None], "open": [None], "click": [1], "unsubscribe": [0]})
    r = _card(spark, rows, [campaign(1, "c1")]).first()
    assert (r.campaign_actual_sent_percent, r.campaign_actual_sent) == (50, 1)
    assert r.campaign_actual_open_percent is None and r.campaign_actual_open is None
    assert r.campaign_open_positive is False


def test_missing_stage_drops_campaign_and_no_cross_join(spark):
    rows = funnel(1, "c1", ALL_ONE) + funnel(2, "c2", ALL_ONE)
    rows += funnel(3, "c3", {"sent": [1], "open": [1], "unsubscribe": [0]})
    card = _card(spark, rows, [campaign(i, f"c{i}") for i in (1, 2, 3)])
    assert sorted(r.campaign_id for r in card.collect()) == [1, 2]
    assert card.columns == list(SCORECARD_COLUMNS)


def test_name_must_match_campaign_table(spark):
    rows = funnel(1, "c1", ALL_ONE) + funnel(1, None, ALL_ONE) + funnel(1, "other", ALL_ONE)
    card = _card(spark, rows, [campaign(1, "c1"), campaign(1, "c1")])
    assert [(r.campaign_id, r.campaign_results_key) for r in card.collect()] == [(1, "1-c1")]


def test_legacy_wiring_copies_open_and_sent_figures(spark):
    rows = funnel(1, "c1", {"sent": [1, 1, 0], "open": [1, 0, 0, 0]})
    r = _card(spark, rows, [campaign(1, "c1")], stage_sources=reports.LEGACY_STAGE_SOURCES).first()
    assert (r.campaign_actual_click, r.campaign_actual_click_percent) == (r.campaign_actual_open, 25)
    assert (r.campaign_actual_unsubscribe, r.campaign_actual_unsubscribe_percent) == (2, 67)


def _breakdown_inputs(spark):
    ev = funnel(1, "c1", {"sent": [1], "click": [1], "unsubscribe": [0]})
    ev += [event(1, "c1", 10, "open", 1), event(1, "c1", 11, "open", 0), event(1, "c1", 12, "open", 1)]
    us = [user(10, state="New York"), user(11, state="New_York", device="laptop"), user(12, device="tv")]
    return events(spark, ev), campaigns(spark, [campaign(1, "c1", open_=20)]), users(spark, us)


def test_breakdown_labels_nulls_and_status_zero(spark):
    ev, cp, us = _breakdown_inputs(spark)
    card = reports.campaign_scorecard(ev, cp)
    r = reports.audience_breakdown(card, ev, us).first()
    assert (r.mobile, r.laptop, r.tablet) == (1, 1, None)      # status-0 open counted; tv has no column
    assert (r.New_York, r.Ohio, r.Texas) == (2, 1, None)
    assert reports.audience_breakdown(card, ev, us).columns == list(BREAKDOWN_COLUMNS)


def test_rerun_scorecard_twice_does_not_change_breakdown(spark):
    ev, cp, us = _breakdown_inputs(spark)
    card = reports.campaign_scorecard(ev, cp)
    once = reports.audience_breakdown(card, ev, us).collect()
    twice = reports.audience_breakdown(card.unionByName(card), ev, us).collect()
    assert once == twice


def test_only_unlisted_device_keeps_row(spark):
    ev = funnel(1, "c1", {"sent": [1], "click": [1], "unsubscribe": [0]}) + [event(1, "c1", 12, "open", 1)]
    us = users(spark, [user(12, device="tv", state="Wyoming")])
    card = reports.campaign_scorecard(events(spark, ev), campaigns(spark, [campaign(1, "c1")]))
    rows = reports.audience_breakdown(card, events(spark, ev), us).collect()
    assert len(rows) == 1 and rows[0].mobile is None and rows[0].Ohio is None


def test_current_user_rows_and_repeats(spark):
    ev = funnel(1, "c1", {"sent": [1], "click": [1], "unsubscribe": [0]}) + [event(1, "c1", 12, "open", 1)] * 2
    us = users(spark, [user(12, device="tablet", feed=D(2025, 1, 6)), user(12, device="mobile", feed=D(2025, 2, 3)),
                       user(12, device="mobile", feed=D(2025, 2, 3))])
    card = reports.campaign_scorecard(events(spark, ev), campaigns(spark, [campaign(1, "c1")]))
    r = reports.device_breakdown(reports.successful_audience(card, events(spark, ev), us)).first()
    assert (r.mobile, r.tablet) == (2, None)


def test_report_written_by_name(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "campaign_id long, course_campaign_name string")
    path = f"{scratch}/report"
    write_report(df, path)
    write_report(df.select("course_campaign_name", "campaign_id"), path, mode="append")
    stored = spark.read.parquet(path)
    assert stored.where(F.col("campaign_id") == 1).count() == 2


def test_timeline_ends_at_the_scorecard(spark, sf_small):
    import compare
    from campaignstar.sources.tables import campaign_details, campaign_events

    ev, cp = campaign_events(spark, sf_small), campaign_details(spark, sf_small)
    timeline = reports.scorecard_timeline(ev, cp)
    last = timeline.groupBy("campaign_id").agg(F.max("as_of").alias("as_of"))
    final = timeline.join(last, ["campaign_id", "as_of"]).select(*SCORECARD_COLUMNS)
    assert compare.spark_rows(final) == compare.spark_rows(reports.campaign_scorecard(ev, cp))
