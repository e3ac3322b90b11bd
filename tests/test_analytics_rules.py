"""Each analytics report on a few hand-made rows whose result is worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

import compare
from campaignstar.operators import engagement, goals, quality
from campaignstar.operators import users as user_ops
from rows import D, campaign, campaigns, event, events, ts, user, users

MON, TUE, WED, SUN = D(2025, 3, 3), D(2025, 3, 4), D(2025, 3, 5), D(2025, 3, 9)


def check(found, expected):
    assert compare.spark_rows(found) == Counter(tuple(compare._norm(v) for v in row) for row in expected)


def several(*statuses, **values):
    return [event(status=status, **values) for status in statuses]


# Report, its events and its rows. The events' defaults are in `rows.event`.
FROM_EVENTS = {
    "stages are matched exactly, and only a successful send counts": (
        engagement.funnel_order_violations,
        [event(), event(user_id=11, stage="sent", status=0), event(user_id=11, stage="click"),
         event(user_id=12, stage="sent"), event(user_id=12), event(user_id=13, status=None),
         event(user_id=14, stage="Sent"), event(user_id=14, stage="unsubscribe")],
        [(1, 10, True, False, False), (1, 11, False, True, False), (1, 14, False, False, True)]),
    "funnel counts people, also those who opened without a send": (
        engagement.campaign_funnel,
        [*several(1, 1, stage="sent"), event(), event(user_id=11, stage="sent"), event(user_id=12),
         event(user_id=12, stage="click", status=0), event(2, stage="sent", status=None), event(3, stage="other")],
        [(1, 2, 2, 0, 0, 1.0, 0.0), (2, 0, 0, 0, 0, None, None)]),
    "weeks start on Monday and are compared with the week right before": (
        engagement.weekly_team_open_trend,
        [event(day=MON), event(day=SUN, team="ORG_A_X", status=0), event(day=D(2025, 3, 10)), event(day=D(2025, 3, 24), status=None),
         event(day=None, received=ts(MON)), event(team=None)],
        [("ORG_A_X", MON, 2, 1, 0.5, None, None), ("ORG_A_X", D(2025, 3, 10), 1, 1, 1.0, 0.5, 0.5),
         ("ORG_A_X", D(2025, 3, 24), 0, 0, None, None, None)]),
    "days without a successful send carry the total on": (
        engagement.cumulative_daily_sends,
        [*several(1, 1, stage="sent", day=TUE), event(stage="sent", status=0), event(stage="sent", status=None, day=WED),
         event(stage="sent", day=SUN), event(stage="sent", day=None, received=ts(MON)), event(2, stage="sent"), event(day=WED)],
        [(1, MON, 0, 0), (1, TUE, 2, 2), (1, WED, 0, 2), (1, SUN, 1, 3), (2, MON, 1, 1)]),
    "the last unsubscribe is compared with the first open, the same day included": (
        engagement.unsubscribe_after_open,
        [event(day=TUE), event(stage="unsubscribe", day=TUE), event(user_id=11, day=TUE), event(user_id=11, stage="unsubscribe"),
         event(user_id=12), event(user_id=12, day=SUN), event(user_id=12, stage="unsubscribe", day=TUE),
         event(user_id=13, stage="unsubscribe"), event(user_id=14, day=None, received=ts(MON))],
        [(1, 3, 2, 2 / 3)]),
    "failed sends are sends": (
        engagement.repeat_recipients,
        [*several(1, 0, None, stage="sent"), *several(1, 1, stage="sent", user_id=11), event(user_id=12, stage="sent"),
         event(2, stage="sent"), event(2)],
        [(1, 2, 3)]),
    "attempts without an outcome count nowhere, days without a date together": (
        engagement.daily_stage_trend,
        [*several(1, 1, 0, None), event(stage="OPEN"), event(day=None, status=None, received=ts(MON))],
        [(MON, "open", 3, 2, 2 / 3), (None, "open", 0, 0, None)]),
    "rates are rounded half up": (
        engagement.product_stage_rates,
        [*several(1, *[0] * 7, stage="click"), event(stage="sent", status=None, product=None)],
        [("p", "click", 8, 1, 13), (None, "sent", 0, 0, None)]),
    "subtotals are told apart from missing products": (
        engagement.team_product_rollup,
        [event(team="a"), event(team="A", product=None, status=0), event(team=None, status=None), event(stage="sent")],
        [("detail", "A", "p", 1, 1), ("detail", "A", None, 1, 0), ("detail", None, "p", 0, 0),
         ("team", "A", None, 2, 1), ("team", None, None, 0, 0), ("total", None, None, 2, 1)]),
    "negative response times are errors": (
        engagement.response_time_stats,
        [event(response=r) for r in (30, -5, None, 10, 30, 0)] + [event(stage="click", response=None)],
        [(1, "open", 4, 0, 30, 17.5), (1, "click", 0, None, None, None)]),
    "the first dated unsubscribe counts, each campaign once": (
        engagement.suppression_list,
        [*several(1, 1, stage="unsubscribe", day=WED), event(2, stage="unsubscribe", day=None, received=ts(MON)),
         event(user_id=11, stage="unsubscribe", day=None, received=ts(MON)), event(user_id=12, stage="unsubscribe", status=0)],
        [(10, WED, 2), (11, None, 1)]),
    "all rows count as events, successful ones by stage": (
        engagement.user_engagement_profile,
        [*several(1, 0, 1, stage="sent"), event(2, day=WED), event(stage="x", day=None, received=ts(MON)),
         event(user_id=11, stage="click", status=None, day=None, received=ts(MON))],
        [(10, 5, 2, 1, 0, 0, 2, WED), (11, 1, 0, 0, 0, 0, 1, None)]),
    "audiences are successful sends, each person once": (
        engagement.audience_overlap,
        [*several(1, 1, stage="sent"), event(2, stage="sent"), event(2, stage="sent", user_id=11), event(3, stage="sent", user_id=11),
         event(3, stage="sent", status=0), event(1, user_id=11)],
        [(1, 2, 1, 0.5), (2, 3, 1, 0.5)]),
    "copies agree in every column, missing values included": (
        quality.duplicate_event_audit,
        [*several(None, None, None), event(response=31), event(2), event(2, received=ts(MON, 13))],
        [(1, 4, 2, 2)]),
    "exactly two days are not late": (
        quality.late_arrival_report,
        [event(received=ts(WED, 0)), event(2, received=ts(WED, 1)), event(2, received=ts(WED, 6)), event(2, received=ts(WED, 6)),
         event(3, day=None, received=ts(SUN))],
        [(2, 3, 54.0)]),
}


@pytest.mark.parametrize("rule", FROM_EVENTS)
def test_reports_on_events(spark, rule):
    report, given, expected = FROM_EVENTS[rule]
    check(report(events(spark, given)), expected)


def test_reports_on_events_and_campaigns(spark):
    known = campaigns(spark, [campaign(start=TUE, end=WED), campaign(start=TUE, end=WED), campaign(2, start=None), campaign(4, end=None)])
    given = events(spark, [event(day=MON), event(day=MON), event(day=WED), event(day=SUN), event(user_id=11, day=SUN, status=0),
                           event(user_id=12, day=SUN), event(2), event(3), event(4)])
    check(quality.campaign_window_violations(given, known), [(1, 2, 3)])
    # Campaign 4 began on 1 March.
    check(engagement.first_open_latency(given, known), [(1, 2, -1, 5, 2.0), (4, 1, 2, 2, 2.0)])
    check(quality.unknown_reference_events(given, known, users(spark, [user(10), user(11)])), [("campaign", 1, 1), ("user", 1, 1)])


def test_reports_on_events_and_users(spark):
    latest = D(2025, 1, 13)
    people = users(spark, [user(10, state="Utah"), user(10, state="Ohio", activity=6, feed=latest), user(11, state=None, activity=7),
                           user(12, activity=90), user(13, activity=None)])
    given = events(spark, [*several(1, 0), event(user_id=11, status=None), event(user_id=12, stage="unsubscribe", status=0),
                           event(user_id=13, stage="sent"), event(user_id=14)])
    check(engagement.country_state_open_rates(given, people),
          [("United States", "Ohio", 2, 1, 0.5), ("United States", None, 0, 0, None)])
    check(engagement.activity_bucket_open_rates(given, people),
          [("0-6", 2, 1, 0.5, 0, 0, None), ("7-29", 0, 0, None, 0, 0, None), ("90+", 0, 0, None, 1, 0, 0.0),
           ("unknown", 0, 0, None, 0, 0, None)])


def test_shared_addresses(spark):
    people = [user(3, email=" Ann@x.y"), user(2, email="ann@X.y ", feed=D(2024, 1, 1)), user(2, email="ann@x.y"),
              user(4, email=" "), user(5, email=" "), user(6, email=None), user(7, email=None), user(8, email="bo@x.y")]
    check(user_ops.email_shared_by_users(users(spark, people)), [("ann@x.y", 2, (2, 3))])


def test_summaries_of_goals(spark):
    stages = ("sent", "open", "click", "unsubscribe")
    schema = "campaign_id long, course_campaign_name string, digital_marketing_team string, campaign_agenda string, campaign_category string"
    for stage in stages:
        schema += (f", campaign_agenda_{stage} int, campaign_actual_{stage}_percent long, campaign_actual_{stage} long, "
                   f"campaign_{stage}_positive boolean")

    def row(number, opened, opens, met, team="t", agenda="a"):
        return (number, f"c{number}", team, agenda, None, 98, 99, 99, True, 20, opened, opens, met, 10, 5, 5, False, None, 1, 1, met)

    card = spark.createDataFrame([row(1, 30, 3, True), row(2, 30, 4, True), row(3, None, 9, False), row(4, 10, 1, False),
                                  row(5, 30, 3, True), row(6, 25, 1, True, "u", None)], schema)
    check(goals.team_goal_summary(card), [("t", 5, 5, 3, 0, 3, 0), ("u", 1, 1, 1, 0, 1, 0)])
    check(goals.agenda_goal_summary(card), [("a", None, 5, 0.6, 0.0, 25.0), (None, None, 1, 1.0, 0.0, 25.0)])
    check(goals.top_campaigns_per_team(card),
          [("t", 1, 2, "c2", 30, 4), ("t", 2, 1, "c1", 30, 3), ("t", 3, 5, "c5", 30, 3), ("u", 1, 6, "c6", 25, 1)])
    check(goals.campaign_goal_gap(card.where("campaign_id in (1, 3)")),
          [(1, "c1", 1, 10, -5, None, 3), (3, "c3", 1, None, -5, None, 1)])
