"""Events lost on their way to the fact, and the plan of the next mailing. All
names and addresses are made up for the tests."""

from __future__ import annotations

import datetime

from campaignstar.operators import dimensions, facts, recipients
from campaignstar.plans import batch
from campaignstar.sources.tables import campaign_details, campaign_events, user_details
from rows import D, campaign, campaigns, event, events, message, messages, ts, user, users


def test_each_lookup_accounts_for_the_events_it_loses(spark, scratch):
    people = users(spark, [user(10), user(11, name=None), user(12, device=None), user(13, state=None),
                           user(14, device=None), user(14, state=None), user(15, name=None), user(15)])
    table = campaigns(spark, [campaign()])
    rows = [event(user_id=u) for u in (10, 10, 11, 12, 13, 14, 15, 99)] + [event(9), event(team=None), event(stage=None), event(9, team=None)]
    mails = events(spark, rows)
    dims = dimensions.build_dimensions(people, mails, table)
    found = batch.fact_build_reconciliation(mails, people, dims, f"{scratch}/lost").collect()
    assert [(r.lookup, r.rows_in, r.rows_lost) for r in found] == [
        ("campaign", 12, 2), ("team", 10, 1), ("event_type", 9, 1), ("user", 8, 1), ("user_name", 7, 1), ("device", 6, 1), ("country", 5, 2)]
    assert facts.fact_rows(mails, people, dims).select("user_id").distinct().count() == 2
    assert spark.read.parquet(f"{scratch}/lost").where("lookup = 'device'").first().user_id == 12


def test_events_that_are_not_lost_are_facts(spark, odd, scratch):
    people, mails, table = user_details(spark, odd), campaign_events(spark, odd), campaign_details(spark, odd)
    dims = dimensions.build_dimensions(people, mails, table)
    last = batch.fact_build_reconciliation(mails, people, dims, f"{scratch}/lost").orderBy("position").collect()[-1]
    numbered = mails.withColumn("user_response_time", facts.F.monotonically_increasing_id().cast("int"))
    kept = facts.fact_rows(numbered, people, dims).select("user_response_time").distinct().count()
    assert last.rows_in - last.rows_lost == kept


def test_plan_has_one_mail_per_person_at_their_hour(spark, scratch):
    day = D(2025, 3, 3)
    people = users(spark, [user(10, email="a@x.org"), user(11, email="b@x.org", tz="Asia/Tokyo"), user(12, email="c@x.org", tz="asia/tokyo"),
                           user(13, email="d@x.org", tz=None), user(14, email="e@x.org"), user(15, email="f@x.org")])
    log = [message(1, "open", ts(day, 20), user_id=10, offset=-300, email="a@x.org"), message(2, "open", ts(day, 8), user_id=11, email="b@x.org"),
           message(2, "open", ts(day, 8), user_id=11, email="b@x.org"), message(3, "open", ts(day, 7), user_id=11, email="b@x.org"),
           message(4, "sent", ts(day), user_id=20, email="c@x.org"), message(5, "open", ts(day, 3), user_id=20, email="z@x.org"),
           message(6, "unsubscribe", ts(day), user_id=21, email="d@x.org"), message(7, "sent", ts(day), user_id=15, email="e@x.org")]
    mails = events(spark, [event(user_id=30, stage="unsubscribe")])
    found = batch.next_campaign_plan(people, mails, messages(spark, log), D(2026, 1, 12), scratch).selectExpr(
        "email", "user_id", "local_hour", "unix_seconds(send_at) as at").collect()

    def at(hour):
        return int((datetime.datetime(2026, 1, 12, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hour)).timestamp())

    assert sorted(map(tuple, found)) == [("a@x.org", 10, 15, at(20)), ("b@x.org", 11, 7, at(-2)), ("c@x.org", 12, 3, at(3)), ("e@x.org", 14, 10, at(15))]


def test_plan_and_list_broadcast_no_table_of_accounts(spark):
    people = users(spark, [user(10, email="a@x.org"), user(11, email="a@x.org")])
    log, mails = messages(spark, [message(1, "open", ts(D(2025, 3, 3)), user_id=10, email="a@x.org")]), events(spark, [event()])
    listed = people.selectExpr("user_email as email", "user_id", "user_name", "user_timezone")
    for found in (recipients.recipient_identities(people, log), recipients.send_list_reasons(people, mails),
                  recipients.mailing_plan(listed, people, mails, log, D(2026, 1, 12))):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
