"""Accounts, send hours and mailing lists on small cases. All addresses are
made up for the tests."""

from __future__ import annotations

import datetime
import os

from campaignstar.operators import recipients
from campaignstar.plans import batch, catalog
from rows import D, UTC, event, events, user, users

MESSAGES = ("message_id long, campaign_id long, user_id long, event_type string, event_time timestamp, "
            "utc_offset_minutes int, recipient_email string")


def test_accounts_are_linked_through_chains_of_addresses(spark):
    feed = [user(1, email="a@x.org"), user(2, email=" A@X.org "), user(2, email="b@x.org"), user(3, email="c@x.org"),
            user(4, email=None), user(5, email=" "), user(6, email=""), user(1, email="a@x.org")]
    mails = [(1, 1, 3, "sent", None, 0, "B@x.org"), (2, 1, 7, "sent", None, 0, None), (3, 1, 9, "open", None, 0, "d@x.org"),
             (4, 1, 8, "open", None, 0, "d@x.org")]
    found = recipients.recipient_identities(users(spark, feed), spark.createDataFrame(mails, MESSAGES)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1),
                                         (8, 8, 2), (9, 8, 2)]


def test_everyone_left_off_the_list_has_a_reason(spark, scratch):
    feed = [user(1, email="a@x.org"), user(2, email="A@x.org"), user(3, email="b@x.org"), user(4, email="B@X.org"),
            user(5, email="c @x.org"), user(6, email=None), user(7, email="old@x.org"),
            user(7, email="new@x.org", feed=D(2025, 2, 3))]
    left = events(spark, [event(user_id=4, stage="unsubscribe"), event(user_id=1, stage="unsubscribe", status=0)])
    listed = batch.campaign_send_list(users(spark, feed), left, f"{scratch}/list").collect()
    assert sorted((r.email, r.user_id) for r in listed) == [("a@x.org", 1), ("new@x.org", 7)]
    out = spark.read.parquet(f"{scratch}/list").where("outcome = 'left_out'").collect()
    assert {r.user_id: r.reason for r in out} == {2: "shared_address", 3: "unsubscribed", 4: "unsubscribed",
                                                  5: "bad_email", 6: "bad_email"}


def test_profiles_never_look_ahead(spark):
    feed = [user(state="Ohio", feed=D(2025, 3, 2)), user(state="Texas", feed=D(2025, 3, 3))]
    log = [event(1, stage="sent", day=D(2025, 3, 1)), event(1, stage="open", day=D(2025, 3, 2), received=None),
           event(2, stage="sent", day=D(2025, 3, 3)), event(2, stage="sent", day=D(2025, 3, 3)),
           event(3, stage="sent", day=D(2025, 3, 4))]
    found = {r.campaign_id: r for r in recipients.recipient_profile_at_send(events(spark, log), users(spark, feed)).collect()}
    assert len(found) == 3 and found[1].profile_date is None and found[1].opened
    assert (found[2].user_state, found[2].campaigns_sent, found[2].campaigns_opened) == ("Ohio", 1, 1)
    assert (found[3].user_state, found[3].campaigns_sent, found[3].last_open_date) == ("Texas", 2, D(2025, 3, 2))


def test_best_hour_follows_the_recipients_own_opens(spark):
    def mail(i, user_id, hour, opened, month=5):
        sent = datetime.datetime(2025, month, 1 + i % 28, hour, tzinfo=UTC)
        rows = [(i, 1, user_id, "sent", sent, 60, None)]
        return rows + [(i, 1, user_id, "open", sent, 60, None)] * opened

    rows = [row for i in range(40) for row in mail(i, 1, 22 if i % 2 else 9, i % 2)]
    rows += [row for i in range(40, 80) for row in mail(i, 2, 22 if i % 2 else 9, 1 - i % 2)]
    rows += mail(90, 3, 9, 1, month=11)
    found = recipients.best_send_hour(spark.createDataFrame(rows, MESSAGES), datetime.datetime(2025, 10, 1, tzinfo=UTC))
    best = {r.user_id: r.best_hour for r in found.collect()}
    assert set(best) == {1, 2}
    assert min((best[1] - 23) % 24, (23 - best[1]) % 24) <= 2 and abs(best[2] - 10) <= 2


def test_well_timed_messages_are_opened_more_often(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    catalog.best_send_hour(spark, folder).createOrReplaceTempView("best")
    spark.read.parquet(f"{folder}/message_events.parquet").createOrReplaceTempView("log")
    counts = spark.sql("""
        WITH m AS (SELECT user_id, min(event_time) FILTER (WHERE event_type = 'sent') AS sent,
            min(event_time + make_interval(0, 0, 0, 0, 0, utc_offset_minutes)) FILTER (WHERE event_type = 'sent') AS local,
            coalesce(bool_or(event_type = 'open'), false) AS opened
          FROM log GROUP BY message_id, campaign_id, user_id)
        SELECT least(pmod(hour(local) - best_hour, 24), pmod(best_hour - hour(local), 24)) <= 2 AS timed,
            count(*) AS n, avg(int(opened)) AS rate
        FROM m JOIN best USING (user_id) WHERE sent >= '2025-10-01' AND local IS NOT NULL GROUP BY 1""").collect()
    timed, rest = (next(r for r in counts if r.timed is side) for side in (True, False))
    assert timed.n + rest.n >= 5000 and timed.n >= 0.1 * (timed.n + rest.n) and timed.rate >= 1.4 * rest.rate
