"""Builders for small input tables used by the hand-written cases.

All names, addresses and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime

from campaignstar.schemas import (CAMPAIGN_DETAILS_SCHEMA, CAMPAIGN_EVENTS_SCHEMA, MESSAGE_EVENTS_SCHEMA,
                                  USER_DETAILS_SCHEMA)

D = datetime.date
UTC = datetime.timezone.utc


def ts(day: datetime.date, hour: int = 12) -> datetime.datetime:
    return datetime.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def event(campaign_id=1, name="email_a_1", user_id=10, stage="open", status=1, day=D(2025, 3, 3),
          team="org_a_x", user_name="Ann", product="p", response=30, received=None):
    return (campaign_id, name, user_id, user_name, day, team, status, stage, product, response,
            received or ts(day))


def events(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_EVENTS_SCHEMA)


def campaign(campaign_id=1, name="email_a_1", start=D(2025, 3, 1), end=D(2025, 3, 20), agenda="open_link",
             category="marketing", team="org_a_x", product="p", sent=98, open_=20, click=10, unsub=3):
    return (campaign_id, name, start, end, agenda, category, team, product, sent, open_, click, unsub)


def campaigns(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_DETAILS_SCHEMA)


def user(user_id=10, name="Ann", email="ann@example.com", country="United States", state="Ohio",
         tz="America/New_York", activity=3, device="mobile", feed=D(2025, 1, 6)):
    return (user_id, name, email, country, state, tz, activity, device, feed)


def users(spark, rows):
    return spark.createDataFrame(rows, USER_DETAILS_SCHEMA)


def funnel(campaign_id, name, counts, user_id=10):
    """Event rows of one campaign: counts maps stage -> list of statuses."""
    out = []
    for stage, statuses in counts.items():
        for i, status in enumerate(statuses):
            out.append(event(campaign_id, name, user_id + i, stage, status))
    return out


def message(message_id=1, stage="sent", at=ts(D(2025, 3, 3)), campaign_id=1, user_id=10, offset=0, email="ann@example.com"):
    return (message_id, campaign_id, user_id, stage, at, offset, email)


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_EVENTS_SCHEMA)
