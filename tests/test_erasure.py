"""Inactive recipients erased from the stored tables, campaign figures unchanged."""

from __future__ import annotations

import pytest

import compare
from campaignstar.operators import engagement, reports
from campaignstar.plans import catalog, erasure
from campaignstar.sources.tables import campaign_details, campaign_events, load_table, user_details
from rows import D, event, events, message, messages, user, users

TABLES = ("user_details", "campaign_events", "message_events")


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
def test_row_counts_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert compare.diff(catalog.inactive_recipient_erasure(spark, folder), compare.duck(folder), erasure.ERASURE_COUNTS_SQL) == ""


def test_figures_stay_and_a_second_run_erases_nobody(spark, odd, scratch):
    inputs = [user_details(spark, odd), campaign_events(spark, odd), load_table(spark, odd, "message_events")]
    erasure.erase_inactive_recipients(spark, *inputs, f"{scratch}/a", "s")
    erased = [erasure.read_erased(spark, f"{scratch}/a", name) for name in TABLES]
    campaigns = campaign_details(spark, odd)
    for before, after in ((engagement.campaign_reach(inputs[1]), engagement.campaign_reach(erased[1])),
                          (reports.campaign_scorecard(inputs[1], campaigns), reports.campaign_scorecard(erased[1], campaigns)),
                          (engagement.send_hour_open_rates(inputs[2]), engagement.send_hour_open_rates(erased[2]))):
        assert compare.spark_rows(before) == compare.spark_rows(after)
    again = erasure.erase_inactive_recipients(spark, *erased, f"{scratch}/b", "t").collect()
    assert [(row.rows_deleted, row.rows_changed) for row in again] == [(0, 0)] * 3
    for name, table in zip(TABLES, erased):
        assert compare.spark_rows(erasure.read_erased(spark, f"{scratch}/b", name)) == compare.spark_rows(table)


def _case(spark):
    """Users 1 and 2 are inactive, 3 is active again, 4 was never seen; -5 is an id already in use."""
    people = [user(1, email="one@x.y", activity=180), user(2, email=" Two@x.y ", activity=400),
              user(2, email="shared@x.y", activity=10, feed=D(2024, 12, 1)), user(3, email="shared@X.y", activity=200),
              user(3, email="three@x.y", activity=179, feed=D(2025, 2, 1)), user(4, email=None, activity=None)]
    sent = [event(user_id=i) for i in (1, 1, 2, 3, 4, -5)]
    mails = [message(1, user_id=1, email="one@x.y"), message(2, user_id=2, email="three@x.y"), message(3, user_id=3, email="TWO@x.y"),
             message(4, user_id=3, email="shared@x.y"), message(5, user_id=4, email=None), message(6, user_id=-5, email="other@x.y")]
    return users(spark, people), events(spark, sent), messages(spark, mails)


def test_a_stopped_run_is_completed_with_the_same_numbers(spark, scratch):
    inputs = _case(spark)
    erasure.erase_inactive_recipients(spark, *inputs, scratch, "s", stop_after=2)
    with pytest.raises(ValueError):
        erasure.read_erased(spark, scratch, "message_events")
    with pytest.raises(ValueError):
        erasure.erase_inactive_recipients(spark, *inputs, scratch, "another")
    counts = erasure.erase_inactive_recipients(spark, *inputs, scratch, "s")
    assert {tuple(row) for row in counts.collect()} == {
        ("user_details", 6, 3, 0), ("campaign_events", 6, 0, 3), ("message_events", 6, 0, 3)}
    people, sent, mails = (erasure.read_erased(spark, scratch, name).collect() for name in TABLES)
    assert sorted(row.user_id for row in people) == [3, 3, 4]
    assert sorted((row.user_id, row.user_name) for row in sent if row.user_id in (3, 4, -5)) == [(-5, "Ann"), (3, "Ann"), (4, "Ann")]
    numbers = {row.message_id: row.user_id for row in mails}
    assert {numbers[1], numbers[2]} == {-6, -7}
    assert sorted(row.user_id for row in sent if row.user_name is None) == sorted([numbers[1], numbers[1], numbers[2]])
    assert {row.message_id: row.recipient_email for row in mails} == {1: None, 2: None, 3: None, 4: "shared@x.y", 5: None, 6: "other@x.y"}


def test_empty_tables(spark, scratch):
    counts = erasure.erase_inactive_recipients(spark, users(spark, []), events(spark, []), messages(spark, []), scratch, "s")
    assert {tuple(row)[1:] for row in counts.collect()} == {(0, 0, 0)}
    assert all(erasure.read_erased(spark, scratch, name).isEmpty() for name in TABLES)
