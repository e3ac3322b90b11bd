"""Dimension loads and the fact on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignstar.operators import dimensions as dims
from campaignstar.operators import facts
from rows import D, campaign, campaigns, event, events, ts, user, users


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_device_null_key_never_stored_and_keys_continue(spark):
    first = dims.device_dimension(users(spark, [user(1, device="mobile"), user(2, device=None)]))
    assert _rows(first, "device_key", "device_type") == [(1, "mobile")]
    later = users(spark, [user(3, device="laptop", feed=D(2025, 1, 13)), user(1, device="mobile")])
    delta = dims.device_dimension(later, first)
    assert _rows(delta, "device_key", "device_type") == [(2, "laptop")]


def test_device_keys_follow_delivery_then_value(spark):
    feed = users(spark, [user(1, device="tablet"), user(2, device="mobile"),
                         user(3, device="laptop", feed=D(2025, 1, 13)), user(4, device="Mobile", feed=D(2025, 1, 13))])
    got = _rows(dims.device_dimension(feed), "device_key", "device_type")
    assert got == [(1, "mobile"), (2, "tablet"), (3, "Mobile"), (4, "laptop")]


def test_user_rename_adds_member_email_change_does_not(spark):
    first = dims.user_dimension(users(spark, [user(1, "Ann"), user(2, "Bob", email="b@x.org")]))
    later = users(spark, [user(1, "Anne", feed=D(2025, 1, 13)), user(2, "Bob", email="new@x.org", feed=D(2025, 1, 13))])
    delta = dims.user_dimension(later, first)
    assert _rows(delta, "user_details_key") == [("1-Anne",)]


def test_user_two_emails_in_first_delivery_both_stored(spark):
    feed = users(spark, [user(1, "Ann", email="a@x.org"), user(1, "Ann", email="b@x.org"),
                         user(1, "Ann", email="c@x.org", feed=D(2025, 1, 13))])
    assert _rows(dims.user_dimension(feed), "user_email") == [("a@x.org",), ("b@x.org",)]


def test_country_duplicates_and_new_time_zone(spark):
    first = dims.country_dimension(users(spark, [user(i, state="Texas", tz="America/Chicago") for i in (1, 2, 3)]))
    assert first.count() == 1
    later = users(spark, [user(4, state="Texas", tz="America/Denver", feed=D(2025, 1, 13))])
    assert dims.country_dimension(later, first).count() == 0


def test_team_names_case_and_place(spark):
    ev = events(spark, [event(team="org_a_x"), event(team="ORG_A_X"), event(team="solo"), event(team=None)])
    got = _rows(dims.team_dimension(ev), "digital_marketing_team", "marketing_place")
    assert got == [("ORG_A_X", "A"), ("SOLO", None)]


def test_team_keys_follow_raw_spelling(spark):
    ev = events(spark, [event(team="ab_c"), event(team="a_b")])
    got = _rows(dims.team_dimension(ev), "marketing_key", "digital_marketing_team")
    assert got == [(1, "A_B"), (2, "AB_C")]


def test_team_keys_follow_delivery_order(spark):
    ev = events(spark, [event(team="a_b", received=ts(D(2025, 3, 5))), event(team="z_y", received=ts(D(2025, 3, 4)))])
    got = _rows(dims.team_dimension(ev), "marketing_key", "digital_marketing_team")
    assert got == [(1, "Z_Y"), (2, "A_B")]


def test_campaign_dimension_window_and_order(spark):
    cp = campaigns(spark, [campaign(5, start=None), campaign(5, start=D(2025, 3, 2)), campaign(3)])
    got = _rows(dims.campaign_dimension(cp), "campaign_key", "course_campaign_id", "course_campaign_start_date")
    assert got == [(1, 3, D(2025, 3, 1)), (2, 5, D(2025, 3, 2))]


def _fact(spark, ev_rows, user_rows, campaign_rows):
    ev, us, cp = events(spark, ev_rows), users(spark, user_rows), campaigns(spark, campaign_rows)
    return facts.fact_campaign(ev, us, dims.build_dimensions(us, ev, cp))


def test_fact_no_fan_out_and_team_lookup(spark):
    # One user in a state with two time zones, three events of one campaign and type.
    us = [user(10, state="Texas", tz="America/Chicago"), user(11, state="Texas", tz="America/Denver")]
    ev = [event(1, user_id=10, stage="open", team="org_a_x")] * 3
    fact = _fact(spark, ev, us, [campaign(1)])
    rows = fact.collect()
    assert len(rows) == 3
    assert {r.event_count for r in rows} == {3}
    assert {r.digital_marketing_team for r in rows} == {"org_a_x"}
    assert sorted(r.fact_campaign_key for r in rows) == [1, 2, 3]


def test_fact_calendar_from_campaign_start(spark):
    fact = _fact(spark, [event(1, day=D(2025, 6, 30))], [user(10)], [campaign(1, start=D(2025, 5, 17))])
    r = fact.first()
    assert (r.campaign_year, r.campaign_month, r.campaign_date) == (2025, 5, 17)


def test_fact_keys_are_dense_on_real_data(spark, sf_small):
    from campaignstar.plans import catalog

    keys = [r[0] for r in catalog.fact_campaign_build(spark, sf_small).select("fact_campaign_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_distributed_numbering_equals_window_numbering(spark, sf_small):
    from campaignstar.sources.tables import campaign_details, user_details

    sorted_keys = _rows(dims.campaign_dimension(campaign_details(spark, sf_small)), "campaign_key", "course_campaign_id")
    assert [c for _, c in sorted_keys] == sorted(c for _, c in sorted_keys)
    feed = user_details(spark, sf_small)
    fresh = feed.select(F.col("user_device_type").alias("v")).where("v IS NOT NULL").distinct()
    by_window = _rows(dims.assign_keys(fresh, None, "k", ["v"]), "k", "v")
    by_sort = _rows(dims.assign_keys(fresh, None, "k", ["v"], bounded=False), "k", "v")
    assert by_window == by_sort
    assert [k for k, _ in sorted_keys] == list(range(1, len(sorted_keys) + 1))


@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
def test_fact_rows_match_reference_sql_and_keys_are_dense(spark, request, folder_name):
    import compare
    from campaignstar.plans import catalog

    folder = request.getfixturevalue(folder_name)
    fact = catalog.fact_campaign_build(spark, folder)
    keys = sorted(r[0] for r in fact.select("fact_campaign_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    assert compare.diff(fact.drop("fact_campaign_key"), compare.duck(folder), facts.FACT_ROWS_SQL) == ""


def test_partitioned_fact_keeps_null_calendar_rows(spark, scratch):
    from campaignstar.plans import batch

    ev = events(spark, [event(1, user_id=10), event(2, user_id=10)])
    us = users(spark, [user(10)])
    cp = campaigns(spark, [campaign(1), campaign(2, start=None)])
    stored = batch.fact_partitioned_write(ev, us, dims.build_dimensions(us, ev, cp), f"{scratch}/fact")
    years = {(r.campaign_year, r.campaign_month) for r in stored.collect()}
    assert years == {(None, None), (2025, 3)}
