"""Streams over several arrival files, with stops and restarts, end with the
same result as one batch over the whole table."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

import compare
from campaignstar.functions.columns import utc_date
from campaignstar.operators import reports
from campaignstar.sources.tables import campaign_details, campaign_events, load_table, user_details
from campaignstar.streaming import events as streams
from campaignstar.streaming import messages


def _land(spark, events, landing, days, first=0):
    """Write each range of arrival days as its own file, in arrival order."""
    for i, (lo, hi) in enumerate(days, start=first):
        chunk = events.where((utc_date("received_at") >= F.lit(lo)) & (utc_date("received_at") < F.lit(hi)))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{landing}/chunk-{i:03d}")


def _arrival_ranges(events, pieces):
    days = sorted(r[0] for r in events.select(utc_date("received_at")).distinct().collect())
    step = max(1, len(days) // pieces)
    bounds = days[::step] + [days[-1] + datetime.timedelta(days=1)]
    return list(zip(bounds[:-1], bounds[1:]))


def test_streams_with_restarts_equal_batch(spark, odd, scratch):
    events = campaign_events(spark, odd)
    ranges = _arrival_ranges(events, 6)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    source = f"{landing}/*"
    con = compare.duck(odd)
    _land(spark, events, landing, ranges[:3])
    streams.streaming_stage_counts(spark, source, root)
    streams.streaming_scorecard(spark, source, campaign_details(spark, odd), root)
    streams.streaming_daily_opens(spark, source, root)
    streams.streaming_event_dedup(spark, source, root)
    _land(spark, events, landing, ranges[3:], first=3)
    counts = streams.streaming_stage_counts(spark, source, root)
    card = streams.streaming_scorecard(spark, source, campaign_details(spark, odd), root)
    opens = streams.streaming_daily_opens(spark, source, root)
    late = streams.streaming_late_event_quarantine(spark, source, f"{scratch}/late")
    distinct = streams.streaming_event_dedup(spark, source, root)
    assert compare.diff(counts, con, streams.STREAM_STAGE_COUNTS_SQL) == ""
    assert compare.diff(card, con, reports.CAMPAIGN_SCORECARD_SQL) == ""
    assert compare.diff(opens, con, streams.STREAM_DAILY_OPENS_SQL) == ""
    assert compare.diff(late, con, streams.STREAM_LATE_EVENTS_SQL) == ""
    assert compare.diff(distinct, con, streams.STREAM_DISTINCT_EVENTS_SQL) == ""


def test_fact_append_keys_are_unique(spark, sf_small, scratch):
    events = campaign_events(spark, sf_small)
    landing = f"{scratch}/landing"
    _land(spark, events, landing, _arrival_ranges(events, 3))
    fact = streams.streaming_fact_append(spark, f"{landing}/*", user_details(spark, sf_small),
                                         campaign_details(spark, sf_small), f"{scratch}/out")
    keys = [r[0] for r in fact.select("fact_campaign_key").collect()]
    assert len(keys) == len(set(keys)) > 0
    assert max(keys) == len(keys)


# Each stream as a function of (spark, table folder, source, root, how files are batched), by the name of its checkpoint.
STREAMS = {
    "fact_append": lambda spark, folder, source, root, **how: streams.streaming_fact_append(
        spark, source, user_details(spark, folder), campaign_details(spark, folder), root, **how),
    "scorecard": lambda spark, folder, source, root, **how: streams.streaming_scorecard(
        spark, source, campaign_details(spark, folder), root, **how),
    "stage_counts": lambda spark, folder, source, root, **how: streams.streaming_stage_counts(spark, source, root, **how),
    "distinct_rows": lambda spark, folder, source, root, **how: messages.streaming_message_journeys(spark, source, root, **how),
    "dedup": lambda spark, folder, source, root, **how: streams.streaming_event_dedup(spark, source, root, **how),
}


@pytest.mark.parametrize("name", STREAMS)
def test_small_files_share_a_micro_batch(spark, sf_small, scratch, name):
    table = "message_events" if name == "distinct_rows" else "campaign_events"
    load_table(spark, sf_small, table).repartition(3).write.parquet(f"{scratch}/in")
    rows = {}
    for batches, how in ((1, {}), (3, {"files_per_batch": 1})):
        root = f"{scratch}/{batches}"
        rows[batches] = STREAMS[name](spark, sf_small, f"{scratch}/in", root, **how).count()
        assert sum(f.isdigit() for f in os.listdir(f"{root}/_checkpoint/{name}/commits")) == batches
    assert rows[1] == rows[3] > 0
