"""Arrival dates are UTC calendar dates whatever the session time zone."""

from __future__ import annotations

import pytest

import compare
from campaignstar.operators import dimensions, quality
from campaignstar.plans import catalog, incremental
from campaignstar.streaming import events as streams

DATED = [
    (catalog.team_dimension, dimensions.TEAM_DIMENSION_SQL),
    (catalog.event_type_dimension, dimensions.EVENT_TYPE_DIMENSION_SQL),
    (catalog.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (catalog.incremental_stage_metrics_merge, incremental.STAGE_TOTALS_SQL),
    (catalog.streaming_late_event_quarantine, streams.STREAM_LATE_EVENTS_SQL),
]


@pytest.mark.parametrize("query,sql", DATED, ids=[q.__name__ for q, _ in DATED])
def test_results_do_not_depend_on_session_time_zone(spark, odd, query, sql):
    con = compare.duck(odd)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = query(spark, odd)
        got = compare.spark_rows(df.select([c for c in df.columns if c != "received_at"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = compare.duck_rows(con, sql, [c for c in df.columns if c != "received_at"])
    assert got == want
