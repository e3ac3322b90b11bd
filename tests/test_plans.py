"""Physical plans: built-in expressions only, no Cartesian products, scans
read only what they need, and no event-sized single-partition window."""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from campaignstar.operators import dimensions, engagement, quality
from campaignstar.plans import catalog
from campaignstar.sources.tables import user_details
from rows import campaign, campaigns, event, events, user, users

LAZY_QUERIES = [
    catalog.campaign_scorecard, catalog.audience_breakdown, catalog.stage_metrics, catalog.event_frequency,
    catalog.user_key_lookup, catalog.campaign_reach, catalog.audience_overlap, catalog.team_product_rollup,
    catalog.weekly_team_open_trend, catalog.campaign_funnel,
    catalog.duplicate_event_audit, catalog.user_delivery_diff, catalog.heavy_hitter_recipients,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_udf_and_no_cartesian_product(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scorecard_scan_prunes_columns_and_pushes_stage_filter(spark, sf_small):
    plan = _plan(catalog.campaign_scorecard(spark, sf_small))
    assert "PushedFilters: [In(event_type" in plan
    scan = [line for line in plan.splitlines() if "campaign_events" in line and "ReadSchema" in line][0]
    assert "received_at" not in scan and "user_response_time" not in scan


def test_event_sized_windows_are_partitioned(spark, sf_small):
    for query in (catalog.event_frequency, catalog.cumulative_daily_sends, catalog.user_history_versions):
        plan = _plan(query(spark, sf_small))
        assert "SinglePartition" not in plan


def test_a_very_frequent_recipient_is_split(spark, scratch):
    """Broadcasts are off, and partitions count as skewed from a few kB on."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    repeats = spark.range(0, 40_000, 1, 8).select(F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(7).alias("who"),
                                                  (F.col("id") % 1000).cast("int").alias("time"))
    log = events(spark, [event()]).crossJoin(repeats).withColumn("user_id", F.col("who")).withColumn(
        "user_response_time", F.col("time")).drop("who", "time")
    log.repartition(8).write.parquet(f"{scratch}/log")
    log, people = spark.read.parquet(f"{scratch}/log"), users(spark, [user(i) for i in range(0, 400)])
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for found in (engagement.timezone_open_rates(log, people),
                      quality.event_reasons(log, campaigns(spark, [campaign()]), people)):
            found.collect()
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_user_dimensions_read_the_feed_once(spark, sf_small):
    plan = _plan(dimensions.user_members(user_details(spark, sf_small)))
    assert plan.count("FileScan parquet") == 1
