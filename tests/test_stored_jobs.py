"""Stored jobs: restarts, reruns and step sizes never change the result."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import compare
from campaignstar.operators import dimensions as dims
from campaignstar.operators import users as user_ops
from campaignstar.plans import batch, incremental, refresh
from campaignstar.schemas import SCORECARD_COLUMNS
from campaignstar.sources.tables import campaign_details, campaign_events, feed_lines, user_details


def _inputs(spark, folder):
    return user_details(spark, folder), campaign_events(spark, folder), campaign_details(spark, folder)


def _same(a, b):
    assert compare.spark_rows(a) == compare.spark_rows(b.select(*a.columns))


def test_stepwise_restart_equals_single_refresh_and_closed_form(spark, odd, scratch):
    u, e, c = _inputs(spark, odd)
    refresh.refresh_dimensions(spark, u, e, c, f"{scratch}/once")
    runs = 0
    while not refresh.refresh_dimensions_stepwise(spark, u, e, c, f"{scratch}/steps",
                                                  deliveries_per_step=50, max_steps=3):
        runs += 1
    assert runs > 1
    once, steps = refresh.DimensionStore(spark, f"{scratch}/once"), refresh.DimensionStore(spark, f"{scratch}/steps")
    closed = dims.build_dimensions(u, e, c)
    for name in refresh.DIMENSION_ORDER:
        _same(closed[name], once.read(name))
        _same(closed[name], steps.read(name))


def test_rerun_appends_nothing_and_partial_step_is_replaced(spark, sf_small, scratch):
    u, e, c = _inputs(spark, sf_small)
    root = f"{scratch}/dims"
    first = refresh.refresh_dimensions(spark, u, e, c, root).collect()
    store = refresh.DimensionStore(spark, root)
    # A stopped run that wrote a batch but never recorded it: readers ignore it
    # and the next step overwrites it.
    batch_no = store.committed("dim_device_type")[0] + 1
    ghost = store.read("dim_device_type").withColumn("batch", F.lit(batch_no))
    ghost.write.mode("append").partitionBy("batch").parquet(store.path("dim_device_type"))
    assert refresh.refresh_dimensions(spark, u, e, c, root).collect() == first


def test_incremental_merges_equal_full_recompute(spark, odd, scratch):
    u, e, _ = _inputs(spark, odd)
    totals = incremental.merge_event_deliveries(spark, e, f"{scratch}/totals", deliveries_per_step=40)
    again = incremental.merge_event_deliveries(spark, e, f"{scratch}/totals", deliveries_per_step=40)
    _same(incremental.stage_totals(e), totals)
    _same(totals, again)
    snap = incremental.upsert_user_deliveries(spark, u, f"{scratch}/snap", deliveries_per_step=5, max_steps=3)
    snap = incremental.upsert_user_deliveries(spark, u, f"{scratch}/snap", deliveries_per_step=9)
    _same(user_ops.user_current_snapshot(u), snap)
    hist = incremental.merge_user_history_deliveries(spark, u, f"{scratch}/hist", deliveries_per_step=6)
    _same(user_ops.user_history_versions(u), hist)


def test_csv_export_single_file_and_refuses_existing_target(spark, sf_small, scratch):
    import glob

    _, e, c = _inputs(spark, sf_small)
    path = f"{scratch}/export"
    back = batch.scorecard_csv_export(e, c, path)
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    with open(glob.glob(f"{path}/part-*.csv")[0]) as f:
        assert f.readline().strip().split(",") == list(SCORECARD_COLUMNS)
    assert back.count() > 0
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*")}
    with pytest.raises(AnalysisException):
        batch.scorecard_csv_export(e, c, path)
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*")} == before


def test_partitioned_fact_reads_only_requested_months(spark, sf_small, scratch):
    u, e, c = _inputs(spark, sf_small)
    path = f"{scratch}/fact"
    full = batch.fact_partitioned_write(e, u, dims.build_dimensions(u, e, c), path)
    months = batch.read_fact_months(spark, path, 2025, 5, 7)
    expected = full.where("campaign_year = 2025 AND campaign_month BETWEEN 5 AND 7")
    _same(expected, months)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        months.explain()
    plan = out.getvalue()
    assert "PartitionFilters" in plan and "campaign_month" in plan


def test_batch_run_resumes_without_duplicates(spark, sf_small, scratch):
    u, e, c = _inputs(spark, sf_small)
    lines = feed_lines(spark, sf_small)
    root = f"{scratch}/run"
    partial = {r.stored_table: r.row_count for r in batch.batch_run(spark, lines, u, e, c, root, stop_after=2).collect()}
    assert partial["fact_campaign"] == 0
    done = {r.stored_table: r.row_count for r in batch.batch_run(spark, lines, u, e, c, root).collect()}
    again = {r.stored_table: r.row_count for r in batch.batch_run(spark, lines, u, e, c, root).collect()}
    assert done == again and done["fact_campaign"] > 0 and done["audience_breakdown"] > 0
    assert set(done) == set(batch.STORED_TABLES)


def test_csv_export_round_trips_awkward_text(spark, scratch):
    from campaignstar.sources.storage import read_csv_export, write_csv

    df = spark.createDataFrame([(1, ' two, "three" '), (2, ""), (3, None)], "id int, name string")
    write_csv(df, f"{scratch}/awkward")
    back = read_csv_export(spark, f"{scratch}/awkward", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
