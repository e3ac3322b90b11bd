"""Intermediate tables of jobs over large feeds hold no more than they need."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from campaignstar.operators import components, dimensions, facts, keys, paths, quality
from campaignstar.operators.dimensions import build_dimensions
from campaignstar.plans import batch
from campaignstar.session import checkpoint_dir
from campaignstar.sources import feeds
from campaignstar.sources.tables import campaign_details, campaign_events, load_table, user_details
from rows import D, event, events, ts


def written(spark, job):
    """All rows that `store` has written for a job in this session."""
    return spark.read.parquet(f"{checkpoint_dir(spark)}/campaignstar/{job}/*")


def test_recipients_on_a_path_are_stored_without_text(spark, sf_small):
    paths.recipient_paths(load_table(spark, sf_small, "message_events"), campaign_details(spark, sf_small), 0.5)
    assert {kind for _, kind in written(spark, "followed-paths").dtypes} == {"bigint", "timestamp"}


def test_only_events_with_a_repeated_digest_are_compared_in_full(spark):
    audit = quality.duplicate_event_audit(events(spark, [event(1), event(1), event(1, user_id=11), event(None), event(None), event(2)]))
    assert {tuple(row) for row in audit.collect()} == {(1, 3, 2, 1), (None, 2, 1, 1)}
    assert written(spark, "repeated-digests").count() == 2


def test_events_are_matched_with_failing_users_only(spark, sf_small):
    feed, users = campaign_events(spark, sf_small), user_details(spark, sf_small)
    dims = build_dimensions(users, feed, campaign_details(spark, sf_small))
    facts.lost_events(feed, facts.users_by_lookup(users, dims), dims)
    assert written(spark, "failing-users").where("passed >= 4").isEmpty()


def test_only_repeated_events_are_joined_to_their_count(spark):
    feed = events(spark, [event(1), event(1), event(1, stage=None), event(1, stage=None), event(1, user_id=11), event(2)])
    found = [(row["campaign_id"], row["user_id"], row["event_type"], row["event_count"]) for row in facts.event_frequency(feed).collect()]
    repeated, alone = [row for row in found if row[3] == 2], [row for row in found if row[3] == 1]
    assert len(found) == 6 and len(repeated) == 4 and {row[:2] for row in alone} == {(1, 11), (2, 10)}
    assert written(spark, "repeated-events").where("event_count < 2").isEmpty()


def test_numbered_rows_are_stored_in_columns(spark):
    numbered = keys.number_rows(spark.range(1000, numPartitions=7).repartition(5), "key")
    assert sorted(row["key"] for row in numbered.collect()) == list(range(1, 1001))
    assert written(spark, "numbered-rows").count() >= 1000


@pytest.mark.parametrize("label, dtype", feeds.INFERENCE_ORDER[:3])
def test_text_that_looks_like_no_number_is_told_apart_as_by_a_cast(spark, label, dtype):
    texts = ["1", " 7 ", "\t8\n", "+5", "2147483647", "2147483648", "-2147483649", "9223372036854775808", "1.5", "1.", ".", "", "1e5",
             "1E-5d", "2f", "0x1p3", "NaN", "-inf", "+infinity", "inf ", "12a", "2025-01-01", "--1", "1\x7f", "1.5.2", "e5", ".5e3", "+"]
    raw = F.col("text")
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert rows.where(feeds._parses_as(raw, dtype) != raw.try_cast(dtype).isNotNull()).collect() == []


def test_a_long_chain_is_labelled_in_few_rounds(spark):
    chain = random.Random(1).sample(range(100), 100)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (200, 201)], "a long, b long")
    before = rounds(spark)
    found = {row["node"]: row["label"] for row in components.component_labels(links).collect()}
    assert found == {**{node: 0 for node in range(100)}, 200: 200, 201: 200}
    assert rounds(spark) - before <= 10


def rounds(spark):
    """How often the component search of this session has gone over its labels."""
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "campaignstar" / "labels-near"
    return len(list(folder.glob("*")))


def test_recipients_are_not_grouped_to_find_their_next_step(spark, sf_small):
    found = plans_of_writes(spark, "followed-paths", lambda: paths.recipient_paths(
        load_table(spark, sf_small, "message_events"), campaign_details(spark, sf_small)))
    assert found and not any("Aggregate" in plan for plan in found)


def test_a_fact_stored_by_month_is_not_sorted(spark, sf_small, scratch):
    """Broadcasts are off, as for large tables."""
    feed, people = campaign_events(spark, sf_small), user_details(spark, sf_small)
    dims = build_dimensions(people, feed, campaign_details(spark, sf_small))
    threshold, writers = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.maxConcurrentOutputFileWriters"
    before = {name: spark.conf.get(name, None) for name in (threshold, writers)}
    spark.conf.set(threshold, "-1")
    try:
        found = plans_of_writes(spark, "numbered-rows|fact-by-month", lambda: batch.fact_partitioned_write(feed, people, dims, f"{scratch}/fact-by-month"))
    finally:
        spark.conf.unset(threshold) if before[threshold] is None else spark.conf.set(threshold, before[threshold])
    assert {name: spark.conf.get(name, None) for name in before} == before
    final = [plan.partition("== Initial Plan ==")[0] for plan in found]
    assert len(final) == 2 and "ShuffledHashJoin" in final[0] and not any("SortMergeJoin" in plan for plan in final)
    assert "Sort" not in final[1]


def test_events_are_not_sorted_to_find_new_teams(spark):
    feed = events(spark, [event(team="org_b_x"), event(team="Org_b_x", day=D(2025, 3, 1), received=ts(D(2025, 3, 2))), event(team="org_a_x"),
                          event(team="ORG_a_x"), event(team=None)])
    undated = feed.limit(1).withColumns({"digital_marketing_team": F.lit("z"), "received_at": F.lit(None).cast("timestamp")})
    late = events(spark, [event(team="z", received=ts(D(2025, 1, 1))), event(team="y", received=ts(D(2025, 1, 1)))])
    teams = dimensions.team_dimension(feed.unionByName(undated).unionByName(late))
    assert [tuple(row)[:2] for row in teams.orderBy("marketing_key").collect()] == [(1, "Z"), (2, "Y"), (3, "ORG_B_X"), (4, "ORG_A_X")]
    plan = dimensions.team_dimension(feed)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"  # the one next to the events


def plans_of_writes(spark, folder, job):
    """The final plans of all writes into `folder`, or folders in it, that a job makes."""
    executions = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    before = executions.executionsCount()
    job()
    bus.waitUntilEmpty()
    found = [executions.executionsList(i, 1).head().physicalPlanDescription() for i in range(before, executions.executionsCount())]
    return [plan for plan in found if re.search(rf"InsertIntoHadoopFsRelationCommand\nInput.*\nArguments: \S*/({folder})[/,]", plan)]
