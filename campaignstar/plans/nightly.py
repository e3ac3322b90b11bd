"""The whole batch, night after night.

Every run brings the stored tables up to what has arrived until then. Most
steps work on the new input alone: files that arrived since the last run are
parsed, new members join the dimensions, and new deliveries are merged into
the current users and the campaigns' stage totals, from which the scorecard
follows. The fact and the audience breakdown are built anew, since a changed
profile reaches back to a user's first event. They join stored tables only,
and a night without new input leaves everything as it is. Steps that don't
need each other's tables run at the same time.

The last day seen is always read again, as it may have grown. Steps replace
what they wrote for that day, so nothing is counted twice, and a run that was
stopped is completed by the next.
"""

from __future__ import annotations

import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.operators import facts, reports
from campaignstar.operators.users import current_users
from campaignstar.plans import batch, incremental, refresh
from campaignstar.schemas import STAGES
from campaignstar.sources import feeds
from campaignstar.sources.storage import overwrite_partitions, read_progress, record_progress, side_by_side, write_report
from campaignstar.sources.tables import read_table

# The steps of a stage need only what earlier stages stored.
STAGED_STEPS = (("user_feed", "event_feed", "dimensions", "current_users", "scorecard"), ("fact_campaign", "audience_breakdown"))
STEPS = tuple(step for stage in STAGED_STEPS for step in stage)
LOG_SCHEMA = "run int, step string, input string"
FEEDS = {"user_feed": (feeds.USER_FEED_PREFIX, feeds.user_feed_ingest), "event_feed": (feeds.EVENT_FEED_PREFIX, feeds.event_feed_ingest)}


def arrived_lines(lines: DataFrame, through: datetime.date | None) -> DataFrame:
    """Lines of the feed files that arrived until a day, which their path names.
    The range is one of file names, so it reaches the Parquet scan."""
    if through is None:
        return lines
    day_after = through + datetime.timedelta(days=1)
    seen = F.lit(False)
    for prefix, _ in FEEDS.values():
        seen = seen | (F.col("file_name").startswith(prefix) & (F.col("file_name") < f"{prefix}{day_after}"))
    return lines.where(seen)


def ingest_new_files(spark: SparkSession, lines: DataFrame, name: str, path: str) -> None:
    """Parse the files of one feed from the last stored day on and store them
    by day of arrival. A file whose path has no date is parsed every time."""
    prefix, parse = FEEDS[name]
    last = read_table(spark, path, parse(lines).withColumn("arrived", F.lit("")).schema).agg(F.max("arrived")).first()[0]
    arrived = F.regexp_extract("file_name", feeds.PATH_DATE, 1)
    if last:
        lines = lines.where((F.col("file_name") >= f"{prefix}{last}") | (arrived == ""))
    overwrite_partitions(parse(lines).withColumn("arrived", arrived), path, ["arrived"])


def merge_latest_rows(stored: DataFrame | None, delivered: DataFrame, _through) -> DataFrame:
    """Each user's rows of their latest delivery, all of them if they differ."""
    fresh = delivered.select(*incremental.USER_SNAPSHOT_COLUMNS)
    return current_users(fresh if stored is None else stored.unionByName(fresh))


def scorecard_from_totals(totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The goal scorecard from stored stage totals, without reading events."""
    def of(stage: str, column: str) -> F.Column:
        return F.sum(F.when(F.col("stage") == stage, F.col(column)))

    wide = totals.groupBy(*reports.GROUP_KEY).agg(*[
        value for s in STAGES for value in (of(s, "successes").alias(f"_sum_{s}"), of(s, "attempts").alias(f"_att_{s}"),
                                            of(s, "rows").alias(f"_rows_{s}"))])
    return reports.scorecard_from_aggregates(wide, campaigns)


def _input_state(lines: DataFrame, users: DataFrame, events: DataFrame, campaigns: DataFrame) -> str:
    """Row counts and last arrivals of all inputs: equal states, equal inputs,
    as feeds only grow. The campaign table may change and is hashed."""
    parts = [df.agg(F.count("*").alias("n"), F.max(column).cast("string").alias("last"))
             for df, column in ((lines, "file_name"), (users, "feed_date"), (events, "received_at"))]
    content = F.sum(F.xxhash64(*campaigns.columns).cast("decimal(38)")).cast("string")
    parts.append(campaigns.agg(F.count("*").alias("n"), content.alias("last")))
    return " ".join(f"{row['n']}:{row['last']}" for row in side_by_side(part.first for part in parts))


def _run_step(step: str, spark: SparkSession, lines: DataFrame, users: DataFrame, events: DataFrame, campaigns: DataFrame,
              root: str) -> None:
    if step in FEEDS:
        ingest_new_files(spark, lines, step, f"{root}/{step}")
    elif step == "dimensions":
        refresh.refresh_dimensions(spark, users, events, campaigns, f"{root}/dimensions")
    elif step == "current_users":
        incremental.merge_deliveries(spark, users, "users", f"{root}/current_users", merge_latest_rows)
    elif step == "scorecard":
        totals = incremental.merge_event_deliveries(spark, events, f"{root}/stage_totals", deliveries_per_step=None)
        write_report(scorecard_from_totals(totals, campaigns), f"{root}/reports/campaign_scorecard")
    else:
        stored = incremental.VersionedTable(spark, f"{root}/current_users").read()
        latest = current_users(users) if stored is None else stored  # nothing is stored before the first delivery
        if step == "fact_campaign":
            store = refresh.DimensionStore(spark, f"{root}/dimensions")
            dims = {name: store.read(name) for name in refresh.DIMENSION_ORDER}
            lookup = facts.user_key_lookup(latest, dims["dim_user_details"], dims["dim_device_type"], dims["dim_country"], current=True)
            batch.fact_partitioned_write(events, None, dims, f"{root}/fact_campaign", lookup)
        else:
            card = spark.read.parquet(f"{root}/reports/campaign_scorecard")
            write_report(reports.audience_breakdown(card, events, latest, current=True), f"{root}/reports/audience_breakdown")


def nightly_run(spark: SparkSession, lines: DataFrame, users: DataFrame, events: DataFrame, campaigns: DataFrame,
                root: str, through: datetime.date | None = None, stop_after: int | None = None) -> DataFrame:
    """Bring all tables under `root` up to what arrived until `through`, or to
    everything. If the last run stopped, this one first completes it with what
    has arrived by now. `stop_after` ends the run after that many steps.
    Returns each stored table's name and number of rows."""
    root = root.rstrip("/")
    lines = arrived_lines(lines, through)
    users, events = (refresh.delivery_range(df, kind, None, through) for df, kind in ((users, "users"), (events, "events")))
    state = _input_state(lines, users, events, campaigns)
    log = [tuple(row) for row in read_progress(spark, f"{root}/_nights", LOG_SCHEMA).collect()]
    run = max((row[0] for row in log), default=1)
    done = {step: seen for number, step, seen in log if number == run}
    if len(done) == len(STEPS):
        if set(done.values()) == {state}:
            return batch.batch_summary(spark, root)
        run, done = run + 1, {}
    # Steps done before a stop count only if nothing has arrived since.
    left = [step for step in STEPS if done.get(step) != state][:stop_after]
    log_turn = Lock()  # two writers can't append to one folder at the same time

    def complete(step: str) -> None:
        _run_step(step, spark, lines, users, events, campaigns, root)
        with log_turn:
            record_progress(spark, f"{root}/_nights", [(run, step, state)], LOG_SCHEMA)

    for stage in STAGED_STEPS:
        side_by_side(partial(complete, step) for step in stage if step in left)
    return batch.batch_summary(spark, root)


def nightly_runs(spark: SparkSession, lines: DataFrame, users: DataFrame, events: DataFrame, campaigns: DataFrame,
                 root: str, nights: tuple[datetime.date | None, ...]) -> DataFrame:
    """Runs that each see what arrived until the given day; one row per run,
    from 1, and stored table."""
    rows = []
    for number, through in enumerate(nights, 1):
        counts = nightly_run(spark, lines, users, events, campaigns, root, through)
        rows += [(number, row["stored_table"], row["row_count"]) for row in counts.collect()]
    return spark.createDataFrame(rows, "run int, stored_table string, row_count bigint")


def counts_by_night_sql(nights: tuple[datetime.date | None, ...]) -> str:
    """Reference SQL: the stored row counts of a whole batch run over what
    arrived until each night."""
    runs = []
    for number, day in enumerate(nights, 1):
        until = day or datetime.date(9999, 12, 30)
        runs.append(f"""
SELECT {number} AS run, stored_table, row_count FROM (
  WITH user_details AS (SELECT * FROM main.user_details WHERE feed_date <= DATE '{until}'),
  campaign_events AS (SELECT * FROM main.campaign_events WHERE received_at < TIMESTAMPTZ '{until} 00:00:00+00' + INTERVAL 1 DAY),
  feed_lines AS (SELECT * FROM main.feed_lines WHERE split_part(file_name, '/', 3) <= '{until}')
  {batch.BATCH_TABLE_COUNTS_SQL})""")
    return "\nUNION ALL".join(runs)
