"""Stored batch jobs: fact, reports, exports, quarantines and the whole run.

Every job takes its inputs as DataFrames and a target folder; it stores its
tables under that folder and returns them read back. The whole run records a
marker per completed step, so a run that stops part-way resumes at the first
unfinished step; every step replaces its own output (or, for dimensions,
applies only pending deliveries), so no rerun duplicates rows.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignstar.operators import facts, quality, recipients, reports, users
from campaignstar.plans.refresh import DIMENSION_ORDER, DimensionStore, midnight_utc, refresh_dimensions
from campaignstar.schemas import CAMPAIGN_EVENTS_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, SCORECARD_COLUMNS
from campaignstar.session import unsorted_tasks
from campaignstar.sources import feeds
from campaignstar.sources.storage import (read_csv_export, read_progress, record_progress, replace_table, side_by_side,
                                          store, write_csv, write_report)
from campaignstar.sources.tables import campaign_details, campaign_events, feed_lines, user_details


def store_fact(fact: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Store the fact (replacing earlier contents) and return it read back."""
    replace_table(fact, path, partition_by or ())
    return read_fact(fact.sparkSession, path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact; no rows if no event found all its keys."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def fact_campaign_build(events: DataFrame, users_df: DataFrame, dims: dict[str, DataFrame],
                        path: str) -> DataFrame:
    """Build the fact from the given dimensions and store it."""
    return store_fact(facts.fact_campaign(events, users_df, dims), path)


def fact_partitioned_write(events: DataFrame, users_df: DataFrame | None, dims: dict[str, DataFrame],
                           path: str, user_lookup: DataFrame | None = None) -> DataFrame:
    """Store the fact partitioned by campaign_year and campaign_month, so a
    date-bounded report reads only its partitions. `user_lookup` as in `facts.fact_rows`."""
    with unsorted_tasks(events.sparkSession):
        return store_fact(facts.fact_campaign(events, users_df, dims, user_lookup), path, ["campaign_year", "campaign_month"])


def fact_build_reconciliation(events: DataFrame, users_df: DataFrame, dims: dict[str, DataFrame], path: str) -> DataFrame:
    """Store every event that the fact build drops under `path`, by the lookup
    that loses it. Returns for each lookup the events that reach it and those
    lost there."""
    spark = events.sparkSession
    passed = store(facts.users_by_lookup(users_df, dims), "users-by-lookup")
    lost = facts.lost_events(events, passed, dims)
    replace_table(lost, path, ["lookup"])
    stored = spark.read.schema(lost.schema).parquet(path)
    counts = {row["lookup"]: row["n"] for row in stored.groupBy("lookup").agg(F.count("*").alias("n")).collect()}
    rows, left = [], events.count()
    for position, lookup in enumerate(facts.LOOKUPS, 1):
        rows.append((position, lookup, left, counts.get(lookup, 0)))
        left -= counts.get(lookup, 0)
    return spark.createDataFrame(rows, "position int, lookup string, rows_in long, rows_lost long")


def read_fact_months(spark: SparkSession, path: str, year: int, first_month: int, last_month: int) -> DataFrame:
    """Fact rows of a range of campaign months; the filter prunes partitions."""
    return read_fact(spark, path).where((F.col("campaign_year") == year)
                                        & F.col("campaign_month").between(first_month, last_month))


def reporting_refresh(events: DataFrame, campaigns: DataFrame, users_df: DataFrame, root: str) -> DataFrame:
    """Store the scorecard, then build the breakdown from the STORED scorecard
    and store it. Both writes replace earlier contents and bind by name."""
    spark = events.sparkSession
    scorecard_path, breakdown_path = f"{root}/campaign_scorecard", f"{root}/audience_breakdown"
    write_report(reports.campaign_scorecard(events, campaigns), scorecard_path)
    stored_scorecard = spark.read.parquet(scorecard_path)
    write_report(reports.audience_breakdown(stored_scorecard, events, users_df), breakdown_path)
    return spark.read.parquet(breakdown_path)


def scorecard_csv_export(events: DataFrame, campaigns: DataFrame, path: str) -> DataFrame:
    """Write the scorecard as exactly one CSV file with a header into a new
    folder (failing, untouched, if it exists); return the file read back."""
    spark = events.sparkSession
    scorecard = reports.campaign_scorecard(events, campaigns)
    write_csv(scorecard, path, header=True, num_files=1)
    return read_csv_export(spark, path, scorecard.schema).select(*SCORECARD_COLUMNS)


def quarantine_user_feed(users_df: DataFrame, path: str) -> DataFrame:
    """Store user-feed rows breaking quality rules, with reasons."""
    spark = users_df.sparkSession
    write_report(users.user_feed_issues(users_df), path)
    return spark.read.parquet(path)


def split_event_feed(events: DataFrame, campaigns: DataFrame, users_df: DataFrame, root: str) -> DataFrame:
    """Validate the event feed in one pass and store it split by outcome:
    <root>/outcome=clean holds the validated events, <root>/outcome=quarantine
    the rejected ones with their reasons; together they hold exactly the
    input rows. Returns the quarantine."""
    spark = events.sparkSession
    checked = quality.event_reasons(events, campaigns, users_df).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))
    replace_table(checked, root, ["outcome"])
    return quarantined_events(spark, root)


def _checked_events(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    schema = T.StructType([*CAMPAIGN_EVENTS_SCHEMA, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(root).where(F.col("outcome") == outcome)


def validated_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean events (partition pruning reads only that outcome)."""
    return _checked_events(spark, root, "clean").select(*quality.EVENT_COLUMNS)


def quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    """The stored rejected events with their reasons."""
    return _checked_events(spark, root, "quarantine").select(*quality.EVENT_COLUMNS, "reasons")


def campaign_send_list(users_df: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Store the mailing list for the next campaign in <root>/outcome=listed
    and the users left out, each with the reason, in <root>/outcome=left_out.
    Returns the list."""
    spark = users_df.sparkSession
    outcome = F.when(F.col("reason").isNull(), "listed").otherwise("left_out")
    reasons = recipients.send_list_reasons(users_df, events).withColumn("outcome", outcome)
    replace_table(reasons, root, ["outcome"])
    return (spark.read.schema(reasons.schema).parquet(root).where("outcome = 'listed'")
            .select("email", "user_id", "user_name", "user_timezone"))


def next_campaign_plan(users_df: DataFrame, events: DataFrame, messages: DataFrame, day: datetime.date, root: str,
                       default_hour: int = 10) -> DataFrame:
    """Store the next mailing under <root>/plan: one mail per person, with the
    moment to send it on `day`. The mailing list that it is made from lies in
    <root>/list."""
    listed = campaign_send_list(users_df, events, f"{root}/list")
    replace_table(recipients.mailing_plan(listed, users_df, events, messages, day, default_hour), f"{root}/plan")
    return users_df.sparkSession.read.parquet(f"{root}/plan")


# Whole batch run ---------------------------------------------------------------

STEP_LOG_SCHEMA = "run int, step string"
BATCH_STEPS = ("user_feed", "event_feed", "dimensions", "fact_campaign", "reports")
STORED_TABLES = ("user_feed", "event_feed", *DIMENSION_ORDER, "fact_campaign",
                 "campaign_scorecard", "audience_breakdown")
WITHDRAWAL_LOG_SCHEMA = "first date, last date, run int, stored_table string, row_count bigint"


def _last_run(spark: SparkSession, root: str) -> tuple[int, set[str]]:
    """The number of the last run and its completed steps."""
    steps = [tuple(row) for row in read_progress(spark, f"{root}/_steps", STEP_LOG_SCHEMA).collect()]
    run = max((number for number, _ in steps), default=1)
    return run, {step for number, step in steps if number == run}


def batch_run(spark: SparkSession, lines: DataFrame, users_df: DataFrame, events: DataFrame,
              campaigns: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Ingest both raw feeds, refresh dimensions, rebuild the fact (stored
    partitioned by campaign year and month), then both reports, each step
    stored under `root`.

    Completed steps are recorded. If the last run stopped, this one continues
    with its first unfinished step; if it completed, this one starts anew and
    takes in what arrived since. Deliveries withdrawn by `withdraw_deliveries`
    stay out. `stop_after` ends this run after that many steps
    (a bounded run, e.g. to fit a maintenance window). Returns one row per
    stored table with its row count.
    """
    root = root.rstrip("/")
    log_path = f"{root}/_steps"
    run, done = _last_run(spark, root)
    if done >= set(BATCH_STEPS):
        run, done = run + 1, set()
    withdrawals = read_progress(spark, f"{root}/_withdrawals", WITHDRAWAL_LOG_SCHEMA)
    for first, last in withdrawals.select("first", "last").distinct().collect():
        lines, users_df, events = (without_deliveries(df, kind, first, last) for df, kind in
                                   ((lines, "lines"), (users_df, "users"), (events, "events")))
    ran = 0
    for step in BATCH_STEPS:
        if step in done:
            continue
        if stop_after is not None and ran >= stop_after:
            return batch_summary(spark, root)
        if step == "user_feed":
            write_report(feeds.user_feed_ingest(lines), f"{root}/user_feed")
        elif step == "event_feed":
            write_report(feeds.event_feed_ingest(lines), f"{root}/event_feed")
        elif step == "dimensions":
            refresh_dimensions(spark, users_df, events, campaigns, f"{root}/dimensions")
        elif step == "fact_campaign":
            stored = DimensionStore(spark, f"{root}/dimensions")
            dims = {name: stored.read(name) for name in DIMENSION_ORDER}
            fact_partitioned_write(events, users_df, dims, f"{root}/fact_campaign")
        elif step == "reports":
            reporting_refresh(events, campaigns, users_df, f"{root}/reports")
        record_progress(spark, log_path, [(run, step)], STEP_LOG_SCHEMA)
        ran += 1
    return batch_summary(spark, root)


def without_deliveries(feed: DataFrame, feed_kind: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """The rows of a feed ("lines", "users" or "events") that did not arrive
    from `first` to `last`. Rows without a date of arrival stay."""
    if feed_kind == "events":  # a range of the stored column, which reaches the scan
        after = F.col("received_at") >= midnight_utc(last + datetime.timedelta(days=1))
        return feed.where(F.col("received_at").isNull() | (F.col("received_at") < midnight_utc(first)) | after)
    if feed_kind == "users":
        return feed.where(F.col("feed_date").isNull() | ~F.col("feed_date").between(first, last))
    arrived = F.regexp_extract("file_name", feeds.PATH_DATE, 1)
    return feed.where(F.col("file_name").isNull() | ~arrived.between(str(first), str(last)))


def withdraw_deliveries(spark: SparkSession, lines: DataFrame, users_df: DataFrame, events: DataFrame,
                        campaigns: DataFrame, root: str, first: datetime.date, last: datetime.date,
                        stop_after: int | None = None) -> DataFrame:
    """Take back everything that arrived from `first` to `last` from the tables
    that `batch_run` stored under `root`.

    The typed feeds, the fact and both reports are stored again without those
    deliveries. Dimensions keep all members and keys, so references to them
    stay valid. The withdrawn days stay out of later runs too; corrected rows
    come back in as deliveries of another day. Call it again with the same days
    to complete a withdrawal that stopped; one that is complete changes nothing.
    `stop_after` ends this call after that many steps. Returns each stored
    table's rows before and after.
    """
    root = root.rstrip("/")
    run, done = _last_run(spark, root)
    log_path = f"{root}/_withdrawals"
    logged = [row for row in read_progress(spark, log_path, WITHDRAWAL_LOG_SCHEMA).collect()
              if (row["first"], row["last"]) == (first, last)]
    stopped = not done >= set(BATCH_STEPS)
    before = {row["stored_table"]: row["row_count"] for row in logged if stopped and row["run"] == run}
    before = before or {row["stored_table"]: row["row_count"] for row in batch_summary(spark, root).collect()}
    if not logged:
        # A new run in which the dimensions, once stored, need no step.
        run, stopped = run + 1, True
        steps = [(run, "withdrawal")] + [(run, "dimensions")] * ("dimensions" in done)
        record_progress(spark, f"{root}/_steps", steps, STEP_LOG_SCHEMA)
        record_progress(spark, log_path, [(first, last, run, *count) for count in before.items()], WITHDRAWAL_LOG_SCHEMA)
    after = before
    if stopped:
        counts = batch_run(spark, lines, users_df, events, campaigns, root, stop_after)
        after = {row["stored_table"]: row["row_count"] for row in counts.collect()}
    return spark.createDataFrame([(name, before[name], after[name]) for name in STORED_TABLES],
                                 "stored_table string, rows_before bigint, rows_after bigint")


def run_batch(spark: SparkSession, input_folder: str, target_root: str, stop_after: int | None = None) -> DataFrame:
    """The whole batch run from an input folder (<name>.parquet tables) into a
    target folder; rerun with the same arguments to resume after a stop."""
    return batch_run(spark, feed_lines(spark, input_folder), user_details(spark, input_folder),
                     campaign_events(spark, input_folder), campaign_details(spark, input_folder),
                     target_root, stop_after=stop_after)


def _stored_count(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the stored tables (0 for a table not stored yet)."""
    dimensions = DimensionStore(spark, f"{root}/dimensions")
    paths = {"user_feed": f"{root}/user_feed", "event_feed": f"{root}/event_feed",
             "fact_campaign": f"{root}/fact_campaign",
             "campaign_scorecard": f"{root}/reports/campaign_scorecard",
             "audience_breakdown": f"{root}/reports/audience_breakdown"}
    dimensions.committed("")  # reads the progress log before the counts share it
    counts = side_by_side(partial(_stored_count, spark, paths[name]) if name in paths else dimensions.read(name).count
                          for name in STORED_TABLES)
    return spark.createDataFrame(list(zip(STORED_TABLES, counts)), "stored_table string, row_count bigint")


EVENT_QUARANTINE_SQL = """
WITH c AS (SELECT DISTINCT campaign_id, course_campaign_start_date AS s, course_campaign_end_date AS e
           FROM campaign_details),
u AS (SELECT DISTINCT user_id FROM user_details),
r AS (
  SELECT ev.*, list_filter([
      CASE WHEN ev.campaign_date IS NULL THEN 'missing_date' END,
      CASE WHEN ev.user_response_time < 0 THEN 'negative_response' END,
      CASE WHEN ev.campaign_date IS NOT NULL AND c.s IS NOT NULL AND c.e IS NOT NULL
                AND (ev.campaign_date < c.s OR ev.campaign_date > c.e) THEN 'outside_window' END,
      CASE WHEN ev.event_type IS NULL OR ev.event_type NOT IN ('sent', 'open', 'click', 'unsubscribe')
           THEN 'bad_stage' END,
      CASE WHEN ev.event_status IS NULL OR ev.event_status NOT IN (0, 1) THEN 'bad_status' END,
      CASE WHEN c.campaign_id IS NULL THEN 'unknown_campaign' END,
      CASE WHEN u.user_id IS NULL THEN 'unknown_user' END], lambda x: x IS NOT NULL) AS reasons
  FROM campaign_events ev LEFT JOIN c ON ev.campaign_id = c.campaign_id
  LEFT JOIN u ON ev.user_id = u.user_id)
SELECT campaign_id, course_campaign_name, user_id, user_name, campaign_date, digital_marketing_team,
       event_status, event_type, marketing_product, user_response_time, received_at, list_sort(reasons) AS reasons
FROM r WHERE len(reasons) > 0
"""


def _table_counts_sql() -> str:
    from campaignstar.operators import dimensions as d
    from campaignstar.operators.facts import FACT_ROWS_SQL
    from campaignstar.operators.reports import AUDIENCE_BREAKDOWN_SQL, CAMPAIGN_SCORECARD_SQL

    def lines(prefix: str) -> str:
        return (f"SELECT count(*) FROM feed_lines WHERE starts_with(file_name, '{prefix}') "
                "AND line_number > 1 AND regexp_replace(line, '\\r$', '') <> ''")

    parts = [("user_feed", lines("inbound/users/")), ("event_feed", lines("inbound/events/")),
             ("dim_device_type", f"SELECT count(*) FROM ({d.DEVICE_DIMENSION_SQL})"),
             ("dim_country", f"SELECT count(*) FROM ({d.COUNTRY_DIMENSION_SQL})"),
             ("dim_user_details", f"SELECT count(*) FROM ({d.USER_DIMENSION_SQL})"),
             ("dim_marketing_team", f"SELECT count(*) FROM ({d.TEAM_DIMENSION_SQL})"),
             ("dim_event_type", f"SELECT count(*) FROM ({d.EVENT_TYPE_DIMENSION_SQL})"),
             ("dim_campaign", f"SELECT count(*) FROM ({d.CAMPAIGN_DIMENSION_SQL})"),
             ("fact_campaign", f"SELECT count(*) FROM ({FACT_ROWS_SQL})"),
             ("campaign_scorecard", f"SELECT count(*) FROM ({CAMPAIGN_SCORECARD_SQL})"),
             ("audience_breakdown", f"SELECT count(*) FROM ({AUDIENCE_BREAKDOWN_SQL})")]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS stored_table, ({sql}) AS row_count" for name, sql in parts)


# Reference SQL: row counts of every table a complete batch run stores.
BATCH_TABLE_COUNTS_SQL = _table_counts_sql()


def withdrawal_counts_sql(first: datetime.date, last: datetime.date) -> str:
    """Reference SQL: row counts of a batch run over all deliveries and of one
    without those from `first` to `last`; dimensions keep their members."""
    days = f"BETWEEN '{first}' AND '{last}'"
    return f"""
WITH b AS ({BATCH_TABLE_COUNTS_SQL}),
a AS (
  WITH user_details AS (SELECT * FROM main.user_details WHERE NOT CAST(feed_date AS VARCHAR) {days}),
  campaign_events AS (SELECT * FROM main.campaign_events WHERE NOT strftime(received_at, '%Y-%m-%d') {days}),
  feed_lines AS (SELECT * FROM main.feed_lines WHERE NOT split_part(file_name, '/', 3) {days})
  {BATCH_TABLE_COUNTS_SQL})
SELECT stored_table, b.row_count AS rows_before,
       CASE WHEN starts_with(stored_table, 'dim_') THEN b.row_count ELSE a.row_count END AS rows_after
FROM b JOIN a USING (stored_table)
"""
