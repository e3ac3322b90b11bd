"""Incremental merges of feed deliveries into stored tables.

Plain Parquet has no MERGE, so each merge writes a new version of the table
(copy-on-write) and then records (version, last delivery applied) in a
progress log. Readers take the latest recorded version; a run that stops
before recording leaves only an unreferenced folder, which the next run
overwrites.

Deliveries before the recorded one are skipped. The recorded one is read
again, since its date can go on growing after a run; every merge replaces what
it had from that date, so reading it again never counts a row twice.

The stored tables here are aggregates or one row per user, so a version is
far smaller than the feeds it summarises.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.operators.users import TRACKED_ATTRIBUTES, user_current_snapshot, user_history_versions
from campaignstar.plans.refresh import day_before, deliveries, delivery_column, delivery_range
from campaignstar.sources.storage import read_progress, record_progress
from campaignstar.sources.tables import read_table

VERSION_LOG_SCHEMA = "version int, last_delivery date"


class VersionedTable:
    """A copy-on-write table: <root>/v=<n>/ plus a progress log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_progress"

    def committed(self) -> tuple[int, datetime.date | None]:
        row = (read_progress(self.spark, self.log_path, VERSION_LOG_SCHEMA)
               .orderBy(F.col("version").desc()).first())
        return (row["version"], row["last_delivery"]) if row else (0, None)

    def read(self) -> DataFrame | None:
        version = self.committed()[0]
        if version == 0:
            return None
        return read_table(self.spark, f"{self.root}/v={version}")

    def commit(self, df: DataFrame, last_delivery: datetime.date) -> None:
        version = self.committed()[0] + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        record_progress(self.spark, self.log_path, [(version, last_delivery)], VERSION_LOG_SCHEMA)


def _run_steps(spark: SparkSession, feed: DataFrame, feed_kind: str, table: VersionedTable, merge,
               deliveries_per_step: int | None, max_steps: int | None) -> bool:
    """Merge pending deliveries into `table`, a chunk of deliveries per step.
    Returns True when no delivery is left pending."""
    pending = deliveries(feed, feed_kind, day_before(table.committed()[1]))
    if not pending:
        return True
    per = deliveries_per_step or len(pending)
    ends = pending[per - 1::per]
    if ends[-1:] != pending[-1:]:
        ends.append(pending[-1])
    for i, through in enumerate(ends):
        if max_steps is not None and i >= max_steps:
            return False
        batch = delivery_range(feed, feed_kind, day_before(table.committed()[1]), through)
        table.commit(merge(table.read(), batch, through), through)
    return True


def _current(table: VersionedTable, feed: DataFrame, merge) -> DataFrame:
    """The stored table; without any delivery yet, an empty one."""
    stored = table.read()
    return merge(None, feed.limit(0), None) if stored is None else stored


def merge_deliveries(spark: SparkSession, feed: DataFrame, feed_kind: str, root: str, merge,
                     deliveries_per_step: int | None = None, max_steps: int | None = None) -> DataFrame:
    """Merge pending deliveries into the table under `root` and return it.
    `merge` gets the stored table (None at first), the delivered rows and
    their last date."""
    table = VersionedTable(spark, root)
    _run_steps(spark, feed, feed_kind, table, merge, deliveries_per_step, max_steps)
    return _current(table, feed, merge)


# Stage totals ------------------------------------------------------------------

STAGE_TOTAL_KEY = ("campaign_id", "course_campaign_name", "stage")


def stage_totals(events: DataFrame) -> DataFrame:
    """Per (campaign_id, course_campaign_name, stage): rows, attempts,
    successes and the latest delivery holding a row of the key."""
    return (events.where(F.col("event_type").isin("sent", "open", "click", "unsubscribe"))
            .groupBy("campaign_id", "course_campaign_name", F.col("event_type").alias("stage"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("event_status").alias("attempts"),
                 F.sum("event_status").cast("long").alias("successes"),
                 F.max(delivery_column("events")).alias("last_delivery")))


def _summed(totals: DataFrame, *keys) -> DataFrame:
    return totals.groupBy(*STAGE_TOTAL_KEY, *keys).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("successes").cast("long").alias("successes"),
        F.max("last_delivery").alias("last_delivery"))


def merge_stage_totals(stored: DataFrame | None, batch: DataFrame, through: datetime.date) -> DataFrame:
    """Add a batch's per-key counts into the stored totals, inserting new keys.
    NULL names are their own key (grouping treats NULLs as equal).

    What the latest delivery contributed is stored apart (`growing`). The next
    batch holds that delivery again and replaces it.
    """
    latest = delivery_column("events") == F.lit(through)
    fresh = (stage_totals(batch.where(latest)).withColumn("growing", F.lit(True))
             .unionByName(stage_totals(batch.where(~latest)).withColumn("growing", F.lit(False))))
    if stored is not None:
        fresh = stored.where("not growing").select(*fresh.columns).unionByName(fresh)
    return _summed(fresh, "growing")


def merge_event_deliveries(spark: SparkSession, events: DataFrame, root: str,
                           deliveries_per_step: int | None = 1, max_steps: int | None = None) -> DataFrame:
    """Merge each pending daily event delivery into the stored stage totals
    and return the stored totals."""
    return _summed(merge_deliveries(spark, events, "events", root, merge_stage_totals, deliveries_per_step, max_steps))


# Current users -------------------------------------------------------------------

def merge_current_users(stored: DataFrame | None, batch: DataFrame, _through) -> DataFrame:
    """Upsert a batch of user deliveries by user_id: a newer delivery replaces
    the user's row, users absent from the batch keep theirs."""
    fresh = batch.select(*USER_SNAPSHOT_COLUMNS)
    rows = fresh if stored is None else stored.select(*USER_SNAPSHOT_COLUMNS).unionByName(fresh)
    return user_current_snapshot(rows)


USER_SNAPSHOT_COLUMNS = (
    "user_id", "user_name", "user_email", "user_country", "user_state", "user_timezone",
    "user_last_activity", "user_device_type", "feed_date",
)


def upsert_user_deliveries(spark: SparkSession, users: DataFrame, root: str,
                           deliveries_per_step: int | None = 1, max_steps: int | None = None) -> DataFrame:
    """Upsert pending weekly user deliveries into the stored current-users
    table and return it."""
    found = merge_deliveries(spark, users, "users", root, merge_current_users, deliveries_per_step, max_steps)
    return found.select(*USER_SNAPSHOT_COLUMNS)


# User history --------------------------------------------------------------------

HISTORY_COLUMNS = ("user_id", "version", *TRACKED_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def merge_user_history(stored: DataFrame | None, batch: DataFrame, _through) -> DataFrame:
    """Merge a batch of user deliveries into the stored version history.

    Users in the batch are re-walked from their stored version starts plus
    the new rows (version starts walk to the same versions, and new rows come
    from later deliveries), which closes the replaced current version and
    appends new ones; other users' versions are kept as stored.
    """
    fresh = batch.select("user_id", "feed_date", *TRACKED_ATTRIBUTES)
    if stored is None:
        return user_history_versions(fresh).select(*HISTORY_COLUMNS)
    touched = fresh.select("user_id").distinct()
    kept = stored.join(touched, "user_id", "left_anti")
    starts = (stored.join(touched, "user_id", "left_semi")
              .select("user_id", F.col("valid_from").alias("feed_date"), *TRACKED_ATTRIBUTES))
    rewalked = user_history_versions(starts.unionByName(fresh))
    return kept.select(*HISTORY_COLUMNS).unionByName(rewalked.select(*HISTORY_COLUMNS))


def merge_user_history_deliveries(spark: SparkSession, users: DataFrame, root: str,
                                  deliveries_per_step: int | None = 1,
                                  max_steps: int | None = None) -> DataFrame:
    """Merge pending user deliveries into the stored history and return it."""
    found = merge_deliveries(spark, users, "users", root, merge_user_history, deliveries_per_step, max_steps)
    return found.select(*HISTORY_COLUMNS)


STAGE_TOTALS_SQL = """
SELECT campaign_id, course_campaign_name, event_type AS stage, count(*) AS rows,
       count(event_status) AS attempts, CAST(sum(event_status) AS BIGINT) AS successes,
       DATE '1970-01-01' + CAST(max(epoch_us(received_at)) // 86400000000 AS INTEGER) AS last_delivery
FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe')
GROUP BY 1, 2, 3
"""
