"""Stored, append-only dimensions brought up to date delivery by delivery.

Layout under a store root:

    <root>/<dimension>/batch=<n>/part-*.parquet   members added by step n
    <root>/_progress/                             one record per committed step

A step computes the new members of the pending deliveries against the
members of committed steps, writes them into partition batch=<n> with a
dynamic partition overwrite, and only then records (dimension, n, last
delivery applied). Readers see committed batches only. If a run stops in the
middle of a step, the next run recomputes the same step number from the same
committed state and overwrites that partition, so a partly written step
leaves no duplicate and no renumbered member.

A delivery date can go on growing after it was read, so each refresh reads the
last recorded date again. Members already stored are never added twice,
whatever is read again; a step that finds no new member writes nothing.
"""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignstar.functions.columns import utc_date
from campaignstar.operators.dimensions import DIMENSIONS, USER_DIMENSIONS, user_dimension_delta, user_members
from campaignstar.sources.storage import overwrite_partitions, read_progress, record_progress, side_by_side, store
from campaignstar.sources.tables import read_table

PROGRESS_SCHEMA = "dimension string, batch int, last_delivery date"

# Order in which a refresh visits the dimensions.
DIMENSION_ORDER = ("dim_device_type", "dim_country", "dim_user_details",
                   "dim_marketing_team", "dim_event_type", "dim_campaign")


def delivery_column(feed_kind: str):
    """Delivery date of a feed row: feed_date for users, the UTC date of
    received_at for events; the campaign table is one undated delivery."""
    if feed_kind == "users":
        return F.col("feed_date")
    if feed_kind == "events":
        return utc_date("received_at")
    return None


def midnight_utc(day: datetime.date) -> datetime.datetime:
    return datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc)


def day_before(day: datetime.date | None) -> datetime.date | None:
    return day and day - datetime.timedelta(days=1)


def delivery_range(feed: DataFrame, feed_kind: str, after: datetime.date | None,
                   through: datetime.date | None) -> DataFrame:
    """Rows of deliveries in (after, through]. Written on the stored columns
    (feed_date, received_at) so the range reaches the Parquet scan as a
    pushed-down filter."""
    if feed_kind == "users":
        col = F.col("feed_date")
        if after is not None:
            feed = feed.where(col > F.lit(after))
        if through is not None:
            feed = feed.where(col <= F.lit(through))
    elif feed_kind == "events":
        col = F.col("received_at")
        if after is not None:
            feed = feed.where(col >= F.lit(midnight_utc(after + datetime.timedelta(days=1))))
        if through is not None:
            feed = feed.where(col < F.lit(midnight_utc(through + datetime.timedelta(days=1))))
    return feed


def deliveries(feed: DataFrame, feed_kind: str, after: datetime.date | None = None) -> list[datetime.date]:
    """Distinct delivery dates after `after`, ascending. One date per feed
    delivery (weekly user files, daily event arrivals), so the list is small
    whatever the data size."""
    col = delivery_column(feed_kind)
    rows = (delivery_range(feed, feed_kind, after, None)
            .select(col.alias("d")).where(F.col("d").isNotNull()).distinct().orderBy("d").collect())
    return [r["d"] for r in rows]


class DimensionStore:
    """The six stored dimensions under one root folder.

    The progress log is read once per store object and kept up to date in
    memory as steps commit, so a refresh costs a fixed number of small jobs
    per dimension whatever the data size.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, tuple[int, datetime.date | None]] | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/_progress"

    def committed(self, name: str) -> tuple[int, datetime.date | None]:
        """(last committed batch, last delivery applied) of a dimension."""
        if self._log is None:
            log = read_progress(self.spark, self.progress_path, PROGRESS_SCHEMA)
            latest = log.groupBy("dimension").agg(F.max(F.struct("batch", "last_delivery")).alias("m"))
            self._log = {r["dimension"]: (r["m"]["batch"], r["m"]["last_delivery"]) for r in latest.collect()}
        return self._log.get(name, (0, None))

    def read(self, name: str, through_batch: int | None = None) -> DataFrame:
        """Members of committed batches."""
        schema = DIMENSIONS[name][2]
        batch = self.committed(name)[0] if through_batch is None else through_batch
        if batch == 0:
            return self.spark.createDataFrame([], schema)
        stored = read_table(self.spark, self.path(name), T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())]))
        return stored.where(F.col("batch") <= batch).select(*schema.fieldNames())

    def apply(self, name: str, feed: DataFrame, through: datetime.date | None = None,
              latest: datetime.date | None = None) -> None:
        """Add the new members of the deliveries from the last one recorded up
        to `through` (all when None) as one step. `latest` may pass the feed's
        last delivery when already known."""
        self._commit([self._step(name, feed, through, latest)])

    def apply_events_and_campaigns(self, events: DataFrame, campaigns: DataFrame) -> None:
        """Add the new members of all pending event deliveries and of the
        campaign table, one step for each dimension."""
        latest = latest_delivery(events, "events")
        feeds = {"events": events, "campaigns": campaigns}
        self.committed("")  # reads the progress log before the steps share it
        self._commit(side_by_side(partial(self._step, name, feeds[DIMENSIONS[name][1]], None, latest)
                                  for name in DIMENSION_ORDER if name not in USER_DIMENSIONS))

    def _step(self, name: str, feed: DataFrame, through: datetime.date | None, latest: datetime.date | None) -> tuple | None:
        feed_kind = DIMENSIONS[name][1]
        _, last = self.committed(name)
        pending = delivery_range(feed, feed_kind, day_before(last), through)
        if feed_kind == "campaigns":
            applied = datetime.date(1970, 1, 1)
        else:
            applied = through or latest or pending.agg(F.max(delivery_column(feed_kind))).first()[0]
        if applied is None:
            return None
        return self._append(name, DIMENSIONS[name][0](pending, self.read(name)), applied if last is None else max(applied, last))

    def apply_users(self, users: DataFrame, latest: datetime.date | None = None) -> None:
        """Add the new members of all pending user deliveries to the device,
        country and user dimensions, reading the feed once for all three."""
        dates = [self.committed(name)[1] for name in USER_DIMENSIONS]
        pending = delivery_range(users, "users", day_before(min(dates)) if all(dates) else None, None)
        applied = latest or latest_delivery(pending, "users")
        if applied is not None:
            members = store(user_members(pending), "user-members")
            self._commit(side_by_side(
                partial(self._append, name, user_dimension_delta(name, members, self.read(name)), max(applied, last or applied))
                for name, last in zip(USER_DIMENSIONS, dates)))

    def add(self, name: str, rows: DataFrame, applied: datetime.date | None = None) -> None:
        """Add the members that `rows` have and the store lacks, and record
        `applied` as the last delivery seen."""
        self._commit([self._append(name, DIMENSIONS[name][0](rows, self.read(name)), applied)])

    def _append(self, name: str, members: DataFrame, applied: datetime.date | None) -> tuple | None:
        """Write a step's new members. Returns the record that commits them,
        None if nothing changed."""
        batch, last = self.committed(name)
        applied = applied or last
        delta = members.withColumn("batch", F.lit(batch + 1)).persist()
        grown = not delta.isEmpty()
        if grown:
            overwrite_partitions(delta, self.path(name), ["batch"])
        delta.unpersist()
        return (name, batch + grown, applied) if grown or applied != last else None

    def _commit(self, records: list[tuple | None]) -> None:
        records = [record for record in records if record]
        if records:
            record_progress(self.spark, self.progress_path, records, PROGRESS_SCHEMA)
            self._log |= {name: (batch, applied) for name, batch, applied in records}

    def summary(self) -> DataFrame:
        """One row per dimension: stored name and committed member count,
        counted in a single job."""
        counts = [self.read(name).agg(F.lit(name).alias("dimension"), F.count(F.lit(1)).alias("members"))
                  for name in DIMENSION_ORDER]
        rows = reduce(DataFrame.unionByName, counts).collect()
        return self.spark.createDataFrame([(r.dimension, r.members) for r in rows],
                                          "dimension string, members bigint")


def latest_delivery(feed: DataFrame, feed_kind: str) -> datetime.date | None:
    """The feed's most recent delivery date."""
    if feed_kind == "users":
        return feed.agg(F.max("feed_date")).first()[0]
    return feed.agg(F.max("received_at").alias("m")).select(utc_date("m")).first()[0]


def _feeds(users: DataFrame, events: DataFrame, campaigns: DataFrame) -> dict[str, DataFrame]:
    return {"users": users, "events": events, "campaigns": campaigns}


def refresh_dimensions(spark: SparkSession, users: DataFrame, events: DataFrame, campaigns: DataFrame,
                       root: str) -> DataFrame:
    """Bring all six stored dimensions up to date in one step each; a rerun
    on the same input appends nothing. Returns (dimension, members)."""
    dimensions = DimensionStore(spark, root)
    dimensions.apply_users(users)
    dimensions.apply_events_and_campaigns(events, campaigns)
    return dimensions.summary()


def refresh_dimensions_stepwise(spark: SparkSession, users: DataFrame, events: DataFrame,
                                campaigns: DataFrame, root: str, deliveries_per_step: int = 1,
                                max_steps: int | None = None) -> bool:
    """Apply pending deliveries to the stored dimensions a few at a time,
    `deliveries_per_step` deliveries per step, at most `max_steps` steps in
    this run. Progress is kept per dimension, so calling it again resumes
    after the last committed step. Returns True once everything is applied."""
    store = DimensionStore(spark, root)
    feeds = _feeds(users, events, campaigns)
    steps = 0
    for name in DIMENSION_ORDER:
        feed_kind = DIMENSIONS[name][1]
        feed = feeds[feed_kind]
        if feed_kind == "campaigns":
            chunks = [None]  # undated: every run adds campaigns not yet stored
        else:
            pending = deliveries(feed, feed_kind, store.committed(name)[1])
            if not pending:  # the last delivery may have grown
                store.apply(name, feed)
            chunks = pending[deliveries_per_step - 1::deliveries_per_step]
            if pending and (not chunks or chunks[-1] != pending[-1]):
                chunks.append(pending[-1])
        for through in chunks:
            if max_steps is not None and steps >= max_steps:
                return False
            store.apply(name, feed, through)
            steps += 1
    return True


def _summary_sql() -> str:
    from campaignstar.operators import dimensions as d

    parts = [("dim_device_type", d.DEVICE_DIMENSION_SQL), ("dim_country", d.COUNTRY_DIMENSION_SQL),
             ("dim_user_details", d.USER_DIMENSION_SQL), ("dim_marketing_team", d.TEAM_DIMENSION_SQL),
             ("dim_event_type", d.EVENT_TYPE_DIMENSION_SQL), ("dim_campaign", d.CAMPAIGN_DIMENSION_SQL)]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dimension, count(*) AS members FROM ({sql})" for name, sql in parts)


# Reference SQL: stored member counts after a full refresh.
DIMENSION_SUMMARY_SQL = _summary_sql()
