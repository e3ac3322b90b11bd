"""Structured Streaming jobs over the event feed.

The feed lands as Parquet files in arrival order (one or more files per
delivery). Each job reads it with `readStream`, keeps its progress and
operator state in a checkpoint folder, and runs with the available-now
trigger: it processes every file present, then stops; starting it again later
with the same checkpoint continues with the files that arrived since. Every
micro-batch has a fixed cost, so it takes in as many files as make up
`BYTES_PER_BATCH`, unless `files_per_batch` says how many.

Sinks are written through `foreachBatch` into partition epoch=<batch id>
with a dynamic partition overwrite. A batch that is replayed after a failure
has the same id and the same rows, so it replaces its own output and nothing
is counted twice.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignstar.functions.columns import utc_date
from campaignstar.operators import facts, reports
from campaignstar.plans.refresh import DIMENSION_ORDER, DimensionStore
from campaignstar.schemas import CAMPAIGN_EVENTS_SCHEMA, EVENT_COLUMNS, FACT_COLUMNS, STAGES
from campaignstar.sources.tables import read_table

# Rows whose event date lies more than this many days before the latest
# event date seen earlier in arrival order are late.
WATERMARK_DAYS = 3

# Files of about this size together make one micro-batch.
BYTES_PER_BATCH = 1 << 30


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                 schema: T.StructType = CAMPAIGN_EVENTS_SCHEMA, bytes_per_batch: int | None = None) -> DataFrame:
    """The event feed, or another with its `schema`, as a stream of Parquet files.

    `source` is a landing folder, optionally followed by `::` and a file-name
    pattern that selects the feed's files in it (e.g. `folder::*.parquet`).
    A micro-batch takes in `files_per_batch` files, or else files of
    `bytes_per_batch` together; without either, all files present.
    """
    folder, _, pattern = source.partition("::")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


class EpochLog:
    """A table written one micro-batch at a time into epoch=<id> partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.schema = T.StructType([*fields, T.StructField("epoch", T.LongType())])

    def write(self, df: DataFrame, epoch_id: int) -> None:
        (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch")
         .parquet(self.path))

    def read(self, before_epoch: int | None = None) -> DataFrame:
        """The rows written so far, none if no micro-batch had any."""
        df = read_table(self.spark, self.path, self.schema)
        return df if before_epoch is None else df.where(F.col("epoch") < before_epoch)

    def latest(self, keys, columns) -> DataFrame:
        """The most recent row per key: the current state of an updated table."""
        df = self.read()
        row = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("epoch"))
        return df.groupBy(*keys).agg(row.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def run_stream(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Running stage counts ------------------------------------------------------

STAGE_COUNT_COLUMNS = ("campaign_id", "stage", "rows", "attempts", "successes")


def stage_counts_stream(events: DataFrame) -> DataFrame:
    """Running rows, attempts and successes per (campaign_id, stage)."""
    return (events.where(F.col("event_type").isin(*STAGES))
            .groupBy("campaign_id", F.col("event_type").alias("stage"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("event_status").alias("attempts"),
                 F.count(F.when(F.col("event_status") == 1, F.lit(1))).alias("successes")))


def streaming_stage_counts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-(campaign, stage) counts current while events stream in;
    returns the current counts."""
    log = EpochLog(spark, f"{root}/stage_counts",
                   "campaign_id long, stage string, rows long, attempts long, successes long")
    counts = stage_counts_stream(event_stream(spark, source, files_per_batch, bytes_per_batch=BYTES_PER_BATCH))
    run_stream(counts.writeStream.outputMode("update").foreachBatch(lambda df, eid: log.write(df, eid)),
         f"{root}/_checkpoint/stage_counts")
    return log.latest(["campaign_id", "stage"], STAGE_COUNT_COLUMNS)


# Scorecard -------------------------------------------------------------------

def streaming_scorecard(spark: SparkSession, source: str, campaigns: DataFrame, root: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the goal scorecard current: a streaming aggregation keeps the
    stage figures of every (campaign, name) in its state store, and each
    micro-batch republishes the scorecard rows of the groups it changed.
    Returns the current scorecard."""
    aggregates = reports.scorecard_stage_aggregates(event_stream(spark, source, files_per_batch, bytes_per_batch=BYTES_PER_BATCH))
    log = EpochLog(spark, f"{root}/scorecard", reports.scorecard_from_aggregates(aggregates, campaigns).schema)

    def publish(changed: DataFrame, epoch_id: int) -> None:
        log.write(reports.scorecard_from_aggregates(changed, campaigns), epoch_id)

    run_stream(aggregates.writeStream.outputMode("update").foreachBatch(publish), f"{root}/_checkpoint/scorecard")
    return log.latest(["campaign_id", "course_campaign_name"], reports.SCORECARD_COLUMNS)


# Late events -----------------------------------------------------------------

def latest_date_before(batch: DataFrame, carried: Column | datetime.date | None) -> DataFrame:
    """Add `_prior`: the largest campaign_date among rows that arrived
    strictly earlier (smaller received_at), including `carried`, the largest
    such date of earlier micro-batches.

    A date counts from its first arrival on, so first arrivals are all that is
    needed: one for each campaign_date. They are laid out by day of arrival,
    with the largest date of the days before, and each row looks up its day.
    """
    firsts = batch.groupBy("campaign_date").agg(F.min("received_at").alias("_first"))
    by_day = (firsts.groupBy(utc_date("_first").alias("_day"))
              .agg(F.collect_list(F.struct("_first", "campaign_date")).alias("_same_day"),
                   F.max("campaign_date").alias("_newest")))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (batch.select(utc_date("received_at").alias("_day")).distinct().join(by_day, "_day", "left")
            .select("_day", "_same_day", F.max("_newest").over(before).alias("_before")))
    earlier = F.filter("_same_day", lambda first: first["_first"] < F.col("received_at"))
    same_day = F.array_max(F.transform(earlier, lambda first: first["campaign_date"]))
    return (batch.withColumn("_day", utc_date("received_at"))
            .join(F.broadcast(days), "_day", "left")  # one row for each day of arrival
            .withColumn("_prior", F.greatest("_before", same_day, F.lit(carried).cast("date")))
            .drop("_day", "_same_day", "_before"))


def _split_late(spark: SparkSession, source: str, root: str, files_per_batch: int | None):
    """Run the lateness split; returns the (on_time_opens, late_rows) logs.

    Whether a row is late depends on what arrived before it. Inside a
    micro-batch rows may lie in any order, but a micro-batch with rows from
    before the end of an earlier one is an error.
    """
    opens_log = EpochLog(spark, f"{root}/daily_opens",
                         "campaign_id long, campaign_date date, attempts long, opens long")
    late_log = EpochLog(spark, f"{root}/late_events",
                        T.StructType([*CAMPAIGN_EVENTS_SCHEMA, T.StructField("lag_days", T.IntegerType())]))
    # The largest date so far, the last arrival, and the largest date among the rows before that.
    mark_schema = "max_date date, last_arrival timestamp, date_before date"
    mark_log = EpochLog(spark, f"{root}/_watermark", mark_schema)

    def process(batch: DataFrame, epoch_id: int) -> None:
        latest = mark_log.read(before_epoch=epoch_id).orderBy(F.desc("epoch")).first()
        carried, seen_until, before = latest[:3] if latest else (None, None, None)
        if seen_until and not batch.where(F.col("received_at") < F.lit(seen_until)).isEmpty():
            raise ValueError(f"event files out of order: rows from before {seen_until}, which was already reached")
        dated = batch.where(F.col("campaign_date").isNotNull())
        at_seam = F.col("received_at").eqNullSafe(F.lit(seen_until).cast("timestamp"))
        known = F.when(at_seam, F.lit(before).cast("date")).otherwise(F.lit(carried).cast("date"))
        marked = latest_date_before(dated, known).withColumn(
            "_late", F.coalesce(F.col("campaign_date") < F.date_sub("_prior", WATERMARK_DAYS), F.lit(False)))
        marked.persist()
        on_time_opens = (marked.where(~F.col("_late") & (F.col("event_type") == "open"))
                         .groupBy("campaign_id", "campaign_date")
                         .agg(F.count("event_status").alias("attempts"),
                              F.count(F.when(F.col("event_status") == 1, F.lit(1))).alias("opens")))
        opens_log.write(on_time_opens, epoch_id)
        late = (marked.where(F.col("_late"))
                .select(*EVENT_COLUMNS, F.datediff("_prior", "campaign_date").cast("int").alias("lag_days")))
        late_log.write(late, epoch_id)
        newest, last = marked.agg(F.max("campaign_date"), F.max("received_at")).first()
        if last and last != seen_until:
            earlier = marked.where(F.col("received_at") < F.lit(last)).agg(F.max("campaign_date")).first()[0]
            before, seen_until = max((d for d in (carried, earlier) if d), default=None), last
        marked.unpersist()
        carried = max((d for d in (carried, newest) if d), default=None)
        mark_log.write(spark.createDataFrame([(carried, seen_until, before)], mark_schema), epoch_id)

    run_stream(event_stream(spark, source, files_per_batch).writeStream.foreachBatch(process),
         f"{root}/_checkpoint/late_split")
    return opens_log, late_log


def streaming_daily_opens(spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Daily opens per campaign by event date, not counting rows that arrive
    behind the three-day watermark."""
    opens_log, _ = _split_late(spark, source, root, files_per_batch)
    return (opens_log.read().groupBy("campaign_id", "campaign_date")
            .agg(F.sum("attempts").cast("long").alias("attempts"), F.sum("opens").cast("long").alias("opens")))


def streaming_late_event_quarantine(spark: SparkSession, source: str, root: str,
                                    files_per_batch: int | None = 1) -> DataFrame:
    """Events that arrive behind the three-day watermark, stored in a
    quarantine table with how many days they lag."""
    _, late_log = _split_late(spark, source, root, files_per_batch)
    return late_log.read().select(*EVENT_COLUMNS, "lag_days")


# Deduplication ---------------------------------------------------------------

def streaming_event_dedup(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Emit each distinct event row once, dropping exact re-deliveries.

    Copies are equal in every column, received_at included. So each
    micro-batch is compared with the rows already written for its range of
    arrival times, in whatever order the files come.
    """
    log = EpochLog(spark, f"{root}/distinct_events", CAMPAIGN_EVENTS_SCHEMA)

    def append(batch: DataFrame, epoch_id: int) -> None:
        first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
        written = log.read(before_epoch=epoch_id).where(F.col("received_at").between(F.lit(first), F.lit(last)))
        log.write(batch.select(*EVENT_COLUMNS).subtract(written.select(*EVENT_COLUMNS)), epoch_id)

    run_stream(event_stream(spark, source, files_per_batch, bytes_per_batch=BYTES_PER_BATCH).writeStream.foreachBatch(append),
         f"{root}/_checkpoint/dedup")
    return log.read().select(*EVENT_COLUMNS)


# Fact append -----------------------------------------------------------------

def streaming_fact_append(spark: SparkSession, source: str, users: DataFrame, campaigns: DataFrame,
                          root: str, files_per_batch: int | None = None) -> DataFrame:
    """Append fact rows as events stream in. The user and campaign dimensions
    and the keyed current users are built before the stream starts; each
    micro-batch first grows the
    team and event-type dimensions with its own deliveries, then looks up all
    keys in the dimensions as they now stand and appends its fact rows,
    numbered after the largest key already stored.

    Appended rows are never rewritten, so event_count here counts the rows
    of the same (campaign, user, type) within the micro-batch; the batch fact
    build gives whole-table counts."""
    store = DimensionStore(spark, f"{root}/dimensions")
    store.apply_users(users)
    store.apply("dim_campaign", campaigns)
    # The user side of the fact does not change while the stream runs: build
    # the keyed current users once and store them for every micro-batch.
    lookup_path = f"{root}/user_lookup"
    facts.user_key_lookup(users, store.read("dim_user_details"), store.read("dim_device_type"),
                          store.read("dim_country")).write.mode("overwrite").parquet(lookup_path)
    nothing = facts.fact_rows(spark.createDataFrame([], CAMPAIGN_EVENTS_SCHEMA), None,
                              {name: store.read(name) for name in DIMENSION_ORDER},
                              user_lookup=spark.read.parquet(lookup_path))
    schema = nothing.withColumn("fact_campaign_key", F.lit(0).cast("long")).select(*FACT_COLUMNS).schema
    fact_log = EpochLog(spark, f"{root}/fact_campaign", schema)
    key_log = EpochLog(spark, f"{root}/_last_key", "last_key long")

    def append(batch: DataFrame, epoch_id: int) -> None:
        for name in ("dim_marketing_team", "dim_event_type"):
            store.add(name, batch)
        dims = {name: store.read(name) for name in DIMENSION_ORDER}
        offset = key_log.read(before_epoch=epoch_id).agg(F.max("last_key")).first()[0] or 0
        rows = facts.fact_rows(batch, None, dims, user_lookup=spark.read.parquet(lookup_path))
        keyed = facts.number_rows(rows, "fact_campaign_key")
        fact_log.write(keyed.withColumn("fact_campaign_key", F.col("fact_campaign_key") + F.lit(offset))
                       .select(*FACT_COLUMNS), epoch_id)
        written = fact_log.read().where(F.col("epoch") == epoch_id).agg(F.max("fact_campaign_key")).first()[0]
        key_log.write(spark.createDataFrame([(written or offset,)], "last_key long"), epoch_id)

    run_stream(event_stream(spark, source, files_per_batch, bytes_per_batch=BYTES_PER_BATCH).writeStream.foreachBatch(append),
         f"{root}/_checkpoint/fact_append")
    return fact_log.read().select(*FACT_COLUMNS)



# Reference SQL (DuckDB dialect) for the final results of the streams.

STREAM_STAGE_COUNTS_SQL = """
SELECT campaign_id, event_type AS stage, count(*) AS rows, count(event_status) AS attempts,
       count(*) FILTER (WHERE event_status = 1) AS successes
FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY 1, 2
"""

_LATENESS_SQL = """
SELECT *, prior IS NOT NULL AND campaign_date < prior - 3 AS late
FROM (SELECT *, max(campaign_date) OVER (ORDER BY epoch_us(received_at)
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM campaign_events WHERE campaign_date IS NOT NULL)
"""

STREAM_DAILY_OPENS_SQL = f"""
SELECT campaign_id, campaign_date, count(event_status) AS attempts,
       count(*) FILTER (WHERE event_status = 1) AS opens
FROM ({_LATENESS_SQL}) WHERE NOT late AND event_type = 'open' GROUP BY 1, 2
"""

STREAM_LATE_EVENTS_SQL = f"""
SELECT campaign_id, course_campaign_name, user_id, user_name, campaign_date, digital_marketing_team,
       event_status, event_type, marketing_product, user_response_time, received_at,
       CAST(prior - campaign_date AS INTEGER) AS lag_days
FROM ({_LATENESS_SQL}) WHERE late
"""

STREAM_DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM campaign_events"
