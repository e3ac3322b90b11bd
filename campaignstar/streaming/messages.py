"""Every message's way from send to unsubscribe, kept current from the log.

Two streams follow one another. The first passes on each distinct log row
once, so that copies count once whenever they come. The second keeps a
running row for each message and publishes it again when it changes. Both
keep their progress and state under the target folder; a run that stops is
continued by the next, and no row is counted twice.

Rows are never late: a message's state stays for good. With very many messages
it belongs on disk, in the RocksDB state store, which `session.tuned_builder`
selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.schemas import MESSAGE_EVENTS_SCHEMA, STAGES
from campaignstar.streaming.events import BYTES_PER_BATCH, EpochLog, event_stream, run_stream

MESSAGE_KEY = ("message_id", "campaign_id", "user_id")
JOURNEY_SCHEMA = ("message_id long, campaign_id long, user_id long, sent_at timestamp, first_opened_at timestamp, "
                  "first_clicked_at timestamp, unsubscribed_at timestamp, opens long")


def message_journeys(rows: DataFrame) -> DataFrame:
    """One row per message from distinct log rows of its stages: the earliest
    known time of each stage, and the number of opens."""
    def earliest(stage: str) -> F.Column:
        return F.min(F.when(F.col("event_type") == stage, F.col("event_time")))

    return rows.groupBy(*MESSAGE_KEY).agg(
        earliest("sent").alias("sent_at"), earliest("open").alias("first_opened_at"),
        earliest("click").alias("first_clicked_at"), earliest("unsubscribe").alias("unsubscribed_at"),
        F.count(F.when(F.col("event_type") == "open", 1)).alias("opens"))


def streaming_message_journeys(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the log files that arrived since the last run; returns the
    current row of every message that has a row of any stage."""
    log = event_stream(spark, source, files_per_batch, MESSAGE_EVENTS_SCHEMA, BYTES_PER_BATCH)
    distinct = f"{root}/distinct_rows"
    run_stream(log.where(F.col("event_type").isin(*STAGES)).dropDuplicates().writeStream.format("parquet").option("path", distinct),
               f"{root}/_checkpoint/distinct_rows")
    journeys = EpochLog(spark, f"{root}/journeys", JOURNEY_SCHEMA)
    running = message_journeys(spark.readStream.schema(MESSAGE_EVENTS_SCHEMA).parquet(distinct))
    run_stream(running.writeStream.outputMode("update").foreachBatch(journeys.write), f"{root}/_checkpoint/journeys")
    return journeys.latest(MESSAGE_KEY, running.columns)


MESSAGE_JOURNEYS_SQL = """
SELECT message_id, campaign_id, user_id, min(event_time) FILTER (event_type = 'sent') AS sent_at,
       min(event_time) FILTER (event_type = 'open') AS first_opened_at,
       min(event_time) FILTER (event_type = 'click') AS first_clicked_at,
       min(event_time) FILTER (event_type = 'unsubscribe') AS unsubscribed_at,
       count(*) FILTER (event_type = 'open') AS opens
FROM (SELECT DISTINCT * FROM message_events) WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe')
GROUP BY message_id, campaign_id, user_id
"""
