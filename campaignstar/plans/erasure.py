"""Erasure of recipients who have long been inactive.

Names, addresses and ids go, while every event and message stays, so that
campaign figures remain as they were. The erased tables are written beside the
old ones, which nothing here changes: whoever owns these deletes them once the
new ones are in use, together with what the run left under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.operators.keys import ordered_keys
from campaignstar.operators.users import CURRENT_SNAPSHOT_SQL, trimmed_address, user_current_snapshot
from campaignstar.sources.storage import read_progress, record_progress, store

# What tells who somebody is in the tables whose rows stay.
PERSONAL_COLUMN = {"campaign_events": "user_name", "message_events": "recipient_email"}
ERASURE_LOG_SCHEMA = "stored_table string, folder string, secret_digest string"


def erased_numbers(users: DataFrame, tables: list[DataFrame], secret: str, inactive_days: int) -> DataFrame:
    """(user_id, number) of every user to be erased: consecutive negative
    numbers below all ids in `tables`. Their order comes from `secret`, so that
    without it no number leads back to an id."""
    gone = user_current_snapshot(users).where(F.col("user_last_activity") >= inactive_days).select("user_id")
    order = F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256)
    least = min([0] + [low for table in tables if (low := table.agg(F.min("user_id")).first()[0]) is not None])
    ranked = ordered_keys(gone.withColumn("place", order), "rank", ["place", "user_id"])
    return ranked.select("user_id", (F.lit(least) - F.col("rank")).alias("number"))


def erased_addresses(users: DataFrame, numbers: DataFrame) -> DataFrame:
    """Addresses that erased users, and nobody else, ever carried."""
    carried = users.select("user_id", trimmed_address("user_email").alias("address")).where("address is not null").distinct()
    return (carried.join(numbers, "user_id", "left")
            .groupBy("address").agg(F.every(F.col("number").isNotNull()).alias("erased_only"))
            .where("erased_only").select("address"))


def _traced(rows: DataFrame, numbers: DataFrame, addresses: DataFrame) -> DataFrame:
    """The rows with their erased user's `number`, if any, and whether they hold
    a trace of an erased user: the id, or an address that was theirs alone."""
    found, traced = rows.join(numbers, "user_id", "left"), F.col("number").isNotNull()
    if "recipient_email" in rows.columns:
        found = found.join(addresses, trimmed_address("recipient_email") == F.col("address"), "left")
        traced |= F.col("address").isNotNull()
    return found.withColumn("traced", traced)


def _without_traces(name: str, table: DataFrame, numbers: DataFrame, addresses: DataFrame) -> DataFrame:
    found = _traced(table, numbers, addresses)
    if name == "user_details":
        return found.where("not traced").select(*table.columns)
    personal = PERSONAL_COLUMN[name]
    return found.withColumns({"user_id": F.coalesce("number", "user_id"),
                              personal: F.when(~F.col("traced"), F.col(personal))}).select(*table.columns)


def _row_counts(name: str, table: DataFrame, numbers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row: the table's rows, and how many are deleted or changed. Rows are
    counted per user first, so that few of them reach the joins."""
    keys = ["user_id"] + [c for c in table.columns if c == "recipient_email"]
    total, hit = F.sum("n"), F.sum(F.when(F.col("traced"), F.col("n")))
    deletes = name == "user_details"
    return (_traced(table.groupBy(*keys).agg(F.count("*").alias("n")), numbers, addresses)
            .agg(F.lit(name).alias("stored_table"), F.coalesce(total, F.lit(0)).alias("rows_before"),
                 F.coalesce(hit if deletes else F.lit(None), F.lit(0)).cast("long").alias("rows_deleted"),
                 F.coalesce(F.lit(None) if deletes else hit, F.lit(0)).cast("long").alias("rows_changed")))


def erase_inactive_recipients(spark: SparkSession, users: DataFrame, events: DataFrame, messages: DataFrame, root: str,
                              secret: str, inactive_days: int = 180, stop_after: int | None = None) -> DataFrame:
    """Store the three tables under `root` without the users whose latest
    profile shows `inactive_days` or more since their last activity.

    Their profiles are deleted. Their events and messages stay under one
    negative number per user, the same in both tables, without name or address.
    An address that only they carried also goes from other users' messages.
    Everything else stays, repeated rows included; users whose last activity is
    NULL are kept.

    `secret` is a random text that nobody keeps after the run. To complete a run
    that stopped, call it again with the same tables and secret. `stop_after`
    ends this run after that many tables. Returns one row per table with its
    rows before, rows deleted and rows changed. Read the stored tables with
    `read_erased`.
    """
    root, digest = root.rstrip("/"), hashlib.sha256(secret.encode()).hexdigest()
    done = read_progress(spark, f"{root}/_erased", ERASURE_LOG_SCHEMA).collect()
    if any(row["secret_digest"] != digest for row in done):
        raise ValueError(f"{root} holds tables erased with another secret; their numbers would not match")
    tables = {"user_details": users, "campaign_events": events, "message_events": messages}
    numbers = store(erased_numbers(users, list(tables.values()), secret, inactive_days), "erased-numbers")
    addresses = store(erased_addresses(users, numbers), "erased-addresses")
    pending = [name for name in tables if name not in {row["stored_table"] for row in done}]
    for name in pending[:stop_after]:
        # A new folder each time: what a stopped run left there is never read.
        folder = f"{name}/{uuid.uuid4().hex}"
        _without_traces(name, tables[name], numbers, addresses).write.parquet(f"{root}/{folder}")
        record_progress(spark, f"{root}/_erased", [(name, folder, digest)], ERASURE_LOG_SCHEMA)
    counts = [_row_counts(name, table, numbers, addresses) for name, table in tables.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def read_erased(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table that `erase_inactive_recipients` stored under `root`."""
    log = read_progress(spark, f"{root.rstrip('/')}/_erased", ERASURE_LOG_SCHEMA)
    row = log.where(F.col("stored_table") == name).first()
    if row is None:
        raise ValueError(f"{name} is not stored under {root} yet")
    return spark.read.parquet(f"{root.rstrip('/')}/{row['folder']}")


# Reference SQL: row counts of an erasure after 180 days.
ERASURE_COUNTS_SQL = f"""
WITH gone AS (SELECT user_id FROM ({CURRENT_SNAPSHOT_SQL}) WHERE user_last_activity >= 180),
theirs AS (SELECT lower(trim(user_email)) AS address FROM user_details WHERE user_email IS NOT NULL
           GROUP BY 1 HAVING bool_and(user_id IN (SELECT user_id FROM gone)))
SELECT 'user_details' AS stored_table, count(*) AS rows_before,
       count(*) FILTER (user_id IN (SELECT user_id FROM gone)) AS rows_deleted, 0 AS rows_changed FROM user_details
UNION ALL
SELECT 'campaign_events', count(*), 0, count(*) FILTER (user_id IN (SELECT user_id FROM gone)) FROM campaign_events
UNION ALL
SELECT 'message_events', count(*), 0,
       count(*) FILTER (user_id IN (SELECT user_id FROM gone)
                        OR coalesce(lower(trim(recipient_email)) IN (SELECT address FROM theirs), false)) FROM message_events
"""
