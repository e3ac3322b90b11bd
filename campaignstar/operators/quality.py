"""Data-quality checks on the event feed: unknown references, copies, late
arrivals, events outside the campaign window, and the clean/quarantine split.

Lookups against the campaign table use its distinct ids (one row per
campaign); lookups against the user feed use its distinct user ids. Both
are equi-joins that adaptive execution broadcasts when small and splits when
a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.functions.columns import hours_since_midnight_utc, sorted_codes
from campaignstar.schemas import EVENT_COLUMNS, STAGES
from campaignstar.sources.storage import store


def unknown_reference_events(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Two rows: events whose campaign, or whose user, is unknown; with the
    row count and the number of distinct unknown ids. Events are counted per id
    before the lookup, so a very frequent id is a single row there."""
    def unknown(kind: str, key: str, known: DataFrame) -> DataFrame:
        counts = events.groupBy(key).agg(F.count("*").alias("n"))
        return (counts.join(known.select(key).distinct(), key, "left_anti")
                .agg(F.lit(kind).alias("kind"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("*").alias("distinct_ids")))

    return unknown("campaign", "campaign_id", campaigns).unionByName(unknown("user", "user_id", users))


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per campaign, event rows that are exact copies of another row (all
    eleven columns equal, NULL equal to NULL). Rows are counted by a short
    digest first; only those whose digest occurs again are compared in full."""
    rows = events.select(*EVENT_COLUMNS, F.xxhash64(*EVENT_COLUMNS).alias("digest"))
    repeated = store(rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "repeated-digests")
    extra = (rows.join(repeated, "digest", "left_semi").groupBy(*EVENT_COLUMNS).agg((F.count("*") - 1).alias("extra"))
             .groupBy(F.col("campaign_id").alias("_campaign")).agg(F.sum("extra").alias("extra_copies")).where("extra_copies > 0"))
    totals = events.groupBy("campaign_id").agg(F.count("*").alias("rows"))
    return (totals.join(extra, F.col("campaign_id").eqNullSafe(F.col("_campaign")))
            .select("campaign_id", "rows", (F.col("rows") - F.col("extra_copies")).alias("distinct_rows"), "extra_copies"))


def late_arrival_report(events: DataFrame, threshold_hours: float = 48.0) -> DataFrame:
    """Per campaign, rows that reached the feed more than `threshold_hours`
    after midnight UTC of their event date, and the worst delay in hours."""
    delay = hours_since_midnight_utc("received_at", "campaign_date")
    return (events.where(F.col("campaign_date").isNotNull())
            .select("campaign_id", delay.alias("delay"))
            .where(F.col("delay") > threshold_hours)
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay_hours")))


def _campaign_windows(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id",
        F.col("course_campaign_start_date").alias("_start"),
        F.col("course_campaign_end_date").alias("_end")).distinct()


def campaign_window_violations(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign, events dated before its start or after its end."""
    d = F.col("campaign_date")
    return (events.select("campaign_id", "campaign_date")
            .join(_campaign_windows(campaigns), "campaign_id", "inner")
            .where(d.isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull())
            .groupBy("campaign_id")
            .agg(F.count(F.when(d < F.col("_start"), F.lit(1))).alias("before_start"),
                 F.count(F.when(d > F.col("_end"), F.lit(1))).alias("after_end"))
            .where((F.col("before_start") > 0) | (F.col("after_end") > 0)))


def event_reasons(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Every event row with the sorted list of reasons it fails validation.
    Known campaigns and users are stored first, so that adaptive execution can
    split one with very many events."""
    windows = store(_campaign_windows(campaigns).withColumn("_known_campaign", F.lit(True)), "campaign-windows")
    known_users = store(users.select("user_id").distinct().withColumn("_known_user", F.lit(True)), "known-users")
    d = F.col("campaign_date")
    outside = (d.isNotNull() & F.col("_start").isNotNull() & F.col("_end").isNotNull()
               & ((d < F.col("_start")) | (d > F.col("_end"))))
    reasons = sorted_codes(
        ("unknown_campaign", F.col("_known_campaign").isNull()),
        ("unknown_user", F.col("_known_user").isNull()),
        ("bad_stage", ~F.coalesce(F.col("event_type").isin(*STAGES), F.lit(False))),
        ("bad_status", ~F.coalesce(F.col("event_status").isin(0, 1), F.lit(False))),
        ("missing_date", d.isNull()),
        ("outside_window", outside),
        ("negative_response", F.col("user_response_time") < 0),
    )
    return (events.select(*EVENT_COLUMNS)
            .join(windows, "campaign_id", "left")
            .join(known_users, "user_id", "left")
            .select(*EVENT_COLUMNS, reasons.alias("reasons")))


def event_validation_quarantine(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Event rows failing validation, with their reasons."""
    return event_reasons(events, campaigns, users).where(F.size("reasons") > 0)


def clean_events(events: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Event rows passing every validation rule."""
    return (event_reasons(events, campaigns, users)
            .where(F.size("reasons") == 0).select(*EVENT_COLUMNS))


UNKNOWN_REFERENCE_EVENTS_SQL = """
SELECT 'campaign' AS kind, count(*) AS rows, count(DISTINCT campaign_id) AS distinct_ids
FROM campaign_events WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_details)
UNION ALL
SELECT 'user', count(*), count(DISTINCT user_id)
FROM campaign_events WHERE user_id NOT IN (SELECT user_id FROM user_details)
"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT campaign_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT campaign_id, count(*) AS n FROM campaign_events
      GROUP BY campaign_id, course_campaign_name, user_id, user_name, campaign_date, digital_marketing_team,
               event_status, event_type, marketing_product, user_response_time, received_at)
GROUP BY campaign_id HAVING sum(n) > count(*)
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT campaign_id, count(*) AS late_rows, max(delay) AS max_delay_hours
FROM (SELECT campaign_id, (epoch_us(received_at) - epoch_us(CAST(campaign_date AS TIMESTAMP))) / 3600000000.0
             AS delay FROM campaign_events WHERE campaign_date IS NOT NULL)
WHERE delay > 48 GROUP BY 1
"""

CAMPAIGN_WINDOW_VIOLATIONS_SQL = """
SELECT e.campaign_id, count(*) FILTER (WHERE e.campaign_date < d.s) AS before_start,
       count(*) FILTER (WHERE e.campaign_date > d.e) AS after_end
FROM campaign_events e
JOIN (SELECT DISTINCT campaign_id, course_campaign_start_date AS s, course_campaign_end_date AS e
      FROM campaign_details) d ON e.campaign_id = d.campaign_id
WHERE e.campaign_date IS NOT NULL AND d.s IS NOT NULL AND d.e IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE e.campaign_date < d.s OR e.campaign_date > d.e) > 0
"""
