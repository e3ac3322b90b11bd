"""Funnel, reach, trend and recipient analytics over the event feed.

Exact distinct counts are computed in two grouped steps: first one row per
(campaign, user) carrying boolean stage flags, then counts per campaign. Both
steps aggregate map-side, so a campaign holding a large share of all events
costs a bigger partial aggregate, not a single overloaded task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import month_start, ratio, team_name, week_start, whole_percent
from campaignstar.operators.users import user_current_snapshot
from campaignstar.schemas import STAGES
from campaignstar.sources.storage import store


def _succeeded(stage: str):
    """The row is a success of `stage` (event_type exactly `stage`, status 1)."""
    return F.coalesce((F.col("event_type") == F.lit(stage)) & (F.col("event_status") == 1), F.lit(False))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def recipient_flags(events: DataFrame) -> DataFrame:
    """One row per (campaign_id, user_id) with a success flag per stage."""
    return events.groupBy("campaign_id", "user_id").agg(
        *[F.bool_or(_succeeded(s)).alias(f"{s}_ok") for s in STAGES])


def funnel_order_violations(events: DataFrame) -> DataFrame:
    """Recipient-campaign pairs with a successful open, click or unsubscribe
    but no successful send."""
    flags = recipient_flags(events)
    return (flags
            .where(~F.col("sent_ok") & (F.col("open_ok") | F.col("click_ok") | F.col("unsubscribe_ok")))
            .select("campaign_id", "user_id",
                    F.col("open_ok").alias("opened"),
                    F.col("click_ok").alias("clicked"),
                    F.col("unsubscribe_ok").alias("unsubscribed")))


def campaign_reach(events: DataFrame) -> DataFrame:
    """Distinct recipients per campaign: with any event, successfully sent, opened."""
    return (recipient_flags(events)
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("users"),
                 _count_if(F.col("sent_ok")).alias("sent_users"),
                 _count_if(F.col("open_ok")).alias("opened_users")))


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Recipients reaching each stage per campaign, with stage-to-stage conversion."""
    flags = recipient_flags(events.where(F.col("event_type").isin(*STAGES)))
    counts = flags.groupBy("campaign_id").agg(
        _count_if(F.col("sent_ok")).alias("sent_users"),
        _count_if(F.col("open_ok")).alias("opened_users"),
        _count_if(F.col("click_ok")).alias("clicked_users"),
        _count_if(F.col("unsubscribe_ok")).alias("unsubscribed_users"),
    )
    return counts.select(
        "campaign_id", "sent_users", "opened_users", "clicked_users", "unsubscribed_users",
        ratio("opened_users", "sent_users").alias("open_per_sent"),
        ratio("clicked_users", "opened_users").alias("click_per_open"))


def audience_overlap(events: DataFrame) -> DataFrame:
    """Pairs of campaigns whose successfully-sent audiences share users, with
    the shared count and the Jaccard similarity of the two audiences.

    The pair counts come from a self-join of the distinct (campaign, user)
    audience on user_id; the work equals the sum of shared_users over the
    output, i.e. it is proportional to the answer. Adaptive skew-join
    splitting spreads a recipient who received many campaigns over tasks.
    """
    audience = (events.where(_succeeded("sent"))
                .select("campaign_id", "user_id").distinct())
    sizes = audience.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
    a = audience.select(F.col("campaign_id").alias("campaign_a"), "user_id")
    b = audience.select(F.col("campaign_id").alias("campaign_b"), "user_id")
    shared = (a.join(b, "user_id", "inner")
              .where(F.col("campaign_a") < F.col("campaign_b"))
              .groupBy("campaign_a", "campaign_b")
              .agg(F.count(F.lit(1)).alias("shared_users")))
    sa = sizes.select(F.col("campaign_id").alias("campaign_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("campaign_id").alias("campaign_b"), F.col("n").alias("nb"))
    return (shared.join(sa, "campaign_a").join(sb, "campaign_b")
            .select("campaign_a", "campaign_b", "shared_users",
                    (F.col("shared_users") / (F.col("na") + F.col("nb") - F.col("shared_users")))
                    .cast("double").alias("jaccard")))


def _open_counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("event_status").alias("attempts"),
        _count_if(F.col("event_status") == 1).alias("opens"))


def weekly_team_open_trend(events: DataFrame) -> DataFrame:
    """Weekly open rate per upper-cased team with the change from the week before."""
    opens = (events
             .where((F.col("event_type") == "open") & F.col("campaign_date").isNotNull()
                    & F.col("digital_marketing_team").isNotNull())
             .select(team_name().alias("team"), week_start("campaign_date").alias("week_start"),
                     "event_status"))
    weekly = _open_counts(opens, "team", "week_start").withColumn(
        "open_rate", ratio("opens", "attempts"))
    prev = weekly.select("team", F.date_add("week_start", 7).alias("week_start"),
                         F.col("open_rate").alias("prev_open_rate"))
    return (weekly.join(prev, ["team", "week_start"], "left")
            .select("team", "week_start", "attempts", "opens", "open_rate", "prev_open_rate",
                    (F.col("open_rate") - F.col("prev_open_rate")).alias("rate_change")))


def cumulative_daily_sends(events: DataFrame) -> DataFrame:
    """Successful sends per campaign and day with the running total.

    The running sum is a window over the daily aggregate (one row per
    campaign-day), so its partitions are bounded by a campaign's days.
    """
    daily = (events
             .where((F.col("event_type") == "sent") & F.col("campaign_date").isNotNull())
             .groupBy("campaign_id", "campaign_date")
             .agg(_count_if(F.col("event_status") == 1).alias("sends")))
    running = (Window.partitionBy("campaign_id").orderBy("campaign_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_sends", F.sum("sends").over(running).cast("long"))


def unsubscribe_after_open(events: DataFrame) -> DataFrame:
    """Per campaign, the share of openers who later unsubscribed from it."""
    dated = F.col("campaign_date").isNotNull()
    per_user = events.groupBy("campaign_id", "user_id").agg(
        F.min(F.when(_succeeded("open") & dated, F.col("campaign_date"))).alias("first_open"),
        F.max(F.when(_succeeded("unsubscribe") & dated, F.col("campaign_date"))).alias("last_unsub"))
    return (per_user.where(F.col("first_open").isNotNull())
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("openers"),
                 _count_if(F.col("last_unsub") >= F.col("first_open")).alias("unsubscribed_after_open"))
            .withColumn("share", ratio("unsubscribed_after_open", "openers")))


def repeat_recipients(events: DataFrame) -> DataFrame:
    """Per campaign, users sent it at least twice, and the most sends to one user."""
    sends = (events.where(F.col("event_type") == "sent")
             .groupBy("campaign_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (sends.groupBy("campaign_id")
            .agg(_count_if(F.col("n") >= 2).alias("repeat_users"),
                 F.max("n").alias("max_sends_per_user"))
            .where(F.col("repeat_users") > 0))


def daily_stage_trend(events: DataFrame) -> DataFrame:
    """Daily attempts, successes and success rate per stage across all campaigns."""
    return (events.where(F.col("event_type").isin(*STAGES))
            .groupBy("campaign_date", F.col("event_type").alias("stage"))
            .agg(F.count("event_status").alias("attempts"),
                 _count_if(F.col("event_status") == 1).alias("successes"))
            .withColumn("success_rate", ratio("successes", "attempts")))


def product_stage_rates(events: DataFrame) -> DataFrame:
    """Whole-number success rate of each stage per marketing product."""
    return (events.where(F.col("event_type").isin(*STAGES))
            .groupBy("marketing_product", F.col("event_type").alias("stage"))
            .agg(F.count("event_status").alias("attempts"),
                 _count_if(F.col("event_status") == 1).alias("successes"))
            .withColumn("rate_percent", whole_percent("successes", "attempts")))


def team_product_rollup(events: DataFrame) -> DataFrame:
    """Open attempts and opens by (team, product), with team subtotals and a
    grand total, computed in one ROLLUP aggregation."""
    opens = (events.where(F.col("event_type") == "open")
             .select(team_name().alias("team"), "marketing_product", "event_status"))
    rolled = opens.rollup("team", "marketing_product").agg(
        F.grouping_id().alias("_g"),
        F.count("event_status").alias("attempts"),
        _count_if(F.col("event_status") == 1).alias("opens"))
    level = (F.when(F.col("_g") == 0, F.lit("detail"))
             .when(F.col("_g") == 1, F.lit("team"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "team", "marketing_product", "attempts", "opens")


def _counts_with_users(events: DataFrame, users: DataFrame, *user_columns) -> DataFrame:
    """Attempts and successes per recipient and stage with columns of the
    current profile. Rows are counted before the join, so a recipient with very
    many events is one row there."""
    counted = events.groupBy("user_id", "event_type").agg(
        F.count("event_status").alias("attempts"), _count_if(F.col("event_status") == 1).alias("successes"))
    return counted.join(user_current_snapshot(users).select("user_id", *user_columns), "user_id")


def _open_rates(counted: DataFrame, *keys) -> DataFrame:
    return (counted.groupBy(*keys).agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("opens"))
            .withColumn("open_rate", ratio("opens", "attempts")))


def country_state_open_rates(events: DataFrame, users: DataFrame) -> DataFrame:
    """Open rate per recipient country and state."""
    return _open_rates(_counts_with_users(events.where(F.col("event_type") == "open"), users,
                                          "user_country", "user_state"), "user_country", "user_state")


def timezone_open_rates(events: DataFrame, users: DataFrame) -> DataFrame:
    """Open rate per recipient time zone, with the lower median response time
    of successful opens (the value at position ceil(n/2)). Profiles are stored
    first, so that adaptive execution can split a very frequent recipient."""
    profile = store(user_current_snapshot(users).select("user_id", "user_timezone"), "current-users")
    joined = events.where(F.col("event_type") == "open").select("user_id", "event_status", "user_response_time").join(
        profile, "user_id")
    ok_time = F.when((F.col("event_status") == 1) & (F.col("user_response_time") >= 0),
                     F.col("user_response_time"))
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _ok_time)")
    return (joined.withColumn("_ok_time", ok_time)
            .groupBy("user_timezone")
            .agg(F.count("event_status").alias("attempts"),
                 _count_if(F.col("event_status") == 1).alias("opens"),
                 lower_median.alias("median_response_time"))
            .select("user_timezone", "attempts", "opens",
                    ratio("opens", "attempts").alias("open_rate"),
                    F.col("median_response_time").cast("int").alias("median_response_time")))


def activity_bucket(last_activity="user_last_activity"):
    a = F.col(last_activity)
    return (F.when(a.isNull(), F.lit("unknown"))
            .when(a <= 6, F.lit("0-6"))
            .when(a <= 29, F.lit("7-29"))
            .when(a <= 89, F.lit("30-89"))
            .otherwise(F.lit("90+")))


def activity_bucket_open_rates(events: DataFrame, users: DataFrame) -> DataFrame:
    """Open and unsubscribe rates by how recently recipients were active."""
    joined = _counts_with_users(events, users, "user_last_activity")

    def total(stage: str, count: str):
        return F.coalesce(F.sum(F.when(F.col("event_type") == stage, F.col(count))), F.lit(0))

    return (joined.groupBy(activity_bucket().alias("activity_bucket"))
            .agg(total("open", "attempts").alias("open_attempts"), total("open", "successes").alias("opens"),
                 total("unsubscribe", "attempts").alias("unsub_attempts"),
                 total("unsubscribe", "successes").alias("unsubscribes"))
            .select("activity_bucket", "open_attempts", "opens",
                    ratio("opens", "open_attempts").alias("open_rate"),
                    "unsub_attempts", "unsubscribes",
                    ratio("unsubscribes", "unsub_attempts").alias("unsubscribe_rate")))


def response_time_stats(events: DataFrame) -> DataFrame:
    """Exact response-time statistics per campaign and stage (negative times
    are errors and are left out)."""
    value = F.when(F.col("user_response_time") >= 0, F.col("user_response_time"))
    return (events.where(F.col("event_type").isin(*STAGES))
            .groupBy("campaign_id", F.col("event_type").alias("stage"))
            .agg(F.count(value).alias("n"),
                 F.min(value).alias("min_seconds"),
                 F.max(value).alias("max_seconds"),
                 F.avg(value).cast("double").alias("mean_seconds")))


def first_open_latency(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Days from campaign start to each recipient's first successful open."""
    starts = (campaigns.where(F.col("course_campaign_start_date").isNotNull())
              .select("campaign_id", "course_campaign_start_date").distinct())
    first = (events.where(_succeeded("open") & F.col("campaign_date").isNotNull())
             .groupBy("campaign_id", "user_id").agg(F.min("campaign_date").alias("first_open")))
    days = F.datediff("first_open", "course_campaign_start_date")
    return (first.join(starts, "campaign_id", "inner")
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("openers"),
                 F.min(days).cast("int").alias("min_days"),
                 F.max(days).cast("int").alias("max_days"),
                 F.avg(days).cast("double").alias("avg_days")))


def daily_distinct_recipients(events: DataFrame) -> DataFrame:
    """Distinct recipients, sends and campaigns per day of successful sends."""
    sent = events.where(_succeeded("sent") & F.col("campaign_date").isNotNull())
    per_user = sent.groupBy("campaign_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_campaign = sent.groupBy("campaign_date", "campaign_id").agg(F.count(F.lit(1)).alias("n"))
    users_daily = per_user.groupBy("campaign_date").agg(
        F.count(F.lit(1)).alias("recipients"), F.sum("n").cast("long").alias("sends"))
    campaigns_daily = per_campaign.groupBy("campaign_date").agg(F.count(F.lit(1)).alias("campaigns"))
    return users_daily.join(campaigns_daily, "campaign_date").select(
        "campaign_date", "recipients", "sends", "campaigns")


def suppression_list(events: DataFrame) -> DataFrame:
    """Users who unsubscribed from any campaign."""
    return (events.where(_succeeded("unsubscribe"))
            .groupBy("user_id")
            .agg(F.min("campaign_date").alias("first_unsubscribed_on"),
                 F.count_distinct("campaign_id").alias("campaigns")))


def user_engagement_profile(events: DataFrame) -> DataFrame:
    """Per recipient: events, successful sends/opens/clicks/unsubscribes,
    campaigns reached and last event date."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(_succeeded("sent")).alias("sends"),
        _count_if(_succeeded("open")).alias("opens"),
        _count_if(_succeeded("click")).alias("clicks"),
        _count_if(_succeeded("unsubscribe")).alias("unsubscribes"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.max("campaign_date").alias("last_event_date"))


def heavy_hitter_recipients(events: DataFrame, k: int = 100) -> DataFrame:
    """The k recipients with the most event rows (exact counts).

    Counting per user aggregates map-side; the top-k is Spark's distributed
    take-ordered (each task keeps k candidates), so nothing unbounded reaches
    one place.
    """
    return (events.groupBy("user_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
            .orderBy(F.col("estimated_rows").desc(), F.col("user_id"))
            .limit(k))


def team_spelling_variants(events: DataFrame) -> DataFrame:
    """Raw spellings per upper-cased team, with the rows using any of them."""
    per_spelling = (events.where(F.col("digital_marketing_team").isNotNull())
                    .groupBy("digital_marketing_team").agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy(team_name().alias("team"))
            .agg(F.array_sort(F.collect_list("digital_marketing_team")).alias("spellings"),
                 F.sum("n").cast("long").alias("rows")))


def team_monthly_sends(events: DataFrame) -> DataFrame:
    """Successful sends with a date and a team, keyed by upper-cased team and month."""
    return (events.where(_succeeded("sent") & F.col("campaign_date").isNotNull()
                         & F.col("digital_marketing_team").isNotNull())
            .select(team_name().alias("team"), month_start("campaign_date").alias("month"), "user_id"))


# Reference SQL (DuckDB dialect) for the exact analytics above.

_FLAGS = """
SELECT campaign_id, user_id,
       coalesce(bool_or(event_type = 'sent' AND event_status = 1), false) AS sent_ok,
       coalesce(bool_or(event_type = 'open' AND event_status = 1), false) AS open_ok,
       coalesce(bool_or(event_type = 'click' AND event_status = 1), false) AS click_ok,
       coalesce(bool_or(event_type = 'unsubscribe' AND event_status = 1), false) AS unsub_ok
FROM campaign_events {where} GROUP BY campaign_id, user_id
"""

FUNNEL_ORDER_VIOLATIONS_SQL = f"""
SELECT campaign_id, user_id, open_ok AS opened, click_ok AS clicked, unsub_ok AS unsubscribed
FROM ({_FLAGS.format(where="")}) WHERE NOT sent_ok AND (open_ok OR click_ok OR unsub_ok)
"""

CAMPAIGN_REACH_SQL = """
SELECT campaign_id, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'sent' AND event_status = 1) AS sent_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'open' AND event_status = 1) AS opened_users
FROM campaign_events GROUP BY campaign_id
"""

CAMPAIGN_FUNNEL_SQL = f"""
SELECT campaign_id, count(*) FILTER (WHERE sent_ok) AS sent_users,
       count(*) FILTER (WHERE open_ok) AS opened_users,
       count(*) FILTER (WHERE click_ok) AS clicked_users,
       count(*) FILTER (WHERE unsub_ok) AS unsubscribed_users,
       CAST(count(*) FILTER (WHERE open_ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE sent_ok), 0) AS open_per_sent,
       CAST(count(*) FILTER (WHERE click_ok) AS DOUBLE) / nullif(count(*) FILTER (WHERE open_ok), 0) AS click_per_open
FROM ({_FLAGS.format(where="WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe')")})
GROUP BY campaign_id
"""

AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT campaign_id, user_id FROM campaign_events
           WHERE event_type = 'sent' AND event_status = 1),
n AS (SELECT campaign_id, count(*) AS n FROM a GROUP BY campaign_id),
s AS (SELECT x.campaign_id AS campaign_a, y.campaign_id AS campaign_b, count(*) AS shared_users
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.campaign_id < y.campaign_id GROUP BY 1, 2)
SELECT campaign_a, campaign_b, shared_users,
       shared_users / (na.n + nb.n - shared_users) AS jaccard
FROM s JOIN n na ON na.campaign_id = campaign_a JOIN n nb ON nb.campaign_id = campaign_b
"""

WEEKLY_TEAM_OPEN_TREND_SQL = """
WITH w AS (
  SELECT upper(digital_marketing_team) AS team, CAST(date_trunc('week', campaign_date) AS DATE) AS week_start,
         count(event_status) AS attempts, count(*) FILTER (WHERE event_status = 1) AS opens
  FROM campaign_events
  WHERE event_type = 'open' AND campaign_date IS NOT NULL AND digital_marketing_team IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(opens AS DOUBLE) / nullif(attempts, 0) AS open_rate FROM w)
SELECT r.team, r.week_start, r.attempts, r.opens, r.open_rate, p.open_rate AS prev_open_rate,
       r.open_rate - p.open_rate AS rate_change
FROM r LEFT JOIN r p ON p.team = r.team AND p.week_start + 7 = r.week_start
"""

CUMULATIVE_DAILY_SENDS_SQL = """
SELECT campaign_id, campaign_date, sends,
       CAST(sum(sends) OVER (PARTITION BY campaign_id ORDER BY campaign_date) AS BIGINT) AS cumulative_sends
FROM (SELECT campaign_id, campaign_date, count(*) FILTER (WHERE event_status = 1) AS sends
      FROM campaign_events WHERE event_type = 'sent' AND campaign_date IS NOT NULL GROUP BY 1, 2)
"""

UNSUBSCRIBE_AFTER_OPEN_SQL = """
WITH u AS (
  SELECT campaign_id, user_id,
         min(campaign_date) FILTER (WHERE event_type = 'open' AND event_status = 1) AS first_open,
         max(campaign_date) FILTER (WHERE event_type = 'unsubscribe' AND event_status = 1) AS last_unsub
  FROM campaign_events GROUP BY 1, 2)
SELECT campaign_id, count(*) AS openers,
       count(*) FILTER (WHERE last_unsub >= first_open) AS unsubscribed_after_open,
       count(*) FILTER (WHERE last_unsub >= first_open) / count(*) AS share
FROM u WHERE first_open IS NOT NULL GROUP BY campaign_id
"""

REPEAT_RECIPIENTS_SQL = """
SELECT campaign_id, count(*) FILTER (WHERE n >= 2) AS repeat_users, max(n) AS max_sends_per_user
FROM (SELECT campaign_id, user_id, count(*) AS n FROM campaign_events WHERE event_type = 'sent' GROUP BY 1, 2)
GROUP BY campaign_id HAVING count(*) FILTER (WHERE n >= 2) > 0
"""

DAILY_STAGE_TREND_SQL = """
SELECT campaign_date, event_type AS stage, count(event_status) AS attempts,
       count(*) FILTER (WHERE event_status = 1) AS successes,
       count(*) FILTER (WHERE event_status = 1) / nullif(count(event_status), 0) AS success_rate
FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY 1, 2
"""

PRODUCT_STAGE_RATES_SQL = """
SELECT marketing_product, event_type AS stage, count(event_status) AS attempts,
       count(*) FILTER (WHERE event_status = 1) AS successes,
       CAST(round(count(*) FILTER (WHERE event_status = 1) / nullif(count(event_status), 0) * 100) AS BIGINT)
         AS rate_percent
FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY 1, 2
"""

TEAM_PRODUCT_ROLLUP_SQL = """
SELECT CASE grouping(team, marketing_product) WHEN 0 THEN 'detail' WHEN 1 THEN 'team' ELSE 'total' END AS level,
       team, marketing_product, count(event_status) AS attempts,
       count(*) FILTER (WHERE event_status = 1) AS opens
FROM (SELECT upper(digital_marketing_team) AS team, marketing_product, event_status
      FROM campaign_events WHERE event_type = 'open')
GROUP BY ROLLUP (team, marketing_product)
"""

_SNAPSHOT = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY feed_date DESC,
        user_name DESC NULLS LAST, user_email DESC NULLS LAST, user_country DESC NULLS LAST,
        user_state DESC NULLS LAST, user_timezone DESC NULLS LAST,
        user_last_activity DESC NULLS LAST, user_device_type DESC NULLS LAST) AS rn
      FROM user_details) WHERE rn = 1
"""

COUNTRY_STATE_OPEN_RATES_SQL = f"""
SELECT u.user_country, u.user_state, count(e.event_status) AS attempts,
       count(*) FILTER (WHERE e.event_status = 1) AS opens,
       count(*) FILTER (WHERE e.event_status = 1) / nullif(count(e.event_status), 0) AS open_rate
FROM campaign_events e JOIN ({_SNAPSHOT}) u ON e.user_id = u.user_id
WHERE e.event_type = 'open' GROUP BY 1, 2
"""

TIMEZONE_OPEN_RATES_SQL = f"""
SELECT u.user_timezone, count(e.event_status) AS attempts,
       count(*) FILTER (WHERE e.event_status = 1) AS opens,
       count(*) FILTER (WHERE e.event_status = 1) / nullif(count(e.event_status), 0) AS open_rate,
       CAST(quantile_disc(e.user_response_time, 0.5)
            FILTER (WHERE e.event_status = 1 AND e.user_response_time >= 0) AS INTEGER) AS median_response_time
FROM campaign_events e JOIN ({_SNAPSHOT}) u ON e.user_id = u.user_id
WHERE e.event_type = 'open' GROUP BY 1
"""

ACTIVITY_BUCKET_OPEN_RATES_SQL = f"""
SELECT CASE WHEN u.user_last_activity IS NULL THEN 'unknown' WHEN u.user_last_activity <= 6 THEN '0-6'
            WHEN u.user_last_activity <= 29 THEN '7-29' WHEN u.user_last_activity <= 89 THEN '30-89'
            ELSE '90+' END AS activity_bucket,
       count(e.event_status) FILTER (WHERE e.event_type = 'open') AS open_attempts,
       count(*) FILTER (WHERE e.event_type = 'open' AND e.event_status = 1) AS opens,
       count(*) FILTER (WHERE e.event_type = 'open' AND e.event_status = 1)
         / nullif(count(e.event_status) FILTER (WHERE e.event_type = 'open'), 0) AS open_rate,
       count(e.event_status) FILTER (WHERE e.event_type = 'unsubscribe') AS unsub_attempts,
       count(*) FILTER (WHERE e.event_type = 'unsubscribe' AND e.event_status = 1) AS unsubscribes,
       count(*) FILTER (WHERE e.event_type = 'unsubscribe' AND e.event_status = 1)
         / nullif(count(e.event_status) FILTER (WHERE e.event_type = 'unsubscribe'), 0) AS unsubscribe_rate
FROM campaign_events e JOIN ({_SNAPSHOT}) u ON e.user_id = u.user_id GROUP BY 1
"""

RESPONSE_TIME_STATS_SQL = """
SELECT campaign_id, event_type AS stage,
       count(user_response_time) FILTER (WHERE user_response_time >= 0) AS n,
       min(user_response_time) FILTER (WHERE user_response_time >= 0) AS min_seconds,
       max(user_response_time) FILTER (WHERE user_response_time >= 0) AS max_seconds,
       avg(user_response_time) FILTER (WHERE user_response_time >= 0) AS mean_seconds
FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY 1, 2
"""

FIRST_OPEN_LATENCY_SQL = """
WITH f AS (SELECT campaign_id, user_id, min(campaign_date) AS first_open FROM campaign_events
           WHERE event_type = 'open' AND event_status = 1 AND campaign_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT DISTINCT campaign_id, course_campaign_start_date AS start FROM campaign_details
      WHERE course_campaign_start_date IS NOT NULL)
SELECT f.campaign_id, count(*) AS openers, CAST(min(first_open - start) AS INTEGER) AS min_days,
       CAST(max(first_open - start) AS INTEGER) AS max_days, avg(first_open - start) AS avg_days
FROM f JOIN s ON f.campaign_id = s.campaign_id GROUP BY 1
"""

DAILY_DISTINCT_RECIPIENTS_SQL = """
SELECT campaign_date, count(DISTINCT user_id) AS recipients, count(*) AS sends,
       count(DISTINCT campaign_id) AS campaigns
FROM campaign_events WHERE event_type = 'sent' AND event_status = 1 AND campaign_date IS NOT NULL GROUP BY 1
"""

SUPPRESSION_LIST_SQL = """
SELECT user_id, min(campaign_date) AS first_unsubscribed_on, count(DISTINCT campaign_id) AS campaigns
FROM campaign_events WHERE event_type = 'unsubscribe' AND event_status = 1 GROUP BY 1
"""

USER_ENGAGEMENT_PROFILE_SQL = """
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'sent' AND event_status = 1) AS sends,
       count(*) FILTER (WHERE event_type = 'open' AND event_status = 1) AS opens,
       count(*) FILTER (WHERE event_type = 'click' AND event_status = 1) AS clicks,
       count(*) FILTER (WHERE event_type = 'unsubscribe' AND event_status = 1) AS unsubscribes,
       count(DISTINCT campaign_id) AS campaigns, max(campaign_date) AS last_event_date
FROM campaign_events GROUP BY 1
"""

TEAM_SPELLING_VARIANTS_SQL = """
SELECT upper(digital_marketing_team) AS team, list_sort(list(DISTINCT digital_marketing_team)) AS spellings,
       count(*) AS rows
FROM campaign_events WHERE digital_marketing_team IS NOT NULL GROUP BY 1
"""


def device_open_rates(events: DataFrame, users: DataFrame) -> DataFrame:
    """Open rate per recipient device, spellings folded to lower case without
    surrounding blanks (so 'Mobile' and ' mobile ' count as mobile); NULL
    devices form their own group."""
    counted = _counts_with_users(events.where(F.col("event_type") == "open"), users, "user_device_type")
    return _open_rates(counted, F.lower(F.trim("user_device_type")).alias("device"))


DEVICE_OPEN_RATES_SQL = f"""
SELECT lower(trim(u.user_device_type)) AS device, count(e.event_status) AS attempts,
       count(*) FILTER (WHERE e.event_status = 1) AS opens,
       count(*) FILTER (WHERE e.event_status = 1) / nullif(count(e.event_status), 0) AS open_rate
FROM campaign_events e JOIN ({_SNAPSHOT}) u ON e.user_id = u.user_id
WHERE e.event_type = 'open' GROUP BY 1
"""


def fatigue_bucket(prior_sends="prior_sends"):
    n = F.col(prior_sends)
    return (F.when(n == 0, F.lit("0")).when(n <= 2, F.lit("1-2"))
            .when(n <= 5, F.lit("3-5")).otherwise(F.lit("6+")))


def open_rate_by_send_frequency(events: DataFrame, days: int = 30) -> DataFrame:
    """Email fatigue: open rate of open-stage rows by how many successful
    sends their recipient got in the `days` days before the event date.

    Events are first reduced to one row per (user, day) with that day's sends
    and open outcomes; the look-back is a range window over a user's active
    days, so no window ever holds more than one user's days.
    """
    dated = events.where(F.col("campaign_date").isNotNull())
    daily = dated.groupBy("user_id", "campaign_date").agg(
        _count_if(_succeeded("sent")).alias("sends"),
        F.count(F.when(F.col("event_type") == "open", F.col("event_status"))).alias("attempts"),
        _count_if(_succeeded("open")).alias("opens"))
    day_number = F.unix_date("campaign_date")
    look_back = (Window.partitionBy("user_id").orderBy(day_number)
                 .rangeBetween(-days, -1))
    with_history = daily.withColumn("prior_sends", F.coalesce(F.sum("sends").over(look_back), F.lit(0)))
    return (with_history.where(F.col("attempts") > 0)
            .groupBy(fatigue_bucket().alias("prior_sends_bucket"))
            .agg(F.sum("attempts").cast("long").alias("attempts"), F.sum("opens").cast("long").alias("opens"))
            .withColumn("open_rate", ratio("opens", "attempts")))


OPEN_RATE_BY_SEND_FREQUENCY_SQL = """
WITH daily AS (
  SELECT user_id, campaign_date,
         count(*) FILTER (WHERE event_type = 'sent' AND event_status = 1) AS sends,
         count(event_status) FILTER (WHERE event_type = 'open') AS attempts,
         count(*) FILTER (WHERE event_type = 'open' AND event_status = 1) AS opens
  FROM campaign_events WHERE campaign_date IS NOT NULL GROUP BY 1, 2),
h AS (
  SELECT *, coalesce(sum(sends) OVER (PARTITION BY user_id ORDER BY campaign_date
             RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS prior_sends
  FROM daily)
SELECT CASE WHEN prior_sends = 0 THEN '0' WHEN prior_sends <= 2 THEN '1-2' WHEN prior_sends <= 5 THEN '3-5'
            ELSE '6+' END AS prior_sends_bucket,
       CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(opens) AS BIGINT) AS opens,
       sum(opens) / nullif(sum(attempts), 0) AS open_rate
FROM h WHERE attempts > 0 GROUP BY 1
"""


def engagement_cohorts(events: DataFrame) -> DataFrame:
    """Cohort retention: recipients grouped by the month of their first
    successful send, and per later month how many of them opened anything.

    One grouped pass gives each user's cohort month and the distinct months
    with a successful open; both aggregate map-side, and the final counts are
    per (cohort, months since) pair.
    """
    dated = events.where(F.col("campaign_date").isNotNull())
    cohort = (dated.where(_succeeded("sent"))
              .groupBy("user_id").agg(F.min(month_start("campaign_date")).alias("cohort_month")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    open_months = (dated.where(_succeeded("open"))
                   .select("user_id", month_start("campaign_date").alias("open_month")).distinct())
    active = (open_months.join(cohort, "user_id", "inner")
              .withColumn("months_since", F.months_between("open_month", "cohort_month").cast("int"))
              .where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "months_since", "cohort_users", "active_users",
                    ratio("active_users", "cohort_users").alias("retention")))


ENGAGEMENT_COHORTS_SQL = """
WITH c AS (SELECT user_id, min(CAST(date_trunc('month', campaign_date) AS DATE)) AS cohort_month
           FROM campaign_events WHERE campaign_date IS NOT NULL AND event_type = 'sent' AND event_status = 1
           GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
o AS (SELECT DISTINCT user_id, CAST(date_trunc('month', campaign_date) AS DATE) AS open_month
      FROM campaign_events WHERE campaign_date IS NOT NULL AND event_type = 'open' AND event_status = 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.open_month) AS INTEGER) AS months_since,
             count(*) AS active_users
      FROM o JOIN c ON o.user_id = c.user_id
      WHERE o.open_month >= c.cohort_month GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_users, a.active_users,
       a.active_users / s.cohort_users AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""

# The heavy-hitter query counts exactly; ties at the cut are broken by user_id.
HEAVY_HITTER_RECIPIENTS_SQL = """
SELECT user_id, count(*) AS estimated_rows FROM campaign_events
GROUP BY user_id ORDER BY estimated_rows DESC, user_id LIMIT 100
"""


def team_audience_overlap(events: DataFrame) -> DataFrame:
    """Pairs of marketing teams (upper-cased names) whose successfully-sent
    audiences share recipients, with shared count and Jaccard similarity.
    Pairs per recipient are bounded by the number of teams, not campaigns."""
    audience = (events.where(_succeeded("sent") & F.col("digital_marketing_team").isNotNull())
                .select(team_name().alias("team"), "user_id").distinct())
    sizes = audience.groupBy("team").agg(F.count(F.lit(1)).alias("n"))
    a = audience.select(F.col("team").alias("team_a"), "user_id")
    b = audience.select(F.col("team").alias("team_b"), "user_id")
    shared = (a.join(b, "user_id", "inner").where(F.col("team_a") < F.col("team_b"))
              .groupBy("team_a", "team_b").agg(F.count(F.lit(1)).alias("shared_users")))
    sa = sizes.select(F.col("team").alias("team_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("team").alias("team_b"), F.col("n").alias("nb"))
    return (shared.join(sa, "team_a").join(sb, "team_b")
            .select("team_a", "team_b", "shared_users",
                    (F.col("shared_users") / (F.col("na") + F.col("nb") - F.col("shared_users")))
                    .cast("double").alias("jaccard")))


TEAM_AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT upper(digital_marketing_team) AS team, user_id FROM campaign_events
           WHERE event_type = 'sent' AND event_status = 1 AND digital_marketing_team IS NOT NULL),
n AS (SELECT team, count(*) AS n FROM a GROUP BY team),
s AS (SELECT x.team AS team_a, y.team AS team_b, count(*) AS shared_users
      FROM a x JOIN a y ON x.user_id = y.user_id AND x.team < y.team GROUP BY 1, 2)
SELECT team_a, team_b, shared_users, shared_users / (na.n + nb.n - shared_users) AS jaccard
FROM s JOIN n na ON na.team = team_a JOIN n nb ON nb.team = team_b
"""


def recipient_reactivation(events: DataFrame, users: DataFrame, days: int = 90) -> DataFrame:
    """Dormant recipients won back, per team and month.

    A user inactive for `days` days or more in a delivery is won back on the
    day of their first open after it, by every team whose mail they opened
    that day.
    """
    opens = (events.where((F.col("event_type") == "open") & (F.col("event_status") == 1)
                          & F.col("campaign_date").isNotNull())
             .select("user_id", "campaign_date", team_name().alias("team")).distinct())
    dormant = users.where(F.col("user_last_activity") >= days).select("user_id", "feed_date").distinct()
    first = (dormant.join(opens.select("user_id", "campaign_date").distinct(), "user_id")
             .where(F.col("campaign_date") > F.col("feed_date"))
             .groupBy("user_id", "feed_date").agg(F.min("campaign_date").alias("campaign_date")))
    won = opens.join(first.select("user_id", "campaign_date").distinct(), ["user_id", "campaign_date"])
    return (won.select("team", month_start("campaign_date").cast("date").alias("month"), "user_id").distinct()
            .groupBy("team", "month").agg(F.count("*").alias("recipients")))


def send_hour_open_rates(messages: DataFrame) -> DataFrame:
    """Open rate of messages by the hour of sending on the recipient's clock.

    A message's hour is that of its earliest local send time; messages without
    one form a group of their own, with a NULL hour.
    """
    sent, opened = F.col("event_type") == "sent", F.col("event_type") == "open"
    local = F.unix_micros("event_time") + F.col("utc_offset_minutes").cast("long") * 60_000_000
    hour = F.pmod(F.floor(F.col("sent_at") / 3_600_000_000), F.lit(24)).cast("int")
    return (messages.groupBy("message_id", "campaign_id", "user_id")
            .agg(F.min(F.when(sent, local)).alias("sent_at"), F.max(F.coalesce(sent, F.lit(False))).alias("was_sent"),
                 F.max(F.coalesce(opened, F.lit(False))).alias("was_opened"))
            .where("was_sent").groupBy(hour.alias("send_hour"))
            .agg(F.count("*").alias("messages"), _count_if(F.col("was_opened")).alias("opened"))
            .withColumn("open_rate", ratio("opened", "messages")))
