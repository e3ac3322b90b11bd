"""Event-level star-schema fact.

Each event is joined to its campaign, team and event-type keys, and to its
recipient's current profile with user, device and country keys. All joins are
inner: an event that misses any lookup is not a fact.

Plan shape: the small dimensions (campaign, team, event type, device,
country) are left to adaptive execution, which broadcasts them when their
measured size allows and shuffles otherwise; the user side is never forced
to broadcast because it grows with the feed. The per-(campaign, user, type)
event count is pre-aggregated map-side, and counts above one are joined back,
so a hot key never gathers its rows into a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.functions.columns import team_name
from campaignstar.operators.users import current_users
from campaignstar.schemas import EVENT_COLUMNS, FACT_COLUMNS
from campaignstar.operators.keys import number_rows
from campaignstar.sources.storage import store

FREQUENCY_KEY = ("campaign_id", "user_id", "event_type")


def event_frequency(events: DataFrame) -> DataFrame:
    """Every event row with event_count: the number of rows (any status,
    repeats included) sharing its campaign_id, user_id and event_type; NULL
    event types count together. Most events are alone, so they are joined to
    the counts above one only, a table much smaller than the feed."""
    repeated = store(events.groupBy(*FREQUENCY_KEY).agg(F.count(F.lit(1)).alias("event_count"))
                     .where("event_count > 1"), "repeated-events").alias("c")
    e = events.where("campaign_id is not null and user_id is not null").alias("e")
    cond = ((F.col("e.campaign_id") == F.col("c.campaign_id"))
            & (F.col("e.user_id") == F.col("c.user_id"))
            & F.col("e.event_type").eqNullSafe(F.col("c.event_type")))
    cols = [F.col(f"e.{c}") for c in events.columns]
    return e.join(repeated, cond, "left").select(*cols, F.coalesce("c.event_count", F.lit(1).cast("long")).alias("event_count"))


def user_key_lookup(users: DataFrame, dim_user: DataFrame, dim_device: DataFrame,
                    dim_country: DataFrame, current: bool = False) -> DataFrame:
    """Current user rows with user, device and country keys attached. `current`
    says that `users` holds current rows only, as `current_users` gives them.

    Each dimension is first reduced to its distinct key and join columns, so a
    user with two stored emails or a state with two time zones never
    multiplies rows.
    """
    du = dim_user.select("user_details_key", "user_id", "user_name").distinct()
    dd = dim_device.select("device_key", F.col("device_type").alias("user_device_type")).distinct()
    dc = dim_country.select("country_key", "user_country", "user_state").distinct()
    return ((users if current else current_users(users))
            .join(du, ["user_id", "user_name"], "inner")
            .join(dd, "user_device_type", "inner")
            .join(dc, ["user_country", "user_state"], "inner")
            .select("user_id", "user_name", "user_country", "user_state", "user_details_key",
                    "device_key", F.col("user_device_type").alias("device_type"), "country_key"))


def enrich_events(events: DataFrame, dim_campaign: DataFrame, dim_team: DataFrame,
                  dim_event_type: DataFrame) -> DataFrame:
    """Events with campaign key and run window, team key and place, and event
    type key. The event keeps its own spelling of the team; the lookup is on
    the upper-cased name."""
    teams = dim_team.select("marketing_key", F.col("digital_marketing_team").alias("_team"),
                            "marketing_place")
    return (events
            .join(dim_campaign, F.col("campaign_id") == F.col("course_campaign_id"), "inner")
            .join(teams, team_name("digital_marketing_team") == F.col("_team"), "inner")
            .join(dim_event_type, "event_type", "inner")
            .drop("_team"))


def fact_rows(events: DataFrame, users: DataFrame | None, dims: dict[str, DataFrame],
              user_lookup: DataFrame | None = None) -> DataFrame:
    """The 24 fact columns without fact_campaign_key. `user_lookup` may pass
    a prebuilt (e.g. stored) `user_key_lookup` instead of the user feed."""
    us = user_lookup if user_lookup is not None else user_key_lookup(
        users, dims["dim_user_details"], dims["dim_device_type"], dims["dim_country"])
    start = F.col("course_campaign_start_date")
    # Users first: events are still narrow when they are shuffled for that join.
    known = event_frequency(events.select(*EVENT_COLUMNS)).drop("user_name").join(us, "user_id", "inner")
    joined = enrich_events(known, dims["dim_campaign"], dims["dim_marketing_team"], dims["dim_event_type"])
    return joined.select(
        "campaign_key",
        F.col("user_details_key").alias("user_key"),
        "event_type_key", "marketing_key", "country_key", "device_key",
        "user_country", "user_state", "device_type", "event_type", "user_id", "user_name",
        "digital_marketing_team", "marketing_place", "course_campaign_id",
        "course_campaign_name", "course_campaign_start_date", "course_campaign_end_date",
        "user_response_time", "event_status", "event_count",
        F.year(start).cast("int").alias("campaign_year"),
        F.month(start).cast("int").alias("campaign_month"),
        F.dayofmonth(start).cast("int").alias("campaign_date"),
    )


def fact_campaign(events: DataFrame, users: DataFrame | None, dims: dict[str, DataFrame],
                  user_lookup: DataFrame | None = None) -> DataFrame:
    """The 25-column campaign fact, keyed 1..N. `user_lookup` as in `fact_rows`."""
    return number_rows(fact_rows(events, users, dims, user_lookup), "fact_campaign_key").select(*FACT_COLUMNS)


# The lookups that an event must pass to become a fact, in order.
LOOKUPS = ("campaign", "team", "event_type", "user", "user_name", "device", "country")


def users_by_lookup(users: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(user_id, passed): how many of the lookups "user" to "country" a user
    passes one after the other, with the current row that gets furthest."""
    names = dims["dim_user_details"].select("user_id", "user_name").distinct().withColumn("named", F.lit(1))
    devices = dims["dim_device_type"].select(F.col("device_type").alias("user_device_type")).distinct().withColumn("has_device", F.lit(1))
    places = dims["dim_country"].select("user_country", "user_state").distinct().withColumn("placed", F.lit(1))
    named, device, placed = (F.coalesce(F.col(c), F.lit(0)) for c in ("named", "has_device", "placed"))
    return (current_users(users).join(names, ["user_id", "user_name"], "left").join(devices, "user_device_type", "left")
            .join(places, ["user_country", "user_state"], "left")
            .groupBy("user_id").agg(F.max(1 + named * (1 + device * (1 + placed))).alias("passed")))


def lost_events(events: DataFrame, passed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Events that become no fact, with the first lookup that they fail.
    `passed` comes from `users_by_lookup`. Events meet only the users that fail
    a lookup, which are few, so most events need not be moved."""
    failing = store(events.select("user_id").distinct().join(passed, "user_id", "left")
                    .select("user_id", F.coalesce("passed", F.lit(0)).alias("passed"))
                    .where((F.col("passed") < len(LOOKUPS) - 3) & F.col("user_id").isNotNull()), "failing-users")
    campaigns = dims["dim_campaign"].select("course_campaign_id").distinct()
    teams = dims["dim_marketing_team"].select(F.col("digital_marketing_team").alias("_team")).distinct()
    types = dims["dim_event_type"].select(F.col("event_type").alias("_type")).distinct()
    last = F.when(F.col("user_id").isNull(), 0).otherwise(F.coalesce("passed", F.lit(len(LOOKUPS) - 3)))
    lost = (F.when(F.col("course_campaign_id").isNull(), "campaign").when(F.col("_team").isNull(), "team")
            .when(F.col("_type").isNull(), "event_type"))
    for place, lookup in enumerate(LOOKUPS[3:]):
        lost = lost.when(last == place, lookup)
    return (events.join(campaigns, F.col("campaign_id") == F.col("course_campaign_id"), "left")
            .join(teams, team_name("digital_marketing_team") == F.col("_team"), "left")
            .join(types, F.col("event_type") == F.col("_type"), "left").join(failing, "user_id", "left")
            .select(*EVENT_COLUMNS, lost.alias("lookup")).where("lookup is not null"))


EVENT_FREQUENCY_SQL = """
SELECT *, count(*) OVER (PARTITION BY campaign_id, user_id, event_type) AS event_count
FROM campaign_events
"""

USER_KEY_LOOKUP_SQL = """
WITH cu AS (SELECT DISTINCT u.* FROM user_details u
            JOIN (SELECT user_id, max(feed_date) AS d FROM user_details GROUP BY 1) l
              ON u.user_id = l.user_id AND u.feed_date = l.d),
dev_k AS (SELECT CAST(row_number() OVER (ORDER BY first_delivery, device_type) AS BIGINT) AS device_key, device_type
          FROM (SELECT user_device_type AS device_type, min(feed_date) AS first_delivery FROM user_details
                WHERE user_device_type IS NOT NULL GROUP BY 1))
SELECT cu.user_id, cu.user_name, cu.user_country, cu.user_state,
       CAST(cu.user_id AS VARCHAR) || '-' || cu.user_name AS user_details_key,
       dev_k.device_key, dev_k.device_type, cu.user_country || '-' || cu.user_state AS country_key
FROM cu JOIN dev_k ON cu.user_device_type = dev_k.device_type
WHERE cu.user_name IS NOT NULL AND cu.user_country IS NOT NULL AND cu.user_state IS NOT NULL
"""


def _fact_rows_sql() -> str:
    from campaignstar.operators import dimensions as d

    return f"""
WITH dc AS ({d.CAMPAIGN_DIMENSION_SQL}),
dt AS ({d.TEAM_DIMENSION_SQL}),
de AS ({d.EVENT_TYPE_DIMENSION_SQL}),
lk AS ({USER_KEY_LOOKUP_SQL}),
ef AS ({EVENT_FREQUENCY_SQL})
SELECT dc.campaign_key, lk.user_details_key AS user_key, de.event_type_key, dt.marketing_key, lk.country_key,
       lk.device_key, lk.user_country, lk.user_state, lk.device_type, ef.event_type, ef.user_id, lk.user_name,
       ef.digital_marketing_team, dt.marketing_place, dc.course_campaign_id, ef.course_campaign_name,
       dc.course_campaign_start_date, dc.course_campaign_end_date, ef.user_response_time, ef.event_status,
       ef.event_count, CAST(year(dc.course_campaign_start_date) AS INTEGER) AS campaign_year,
       CAST(month(dc.course_campaign_start_date) AS INTEGER) AS campaign_month,
       CAST(day(dc.course_campaign_start_date) AS INTEGER) AS campaign_date
FROM ef JOIN dc ON ef.campaign_id = dc.course_campaign_id
JOIN dt ON upper(ef.digital_marketing_team) = dt.digital_marketing_team
JOIN de ON ef.event_type = de.event_type
JOIN lk ON ef.user_id = lk.user_id
"""


# Reference SQL: every fact column except the surrogate key, which is only
# required to be 1..N.
FACT_ROWS_SQL = _fact_rows_sql()
