"""Append-only star-schema dimensions grown delivery by delivery.

A dimension starts empty; deliveries (user feed: feed_date; event feed: the
UTC date of received_at) are applied in ascending order, and each adds the
natural keys it has not seen, never updating or deleting a member. Numeric
keys continue from the current maximum in the order the members were added.

Every loader takes the feed and the members already stored and returns only
the members to append. Instead of replaying deliveries one by one, a loader
finds each new natural key's FIRST delivery with one grouped aggregation and
orders new members by (first delivery, value); that is exactly the result of
applying the deliveries in turn, in a single distributed pass.

Key assignment numbers only the new members (a dimension delta: distinct
device types, event types, teams or campaigns), never event-sized data.
Campaigns, which grow with the data, are numbered by a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import dash_key, team_name, team_place, utc_date
from campaignstar.operators.keys import ordered_keys
from campaignstar.schemas import (
    DIM_CAMPAIGN_SCHEMA,
    DIM_COUNTRY_SCHEMA,
    DIM_DEVICE_SCHEMA,
    DIM_EVENT_TYPE_SCHEMA,
    DIM_TEAM_SCHEMA,
    DIM_USER_SCHEMA,
)
from campaignstar.sources.storage import store

DELIVERY = "_delivery"


def user_deliveries(users: DataFrame) -> DataFrame:
    """User feed with its delivery date."""
    return users.withColumn(DELIVERY, F.col("feed_date"))


def event_deliveries(events: DataFrame) -> DataFrame:
    """Event feed with its delivery date: the UTC calendar date of arrival."""
    return events.withColumn(DELIVERY, utc_date("received_at"))


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def new_members(candidates: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Candidates whose natural key is non-NULL and not yet in the dimension.

    A plain anti-join (not NOT IN), so a NULL never blocks growth; NULL keys
    are dropped before they could be stored.
    """
    fresh = candidates.where(F.col(key).isNotNull())
    if existing is None:
        return fresh
    return fresh.join(existing.select(key).distinct(), key, "left_anti")


def assign_keys(fresh: DataFrame, existing: DataFrame | None, key_col: str, order_by,
                bounded: bool = True) -> DataFrame:
    """Give new members consecutive keys max+1, max+2, ... in `order_by` order
    (max is 0 for an empty dimension). Only the delta of new members is
    numbered. `bounded` marks categorical dimensions (device types, event
    types, teams) whose members are a few spellings at most; a dimension that
    grows with the data is numbered with a distributed sort."""
    top = 0 if existing is None else (existing.agg(F.max(key_col)).first()[0] or 0)
    order = [F.col(c) for c in order_by]
    if bounded:
        return fresh.withColumn(key_col, F.row_number().over(Window.orderBy(*order)).cast("long") + F.lit(int(top)))
    return ordered_keys(fresh, key_col, order, start=int(top))


def _first_delivery_values(rows: DataFrame, value: str, existing: DataFrame | None) -> DataFrame:
    first = (rows.where(F.col(value).isNotNull())
             .groupBy(value).agg(F.min(DELIVERY).alias("_first")))
    return new_members(first, existing, value)


def device_dimension(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Device types of the user feed, compared exactly; keys in order of first
    delivery, then ascending binary value."""
    rows = user_deliveries(users).select(F.col("user_device_type").alias("device_type"), DELIVERY)
    fresh = _first_delivery_values(rows, "device_type", existing)
    keyed = assign_keys(fresh, existing, "device_key", ["_first", "device_type"])
    return keyed.select(*DIM_DEVICE_SCHEMA.fieldNames())


def event_type_dimension(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Event types of the event feed, compared exactly, keyed like devices."""
    rows = event_deliveries(events).select("event_type", DELIVERY)
    fresh = _first_delivery_values(rows, "event_type", existing)
    keyed = assign_keys(fresh, existing, "event_type_key", ["_first", "event_type"])
    return keyed.select(*DIM_EVENT_TYPE_SCHEMA.fieldNames())


def team_dimension(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Marketing teams stored upper-case with their place (second `_` token).

    Spellings that differ only in case are one member. New teams are keyed in
    order of first delivery, then of the smallest raw spelling seen in that
    delivery (not of the upper-case name). Events are first reduced to one row
    per spelling, as Spark sorts all rows to find a smallest pair. An undated
    delivery comes first.
    """
    first_seen = F.when(F.count(DELIVERY) == F.count(F.lit(1)), F.min(DELIVERY)).alias(DELIVERY)
    rows = (event_deliveries(events)
            .where(F.col("digital_marketing_team").isNotNull())
            .groupBy("digital_marketing_team").agg(first_seen)
            .select(team_name("digital_marketing_team").alias("digital_marketing_team"),
                    F.struct(F.col(DELIVERY), F.col("digital_marketing_team").alias("raw")).alias("_seen")))
    first = rows.groupBy("digital_marketing_team").agg(F.min("_seen").alias("_seen"))
    fresh = new_members(first, existing, "digital_marketing_team")
    keyed = assign_keys(fresh, existing, "marketing_key", ["_seen._delivery", "_seen.raw"])
    return keyed.select(
        "marketing_key", "digital_marketing_team",
        team_place("digital_marketing_team").alias("marketing_place"))


def _first_delivery_rows(rows: DataFrame, key: str, columns, existing: DataFrame | None) -> DataFrame:
    """All distinct member rows of each new key taken from the key's first
    delivery (a key first seen with two variants stores both)."""
    keyed = rows.where(F.col(key).isNotNull())
    first = keyed.groupBy(key).agg(F.min(DELIVERY).alias(DELIVERY))
    first = new_members(first, existing, key)
    return keyed.join(first, [key, DELIVERY], "left_semi").select(*columns).distinct()


def country_dimension(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(country, state, time zone) members keyed `<country>-<state>`.

    A new time zone for a known key adds nothing; a key first seen with two
    time zones stores both rows.
    """
    rows = user_deliveries(users).select(
        dash_key("user_country", "user_state").alias("country_key"),
        "user_country", "user_state", "user_timezone", DELIVERY)
    return _first_delivery_rows(rows, "country_key", DIM_COUNTRY_SCHEMA.fieldNames(), existing)


def user_dimension(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """User identities keyed `<id>-<name>`: a rename adds a member, an email
    change under a known key does not."""
    rows = user_deliveries(users).select(
        dash_key("user_id", "user_name").alias("user_details_key"),
        "user_id", "user_name", "user_email", DELIVERY)
    return _first_delivery_rows(rows, "user_details_key", DIM_USER_SCHEMA.fieldNames(), existing)


# Columns of the three dimensions that the user feed brings; a member leaves those of the others NULL.
_MEMBER_FIELDS = (*DIM_COUNTRY_SCHEMA.fields[1:], *DIM_USER_SCHEMA.fields[1:])


def user_members(users: DataFrame) -> DataFrame:
    """(dimension, member_key, member columns, _first): the members that the
    user feed holds for the device, country and user dimensions.

    The feed is read once. Each row gives one tagged member per dimension, and
    these are reduced together within each task before they are shuffled. A
    key keeps the variants that its first delivery had.
    """
    def member(dimension: str, key: Column, *columns: str) -> Column:
        fields = [(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in _MEMBER_FIELDS]
        return F.struct(F.lit(dimension).alias("dimension"), key.alias("member_key"), *fields)

    tagged = users.select("feed_date", F.explode(F.array(
        member("dim_device_type", F.col("user_device_type")),
        member("dim_country", dash_key("user_country", "user_state"), *DIM_COUNTRY_SCHEMA.fieldNames()),
        member("dim_user_details", dash_key("user_id", "user_name"), *DIM_USER_SCHEMA.fieldNames()))).alias("member"))
    variants = (tagged.select("feed_date", "member.*").where("member_key is not null")
                .groupBy("dimension", "member_key", *[f.name for f in _MEMBER_FIELDS]).agg(F.min("feed_date").alias("_seen")))
    first = F.min("_seen").over(Window.partitionBy("dimension", "member_key"))
    return variants.withColumn("_first", first).where(F.col("_seen").eqNullSafe(F.col("_first"))).drop("_seen")


def user_dimension_delta(name: str, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The members that one of the user dimensions lacks, from `user_members`."""
    schema, key = DIMENSIONS[name][2:]
    rows = members.where(F.col("dimension") == name)
    if name == "dim_device_type":
        fresh = new_members(rows.select(F.col("member_key").alias(key), "_first"), existing, key)
        return assign_keys(fresh, existing, "device_key", ["_first", key]).select(*schema.fieldNames())
    return new_members(rows.withColumnRenamed("member_key", key), existing, key).select(*schema.fieldNames())


def user_dimensions(users: DataFrame, existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The members to append to the device, country and user dimensions, from
    one scan of the user feed."""
    members = store(user_members(users), "user-members")
    return {name: user_dimension_delta(name, members, (existing or {}).get(name)) for name in USER_DIMENSIONS}


def campaign_dimension(campaigns: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per campaign id with its run window (smallest start, largest
    end), keyed in ascending id order after the current maximum."""
    windows = (campaigns
               .groupBy(F.col("campaign_id").alias("course_campaign_id"))
               .agg(F.min("course_campaign_start_date").alias("course_campaign_start_date"),
                    F.max("course_campaign_end_date").alias("course_campaign_end_date")))
    fresh = new_members(windows, existing, "course_campaign_id")
    keyed = assign_keys(fresh, existing, "campaign_key", ["course_campaign_id"], bounded=False)
    return keyed.select(*DIM_CAMPAIGN_SCHEMA.fieldNames())


# name -> (builder, feed it reads, stored schema, natural key)
DIMENSIONS = {
    "dim_device_type": (device_dimension, "users", DIM_DEVICE_SCHEMA, "device_type"),
    "dim_country": (country_dimension, "users", DIM_COUNTRY_SCHEMA, "country_key"),
    "dim_user_details": (user_dimension, "users", DIM_USER_SCHEMA, "user_details_key"),
    "dim_marketing_team": (team_dimension, "events", DIM_TEAM_SCHEMA, "digital_marketing_team"),
    "dim_event_type": (event_type_dimension, "events", DIM_EVENT_TYPE_SCHEMA, "event_type"),
    "dim_campaign": (campaign_dimension, "campaigns", DIM_CAMPAIGN_SCHEMA, "course_campaign_id"),
}


USER_DIMENSIONS = tuple(name for name, (_, feed, _, _) in DIMENSIONS.items() if feed == "users")


def empty_dimension(spark, name: str) -> DataFrame:
    return _empty(spark, DIMENSIONS[name][2])


def build_dimensions(users: DataFrame, events: DataFrame, campaigns: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions from empty. They are intermediate tables, so that a
    fact that joins them reads no feed again."""
    feeds = {"events": events, "campaigns": campaigns}
    others = {name: store(builder(feeds[feed]), name) for name, (builder, feed, _, _) in DIMENSIONS.items() if feed != "users"}
    return {**{name: store(delta, name) for name, delta in user_dimensions(users).items()}, **others}


DEVICE_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_delivery, device_type) AS BIGINT) AS device_key, device_type
FROM (SELECT user_device_type AS device_type, min(feed_date) AS first_delivery
      FROM user_details WHERE user_device_type IS NOT NULL GROUP BY 1)
"""

EVENT_TYPE_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_delivery, event_type) AS BIGINT) AS event_type_key, event_type
FROM (SELECT event_type, min(CAST(epoch_us(received_at) // 86400000000 AS BIGINT)) AS first_delivery
      FROM campaign_events WHERE event_type IS NOT NULL GROUP BY 1)
"""

TEAM_DIMENSION_SQL = """
WITH d AS (SELECT upper(digital_marketing_team) AS team, digital_marketing_team AS raw,
                  CAST(epoch_us(received_at) // 86400000000 AS BIGINT) AS delivery
           FROM campaign_events WHERE digital_marketing_team IS NOT NULL),
f AS (SELECT team, min(delivery) AS first_delivery FROM d GROUP BY team),
r AS (SELECT d.team, f.first_delivery, min(d.raw) AS first_raw
      FROM d JOIN f ON d.team = f.team AND d.delivery = f.first_delivery GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY first_delivery, first_raw) AS BIGINT) AS marketing_key,
       team AS digital_marketing_team,
       upper(CASE WHEN strpos(team, '_') > 0 THEN split_part(team, '_', 2) END) AS marketing_place
FROM r
"""

COUNTRY_DIMENSION_SQL = """
WITH r AS (SELECT user_country || '-' || user_state AS country_key, user_country, user_state,
                  user_timezone, feed_date FROM user_details),
f AS (SELECT country_key, min(feed_date) AS feed_date FROM r WHERE country_key IS NOT NULL GROUP BY 1)
SELECT DISTINCT r.country_key, r.user_country, r.user_state, r.user_timezone
FROM r JOIN f ON r.country_key = f.country_key AND r.feed_date = f.feed_date
"""

USER_DIMENSION_SQL = """
WITH r AS (SELECT CAST(user_id AS VARCHAR) || '-' || user_name AS user_details_key, user_id, user_name,
                  user_email, feed_date FROM user_details),
f AS (SELECT user_details_key, min(feed_date) AS feed_date FROM r
      WHERE user_details_key IS NOT NULL GROUP BY 1)
SELECT DISTINCT r.user_details_key, r.user_id, r.user_name, r.user_email
FROM r JOIN f ON r.user_details_key = f.user_details_key AND r.feed_date = f.feed_date
"""

CAMPAIGN_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY campaign_id) AS BIGINT) AS campaign_key,
       campaign_id AS course_campaign_id,
       min(course_campaign_start_date) AS course_campaign_start_date,
       max(course_campaign_end_date) AS course_campaign_end_date
FROM campaign_details GROUP BY campaign_id
"""
