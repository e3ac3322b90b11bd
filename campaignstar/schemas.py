"""Schemas and fixed value lists of the campaign star schema.

Column names and types follow the data model of the email-campaign service:
two raw feeds (users, campaign events), the campaign table with its goals, six
dimensions, the event-level fact and the two reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Funnel stages, in funnel order, as they are spelled in event_type.
STAGES = ("sent", "open", "click", "unsubscribe")

# Goal comparison per stage: rate >= goal for sent and open, > for click,
# < for unsubscribe.
STAGE_GOAL_OPERATORS = {"sent": ">=", "open": ">=", "click": ">", "unsubscribe": "<"}

# Device columns of the audience breakdown, in report order.
DEVICE_COLUMNS = ("mobile", "tablet", "laptop")

# State columns of the audience breakdown, in report order: 47 states and the
# District of Columbia, spaces written as underscores.
STATE_COLUMNS = (
    "Illinois", "California", "Georgia", "Arizona", "Florida", "West_Virginia", "Texas",
    "Massachusetts", "Wisconsin", "District_of_Columbia", "Kentucky", "Missouri", "Mississippi",
    "Alabama", "Ohio", "Michigan", "Oklahoma", "Virginia", "New_York", "Washington", "Colorado",
    "Pennsylvania", "Indiana", "North_Carolina", "Minnesota", "Tennessee", "New_Jersey", "Idaho",
    "Nevada", "Louisiana", "New_Mexico", "Maryland", "South_Carolina", "Oregon", "Connecticut",
    "Alaska", "Iowa", "Montana", "Rhode_Island", "Utah", "Arkansas", "Kansas", "Nebraska", "Hawaii",
    "North_Dakota", "New_Hampshire", "Maine", "South_Dakota",
)

USER_FEED_COLUMNS = (
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("user_email", T.StringType()),
    ("user_country", T.StringType()),
    ("user_state", T.StringType()),
    ("user_timezone", T.StringType()),
    ("user_last_activity", T.IntegerType()),
    ("user_device_type", T.StringType()),
)

EVENT_FEED_COLUMNS = (
    ("campaign_id", T.LongType()),
    ("course_campaign_name", T.StringType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("campaign_date", T.DateType()),
    ("digital_marketing_team", T.StringType()),
    ("event_status", T.IntegerType()),
    ("event_type", T.StringType()),
    ("marketing_product", T.StringType()),
    ("user_response_time", T.IntegerType()),
)


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


USER_FEED_SCHEMA = struct(USER_FEED_COLUMNS)
EVENT_FEED_SCHEMA = struct(EVENT_FEED_COLUMNS)

USER_DETAILS_SCHEMA = struct(USER_FEED_COLUMNS + (("feed_date", T.DateType()),))
CAMPAIGN_EVENTS_SCHEMA = struct(EVENT_FEED_COLUMNS + (("received_at", T.TimestampType()),))
EVENT_COLUMNS = tuple(f.name for f in CAMPAIGN_EVENTS_SCHEMA.fields)

MESSAGE_EVENTS_SCHEMA = struct((
    ("message_id", T.LongType()),
    ("campaign_id", T.LongType()),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("event_time", T.TimestampType()),
    ("utc_offset_minutes", T.IntegerType()),
    ("recipient_email", T.StringType()),
))

CAMPAIGN_DETAILS_SCHEMA = struct((
    ("campaign_id", T.LongType()),
    ("course_campaign_name", T.StringType()),
    ("course_campaign_start_date", T.DateType()),
    ("course_campaign_end_date", T.DateType()),
    ("campaign_agenda", T.StringType()),
    ("campaign_category", T.StringType()),
    ("digital_marketing_team", T.StringType()),
    ("marketing_product", T.StringType()),
    ("campaign_agenda_sent", T.IntegerType()),
    ("campaign_agenda_open", T.IntegerType()),
    ("campaign_agenda_click", T.IntegerType()),
    ("campaign_agenda_unsubscribe", T.IntegerType()),
))
CAMPAIGN_ATTRIBUTES = tuple(f.name for f in CAMPAIGN_DETAILS_SCHEMA.fields[:8])

DIM_DEVICE_SCHEMA = struct((("device_key", T.LongType()), ("device_type", T.StringType())))
DIM_COUNTRY_SCHEMA = struct((
    ("country_key", T.StringType()),
    ("user_country", T.StringType()),
    ("user_state", T.StringType()),
    ("user_timezone", T.StringType()),
))
DIM_USER_SCHEMA = struct((
    ("user_details_key", T.StringType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("user_email", T.StringType()),
))
DIM_TEAM_SCHEMA = struct((
    ("marketing_key", T.LongType()),
    ("digital_marketing_team", T.StringType()),
    ("marketing_place", T.StringType()),
))
DIM_EVENT_TYPE_SCHEMA = struct((("event_type_key", T.LongType()), ("event_type", T.StringType())))
DIM_CAMPAIGN_SCHEMA = struct((
    ("campaign_key", T.LongType()),
    ("course_campaign_id", T.LongType()),
    ("course_campaign_start_date", T.DateType()),
    ("course_campaign_end_date", T.DateType()),
))

FACT_SCHEMA = struct((
    ("fact_campaign_key", T.LongType()),
    ("campaign_key", T.LongType()),
    ("user_key", T.StringType()),
    ("event_type_key", T.LongType()),
    ("marketing_key", T.LongType()),
    ("country_key", T.StringType()),
    ("device_key", T.LongType()),
    ("user_country", T.StringType()),
    ("user_state", T.StringType()),
    ("device_type", T.StringType()),
    ("event_type", T.StringType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("digital_marketing_team", T.StringType()),
    ("marketing_place", T.StringType()),
    ("course_campaign_id", T.LongType()),
    ("course_campaign_name", T.StringType()),
    ("course_campaign_start_date", T.DateType()),
    ("course_campaign_end_date", T.DateType()),
    ("user_response_time", T.IntegerType()),
    ("event_status", T.IntegerType()),
    ("event_count", T.LongType()),
    ("campaign_year", T.IntegerType()),
    ("campaign_month", T.IntegerType()),
    ("campaign_date", T.IntegerType()),
))
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())


def scorecard_columns() -> list[str]:
    cols = ["campaign_results_key", *CAMPAIGN_ATTRIBUTES]
    for stage in STAGES:
        cols += [
            f"campaign_agenda_{stage}",
            f"campaign_actual_{stage}_percent",
            f"campaign_actual_{stage}",
            f"campaign_{stage}_positive",
        ]
    return cols


SCORECARD_COLUMNS = tuple(scorecard_columns())

BREAKDOWN_ATTRIBUTES = (
    "course_campaign_name", "campaign_agenda", "campaign_category",
    "digital_marketing_team", "marketing_product",
)
BREAKDOWN_COLUMNS = BREAKDOWN_ATTRIBUTES + DEVICE_COLUMNS + ("campaign_id",) + STATE_COLUMNS
