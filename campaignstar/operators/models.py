"""Engagement models trained with Spark ML.

Both models are logistic regressions over hashed profile and campaign
attributes plus a few numeric features. Feature hashing gives every
categorical value a slot in a fixed-width vector, so the model size does not
grow with the number of campaigns or users and no pass is needed to collect
category labels on the driver; training runs distributed (L-BFGS over
partitioned data) and scoring is a per-row transform inside the executors.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import ratio
from campaignstar.operators.engagement import activity_bucket
from campaignstar.operators.users import user_current_snapshot
from campaignstar.sources.storage import store

HOLDOUT_START = datetime.date(2025, 11, 1)


# Width of the hashed feature vector.
HASHED_FEATURES = 1 << 18


def _classifier(categorical, numeric, label="label") -> Pipeline:
    hasher = FeatureHasher(inputCols=list(categorical) + list(numeric), categoricalCols=list(categorical),
                           outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(featuresCol="features", labelCol=label,
                                                       maxIter=50, regParam=0.01)])


def _scored(categorical, numeric, train: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows` with the chance of a positive label, learnt from `train`; 0.5 for
    every row if there is nothing to learn from."""
    if train.isEmpty():
        return rows.withColumn("chance", F.lit(0.5))
    found = _classifier(categorical, numeric).fit(train).transform(rows)
    return found.withColumn("chance", vector_to_array(F.col("probability"))[1].cast("double"))


# Open propensity ---------------------------------------------------------------

# Device spelled in lower case without blanks; campaign_key lets the model
# learn a per-campaign effect from the campaign's training rows.
OPEN_CATEGORICAL = ("device", "activity_bucket", "campaign_agenda", "campaign_category", "marketing_product",
                    "campaign_key", "digital_marketing_team", "user_state")
OPEN_NUMERIC = ("user_last_activity_f", "goal_open", "days_from_start")


def open_examples(events: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Open-stage rows with a 0/1 status (the label), joined to the
    recipient's current profile and to the campaign's attributes. Features
    never use the status, response time or arrival time."""
    profile = store(user_current_snapshot(users).select(
        "user_id", "user_device_type", "user_state", "user_timezone", "user_country", "user_last_activity"), "current-users")
    details = campaigns.select(
        "campaign_id", "campaign_agenda", "campaign_category", "digital_marketing_team",
        "marketing_product", "course_campaign_start_date", "campaign_agenda_open").distinct()
    opens = (events.where((F.col("event_type") == "open") & F.col("event_status").isin(0, 1))
             .select("campaign_id", "user_id", "campaign_date", F.col("event_status").alias("label")))
    return (opens.join(profile, "user_id", "inner")
            .join(details, "campaign_id", "left")
            .withColumn("activity_bucket", activity_bucket())
            .withColumn("device", F.lower(F.trim("user_device_type")))
            .withColumn("campaign_key", F.col("campaign_id").cast("string"))
            .withColumn("user_last_activity_f", F.coalesce(F.col("user_last_activity"), F.lit(-1)).cast("double"))
            .withColumn("days_from_start",
                        F.coalesce(F.datediff("campaign_date", "course_campaign_start_date"), F.lit(0))
                        .cast("double"))
            .withColumn("goal_open", F.coalesce(F.col("campaign_agenda_open"), F.lit(0)).cast("double")))


def open_propensity_model(events: DataFrame, users: DataFrame, campaigns: DataFrame,
                          holdout_start: datetime.date = HOLDOUT_START) -> DataFrame:
    """Train on open examples dated before `holdout_start`, score the rest:
    one row per held-out example with its chance of opening."""
    examples = open_examples(events, users, campaigns)
    dated = F.col("campaign_date")
    train = examples.where(dated < F.lit(holdout_start))
    held_out = examples.where(dated >= F.lit(holdout_start))
    return _scored(OPEN_CATEGORICAL, OPEN_NUMERIC, train, held_out).select(
        "campaign_id", "user_id", "campaign_date", F.col("label").cast("int").alias("label"), F.col("chance").alias("score"))


# Unsubscribe risk ----------------------------------------------------------------

RISK_CATEGORICAL = ("device", "activity_bucket", "user_timezone", "user_country")
RISK_NUMERIC = ("days_inactive", "prior_campaigns", "prior_opens", "prior_unsubscribes", "prior_open_rate")


def recipient_campaigns(events: DataFrame) -> DataFrame:
    """One row per (user, campaign) that was successfully sent, with the
    campaign's first event date and whether the user opened and unsubscribed."""
    ok = F.col("event_status") == 1
    return (events.groupBy("user_id", "campaign_id")
            .agg(F.min("campaign_date").alias("first_date"),
                 F.bool_or(F.coalesce((F.col("event_type") == "sent") & ok, F.lit(False))).alias("sent"),
                 F.bool_or(F.coalesce((F.col("event_type") == "open") & ok, F.lit(False))).alias("opened"),
                 F.bool_or(F.coalesce((F.col("event_type") == "unsubscribe") & ok, F.lit(False)))
                 .alias("unsubscribed"))
            .where(F.col("sent") & F.col("first_date").isNotNull()))


def _with_history(per_campaign: DataFrame) -> DataFrame:
    """Point-in-time features: the user's campaigns strictly before this one."""
    before = (Window.partitionBy("user_id").orderBy("first_date", "campaign_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (per_campaign
            .withColumn("prior_campaigns", F.count(F.lit(1)).over(before).cast("double"))
            .withColumn("prior_opens", F.coalesce(F.sum(F.col("opened").cast("int")).over(before), F.lit(0))
                        .cast("double"))
            .withColumn("prior_unsubscribes",
                        F.coalesce(F.sum(F.col("unsubscribed").cast("int")).over(before), F.lit(0))
                        .cast("double"))
            .withColumn("prior_open_rate", F.coalesce(ratio("prior_opens", "prior_campaigns"), F.lit(0.0))))


def _risk_profile(users: DataFrame) -> DataFrame:
    """Recipient attributes used by the risk model; days since last activity
    is the strongest signal (inactive recipients unsubscribe more often)."""
    return (user_current_snapshot(users)
            .select("user_id", F.lower(F.trim("user_device_type")).alias("device"), "user_timezone",
                    "user_country", activity_bucket().alias("activity_bucket"),
                    F.coalesce(F.col("user_last_activity"), F.lit(-1)).cast("double").alias("days_inactive")))


def unsubscribe_risk_model(events: DataFrame, users: DataFrame,
                           holdout_start: datetime.date = HOLDOUT_START) -> DataFrame:
    """Each recipient's risk of unsubscribing from the next campaign sent to
    them, from a model trained on earlier (user, campaign) outcomes with
    point-in-time history features; higher risk suggests throttling.

    Returns one row per recipient: their history counts and risk_score.
    """
    per_campaign = recipient_campaigns(events)
    profile = _risk_profile(users)
    examples = (_with_history(per_campaign).join(profile, "user_id", "inner")
                .withColumn("label", F.col("unsubscribed").cast("double")))
    train = examples.where(F.col("first_date") < F.lit(holdout_start))
    current = (per_campaign.groupBy("user_id")
               .agg(F.count(F.lit(1)).cast("double").alias("prior_campaigns"),
                    F.sum(F.col("opened").cast("int")).cast("double").alias("prior_opens"),
                    F.sum(F.col("unsubscribed").cast("int")).cast("double").alias("prior_unsubscribes"))
               .withColumn("prior_open_rate", ratio("prior_opens", "prior_campaigns"))
               .join(profile, "user_id", "inner"))
    return _scored(RISK_CATEGORICAL, RISK_NUMERIC, train, current).select(
        "user_id",
        F.col("prior_campaigns").cast("long").alias("campaigns"),
        F.col("prior_opens").cast("long").alias("opens"),
        F.col("prior_unsubscribes").cast("long").alias("unsubscribes"),
        F.col("chance").alias("risk_score"))
