"""Approximate and sampled aggregates, for figures that must stay cheap on
the hottest campaign.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`): a sketch is a
few kilobytes whatever the cardinality, sketches merge map-side and across
groups (`hll_union_agg`), and small cardinalities are held as exact coupon
lists, so small counts come out exact. Quantiles use Spark's
Greenwald-Khanna summary (`percentile_approx`) whose rank error is
1/accuracy of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.functions.columns import team_name
from campaignstar.operators.engagement import team_monthly_sends
from campaignstar.schemas import STAGES

# log2 of the sketch's bucket count: relative standard error ~0.8 %, so a
# 5 % bound holds with a wide margin.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _estimate(sketch):
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_campaign_reach(events: DataFrame) -> DataFrame:
    """Approximate distinct successfully-sent recipients per campaign, with
    the exact number of such rows."""
    sent = events.where((F.col("event_type") == "sent") & (F.col("event_status") == 1))
    return (sent.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).alias("approx_sent_users")))


def monthly_recipient_sketches(events: DataFrame) -> DataFrame:
    """Per (team, month): successful sends and a mergeable HLL sketch of the
    recipients. Union sketches with `hll_union_agg` to count distinct
    recipients over several months or teams without rescanning events."""
    return (team_monthly_sends(events)
            .groupBy("team", "month")
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("recipients_sketch")))


def approx_monthly_distinct_recipients(events: DataFrame) -> DataFrame:
    """Approximate distinct recipients per team and month."""
    return monthly_recipient_sketches(events).select(
        "team", "month", "sends", _estimate(F.col("recipients_sketch")).alias("approx_recipients"))


def merge_recipient_sketches(sketches: DataFrame, *keys) -> DataFrame:
    """Distinct recipients over merged (team, month) sketches, grouped by `keys`."""
    return sketches.groupBy(*keys).agg(
        F.sum("sends").cast("long").alias("sends"),
        _estimate(F.hll_union_agg("recipients_sketch", True)).alias("approx_recipients"))


def response_time_quantiles(events: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of non-negative response times
    per campaign and stage, with the exact number of values."""
    value = F.when(F.col("user_response_time") >= 0, F.col("user_response_time"))
    q = F.percentile_approx(value, [0.5, 0.9], QUANTILE_ACCURACY)
    return (events.where(F.col("event_type").isin(*STAGES))
            .groupBy("campaign_id", F.col("event_type").alias("stage"))
            .agg(F.count(value).alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select("campaign_id", "stage", "n",
                    F.col("_q")[0].cast("int").alias("p50_seconds"),
                    F.col("_q")[1].cast("int").alias("p90_seconds")))


def sampled_open_rate(events: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each team's open rate estimated from a Bernoulli sample of open-stage
    rows (each row kept independently with probability `fraction`). Rows are
    sampled in the scan's stage, before any shuffle, so only sampled rows are
    aggregated and exchanged."""
    opens = (events.where((F.col("event_type") == "open") & F.col("event_status").isNotNull())
             .select(team_name().alias("team"), "event_status"))
    sample = opens.sample(withReplacement=False, fraction=fraction, seed=seed)
    return (sample.groupBy("team")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 F.avg((F.col("event_status") == 1).cast("double")).alias("estimated_open_rate")))
