"""Campaigns whose audiences together reach the most people.

Taking the campaign that adds most new people, again and again, comes close to
the best choice. A sketch of a few kilobytes stands for each audience; sketches
can be united, so every step reads one row per campaign instead of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.sources.storage import store

SKETCH_BITS = 15  # log2 of the sketch's slots: unions are off by about 0.6 %


def widest_reach_campaigns(events: DataFrame, most: int = 20) -> DataFrame:
    """(position, campaign_id, people_reached): up to `most` campaigns, each
    adding about as many new people as any other could, and the exact number of
    people that the first ones reach together."""
    spark = events.sparkSession
    sent = events.where((F.col("event_type") == "sent") & (F.col("event_status") == 1)).select("campaign_id", "user_id")
    audiences = store(sent.groupBy("campaign_id").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("people")), "audiences")
    chosen, reached = [], None
    while len(chosen) < most:
        union = F.col("people") if reached is None else F.hll_union("people", F.lit(reached))
        best = (audiences.where(~F.col("campaign_id").isin(chosen)).select("campaign_id", union.alias("people"))
                .orderBy(F.desc(F.hll_sketch_estimate("people")), "campaign_id").first())
        if best is None:
            break
        chosen.append(best["campaign_id"])
        reached = bytes(best["people"])
    order = spark.createDataFrame(list(enumerate(chosen, 1)), "position int, campaign_id long")
    first = (sent.join(F.broadcast(order), "campaign_id").groupBy("user_id").agg(F.min("position").alias("position"))
             .groupBy("position").agg(F.count("*").alias("added")))
    so_far = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)  # at most `most` rows
    return order.join(first, "position", "left").select(
        "position", "campaign_id", F.sum(F.coalesce("added", F.lit(0))).over(so_far).alias("people_reached"))
