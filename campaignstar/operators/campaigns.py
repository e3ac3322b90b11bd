"""Checks on the campaign table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def campaign_name_collisions(campaigns: DataFrame) -> DataFrame:
    """Campaign names carried by at least two distinct campaign ids; such a
    name must never be used alone as a key."""
    pairs = campaigns.select("course_campaign_name", "campaign_id").distinct()
    return (pairs.where(F.col("course_campaign_name").isNotNull())
            .groupBy("course_campaign_name")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 F.array_sort(F.collect_list("campaign_id")).alias("campaign_ids"))
            .where(F.col("campaigns") >= 2))


CAMPAIGN_NAME_COLLISIONS_SQL = """
SELECT course_campaign_name, count(*) AS campaigns, list_sort(list(campaign_id)) AS campaign_ids
FROM (SELECT DISTINCT course_campaign_name, campaign_id FROM campaign_details
      WHERE course_campaign_name IS NOT NULL)
GROUP BY course_campaign_name HAVING count(*) >= 2
"""
