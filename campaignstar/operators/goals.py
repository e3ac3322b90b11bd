"""Summaries over the goal scorecard (one row per campaign, so small)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import ratio
from campaignstar.schemas import STAGES


def _met(stage: str):
    return F.count(F.when(F.col(f"campaign_{stage}_positive"), F.lit(1)))


def team_goal_summary(scorecard: DataFrame) -> DataFrame:
    """Per marketing team, scorecard campaigns meeting each goal and all four."""
    all_met = F.col("campaign_sent_positive")
    for s in STAGES[1:]:
        all_met = all_met & F.col(f"campaign_{s}_positive")
    return scorecard.groupBy("digital_marketing_team").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[_met(s).alias(f"{s}_met") for s in STAGES],
        F.count(F.when(all_met, F.lit(1))).alias("all_met"))


def agenda_goal_summary(scorecard: DataFrame) -> DataFrame:
    """Share of campaigns meeting their open and click goals per agenda and category."""
    agg = scorecard.groupBy("campaign_agenda", "campaign_category").agg(
        F.count(F.lit(1)).alias("campaigns"),
        _met("open").alias("_open"),
        _met("click").alias("_click"),
        F.avg("campaign_actual_open_percent").cast("double").alias("avg_open_percent"))
    return agg.select(
        "campaign_agenda", "campaign_category", "campaigns",
        ratio("_open", "campaigns").alias("open_met_share"),
        ratio("_click", "campaigns").alias("click_met_share"),
        "avg_open_percent")


def top_campaigns_per_team(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The k best campaigns of each team by actual open rate."""
    order = Window.partitionBy("digital_marketing_team").orderBy(
        F.col("campaign_actual_open_percent").desc(), F.col("campaign_actual_open").desc(),
        F.col("campaign_id").asc(), F.col("course_campaign_name").asc())
    return (scorecard.where(F.col("campaign_actual_open_percent").isNotNull())
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("digital_marketing_team", "rank", "campaign_id", "course_campaign_name",
                    "campaign_actual_open_percent", "campaign_actual_open"))


def campaign_goal_gap(scorecard: DataFrame) -> DataFrame:
    """Per scorecard row, actual rate minus goal per stage, and goals met."""
    met = sum(F.col(f"campaign_{s}_positive").cast("int") for s in STAGES)
    return scorecard.select(
        "campaign_id", "course_campaign_name",
        *[(F.col(f"campaign_actual_{s}_percent") - F.col(f"campaign_agenda_{s}")).cast("long")
          .alias(f"{s}_gap") for s in STAGES],
        met.cast("int").alias("goals_met"))


def _over_scorecard(select: str) -> str:
    from campaignstar.operators.reports import CAMPAIGN_SCORECARD_SQL

    return f"WITH sc AS ({CAMPAIGN_SCORECARD_SQL}) {select}"


TEAM_GOAL_SUMMARY_SQL = _over_scorecard("""
SELECT digital_marketing_team, count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_sent_positive) AS sent_met,
       count(*) FILTER (WHERE campaign_open_positive) AS open_met,
       count(*) FILTER (WHERE campaign_click_positive) AS click_met,
       count(*) FILTER (WHERE campaign_unsubscribe_positive) AS unsubscribe_met,
       count(*) FILTER (WHERE campaign_sent_positive AND campaign_open_positive AND campaign_click_positive
                        AND campaign_unsubscribe_positive) AS all_met
FROM sc GROUP BY 1
""")

AGENDA_GOAL_SUMMARY_SQL = _over_scorecard("""
SELECT campaign_agenda, campaign_category, count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_open_positive) / count(*) AS open_met_share,
       count(*) FILTER (WHERE campaign_click_positive) / count(*) AS click_met_share,
       avg(campaign_actual_open_percent) AS avg_open_percent
FROM sc GROUP BY 1, 2
""")

TOP_CAMPAIGNS_PER_TEAM_SQL = _over_scorecard("""
SELECT digital_marketing_team, CAST(rank AS INTEGER) AS rank, campaign_id, course_campaign_name,
       campaign_actual_open_percent, campaign_actual_open
FROM (SELECT *, row_number() OVER (PARTITION BY digital_marketing_team ORDER BY
        campaign_actual_open_percent DESC, campaign_actual_open DESC, campaign_id, course_campaign_name) AS rank
      FROM sc WHERE campaign_actual_open_percent IS NOT NULL)
WHERE rank <= 3
""")

CAMPAIGN_GOAL_GAP_SQL = _over_scorecard("""
SELECT campaign_id, course_campaign_name,
       campaign_actual_sent_percent - campaign_agenda_sent AS sent_gap,
       campaign_actual_open_percent - campaign_agenda_open AS open_gap,
       campaign_actual_click_percent - campaign_agenda_click AS click_gap,
       campaign_actual_unsubscribe_percent - campaign_agenda_unsubscribe AS unsubscribe_gap,
       CAST(campaign_sent_positive AS INTEGER) + CAST(campaign_open_positive AS INTEGER)
         + CAST(campaign_click_positive AS INTEGER) + CAST(campaign_unsubscribe_positive AS INTEGER) AS goals_met
FROM sc
""")


def monthly_goal_attainment(scorecard: DataFrame) -> DataFrame:
    """Per month of campaign start: scorecard campaigns and the share meeting
    each goal, to follow attainment over time."""
    month = F.trunc("course_campaign_start_date", "month").alias("start_month")
    agg = scorecard.groupBy(month).agg(
        F.count(F.lit(1)).alias("campaigns"), *[_met(s).alias(f"_{s}") for s in STAGES])
    return agg.select("start_month", "campaigns",
                      *[ratio(f"_{s}", "campaigns").alias(f"{s}_met_share") for s in STAGES])


MONTHLY_GOAL_ATTAINMENT_SQL = _over_scorecard("""
SELECT CAST(date_trunc('month', course_campaign_start_date) AS DATE) AS start_month, count(*) AS campaigns,
       count(*) FILTER (WHERE campaign_sent_positive) / count(*) AS sent_met_share,
       count(*) FILTER (WHERE campaign_open_positive) / count(*) AS open_met_share,
       count(*) FILTER (WHERE campaign_click_positive) / count(*) AS click_met_share,
       count(*) FILTER (WHERE campaign_unsubscribe_positive) / count(*) AS unsubscribe_met_share
FROM sc GROUP BY 1
""")
