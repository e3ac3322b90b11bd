"""Paths that many recipients take through the teams' mails.

A path is a sequence of steps in order of time, with anything in between.
Frequent paths grow one step at a time: a recipient follows a longer path if
the next step comes after the earliest moment at which the shorter one was
complete. That moment is all that has to be kept for each recipient and path,
and only paths that enough recipients follow are carried on. Steps and paths
are numbered, so a recipient's rows hold no text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.schemas import STAGES
from campaignstar.session import unsorted_tasks
from campaignstar.sources.storage import store


def recipient_steps(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(user_id, step, at): stage and team of each dated log row."""
    teams = campaigns.select("campaign_id", "digital_marketing_team").where("digital_marketing_team is not null").distinct()
    return (messages.where(F.col("event_type").isin(*STAGES) & F.col("event_time").isNotNull()).join(teams, "campaign_id")
            .select("user_id", F.concat_ws(" ", "event_type", "digital_marketing_team").alias("step"), F.col("event_time").alias("at")))


def recipient_paths(messages: DataFrame, campaigns: DataFrame, least_share: float = 0.1) -> DataFrame:
    """(path, recipients, left_after): every path that at least `least_share`
    of all recipients follow, how many do, and how many of them unsubscribed
    from any team after it."""
    people = messages.select("user_id").distinct().count()
    named = store(recipient_steps(messages, campaigns).distinct(), "recipient-steps")
    left = store(named.where(F.col("step").startswith("unsubscribe ")).groupBy("user_id").agg(F.max("at").alias("left_at")), "leavers")
    names = store(named.select(F.col("step").alias("name")).distinct().withColumn("step", F.monotonically_increasing_id()), "step-names")
    previous = F.lag("at").over(Window.partitionBy("user_id", "step").orderBy("at"))
    steps = store(named.withColumnRenamed("step", "name").join(names, "name").join(left, "user_id", "left")
                  .select("user_id", "step", "at", previous.alias("previous_at"), "left_at"), "numbered-steps")
    # Every path is a shorter one, `start`, and a last step. The empty path has number -1.
    starts = steps.sparkSession.createDataFrame([(-1, [])], "start long, begins array<string>")
    followed = steps.where("previous_at is null").select("user_id", F.lit(-1).cast("long").alias("start"), "step", "at", "left_at")
    levels = []
    while True:
        with unsorted_tasks(steps.sparkSession):  # there are far more paths than steps to join them to
            followed = store(followed, "followed-paths")
        frequent = (followed.groupBy("start", "step")
                    .agg(F.count("*").alias("recipients"), F.count(F.when(F.col("left_at") > F.col("at"), 1)).alias("left_after"))
                    .where(F.col("recipients") >= least_share * people))
        frequent = store(frequent.join(starts, "start").join(names, "step")
                         .withColumns({"path": F.concat("begins", F.array("name")), "number": F.monotonically_increasing_id()})
                         .select("number", "start", "step", "path", "recipients", "left_after"), "frequent-paths")
        levels.append(frequent.select("path", "recipients", "left_after"))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        if len(levels) == 1:  # a longer path has frequent steps only
            steps = store(steps.join(frequent.select("step"), "step", "left_semi"), "frequent-steps")
        starts = frequent.select(F.col("number").alias("start"), F.col("path").alias("begins"))
        reached = (followed.join(frequent.select("start", "step", "number"), ["start", "step"])
                   .select("user_id", F.col("number").alias("start"), F.col("at").alias("since")))
        # Of a recipient's equal steps after `since`, the first is the one whose previous one isn't after it.
        # So a join finds it, and no grouping has to hold all matching steps.
        first_after = (F.col("at") > F.col("since")) & (F.col("previous_at").isNull() | (F.col("previous_at") <= F.col("since")))
        followed = reached.join(steps, "user_id").where(first_after).select("user_id", "start", "step", "at", "left_at")
