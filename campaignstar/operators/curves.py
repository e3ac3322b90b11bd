"""How soon recipients open a message: Kaplan-Meier curves for each device.

A message sent yesterday may still be opened, so dividing opens by messages
makes slow devices look worse than they are. The curve asks at each moment how
many of the messages that were still waiting got opened just then, and
multiplies the shares that stayed unopened. Messages whose log ends before
they are opened count as long as they are seen waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import MICROS_PER_HOUR, folded
from campaignstar.operators.users import user_current_snapshot
from campaignstar.sources.storage import store

MICROS_PER_MINUTE = MICROS_PER_HOUR // 60


def message_waits(messages: DataFrame) -> DataFrame:
    """(user_id, wait, opened) of every message with a known send time: the
    microseconds until it was first opened, or until the log ends. Messages
    opened at an unknown time are left out."""
    sent, opened = F.col("event_type") == "sent", F.col("event_type") == "open"
    end = messages.agg(F.max(F.unix_micros("event_time"))).first()[0]
    times = messages.groupBy("message_id", "campaign_id", "user_id").agg(
        F.min(F.when(sent, F.unix_micros("event_time"))).alias("sent_at"),
        F.min(F.when(opened, F.unix_micros("event_time"))).alias("opened_at"),
        F.max(F.coalesce(opened, F.lit(False))).alias("opened"))
    wait = F.greatest(F.coalesce("opened_at", F.lit(end)) - F.col("sent_at"), F.lit(0))
    return (times.where("sent_at is not null and (opened_at is not null or not opened)")
            .select("user_id", wait.alias("wait"), F.col("opened").cast("long").alias("opened")))


def time_to_open_curves(messages: DataFrame, users: DataFrame, hours: int = 168) -> DataFrame:
    """For each device and full hour: the share of messages opened by then, and
    the number still waiting.

    Waits are counted exactly, to the microsecond. Running totals are taken
    over minutes first and then within each minute, so the messages of a very
    common device are spread over many tasks.
    """
    devices = store(user_current_snapshot(users).select("user_id", folded("user_device_type").alias("device")), "devices")
    waits = store(message_waits(messages), "message-waits").join(devices, "user_id", "left")
    beyond = hours * 60 + 1
    minute = F.greatest(F.expr(f"(wait + {MICROS_PER_MINUTE - 1}) div {MICROS_PER_MINUTE}"), F.lit(1))
    counts = store(waits.select("device", F.least(minute, F.lit(beyond)).alias("minute"), "wait", "opened")
                   .withColumn("wait", F.when(F.col("minute") < beyond, F.col("wait")))
                   .groupBy("device", "minute", "wait").agg(F.count("*").alias("n"), F.sum("opened").alias("opened")), "waits")
    after = Window.partitionBy("device").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = store(counts.groupBy("device", "minute").agg(F.sum("n").alias("n"))
                    .withColumn("later", F.coalesce(F.sum("n").over(after), F.lit(0))), "waits-by-minute").alias("m")
    longer = Window.partitionBy("c.device", "c.minute").orderBy(F.desc("c.wait")).rowsBetween(Window.unboundedPreceding, 0)
    same_minute = F.col("c.device").eqNullSafe(F.col("m.device")) & (F.col("c.minute") == F.col("m.minute"))
    still = F.col("m.later") + F.sum("c.n").over(longer)
    by_hour = (counts.where(F.col("minute") < beyond).alias("c").join(minutes, same_minute)
               .select(F.col("c.device").alias("device"), F.expr("(c.minute + 59) div 60").cast("int").alias("hours"), F.col("c.n").alias("n"),
                       (1 - F.col("c.opened") / still).alias("unopened"))
               .groupBy("device", "hours").agg(F.product("unopened").alias("unopened"), F.sum("n").alias("n")))
    grid = (minutes.groupBy("device").agg(F.sum("n").alias("total"))
            .select("device", "total", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("hours")).alias("g"))
    so_far = Window.partitionBy("g.device").orderBy("g.hours").rowsBetween(Window.unboundedPreceding, 0)
    same_hour = F.col("g.device").eqNullSafe(F.col("h.device")) & (F.col("g.hours") == F.col("h.hours"))
    return grid.join(by_hour.alias("h"), same_hour, "left").select(
        F.col("g.device").alias("device"), F.col("g.hours").alias("hours"),
        (1 - F.product(F.coalesce("unopened", F.lit(1.0))).over(so_far)).alias("share_opened"),
        (F.col("total") - F.coalesce(F.sum("h.n").over(so_far), F.lit(0))).alias("waiting"))
