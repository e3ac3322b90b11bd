"""Days on which a team's rates moved to a new level.

Each team and stage is a series of daily counts. The series is cut into
periods so that their rates explain the counts best, with a price on every
cut; the best of all possible cuts is found by dynamic programming.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.functions.columns import team_name
from campaignstar.schemas import STAGES

SCHEMA = "team string, stage string, first_date date, last_date date, attempts bigint, successes bigint, rate double"


def period_starts(attempts: np.ndarray, successes: np.ndarray, cost: float) -> list[int]:
    """First day of each period of the best split. A period scores the
    logarithm of its days' likelihood at their common rate, less `cost` unless
    it is the first."""
    tried, won = (np.concatenate([[0.0], np.cumsum(x)]) for x in (attempts, successes))
    best, cut = np.zeros(len(tried)), np.zeros(len(tried), int)
    for end in range(1, len(tried)):
        a, s = tried[end] - tried[:end], won[end] - won[:end]
        score = sum(part * np.log(np.where(part > 0, part / a, 1)) for part in (s, a - s))
        score += best[:end] - cost * (np.arange(end) > 0)
        cut[end] = score.argmax()
        best[end] = score[cut[end]]
    starts, at = [], len(attempts)
    while at:
        at = int(cut[at])
        starts.append(at)
    return starts[::-1]


def stage_rate_breaks(events: DataFrame, cost: float = 10.0) -> DataFrame:
    """Periods of steady success rate per team and stage. A higher `cost` finds
    fewer breaks; 10 asks a break to make its series e^10 times as likely.

    Events are counted per day first, so a series is as long as its calendar,
    however many events there are.
    """
    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = period_starts(days.attempts.to_numpy(float), days.successes.to_numpy(float), cost)
        number = np.searchsorted(starts, days.index, side="right")
        found = days.groupby(number).agg(first_date=("day", "first"), last_date=("day", "last"), attempts=("attempts", "sum"),
                                         successes=("successes", "sum"))
        found.insert(0, "stage", days.stage[0])
        found.insert(0, "team", days.team[0])
        return found.assign(rate=found.successes / found.attempts)

    daily = (events.where(F.col("event_type").isin(*STAGES) & F.col("event_status").isin(0, 1) & F.col("campaign_date").isNotNull())
             .groupBy(team_name().alias("team"), F.col("event_type").alias("stage"), F.col("campaign_date").alias("day"))
             .agg(F.count("*").alias("attempts"), F.sum("event_status").cast("long").alias("successes")))
    return daily.groupBy("team", "stage").applyInPandas(periods, SCHEMA)
