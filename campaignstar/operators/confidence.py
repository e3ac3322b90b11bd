"""Open goals judged fairly when few mails were sent.

Three opens of ten mails say little about a campaign. Its rate is therefore
drawn towards those of all campaigns, the more so the fewer mails it sent: the
true rates are taken to follow a beta distribution, which is fitted to all
campaigns at once by maximum likelihood.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignstar.sources.storage import store

# Range of the search: logarithms of alpha / beta and of alpha + beta.
ODDS_RANGE, SIZE_RANGE = (-40.0, 40.0), (-25.0, 40.0)
STEPS = 4  # grid points on either side of the best one
CLOSE_ENOUGH = 0.001


def log_rising(x: str, n: str) -> str:
    """SQL for ln(gamma(x + n) / gamma(x)), exact to rounding also where x is
    tiny or vast: Stirling's series eight places further on, less the eight
    factors in between."""
    y, z = f"({x} + 8)", f"({x} + 8 + {n})"
    factors = " - ".join(f"log1p({n} / ({x} + {i}))" for i in range(8))
    return (f"(({y} - 0.5D) * log1p({n} / {y}) + {n} * ln({z}) - {n} + (1 / {z} - 1 / {y}) / 12"
            f" - (power({z}, -3) - power({y}, -3)) / 360 - {factors})")


def fit_beta(counts: DataFrame) -> tuple[float, float]:
    """alpha and beta of the campaigns' open rates, from rows (attempts, opens,
    n) with n campaigns each. Without rows, (1, 1).

    A grid of candidates is scored in one pass over the rows and then drawn
    together around the best, until its neighbours are as good. Only the
    candidates' scores reach the caller.
    """
    def score(odds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        points = [(float(e / (1 + math.exp(-o))), float(e / (1 + math.exp(o)))) for o in odds for e in np.exp(sizes)]
        candidates = ", ".join(f"struct({i} as i, {a!r}D as a, {b!r}D as b)" for i, (a, b) in enumerate(points))
        rows = counts.select("attempts", "opens", "n", F.expr(f"inline(array({candidates}))"))
        fit = f"{log_rising('a', 'opens')} + {log_rising('b', '(attempts - opens)')} - {log_rising('(a + b)', 'attempts')}"
        found = {r["i"]: r["fit"] for r in rows.groupBy("i").agg(F.expr(f"sum(n * ({fit}))").alias("fit")).collect()}
        return np.array([found[i] for i in range(len(points))]).reshape(len(odds), len(sizes))

    if counts.isEmpty():
        return 1.0, 1.0
    middle, reach = [0.0, 5.0], [40.0, 35.0]
    for _ in range(80):
        odds, sizes = (np.clip(np.linspace(m - r, m + r, 2 * STEPS + 1), *limits)
                       for m, r, limits in zip(middle, reach, (ODDS_RANGE, SIZE_RANGE)))
        found = score(odds, sizes)
        at = np.unravel_index(found.argmax(), found.shape)
        around = found[max(0, at[0] - 1):at[0] + 2, max(0, at[1] - 1):at[1] + 2]
        middle = [float(odds[at[0]]), float(sizes[at[1]])]
        if found.max() - around.min() < CLOSE_ENOUGH:
            break
        # A best point at the grid's edge may have a better one beyond it.
        reach = [r if i in (0, 2 * STEPS) else r * 1.5 / STEPS for r, i in zip(reach, at)]
    size = math.exp(middle[1])
    return size / (1 + math.exp(-middle[0])), size / (1 + math.exp(middle[0]))


def chance_at_least(alpha: np.ndarray, beta: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Probability that a beta variable is at least `share`: the regularised
    incomplete beta function by its continued fraction."""
    alpha, beta, share = np.broadcast_arrays(*(np.asarray(x, float) for x in (alpha, beta, share)))
    swap = share < (alpha + 1) / (alpha + beta + 2)  # where the fraction of the lower part converges faster
    a, b = np.where(swap, alpha, beta), np.where(swap, beta, alpha)
    x, part = np.where(swap, share, 1 - share), np.zeros(len(a))
    for i in np.flatnonzero((share > 0) & (share < 1)):
        part[i] = _lower_part(a[i], b[i], x[i])
    return np.where(share <= 0, 1.0, np.where(share >= 1, 0.0, np.where(swap, 1 - part, part)))


def _lower_part(a: float, b: float, x: float) -> float:
    front = math.exp(a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)) / a
    least = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or least)
    value, m = d, 1
    while True:
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / ((1 + term * d) or least), (1 + term / c) or least
            value *= c * d
        if abs(c * d - 1) < 1e-12:
            return front * value
        m += 1


@F.pandas_udf(T.DoubleType())
def _goal_chance(alpha: pd.Series, beta: pd.Series, share: pd.Series) -> pd.Series:
    return pd.Series(chance_at_least(alpha, beta, share))


def open_goal_confidence(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each campaign with an open goal and any open attempt: its counts, the
    open rate to expect, and the chance that its true rate meets the goal."""
    opens = (events.where((F.col("event_type") == "open") & F.col("event_status").isin(0, 1))
             .groupBy("campaign_id").agg(F.count("*").alias("attempts"), F.sum("event_status").cast("long").alias("opens")))
    goals = campaigns.select("campaign_id", F.col("campaign_agenda_open").alias("goal_percent")).where("goal_percent is not null").distinct()
    judged = store(opens.join(goals, "campaign_id"), "campaign-opens")
    alpha, beta = fit_beta(store(judged.groupBy("attempts", "opens").agg(F.count("*").alias("n")), "open-counts"))
    a, b = F.lit(alpha) + F.col("opens"), F.lit(beta) + F.col("attempts") - F.col("opens")
    return judged.select("campaign_id", "attempts", "opens", "goal_percent", F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"),
                         (100 * a / (a + b)).alias("expected_percent"),
                         _goal_chance(a, b, F.col("goal_percent") / 100).alias("goal_chance"))
