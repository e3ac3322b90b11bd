"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_percent(successes, attempts) -> Column:
    """(successes / attempts) * 100 in double precision, rounded half away
    from zero to a whole number; NULL when attempts is 0 or NULL."""
    share = F.try_divide(col(successes).cast("double"), col(attempts).cast("double"))
    return F.round(share * F.lit(100.0)).cast("long")


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the divisor is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def dash_key(*parts) -> Column:
    """`a-b` key; NULL as soon as any part is NULL."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(col(p).cast("string"))
    return F.concat(*pieces)


def team_name(team="digital_marketing_team") -> Column:
    """The conformed marketing-team name: the raw name upper-cased."""
    return F.upper(col(team))


def team_place(team="digital_marketing_team") -> Column:
    """Second `_`-separated token of a team name, upper-cased; NULL when the
    name has no `_`."""
    return F.upper(F.get(F.split(col(team), "_"), F.lit(1)))


def state_label(state="user_state") -> Column:
    """State as used in report column names: every space replaced by `_`."""
    return F.replace(col(state), F.lit(" "), F.lit("_"))


def folded(text) -> Column:
    """A text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(col(text), r"(?U)^\s+|\s+$", ""))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_since_midnight_utc(ts, day) -> Column:
    """Hours from midnight UTC at the start of `day` to timestamp `ts`."""
    day_micros = F.unix_date(col(day)).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(col(ts)) - day_micros).cast("double") / F.lit(float(MICROS_PER_HOUR))


def week_start(day) -> Column:
    """The Monday on or before a date."""
    return F.trunc(col(day), "week")


def month_start(day) -> Column:
    return F.trunc(col(day), "month")


def sorted_codes(*conditions: tuple[str, Column]) -> Column:
    """Array of the codes whose condition holds, in ascending order, each once.
    A NULL condition counts as false."""
    codes = sorted(conditions, key=lambda c: c[0])
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in codes])
    return F.filter(arr, lambda x: x.isNotNull())
