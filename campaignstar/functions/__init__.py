"""Reusable column expressions (built-in Spark functions only)."""

from campaignstar.functions.columns import (
    dash_key,
    hours_since_midnight_utc,
    month_start,
    ratio,
    sorted_codes,
    state_label,
    team_name,
    team_place,
    utc_date,
    week_start,
    whole_percent,
)

__all__ = [
    "dash_key",
    "hours_since_midnight_utc",
    "month_start",
    "ratio",
    "sorted_codes",
    "state_label",
    "team_name",
    "team_place",
    "utc_date",
    "week_start",
    "whole_percent",
]
