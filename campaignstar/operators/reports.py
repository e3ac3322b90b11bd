"""Goal scorecard and audience breakdown reports.

The scorecard answers "which campaigns met their send, open, click and
unsubscribe goals?"; the breakdown shows, for campaigns that met their open
goal, where the open-stage audience sits by device and by state.

Plan shape: every stage figure comes from ONE conditional aggregation over the
event feed (instead of one grouped scan per stage), so the feed is scanned
once and partial aggregation happens map-side before the shuffle; a hot
campaign therefore costs no more than any other key. The breakdown is
pre-aggregated to (campaign, device, state) before it is pivoted, so the wide
pivot runs over a table the size of the report, not of the audience.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import dash_key, state_label, utc_date, whole_percent
from campaignstar.operators.users import current_users
from campaignstar.schemas import (
    BREAKDOWN_ATTRIBUTES,
    BREAKDOWN_COLUMNS,
    CAMPAIGN_ATTRIBUTES,
    DEVICE_COLUMNS,
    SCORECARD_COLUMNS,
    STAGE_GOAL_OPERATORS,
    STAGES,
    STATE_COLUMNS,
)
from campaignstar.sources.storage import store

GROUP_KEY = ("campaign_id", "course_campaign_name")

# The legacy stage wiring some existing reports still use: click figures read
# the open-stage events and unsubscribe figures read the sent-stage events.
LEGACY_STAGE_SOURCES = {"click": "open", "unsubscribe": "sent"}


def stage_metrics(events: DataFrame) -> DataFrame:
    """Per (campaign_id, course_campaign_name, stage): successes (sum of
    event_status), attempts (non-NULL statuses) and the whole-number success
    rate. Rows whose event_type is not exactly a stage name are ignored."""
    staged = (events
              .where(F.col("event_type").isin(*STAGES))
              .select(*GROUP_KEY, F.col("event_type").alias("stage"), "event_status"))
    agg = staged.groupBy(*GROUP_KEY, "stage").agg(
        F.sum("event_status").cast("long").alias("successes"),
        F.count("event_status").alias("attempts"),
    )
    return agg.select(
        dash_key("campaign_id", "course_campaign_name").alias("campaign_results_key"),
        *GROUP_KEY,
        "stage",
        "successes",
        "attempts",
        whole_percent("successes", "attempts").alias("rate_percent"),
    )


def _stage_aggregates(events: DataFrame, stages, extra_keys=()) -> DataFrame:
    """One row per (campaign_id, course_campaign_name, *extra_keys) with, for
    each stage, its status sum, non-NULL status count and row count."""
    et = F.col("event_type")
    aggs = []
    for s in stages:
        in_stage = et == F.lit(s)
        aggs += [
            F.sum(F.when(in_stage, F.col("event_status"))).cast("long").alias(f"_sum_{s}"),
            F.count(F.when(in_stage, F.col("event_status"))).alias(f"_att_{s}"),
            F.count(F.when(in_stage, F.lit(1))).alias(f"_rows_{s}"),
        ]
    return (events
            .select(*GROUP_KEY, *extra_keys, "event_type", "event_status")
            .where(et.isin(*stages))
            .groupBy(*GROUP_KEY, *extra_keys)
            .agg(*aggs))


def _goal_flag(actual_percent, goal, op: str):
    cmp = {
        ">=": actual_percent >= goal,
        ">": actual_percent > goal,
        "<": actual_percent < goal,
    }[op]
    return F.coalesce(cmp, F.lit(False))


def stage_sources_for(stage_sources: dict[str, str] | None) -> dict[str, str]:
    return {s: (stage_sources or {}).get(s, s) for s in STAGES}


def scorecard_stage_aggregates(events: DataFrame, stage_sources: dict[str, str] | None = None) -> DataFrame:
    """The per-(campaign_id, course_campaign_name) stage aggregates the
    scorecard is computed from; also valid on a streaming DataFrame."""
    sources = stage_sources_for(stage_sources)
    return _stage_aggregates(events, [s for s in STAGES if s in set(sources.values())])


def scorecard_from_aggregates(metrics: DataFrame, campaigns: DataFrame,
                              stage_sources: dict[str, str] | None = None, keep=()) -> DataFrame:
    """Scorecard rows from stage aggregates: groups with a row in every stage
    they read, matched to the campaign table, with rates and goal flags."""
    sources = stage_sources_for(stage_sources)
    for s in [s for s in STAGES if s in set(sources.values())]:
        metrics = metrics.where(F.col(f"_rows_{s}") > 0)

    # Rows with the same campaign_id are copies, so the distinct rows are one
    # per campaign; the table is small and AQE broadcasts it at run time when
    # its measured size allows.
    details = campaigns.select(*CAMPAIGN_ATTRIBUTES, *[f"campaign_agenda_{s}" for s in STAGES]).distinct()
    joined = metrics.join(details, list(GROUP_KEY), "inner")

    out = [dash_key("campaign_id", "course_campaign_name").alias("campaign_results_key"),
           *CAMPAIGN_ATTRIBUTES]
    for s in STAGES:
        src = sources[s]
        pct = whole_percent(F.col(f"_sum_{src}"), F.col(f"_att_{src}"))
        goal = F.col(f"campaign_agenda_{s}")
        out += [
            goal.alias(f"campaign_agenda_{s}"),
            pct.alias(f"campaign_actual_{s}_percent"),
            F.col(f"_sum_{src}").alias(f"campaign_actual_{s}"),
            _goal_flag(pct, goal, STAGE_GOAL_OPERATORS[s]).alias(f"campaign_{s}_positive"),
        ]
    return joined.select(*keep, *out).select(*keep, *SCORECARD_COLUMNS)


def campaign_scorecard(events: DataFrame, campaigns: DataFrame,
                       stage_sources: dict[str, str] | None = None) -> DataFrame:
    """Per campaign, actual send, open, click and unsubscribe rates and counts
    compared with its goals.

    Events are grouped by (campaign_id, course_campaign_name); a group is kept
    when it has at least one row in every stage it reads and its pair matches
    a campaign_details row. Rates are the stage's successes over its own
    non-NULL statuses, rounded half away from zero. Goals are met with
    sent >= goal, open >= goal, click > goal and unsubscribe < goal; a NULL on
    either side means not met.

    `stage_sources` maps a reported stage to the stage whose events feed it;
    `LEGACY_STAGE_SOURCES` gives the legacy wiring (click from open events,
    unsubscribe from sent events).
    """
    metrics = scorecard_stage_aggregates(events, stage_sources)
    return scorecard_from_aggregates(metrics, campaigns, stage_sources)


def successful_campaigns(scorecard: DataFrame) -> DataFrame:
    """One row per campaign_id whose open goal was met, with the five
    campaign attributes the breakdown reports (a campaign listed twice in
    the scorecard still gives one row)."""
    return (scorecard.where(F.col("campaign_open_positive"))
            .select("campaign_id", *BREAKDOWN_ATTRIBUTES)
            .dropDuplicates(["campaign_id"]))


def successful_audience(scorecard: DataFrame, events: DataFrame, users: DataFrame,
                        successful: DataFrame | None = None, current: bool = False) -> DataFrame:
    """Open-stage event rows (any status, repeats kept) of campaigns that met
    their open goal, each paired with every current row of its recipient.

    The campaign filter is a semi-join against one row per campaign, so a
    scorecard holding a campaign twice never multiplies the audience. Both
    tables that events are joined to are stored first: adaptive execution can
    then split a campaign or recipient with very many events. `current` says
    that `users` is a stored table of current rows, which is joined as it is.
    """
    if successful is None:
        successful = store(successful_campaigns(scorecard), "successful-campaigns")
    opens = (events
             .where(F.col("event_type") == "open")
             .select("campaign_id", "user_id", "event_status", "campaign_date")
             .join(successful.select("campaign_id"), "campaign_id", "left_semi"))
    profile = ("user_id", "user_device_type", "user_state", "user_country", "user_timezone")
    recipients = users.select(*profile) if current else store(current_users(users).select(*profile), "current-users")
    return opens.join(recipients, "user_id", "inner").select(
        "campaign_id", "user_id", "event_status", "campaign_date",
        "user_device_type", "user_state", "user_country", "user_timezone")


def state_device_counts(audience: DataFrame) -> DataFrame:
    """Long-form audience counts per (campaign_id, user_device_type,
    state_label); values as written, NULL as its own value."""
    return (audience
            .select("campaign_id", "user_device_type", state_label("user_state").alias("state_label"))
            .groupBy("campaign_id", "user_device_type", "state_label")
            .agg(F.count(F.lit(1)).alias("audience_rows")))


def _pivot_counts(counts: DataFrame, device_values, state_values) -> DataFrame:
    """Pivot long-form counts into one column per listed device and state.
    Sums over no matching rows are NULL, so empty cells are NULL, not 0; a
    campaign whose values are all unlisted still gets its row."""
    aggs = [F.sum(F.when(F.col("user_device_type") == F.lit(d), F.col("audience_rows"))).alias(d)
            for d in device_values]
    aggs += [F.sum(F.when(F.col("state_label") == F.lit(s), F.col("audience_rows"))).alias(s)
             for s in state_values]
    return counts.groupBy("campaign_id").agg(*aggs)


def device_breakdown(audience: DataFrame, devices=DEVICE_COLUMNS) -> DataFrame:
    """Per campaign, audience rows per device type in fixed columns."""
    pivot = _pivot_counts(state_device_counts(audience), devices, ())
    return pivot.select("campaign_id", *devices)


def state_breakdown(audience: DataFrame, states=STATE_COLUMNS) -> DataFrame:
    """Per campaign, audience rows per state label in fixed columns."""
    pivot = _pivot_counts(state_device_counts(audience), (), states)
    return pivot.select("campaign_id", *states)


def audience_breakdown(scorecard: DataFrame, events: DataFrame, users: DataFrame,
                       devices=DEVICE_COLUMNS, states=STATE_COLUMNS, current: bool = False) -> DataFrame:
    """For campaigns that met their open goal: five campaign attributes, the
    device counts, campaign_id, then the state counts, as one wide row.
    `current` as in `successful_audience`."""
    attributes = store(successful_campaigns(scorecard), "successful-campaigns")
    audience = successful_audience(scorecard, events, users, attributes, current)
    pivot = _pivot_counts(state_device_counts(audience), devices, states)
    cols = BREAKDOWN_ATTRIBUTES + tuple(devices) + ("campaign_id",) + tuple(states)
    if tuple(devices) == DEVICE_COLUMNS and tuple(states) == STATE_COLUMNS:
        cols = BREAKDOWN_COLUMNS
    return attributes.join(pivot, "campaign_id", "inner").select(*cols)


# Reference SQL (DuckDB dialect) stating what the reports return; tests run it
# over the same Parquet tables registered as views under their own names.

STAGE_METRICS_SQL = """
SELECT CAST(campaign_id AS VARCHAR) || '-' || course_campaign_name AS campaign_results_key,
       campaign_id, course_campaign_name, event_type AS stage,
       CAST(sum(event_status) AS BIGINT) AS successes,
       count(event_status) AS attempts,
       CAST(round(sum(event_status) / count(event_status) * 100) AS BIGINT) AS rate_percent
FROM campaign_events
WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe')
GROUP BY ALL
"""


def _scorecard_sql(sources: dict[str, str]) -> str:
    used = [s for s in STAGES if s in set(sources.values())]
    aggs = ",\n".join(
        f"CAST(sum(CASE WHEN event_type = '{s}' THEN event_status END) AS BIGINT) AS sum_{s}, "
        f"count(CASE WHEN event_type = '{s}' THEN event_status END) AS att_{s}, "
        f"count(CASE WHEN event_type = '{s}' THEN 1 END) AS rows_{s}"
        for s in used)
    keep = " AND ".join(f"rows_{s} > 0" for s in used)
    ops = STAGE_GOAL_OPERATORS
    cols = []
    for s in STAGES:
        src = sources[s]
        pct = f"CAST(round(sum_{src} / att_{src} * 100) AS BIGINT)"
        cols.append(
            f"d.campaign_agenda_{s}, {pct} AS campaign_actual_{s}_percent, "
            f"sum_{src} AS campaign_actual_{s}, "
            f"coalesce({pct} {ops[s]} d.campaign_agenda_{s}, false) AS campaign_{s}_positive")
    return f"""
WITH m AS (
  SELECT campaign_id, course_campaign_name, {aggs}
  FROM campaign_events GROUP BY campaign_id, course_campaign_name
), d AS (SELECT DISTINCT * FROM campaign_details)
SELECT CAST(m.campaign_id AS VARCHAR) || '-' || m.course_campaign_name AS campaign_results_key,
       d.campaign_id, d.course_campaign_name, d.course_campaign_start_date,
       d.course_campaign_end_date, d.campaign_agenda, d.campaign_category,
       d.digital_marketing_team, d.marketing_product,
       {", ".join(cols)}
FROM m JOIN d ON m.campaign_id = d.campaign_id AND m.course_campaign_name = d.course_campaign_name
WHERE {keep}
"""


CAMPAIGN_SCORECARD_SQL = _scorecard_sql({s: s for s in STAGES})
LEGACY_SCORECARD_SQL = _scorecard_sql({s: LEGACY_STAGE_SOURCES.get(s, s) for s in STAGES})

CURRENT_USERS_SQL = """
SELECT DISTINCT u.* FROM user_details u
JOIN (SELECT user_id, max(feed_date) AS feed_date FROM user_details GROUP BY user_id) l
  ON u.user_id = l.user_id AND u.feed_date = l.feed_date
"""

SUCCESSFUL_AUDIENCE_SQL = f"""
WITH sc AS ({CAMPAIGN_SCORECARD_SQL}),
cu AS ({CURRENT_USERS_SQL})
SELECT e.campaign_id, e.user_id, e.event_status, e.campaign_date,
       cu.user_device_type, cu.user_state, cu.user_country, cu.user_timezone
FROM campaign_events e JOIN cu ON e.user_id = cu.user_id
WHERE e.event_type = 'open'
  AND e.campaign_id IN (SELECT campaign_id FROM sc WHERE campaign_open_positive)
"""

STATE_DEVICE_COUNTS_SQL = f"""
SELECT campaign_id, user_device_type, replace(user_state, ' ', '_') AS state_label,
       count(*) AS audience_rows
FROM ({SUCCESSFUL_AUDIENCE_SQL}) a GROUP BY ALL
"""


def _pivot_sql(devices, states) -> str:
    cells = [f"CAST(sum(CASE WHEN user_device_type = '{d}' THEN 1 END) AS BIGINT) AS {d}" for d in devices]
    cells += [f"CAST(sum(CASE WHEN replace(user_state, ' ', '_') = '{s}' THEN 1 END) AS BIGINT) AS {s}"
              for s in states]
    return f"SELECT campaign_id, {', '.join(cells)} FROM ({SUCCESSFUL_AUDIENCE_SQL}) a GROUP BY campaign_id"


DEVICE_BREAKDOWN_SQL = _pivot_sql(DEVICE_COLUMNS, ())
STATE_BREAKDOWN_SQL = _pivot_sql((), STATE_COLUMNS)
AUDIENCE_BREAKDOWN_SQL = f"""
WITH sc AS ({CAMPAIGN_SCORECARD_SQL}), p AS ({_pivot_sql(DEVICE_COLUMNS, STATE_COLUMNS)})
SELECT sc.course_campaign_name, sc.campaign_agenda, sc.campaign_category,
       sc.digital_marketing_team, sc.marketing_product,
       {", ".join("p." + d for d in DEVICE_COLUMNS)}, p.campaign_id,
       {", ".join("p." + s for s in STATE_COLUMNS)}
FROM sc JOIN p ON sc.campaign_id = p.campaign_id
WHERE sc.campaign_open_positive
"""


def scorecard_timeline(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The goal scorecard as of the end of each event delivery (UTC date of
    arrival) in which a campaign received events: cumulative stage figures up
    to that delivery, rates and goal flags exactly as in the scorecard.

    Stage aggregates are computed per (campaign, name, delivery) in one
    map-side aggregation; the running totals are a window over a campaign's
    delivery days only.
    """
    daily = _stage_aggregates(events.withColumn("as_of", utc_date("received_at")), STAGES, ("as_of",))
    running = (Window.partitionBy(*GROUP_KEY).orderBy("as_of")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select(*GROUP_KEY, "as_of", *[
        F.sum(c).over(running).cast("long").alias(c) for c in daily.columns if c.startswith("_")])
    card = scorecard_from_aggregates(totals, campaigns, keep=("as_of",))
    return card.select("as_of", *SCORECARD_COLUMNS)


SCORECARD_TIMELINE_SQL = f"""
WITH d AS (
  SELECT campaign_id, course_campaign_name,
         DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS as_of,
         {", ".join(
             f"sum(CASE WHEN event_type = '{s}' THEN event_status END) AS ds_{s}, "
             f"count(CASE WHEN event_type = '{s}' THEN event_status END) AS da_{s}, "
             f"count(CASE WHEN event_type = '{s}' THEN 1 END) AS dr_{s}" for s in STAGES)}
  FROM campaign_events WHERE event_type IN ('sent', 'open', 'click', 'unsubscribe') GROUP BY 1, 2, 3),
m AS (
  SELECT campaign_id, course_campaign_name, as_of,
         {", ".join(
             f"CAST(sum(ds_{s}) OVER w AS BIGINT) AS sum_{s}, CAST(sum(da_{s}) OVER w AS BIGINT) AS att_{s}, "
             f"CAST(sum(dr_{s}) OVER w AS BIGINT) AS rows_{s}" for s in STAGES)}
  FROM d WINDOW w AS (PARTITION BY campaign_id, course_campaign_name ORDER BY as_of
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT DISTINCT * FROM campaign_details)
SELECT m.as_of, CAST(m.campaign_id AS VARCHAR) || '-' || m.course_campaign_name AS campaign_results_key,
       c.campaign_id, c.course_campaign_name, c.course_campaign_start_date, c.course_campaign_end_date,
       c.campaign_agenda, c.campaign_category, c.digital_marketing_team, c.marketing_product,
       {", ".join(
           f"c.campaign_agenda_{s}, CAST(round(sum_{s} / att_{s} * 100) AS BIGINT) AS campaign_actual_{s}_percent, "
           f"sum_{s} AS campaign_actual_{s}, coalesce(CAST(round(sum_{s} / att_{s} * 100) AS BIGINT) "
           f"{STAGE_GOAL_OPERATORS[s]} c.campaign_agenda_{s}, false) AS campaign_{s}_positive" for s in STAGES)}
FROM m JOIN c ON m.campaign_id = c.campaign_id AND m.course_campaign_name = c.course_campaign_name
WHERE rows_sent > 0 AND rows_open > 0 AND rows_click > 0 AND rows_unsubscribe > 0
"""
