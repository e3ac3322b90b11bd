"""Every query with a reference SQL statement returns exactly the rows of
that statement run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

import compare
from campaignstar.operators import campaigns, dimensions, engagement, facts, goals, quality, recipients, reports, users
from campaignstar.plans import batch, catalog, incremental, refresh
from campaignstar.streaming import events as streams
from campaignstar.streaming import messages

CHECKED = [
    (catalog.campaign_scorecard, reports.CAMPAIGN_SCORECARD_SQL),
    (catalog.scorecard_legacy_wiring, reports.LEGACY_SCORECARD_SQL),
    (catalog.stage_metrics, reports.STAGE_METRICS_SQL),
    (catalog.successful_audience, reports.SUCCESSFUL_AUDIENCE_SQL),
    (catalog.state_device_counts, reports.STATE_DEVICE_COUNTS_SQL),
    (catalog.device_breakdown, reports.DEVICE_BREAKDOWN_SQL),
    (catalog.state_breakdown, reports.STATE_BREAKDOWN_SQL),
    (catalog.audience_breakdown, reports.AUDIENCE_BREAKDOWN_SQL),
    (catalog.device_dimension, dimensions.DEVICE_DIMENSION_SQL),
    (catalog.country_dimension, dimensions.COUNTRY_DIMENSION_SQL),
    (catalog.user_dimension, dimensions.USER_DIMENSION_SQL),
    (catalog.team_dimension, dimensions.TEAM_DIMENSION_SQL),
    (catalog.event_type_dimension, dimensions.EVENT_TYPE_DIMENSION_SQL),
    (catalog.campaign_dimension, dimensions.CAMPAIGN_DIMENSION_SQL),
    (catalog.event_frequency, facts.EVENT_FREQUENCY_SQL),
    (catalog.user_key_lookup, facts.USER_KEY_LOOKUP_SQL),
    (catalog.user_current_snapshot, users.CURRENT_SNAPSHOT_SQL),
    (catalog.user_history_versions, users.USER_HISTORY_VERSIONS_SQL),
    (catalog.user_delivery_diff, users.USER_DELIVERY_DIFF_SQL),
    (catalog.email_shared_by_users, users.EMAIL_SHARED_SQL),
    (catalog.funnel_order_violations, engagement.FUNNEL_ORDER_VIOLATIONS_SQL),
    (catalog.campaign_reach, engagement.CAMPAIGN_REACH_SQL),
    (catalog.campaign_funnel, engagement.CAMPAIGN_FUNNEL_SQL),
    (catalog.audience_overlap, engagement.AUDIENCE_OVERLAP_SQL),
    (catalog.weekly_team_open_trend, engagement.WEEKLY_TEAM_OPEN_TREND_SQL),
    (catalog.cumulative_daily_sends, engagement.CUMULATIVE_DAILY_SENDS_SQL),
    (catalog.unsubscribe_after_open, engagement.UNSUBSCRIBE_AFTER_OPEN_SQL),
    (catalog.repeat_recipients, engagement.REPEAT_RECIPIENTS_SQL),
    (catalog.daily_stage_trend, engagement.DAILY_STAGE_TREND_SQL),
    (catalog.product_stage_rates, engagement.PRODUCT_STAGE_RATES_SQL),
    (catalog.team_product_rollup, engagement.TEAM_PRODUCT_ROLLUP_SQL),
    (catalog.country_state_open_rates, engagement.COUNTRY_STATE_OPEN_RATES_SQL),
    (catalog.timezone_open_rates, engagement.TIMEZONE_OPEN_RATES_SQL),
    (catalog.activity_bucket_open_rates, engagement.ACTIVITY_BUCKET_OPEN_RATES_SQL),
    (catalog.response_time_stats, engagement.RESPONSE_TIME_STATS_SQL),
    (catalog.first_open_latency, engagement.FIRST_OPEN_LATENCY_SQL),
    (catalog.daily_distinct_recipients, engagement.DAILY_DISTINCT_RECIPIENTS_SQL),
    (catalog.suppression_list, engagement.SUPPRESSION_LIST_SQL),
    (catalog.user_engagement_profile, engagement.USER_ENGAGEMENT_PROFILE_SQL),
    (catalog.team_spelling_variants, engagement.TEAM_SPELLING_VARIANTS_SQL),
    (catalog.campaign_name_collisions, campaigns.CAMPAIGN_NAME_COLLISIONS_SQL),
    (catalog.team_goal_summary, goals.TEAM_GOAL_SUMMARY_SQL),
    (catalog.agenda_goal_summary, goals.AGENDA_GOAL_SUMMARY_SQL),
    (catalog.top_campaigns_per_team, goals.TOP_CAMPAIGNS_PER_TEAM_SQL),
    (catalog.campaign_goal_gap, goals.CAMPAIGN_GOAL_GAP_SQL),
    (catalog.unknown_reference_events, quality.UNKNOWN_REFERENCE_EVENTS_SQL),
    (catalog.duplicate_event_audit, quality.DUPLICATE_EVENT_AUDIT_SQL),
    (catalog.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (catalog.campaign_window_violations, quality.CAMPAIGN_WINDOW_VIOLATIONS_SQL),
    (catalog.dimension_refresh, refresh.DIMENSION_SUMMARY_SQL),
    (catalog.dimension_refresh_restart, refresh.DIMENSION_SUMMARY_SQL),
    (catalog.reporting_refresh, reports.AUDIENCE_BREAKDOWN_SQL),
    (catalog.scorecard_csv_export, reports.CAMPAIGN_SCORECARD_SQL),
    (catalog.event_validation_quarantine, batch.EVENT_QUARANTINE_SQL),
    (catalog.incremental_stage_metrics_merge, incremental.STAGE_TOTALS_SQL),
    (catalog.streaming_stage_counts, streams.STREAM_STAGE_COUNTS_SQL),
    (catalog.streaming_scorecard, reports.CAMPAIGN_SCORECARD_SQL),
    (catalog.streaming_daily_opens, streams.STREAM_DAILY_OPENS_SQL),
    (catalog.streaming_late_event_quarantine, streams.STREAM_LATE_EVENTS_SQL),
    (catalog.streaming_event_dedup, streams.STREAM_DISTINCT_EVENTS_SQL),
    (catalog.streaming_message_journeys, messages.MESSAGE_JOURNEYS_SQL),
    (catalog.user_feed_validation, users.USER_FEED_ISSUES_SQL),
    (catalog.batch_run, batch.BATCH_TABLE_COUNTS_SQL),
    (catalog.heavy_hitter_recipients, engagement.HEAVY_HITTER_RECIPIENTS_SQL),
    (catalog.device_open_rates, engagement.DEVICE_OPEN_RATES_SQL),
    (catalog.monthly_goal_attainment, goals.MONTHLY_GOAL_ATTAINMENT_SQL),
    (catalog.open_rate_by_send_frequency, engagement.OPEN_RATE_BY_SEND_FREQUENCY_SQL),
    (catalog.engagement_cohorts, engagement.ENGAGEMENT_COHORTS_SQL),
    (catalog.scorecard_timeline, reports.SCORECARD_TIMELINE_SQL),
    (catalog.team_audience_overlap, engagement.TEAM_AUDIENCE_OVERLAP_SQL),
    (catalog.campaign_send_list, recipients.CAMPAIGN_SEND_LIST_SQL),
    (catalog.recipient_profile_at_send, recipients.RECIPIENT_PROFILE_AT_SEND_SQL),
]


@pytest.mark.parametrize("query,sql", CHECKED, ids=[q.__name__ for q, _ in CHECKED])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    con = compare.duck(folder)
    assert compare.diff(query(spark, folder), con, sql) == ""
