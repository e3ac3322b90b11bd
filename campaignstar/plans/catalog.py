"""Every job of the library as a function of (spark, folder).

`folder` holds the input tables as `<name>.parquet` (user_details,
campaign_details, campaign_events, feed_lines). Each function reads only the
tables it needs and returns a lazy DataFrame; jobs that store tables write
them to a fresh folder under the session's shared checkpoint folder and
return what they stored, read back.
"""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession

from campaignstar.operators import (approx, breaks, confidence, curves, engagement, facts, goals, models, paths, quality,
                                    reach, recipients, reports, users)
from campaignstar.operators import campaigns as campaigns_ops
from campaignstar.operators import dimensions as dims
from campaignstar.plans import batch, erasure, incremental, nightly, refresh
from campaignstar.session import job_folder
from campaignstar.sources import feeds
from campaignstar.sources.tables import campaign_details, campaign_events, feed_lines, load_table, table_path, user_details
from campaignstar.streaming import events as streams
from campaignstar.streaming import messages


# Deliveries that the incremental jobs merge in one step: a quarter's weekly
# user deliveries, or daily event deliveries.
USER_DELIVERIES_PER_STEP = 13
EVENT_DELIVERIES_PER_STEP = 91


# Reports ---------------------------------------------------------------

def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: send, open, click and unsubscribe rates and counts against goals."""
    return reports.campaign_scorecard(campaign_events(spark, folder), campaign_details(spark, folder))


def scorecard_legacy_wiring(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard with click figures from open events and unsubscribe figures from sent events."""
    return reports.campaign_scorecard(campaign_events(spark, folder), campaign_details(spark, folder),
                                      stage_sources=reports.LEGACY_STAGE_SOURCES)


def scorecard_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The goal scorecard as of the end of each event delivery."""
    return reports.scorecard_timeline(campaign_events(spark, folder), campaign_details(spark, folder))


def stage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and stage: successes, attempts and whole-number rate."""
    return reports.stage_metrics(campaign_events(spark, folder))


def _audience(spark: SparkSession, folder: str) -> DataFrame:
    events = campaign_events(spark, folder)
    scorecard = reports.campaign_scorecard(events, campaign_details(spark, folder))
    return reports.successful_audience(scorecard, events, user_details(spark, folder))


def successful_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Open-stage rows with recipient attributes for campaigns that met their open goal."""
    return _audience(spark, folder)


def state_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form audience counts per campaign, device and state label."""
    return reports.state_device_counts(_audience(spark, folder))


def device_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows per device column for each successful campaign."""
    return reports.device_breakdown(_audience(spark, folder))


def state_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Audience rows per state column for each successful campaign."""
    return reports.state_breakdown(_audience(spark, folder))


def audience_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The wide device-and-state breakdown of campaigns that met their open goal."""
    events = campaign_events(spark, folder)
    scorecard = reports.campaign_scorecard(events, campaign_details(spark, folder))
    return reports.audience_breakdown(scorecard, events, user_details(spark, folder))


# Dimensions and fact -------------------------------------------------------

def device_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Device types keyed in order of first delivery."""
    return dims.device_dimension(user_details(spark, folder))


def country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Geography members keyed by country and state."""
    return dims.country_dimension(user_details(spark, folder))


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """User identities keyed by id and name."""
    return dims.user_dimension(user_details(spark, folder))


def team_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased marketing teams with their place."""
    return dims.team_dimension(campaign_events(spark, folder))


def event_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Event types keyed in order of first delivery."""
    return dims.event_type_dimension(campaign_events(spark, folder))


def campaign_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns with their run window, keyed by id order."""
    return dims.campaign_dimension(campaign_details(spark, folder))


def _all_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dims.build_dimensions(user_details(spark, folder), campaign_events(spark, folder),
                                 campaign_details(spark, folder))


def user_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current users with user, device and country keys."""
    feed = user_details(spark, folder)
    found = dims.user_dimensions(feed)
    return facts.user_key_lookup(feed, found["dim_user_details"], found["dim_device_type"], found["dim_country"])


def event_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each event with the number of rows sharing its campaign, user and type."""
    return facts.event_frequency(campaign_events(spark, folder))


# Users ---------------------------------------------------------------------

def user_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the weekly user deliveries into a stored current-users table,
    one row per user with the latest delivered values; returns the table."""
    feed = user_details(spark, folder)
    root = job_folder(spark, "user_current_snapshot")
    return incremental.upsert_user_deliveries(spark, feed, root, USER_DELIVERIES_PER_STEP)


def user_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the weekly user deliveries into a stored versioned profile
    history with validity dates; returns the history."""
    feed = user_details(spark, folder)
    root = job_folder(spark, "user_history_versions")
    return incremental.merge_user_history_deliveries(spark, feed, root, USER_DELIVERIES_PER_STEP)


def user_delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: new, changed and unchanged users."""
    return users.user_delivery_diff(user_details(spark, folder))


def email_shared_by_users(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses carried by more than one user id."""
    return users.email_shared_by_users(user_details(spark, folder))


# Feed ingest ---------------------------------------------------------------

def user_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user rows parsed from raw user-feed lines."""
    return feeds.user_feed_ingest(feed_lines(spark, folder))


def event_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows parsed from raw event-feed lines."""
    return feeds.event_feed_ingest(feed_lines(spark, folder))


def feed_file_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw feed file: delivery date, line counts and unparsable rows."""
    return feeds.feed_file_health(feed_lines(spark, folder))


def feed_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and types of both raw feeds, inferred from their headers and values."""
    return feeds.inferred_schemas(feed_lines(spark, folder))


# Engagement analytics -------------------------------------------------------

def funnel_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Recipient-campaign pairs with a later-stage success but no successful send."""
    return engagement.funnel_order_violations(campaign_events(spark, folder))


def campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct recipients per campaign: any event, sent, opened."""
    return engagement.campaign_reach(campaign_events(spark, folder))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients per funnel stage and conversion rates per campaign."""
    return engagement.campaign_funnel(campaign_events(spark, folder))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign pairs sharing sent recipients, with Jaccard similarity."""
    return engagement.audience_overlap(campaign_events(spark, folder))


def team_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of marketing teams sharing sent recipients, with Jaccard similarity."""
    return engagement.team_audience_overlap(campaign_events(spark, folder))


def weekly_team_open_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly open rate per team and its change from the previous week."""
    return engagement.weekly_team_open_trend(campaign_events(spark, folder))


def cumulative_daily_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Daily successful sends per campaign with the running total."""
    return engagement.cumulative_daily_sends(campaign_events(spark, folder))


def unsubscribe_after_open(spark: SparkSession, folder: str) -> DataFrame:
    """Share of openers who later unsubscribed, per campaign."""
    return engagement.unsubscribe_after_open(campaign_events(spark, folder))


def repeat_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients sent a campaign more than once."""
    return engagement.repeat_recipients(campaign_events(spark, folder))


def daily_stage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily attempts, successes and rate per funnel stage."""
    return engagement.daily_stage_trend(campaign_events(spark, folder))


def product_stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-number success rate per product and stage."""
    return engagement.product_stage_rates(campaign_events(spark, folder))


def team_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Open attempts and opens by team and product with subtotals and total."""
    return engagement.team_product_rollup(campaign_events(spark, folder))


def country_state_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Open rate per recipient country and state."""
    return engagement.country_state_open_rates(campaign_events(spark, folder), user_details(spark, folder))


def timezone_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Open rate and median response time per recipient time zone."""
    return engagement.timezone_open_rates(campaign_events(spark, folder), user_details(spark, folder))


def activity_bucket_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Open and unsubscribe rates by recency of recipient activity."""
    return engagement.activity_bucket_open_rates(campaign_events(spark, folder), user_details(spark, folder))


def response_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact response-time statistics per campaign and stage."""
    return engagement.response_time_stats(campaign_events(spark, folder))


def first_open_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from campaign start to first open, per campaign."""
    return engagement.first_open_latency(campaign_events(spark, folder), campaign_details(spark, folder))


def daily_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct recipients of successful sends per day."""
    return engagement.daily_distinct_recipients(campaign_events(spark, folder))


def suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Users who unsubscribed from any campaign."""
    return engagement.suppression_list(campaign_events(spark, folder))


def user_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipient engagement counts and last activity."""
    return engagement.user_engagement_profile(campaign_events(spark, folder))


def device_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Open rate per recipient device, dirty spellings folded together."""
    return engagement.device_open_rates(campaign_events(spark, folder), user_details(spark, folder))


def open_rate_by_send_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Open rate by the number of sends a recipient got in the previous 30 days."""
    return engagement.open_rate_by_send_frequency(campaign_events(spark, folder))


def engagement_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of recipients by month of first successful send."""
    return engagement.engagement_cohorts(campaign_events(spark, folder))


def recipient_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Dormant recipients who opened a campaign again, per team and month."""
    return engagement.recipient_reactivation(campaign_events(spark, folder), user_details(spark, folder))


def send_hour_open_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Open rate by hour of sending on the recipient's own clock."""
    return engagement.send_hour_open_rates(load_table(spark, folder, "message_events"))


def best_send_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipient's best hour to be mailed, learned from messages before October 2025."""
    return recipients.best_send_hour(load_table(spark, folder, "message_events"),
                                     datetime.datetime(2025, 10, 1, tzinfo=datetime.timezone.utc))


def recipient_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each account, by shared addresses."""
    return recipients.recipient_identities(user_details(spark, folder), load_table(spark, folder, "message_events"))


def recipient_profile_at_send(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of the recipient when each send's day began, and whether they opened."""
    return recipients.recipient_profile_at_send(campaign_events(spark, folder), user_details(spark, folder))


def campaign_send_list(spark: SparkSession, folder: str) -> DataFrame:
    """The next campaign's mailing list: one reachable user per address."""
    return batch.campaign_send_list(user_details(spark, folder), campaign_events(spark, folder),
                                    job_folder(spark, "campaign_send_list"))


def heavy_hitter_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 recipients with the most event rows."""
    return engagement.heavy_hitter_recipients(campaign_events(spark, folder))


def team_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of each upper-cased team name."""
    return engagement.team_spelling_variants(campaign_events(spark, folder))


def campaign_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign names carried by more than one campaign id."""
    return campaigns_ops.campaign_name_collisions(campaign_details(spark, folder))


# Scorecard summaries ---------------------------------------------------------

def _scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_scorecard(campaign_events(spark, folder), campaign_details(spark, folder))


def team_goal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, campaigns meeting each goal."""
    return goals.team_goal_summary(_scorecard(spark, folder))


def agenda_goal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per agenda and category, share of campaigns meeting open and click goals."""
    return goals.agenda_goal_summary(_scorecard(spark, folder))


def top_campaigns_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Three best campaigns per team by actual open rate."""
    return goals.top_campaigns_per_team(_scorecard(spark, folder))


def monthly_goal_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scorecard campaigns meeting each goal, per month of campaign start."""
    return goals.monthly_goal_attainment(_scorecard(spark, folder))


def campaign_goal_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, actual rate minus goal for each stage."""
    return goals.campaign_goal_gap(_scorecard(spark, folder))


def mistyped_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are probably one person whose address was mistyped."""
    return recipients.mistyped_addresses(user_details(spark, folder))


def recipient_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Paths through the teams' mails that a tenth of all recipients take, and how often they end in an unsubscribe."""
    return paths.recipient_paths(load_table(spark, folder, "message_events"), campaign_details(spark, folder))


def time_to_open_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of messages opened within each hour of the first week, per device."""
    return curves.time_to_open_curves(load_table(spark, folder, "message_events"), user_details(spark, folder))


def open_goal_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's expected open rate and its chance of meeting the open goal."""
    return confidence.open_goal_confidence(campaign_events(spark, folder), campaign_details(spark, folder))


def stage_rate_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady success rate per team and stage."""
    return breaks.stage_rate_breaks(campaign_events(spark, folder))


def widest_reach_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty campaigns that together reach the most people."""
    return reach.widest_reach_campaigns(campaign_events(spark, folder))


# Data quality ----------------------------------------------------------------

def unknown_reference_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events referring to unknown campaigns or users."""
    return quality.unknown_reference_events(campaign_events(spark, folder), campaign_details(spark, folder),
                                            user_details(spark, folder))


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact re-deliveries of event rows per campaign."""
    return quality.duplicate_event_audit(campaign_events(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events reaching the feed more than two days after their date."""
    return quality.late_arrival_report(campaign_events(spark, folder))


def campaign_window_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Events dated outside their campaign's run window."""
    return quality.campaign_window_violations(campaign_events(spark, folder), campaign_details(spark, folder))


# Approximate ---------------------------------------------------------------

def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct sent recipients per campaign."""
    return approx.approx_campaign_reach(campaign_events(spark, folder))


def approx_monthly_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct recipients per team and month."""
    return approx.approx_monthly_distinct_recipients(campaign_events(spark, folder))


def response_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile response time per campaign and stage."""
    return approx.response_time_quantiles(campaign_events(spark, folder))


def sampled_open_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Team open rates estimated from a 10 % row sample."""
    return approx.sampled_open_rate(campaign_events(spark, folder))


# Stored and restartable jobs ---------------------------------------------------

def dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the six stored dimensions up to date."""
    root = job_folder(spark, "dimension_refresh")
    inputs = (user_details(spark, folder), campaign_events(spark, folder), campaign_details(spark, folder))
    return refresh.refresh_dimensions(spark, *inputs, root)


def dimension_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deliveries to the stored dimensions in steps, in runs bounded to
    a few steps each; every run resumes where the previous one stopped."""
    root = job_folder(spark, "dimension_refresh_restart")
    users_df, events = user_details(spark, folder), campaign_events(spark, folder)
    campaigns = campaign_details(spark, folder)
    while not refresh.refresh_dimensions_stepwise(spark, users_df, events, campaigns, root,
                                                  deliveries_per_step=EVENT_DELIVERIES_PER_STEP, max_steps=4):
        pass
    return refresh.DimensionStore(spark, root).summary()


def fact_campaign_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event-level fact from the dimensions and store it."""
    root = job_folder(spark, "fact_campaign_build")
    return batch.fact_campaign_build(campaign_events(spark, folder), user_details(spark, folder),
                                     _all_dimensions(spark, folder), f"{root}/fact_campaign")


def fact_build_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many events each lookup of the fact build loses; the lost events are stored."""
    root = job_folder(spark, "fact_build_reconciliation")
    return batch.fact_build_reconciliation(campaign_events(spark, folder), user_details(spark, folder),
                                           _all_dimensions(spark, folder), f"{root}/lost_events")


# The day for which the next mailing is planned.
NEXT_MAILING = datetime.date(2026, 1, 12)


def next_campaign_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The next mailing: one mail per person, at the hour at which they usually open mail."""
    return batch.next_campaign_plan(user_details(spark, folder), campaign_events(spark, folder), load_table(spark, folder, "message_events"),
                                    NEXT_MAILING, job_folder(spark, "next_campaign_plan"))


def fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by campaign year and month, then read
    May to July 2025 back through partition pruning."""
    root = job_folder(spark, "fact_partitioned_write")
    path = f"{root}/fact_campaign"
    batch.fact_partitioned_write(campaign_events(spark, folder), user_details(spark, folder),
                                 _all_dimensions(spark, folder), path)
    return batch.read_fact_months(spark, path, 2025, 5, 7)


def reporting_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the scorecard, build the breakdown from it and store that."""
    root = job_folder(spark, "reporting_refresh")
    inputs = (campaign_events(spark, folder), campaign_details(spark, folder), user_details(spark, folder))
    return batch.reporting_refresh(*inputs, root)


def scorecard_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the scorecard as one CSV file with a header; read it back."""
    root = job_folder(spark, "scorecard_csv_export")
    return batch.scorecard_csv_export(campaign_events(spark, folder), campaign_details(spark, folder),
                                      f"{root}/scorecard_csv")


def user_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Store user-feed rows that break quality rules, with reasons."""
    root = job_folder(spark, "user_feed_validation")
    return batch.quarantine_user_feed(user_details(spark, folder), f"{root}/user_quarantine")


def event_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the event feed into stored clean and quarantined rows; return the quarantine."""
    root = job_folder(spark, "event_validation_quarantine")
    return batch.split_event_feed(campaign_events(spark, folder), campaign_details(spark, folder),
                                  user_details(spark, folder), f"{root}/event_validation")


def incremental_stage_metrics_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge daily event deliveries into stored per-campaign stage totals."""
    events = campaign_events(spark, folder)
    root = job_folder(spark, "incremental_stage_metrics_merge")
    return incremental.merge_event_deliveries(spark, events, root, EVENT_DELIVERIES_PER_STEP)


def batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch: ingest feeds, refresh dimensions, rebuild the fact,
    store both reports. Run in bounded runs of two steps, each resuming
    after the last completed step."""
    root = job_folder(spark, "batch_run")
    batch.run_batch(spark, folder, root, stop_after=2)
    batch.run_batch(spark, folder, root, stop_after=2)
    return batch.run_batch(spark, folder, root)


# First and last day of the deliveries that are taken back after a batch run.
WITHDRAWN_DAYS = (datetime.date(2025, 6, 1), datetime.date(2025, 6, 30))


def delivery_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row counts before and after faulty deliveries are taken back."""
    root = job_folder(spark, "delivery_withdrawal")
    batch.run_batch(spark, folder, root)
    return batch.withdraw_deliveries(spark, feed_lines(spark, folder), user_details(spark, folder), campaign_events(spark, folder),
                                     campaign_details(spark, folder), root, *WITHDRAWN_DAYS)


# The last day that each of four successive nightly runs sees; the last run sees everything.
NIGHTS = (datetime.date(2025, 3, 31), datetime.date(2025, 6, 30), datetime.date(2025, 9, 30), None)


def nightly_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored row counts after each of four nightly runs over feeds that grow in between."""
    return nightly.nightly_runs(spark, feed_lines(spark, folder), user_details(spark, folder), campaign_events(spark, folder),
                                campaign_details(spark, folder), job_folder(spark, "nightly_batch"), NIGHTS)


def inactive_recipient_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Rows deleted and changed in the stored tables as long-inactive recipients are erased."""
    return erasure.erase_inactive_recipients(
        spark, user_details(spark, folder), campaign_events(spark, folder), load_table(spark, folder, "message_events"),
        job_folder(spark, "inactive_recipient_erasure"), secrets.token_hex())


# Streaming -------------------------------------------------------------------

def _event_landing(spark: SparkSession, folder: str, name: str = "campaign_events") -> str:
    """The stream source: the table's folder of part files, or its file in the
    tables' folder if the table is a single file."""
    files = load_table(spark, folder, name).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return f"{folder.rstrip('/')}::{name}.parquet"
    return table_path(folder, name)


def streaming_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running attempts and successes per campaign and stage from the event stream."""
    return streams.streaming_stage_counts(spark, _event_landing(spark, folder),
                                          job_folder(spark, "streaming_stage_counts"))


def streaming_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The goal scorecard kept current from the event stream."""
    return streams.streaming_scorecard(spark, _event_landing(spark, folder),
                                       campaign_details(spark, folder), job_folder(spark, "streaming_scorecard"))


def streaming_daily_opens(spark: SparkSession, folder: str) -> DataFrame:
    """Daily opens per campaign, dropping rows behind the three-day watermark."""
    return streams.streaming_daily_opens(spark, _event_landing(spark, folder),
                                         job_folder(spark, "streaming_daily_opens"), files_per_batch=None)


def streaming_late_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows behind the three-day watermark, routed to a quarantine table."""
    return streams.streaming_late_event_quarantine(spark, _event_landing(spark, folder),
                                                   job_folder(spark, "streaming_late_event_quarantine"),
                                                   files_per_batch=None)


def streaming_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event row once, re-deliveries dropped."""
    return streams.streaming_event_dedup(spark, _event_landing(spark, folder),
                                         job_folder(spark, "streaming_event_dedup"))


def streaming_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows appended as events stream in, against growing dimensions."""
    return streams.streaming_fact_append(spark, _event_landing(spark, folder),
                                         user_details(spark, folder), campaign_details(spark, folder),
                                         job_folder(spark, "streaming_fact_append"))


def streaming_message_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's first send, open, click and unsubscribe, followed in the message log."""
    return messages.streaming_message_journeys(spark, _event_landing(spark, folder, "message_events"),
                                               job_folder(spark, "streaming_message_journeys"))


# Models ----------------------------------------------------------------------

def open_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out open events scored with a model of each recipient's chance to open."""
    return models.open_propensity_model(campaign_events(spark, folder), user_details(spark, folder),
                                        campaign_details(spark, folder))


def unsubscribe_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipient's risk of unsubscribing from the next campaign."""
    return models.unsubscribe_risk_model(campaign_events(spark, folder), user_details(spark, folder))
