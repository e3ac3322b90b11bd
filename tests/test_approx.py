"""Approximate and sampled operators against exact brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from campaignstar.operators import approx, engagement, models
from campaignstar.sources.tables import campaign_details, campaign_events, user_details


def test_approx_reach_within_bound_and_exact_when_small(spark, sf_mid):
    events = campaign_events(spark, sf_mid)
    got = {r.campaign_id: r for r in approx.approx_campaign_reach(events).collect()}
    exact = {r.campaign_id: r.sent_users for r in engagement.campaign_reach(events).collect() if r.sent_users}
    assert set(got) == set(exact)
    for cid, n in exact.items():
        est = got[cid].approx_sent_users
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_monthly_sketches_merge(spark, sf_mid):
    events = campaign_events(spark, sf_mid)
    sketches = approx.monthly_recipient_sketches(events)
    merged = {r.team: r.approx_recipients for r in approx.merge_recipient_sketches(sketches, "team").collect()}
    exact = {r.team: r.n for r in engagement.team_monthly_sends(events).groupBy("team")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    for team, n in exact.items():
        assert abs(merged[team] - n) <= max(0.05 * n, 0)


def test_quantiles_land_in_rank_window(spark, sf_mid):
    events = campaign_events(spark, sf_mid)
    got = approx.response_time_quantiles(events).toPandas()
    vals = (events.where(F.col("event_type").isin("sent", "open", "click", "unsubscribe")
                         & (F.col("user_response_time") >= 0))
            .select("campaign_id", F.col("event_type").alias("stage"), "user_response_time").toPandas())
    groups = {k: sorted(g.user_response_time) for k, g in vals.groupby(["campaign_id", "stage"])}
    for r in got.itertuples():
        xs = groups[(r.campaign_id, r.stage)]
        n = len(xs)
        assert n == r.n
        for q, est in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert est in xs[lo - 1:hi]


def test_heavy_hitters_are_the_top_counts(spark, sf_mid):
    events = campaign_events(spark, sf_mid)
    got = engagement.heavy_hitter_recipients(events).toPandas()
    counts = events.groupBy("user_id").count().toPandas().sort_values("count", ascending=False)
    total = counts["count"].sum()
    t = counts["count"].iloc[min(99, len(counts) - 1)]
    exact = dict(zip(counts.user_id, counts["count"]))
    assert len(got) == min(100, len(counts)) and got.user_id.is_unique
    assert all(abs(r.estimated_rows - exact[r.user_id]) <= 0.001 * total for r in got.itertuples())
    must = set(counts[counts["count"] > t + 0.002 * total].user_id)
    assert must <= set(got.user_id)
    assert not any(exact[u] < t - 0.002 * total for u in got.user_id)


def test_sampled_open_rate_is_a_tenth_sample(spark, sf_mid):
    events = campaign_events(spark, sf_mid)
    got = approx.sampled_open_rate(events).toPandas()
    opens = events.where((F.col("event_type") == "open") & F.col("event_status").isNotNull()).count()
    assert abs(got.sampled_rows.sum() - 0.1 * opens) < 5 * math.sqrt(0.09 * opens)
    assert got.estimated_open_rate.between(0, 1).all()


def _auc(pdf: pd.DataFrame) -> float:
    ranks = pdf["score"].rank(method="average")
    pos = (pdf.label == 1).sum()
    neg = len(pdf) - pos
    return (ranks[pdf.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_open_propensity_beats_chance_on_held_out_rows(spark, sf_mid):
    scored = models.open_propensity_model(campaign_events(spark, sf_mid), user_details(spark, sf_mid),
                                          campaign_details(spark, sf_mid)).toPandas()
    assert len(scored) > 0 and scored.score.between(0, 1).all()
    assert (pd.to_datetime(scored.campaign_date) >= pd.Timestamp("2025-11-01")).all()
    assert _auc(scored) > 0.5


def test_unsubscribe_risk_scores(spark, sf_small):
    risk = models.unsubscribe_risk_model(campaign_events(spark, sf_small), user_details(spark, sf_small)).toPandas()
    assert risk.user_id.is_unique and risk.risk_score.between(0, 1).all()
