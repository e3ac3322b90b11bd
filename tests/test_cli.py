"""The command-line entry point."""

from __future__ import annotations


def test_command_line_runs_a_job(spark, sf_small, scratch):
    from campaignstar import cli

    assert "campaign_scorecard" in cli.jobs() and "batch_run" in cli.jobs()
    cli.main(["campaign_scorecard", sf_small, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
