"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files campaignstar.zip campaignstar/cli.py JOB INPUT OUTPUT
    python -m campaignstar JOB INPUT OUTPUT

INPUT is the folder holding the input tables as <name>.parquet; OUTPUT is
where the result is written. Jobs that store tables of their own put them
under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from campaignstar.plans import catalog
from campaignstar.session import tuned_builder


def jobs() -> dict:
    """Every public job of the catalogue, by name."""
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(description="Run a campaignstar job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("input", help="folder with the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the job's result (Parquet)")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    args = parser.parse_args(argv)
    spark = tuned_builder(SparkSession.builder.appName(f"campaignstar-{args.job}")).getOrCreate()
    available[args.job](spark, args.input).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
