"""Sinks: stored dimensions, reports, exports and small progress records.

Tables are Parquet folders addressed by path, so the same code runs on a
local disk, HDFS or an object store. Writes bind columns by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from campaignstar.session import job_folder
from campaignstar.sources.tables import read_table


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in `df` (dynamic overwrite), so
    rewriting a batch after a failure replaces that batch and nothing else."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def replace_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace a whole table, partitions that `df` has no row for included."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to a new folder under `spark.checkpoint.dir`
    and read it back. This cuts the lineage, so a lost executor never repeats
    the work before it, and gives the planner the table's measured size."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(jobs: Iterable[Callable[[], object]]) -> list:
    """Results of a few independent jobs that run at the same time, so that
    small ones don't leave the cluster idle. Fails if one of them fails."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [done.result() for done in [pool.submit(job) for job in jobs]]


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a report. Parquet binds columns by name, so a report whose
    columns come in another order still lands under its own names; the
    default mode replaces earlier contents so a rerun never doubles rows."""
    df.write.mode(mode).parquet(path)


# Export dialect: RFC 4180 quoting (a quote inside a quoted field is doubled),
# values written exactly as they are (no trimming), NULL as an empty field and
# an empty string as "".
EXPORT_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "nullValue": ""}


def write_csv(df: DataFrame, path: str, header: bool = True, num_files: int = 1) -> None:
    """Export as CSV files with a header; fails, writing nothing, if the
    target exists. `repartition` (not `coalesce`) keeps the upstream stages
    parallel and narrows only the final write."""
    (df.repartition(num_files).write
     .mode("errorifexists")
     .options(header=str(header).lower(), emptyValue='""', **EXPORT_OPTIONS)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV export with its declared types: an empty field is NULL,
    a quoted empty field an empty string. (The CSV parser hands an unquoted
    empty field over as `nullValue`; a marker that never occurs in text keeps
    it apart from the empty string.)"""
    options = dict(EXPORT_OPTIONS, nullValue="\u0000", emptyValue="")
    return spark.read.schema(schema).options(header="true", **options).csv(path)


def read_progress(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small progress log (one row per committed step); empty if none yet."""
    return read_table(spark, path, spark.createDataFrame([], schema).schema)


def record_progress(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Append committed-step records. Written only after the step's data is
    committed, so a record always names complete data."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
