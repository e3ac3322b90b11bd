"""Scans of the stored input tables and of stored dimension/report tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INPUT_TABLES = ("user_details", "campaign_details", "campaign_events", "feed_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet scan of one input table stored as `<folder>/<name>.parquet`.

    Only the columns and filters a query uses reach the scan: Catalyst prunes
    the read schema and pushes predicates into the Parquet reader.
    """
    return spark.read.parquet(table_path(folder, name))


def user_details(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_details")


def campaign_details(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "campaign_details")


def campaign_events(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "campaign_events")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "feed_lines")


# Error conditions of a table that isn't there, or holds no data file yet.
ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan of a stored dimension or report table. When the table does not
    exist yet (or holds no data file) and a schema is given, returns an empty
    frame of that schema."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ABSENT:
            raise
        return spark.createDataFrame([], schema)
