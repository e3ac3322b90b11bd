"""Readers for the two CSV feeds.

Feeds arrive either as CSV files (read with Spark's CSV source and a
declared schema) or as a table of raw lines, one row per line of each file
(`file_name`, `line_number`, `line`). Raw lines are parsed with `from_csv`,
a JVM-side expression, so parsing runs inside the scan's task with no Python
in the hot path; each line is independent, so files of any size split across
tasks freely.

Typed fields that fail to parse become NULL and the row is kept, as in
Spark's PERMISSIVE CSV mode; ids are 64-bit.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignstar.schemas import (
    EVENT_FEED_COLUMNS,
    EVENT_FEED_SCHEMA,
    USER_FEED_COLUMNS,
    USER_FEED_SCHEMA,
)

# CSV dialect of both feeds: comma separated, `"` quotes, `""` inside quotes
# is one quote, an empty field is NULL.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": ""}

USER_FEED_PREFIX = "inbound/users/"
EVENT_FEED_PREFIX = "inbound/events/"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of feed CSV files with a header; unparsable fields are NULL."""
    return (spark.read.schema(schema)
            .options(header="true", dateFormat="yyyy-MM-dd", **CSV_OPTIONS)
            .csv(path))


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The 8-column user feed."""
    return read_feed_csv(spark, path, USER_FEED_SCHEMA)


def read_campaign_events(spark: SparkSession, path: str) -> DataFrame:
    """The 10-column event feed, with 64-bit ids and ISO dates."""
    return read_feed_csv(spark, path, EVENT_FEED_SCHEMA)


def read_csv(spark: SparkSession, path: str, header: bool = True, infer_schema: bool = True) -> DataFrame:
    """Any CSV without a declared schema. With inference on, column types
    come from the values; off, every column is a string."""
    return (spark.read
            .options(header=str(header).lower(), inferSchema=str(infer_schema).lower(), **CSV_OPTIONS)
            .csv(path))


def _cast_field(raw, dtype: T.DataType):
    """A raw CSV field as `dtype`; NULL where the text is not a valid value."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    return raw.try_cast(dtype)


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines of the files under `prefix`: header lines (line 1) and empty
    lines dropped, one trailing carriage return removed."""
    text = F.regexp_replace("line", "\r$", "")
    return (lines
            .where(F.col("file_name").startswith(prefix) & (F.col("line_number") > 1))
            .select("file_name", "line_number", text.alias("line"))
            .where(F.col("line") != ""))


def parse_lines(lines: DataFrame, columns) -> DataFrame:
    """Bind the fields of each CSV line by position to `columns`
    ((name, type) pairs). Missing trailing fields are NULL, extra fields are
    ignored, text keeps its case and blanks."""
    raw_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns])
    parsed = lines.select(
        "file_name", "line_number",
        F.from_csv(F.col("line"), raw_schema.simpleString(), CSV_OPTIONS).alias("f"))
    return parsed.select(
        "file_name", "line_number",
        *[_cast_field(F.col(f"f.{n}"), t).alias(n) for n, t in columns])


def user_feed_ingest(lines: DataFrame) -> DataFrame:
    """Typed user rows from raw user-feed lines, keeping unparsable fields as NULL."""
    return parse_lines(data_lines(lines, USER_FEED_PREFIX), USER_FEED_COLUMNS)


def event_feed_ingest(lines: DataFrame) -> DataFrame:
    """Typed event rows from raw event-feed lines, keeping unparsable fields as NULL."""
    return parse_lines(data_lines(lines, EVENT_FEED_PREFIX), EVENT_FEED_COLUMNS)


# Candidate types tried from narrowest to widest, as Spark's CSV inference
# does; the first type every non-NULL value of a column parses as wins.
INFERENCE_ORDER = (
    ("int", T.IntegerType()),
    ("bigint", T.LongType()),
    ("double", T.DoubleType()),
    ("date", T.DateType()),
    ("timestamp", T.TimestampType()),
    ("boolean", T.BooleanType()),
)

# What any whole number and any double looks like. To try other text as a number
# is slow, as each failure raises an error inside the cast.
WHOLE_NUMBER = r"^[\x00-\x20\x7f]*[-+]?[0-9]*(\.[0-9]*)?[\x00-\x20\x7f]*$"
DOUBLE = r"(?i)^[\x00-\x20\x7f]*[-+]?([0-9.]+(e[-+]?[0-9]+)?[df]?|0x.*|nan|inf.*)[\x00-\x20\x7f]*$"


def _parses_as(raw, dtype):
    if isinstance(dtype, T.DateType):
        return raw.rlike(ISO_DATE) & F.try_to_date(raw, "yyyy-MM-dd").isNotNull()
    if isinstance(dtype, T.BooleanType):
        return raw.rlike(r"^(?i:true|false)\z")
    if isinstance(dtype, T.IntegerType):
        return raw.rlike(WHOLE_NUMBER) & F.coalesce(raw.try_cast("long").between(-2**31, 2**31 - 1), F.lit(False))
    if isinstance(dtype, (T.LongType, T.DoubleType)):
        return raw.rlike(WHOLE_NUMBER if isinstance(dtype, T.LongType) else DOUBLE) & raw.try_cast(dtype).isNotNull()
    return raw.try_cast(dtype).isNotNull()


def infer_line_schema(lines: DataFrame, names) -> T.StructType:
    """Infer a column type per field of raw CSV data lines.

    One distributed aggregation counts, per column and candidate type, the
    values that fail to parse; only that summary (columns x types counters)
    reaches the driver. Each value is a row of its own there, so that the
    checks are compiled once and not for every column.
    """
    raw_schema = ", ".join(f"_{i} string" for i in range(len(names)))
    fields = F.from_csv(F.col("line"), raw_schema, CSV_OPTIONS)
    # A lambda's variable holds the parsed line, which is so parsed only once.
    values = F.transform(F.array(fields), lambda f: F.array(*[f[f"_{i}"] for i in range(len(names))]))[0]
    checks = [F.count(F.when(~_parses_as(F.col("value"), dtype), 1)).alias(label) for label, dtype in INFERENCE_ORDER]
    failed = (lines.select(F.posexplode(values).alias("place", "value")).where("value is not null")
              .groupBy("place").agg(*checks).collect())
    summary = {row["place"]: row for row in failed}
    return T.StructType([
        T.StructField(name, next((dtype for label, dtype in INFERENCE_ORDER if place not in summary or summary[place][label] == 0),
                                 T.StringType()), True)
        for place, name in enumerate(names)])


def feed_header(lines: DataFrame, prefix: str) -> list[str]:
    """Column names from the header line of one file under `prefix`."""
    first = (lines.where(F.col("file_name").startswith(prefix) & (F.col("line_number") == 1))
             .orderBy("file_name").select("line").first())
    if first is None:
        return []
    return [name.strip() for name in next(csv.reader([first["line"]]))]


def infer_feed(lines: DataFrame, prefix: str) -> DataFrame:
    """Read one feed's raw lines without a declared schema: names from the
    header, types inferred from the values."""
    names = feed_header(lines, prefix)
    body = data_lines(lines, prefix)
    schema = infer_line_schema(body, names)
    return parse_lines(body, [(f.name, f.dataType) for f in schema.fields])


def inferred_schemas(lines: DataFrame) -> DataFrame:
    """One row per column of each raw feed: feed, position from 1, name and
    the narrowest type that all its values parse as."""
    rows = []
    for feed, prefix in (("users", USER_FEED_PREFIX), ("events", EVENT_FEED_PREFIX)):
        if names := feed_header(lines, prefix):
            schema = infer_line_schema(data_lines(lines, prefix), names)
            rows += [(feed, i, field.name, field.dataType.simpleString()) for i, field in enumerate(schema, 1)]
    return lines.sparkSession.createDataFrame(rows, "feed string, position int, column string, type string")


# Delivery date written in a feed file's path: inbound/<feed>/<yyyy-mm-dd>/...
PATH_DATE = r"^inbound/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def feed_file_health(lines: DataFrame) -> DataFrame:
    """Per raw feed file: its feed and delivery date (from the path), line
    counts, and how many data rows carry a field that fails to parse as its
    declared type or end inside an open quote. One grouped pass per feed."""
    per_feed = []
    for feed, prefix, columns in (("users", USER_FEED_PREFIX, USER_FEED_COLUMNS),
                                  ("events", EVENT_FEED_PREFIX, EVENT_FEED_COLUMNS)):
        raw_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns])
        text = F.regexp_replace("line", "\r$", "")
        rows = (lines.where(F.col("file_name").startswith(prefix))
                .select("file_name", "line_number", text.alias("line"))
                .withColumn("f", F.from_csv(F.col("line"), raw_schema.simpleString(), CSV_OPTIONS)))
        bad = F.lit(False)
        for n, t in columns:
            if not isinstance(t, T.StringType):
                raw = F.col(f"f.{n}")
                bad = bad | (raw.isNotNull() & _cast_field(raw, t).isNull())
        is_data = (F.col("line_number") > 1) & (F.col("line") != "")
        open_quote = (F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2 == 1
        per_feed.append(rows.groupBy("file_name").agg(
            F.lit(feed).alias("feed"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_data, F.lit(1))).alias("data_rows"),
            F.count(F.when((F.col("line_number") > 1) & (F.col("line") == ""), F.lit(1))).alias("blank_lines"),
            F.count(F.when(is_data & bad, F.lit(1))).alias("rows_with_bad_fields"),
            F.count(F.when(is_data & open_quote, F.lit(1))).alias("open_quote_rows")))
    files = per_feed[0].unionByName(per_feed[1])
    return files.select(
        "file_name", "feed",
        F.try_to_date(F.regexp_extract("file_name", PATH_DATE, 1), "yyyy-MM-dd").alias("delivery_date"),
        "lines", "data_rows", "blank_lines", "rows_with_bad_fields", "open_quote_rows")
