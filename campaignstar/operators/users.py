"""Operators over the weekly user feed.

The feed repeats users across deliveries (unchanged, renamed, moved, new
device) and holds exact repeats within a delivery. Every operator here works
per user_id: partial aggregations where one value per user suffices, and
windows partitioned by user_id only after exact repeats are collapsed, so a
window partition holds at most one row per distinct profile per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import folded, sorted_codes

# Profile attributes whose change makes a new version of a user.
TRACKED_ATTRIBUTES = (
    "user_name", "user_email", "user_country", "user_state", "user_timezone", "user_device_type",
)

# Attributes that break ties between different rows of one user in one
# delivery: the row sorting last (ascending, NULLs first) wins.
SNAPSHOT_TIE_ORDER = (
    "user_name", "user_email", "user_country", "user_state", "user_timezone",
    "user_last_activity", "user_device_type",
)

USER_COLUMNS = (
    "user_id", "user_name", "user_email", "user_country", "user_state", "user_timezone",
    "user_last_activity", "user_device_type", "feed_date",
)

KNOWN_DEVICES = ("mobile", "tablet", "laptop")

WHITESPACE_ONLY = r"(?U)^\s*$"
EDGE_WHITESPACE = r"(?U)^\s|\s$"
WELL_FORMED_EMAIL = r"(?U)^[^@\s]+@[^@\s]+\z"


def current_users(users: DataFrame) -> DataFrame:
    """Each user_id's rows from its latest delivery, exact repeats collapsed.
    A user with several different rows on that date keeps all of them."""
    latest = F.max("feed_date").over(Window.partitionBy("user_id"))
    return (users
            .withColumn("_latest", latest)
            .where(F.col("feed_date") == F.col("_latest"))
            .drop("_latest")
            .distinct())


def user_current_snapshot(users: DataFrame) -> DataFrame:
    """One row per user_id with the latest delivered values.

    Among rows of the latest delivery the row that sorts last by
    SNAPSHOT_TIE_ORDER (ascending, NULLs first) wins. This is a single
    grouped max over a struct, so it aggregates map-side and never gathers a
    user's rows into one place.
    """
    ordered = F.struct(F.col("feed_date"), *[F.col(c) for c in SNAPSHOT_TIE_ORDER])
    winner = users.groupBy("user_id").agg(F.max(ordered).alias("w"))
    return winner.select(
        "user_id",
        *[F.col(f"w.{c}").alias(c) for c in USER_COLUMNS if c != "user_id"],
    )


def _tracked() -> F.Column:
    return F.struct(*[F.col(c) for c in TRACKED_ATTRIBUTES])


def user_history_versions(users: DataFrame) -> DataFrame:
    """Versioned profile history (slowly changing dimension, type 2).

    Each user's distinct (feed_date, tracked attributes) rows are walked in
    feed_date order, then by attributes ascending with NULLs first; a row whose
    attributes differ (NULL equal to NULL) from the current version starts a
    new version. valid_to is the next version's valid_from.
    """
    rows = users.select("user_id", "feed_date", *TRACKED_ATTRIBUTES).distinct()
    walk = Window.partitionBy("user_id").orderBy("feed_date", *TRACKED_ATTRIBUTES)
    starts = (rows
              .withColumn("_prev", F.lag(_tracked()).over(walk))
              .where(F.col("_prev").isNull() | ~_tracked().eqNullSafe(F.col("_prev"))))
    versions = Window.partitionBy("user_id").orderBy("feed_date", *TRACKED_ATTRIBUTES)
    return (starts
            .withColumn("version", F.row_number().over(versions).cast("int"))
            .withColumn("valid_to", F.lead("feed_date").over(versions))
            .select(
                "user_id", "version", *TRACKED_ATTRIBUTES,
                F.col("feed_date").alias("valid_from"),
                "valid_to",
                F.col("valid_to").isNull().alias("is_current"),
            ))


def user_delivery_diff(users: DataFrame) -> DataFrame:
    """Per delivery: its rows, and how many of its users are new, changed
    (some row differs from the user's last version before that delivery) or
    unchanged."""
    per_day = (users
               .groupBy("user_id", "feed_date")
               .agg(F.min(_tracked()).alias("_lo"), F.max(_tracked()).alias("_hi")))
    by_user = Window.partitionBy("user_id").orderBy("feed_date")
    classified = (per_day
                  .withColumn("_before", F.lag("_hi").over(by_user))
                  .withColumn(
                      "_class",
                      F.when(F.col("_before").isNull(), F.lit("new"))
                       .when(F.col("_lo").eqNullSafe(F.col("_before"))
                             & F.col("_hi").eqNullSafe(F.col("_before")), F.lit("unchanged"))
                       .otherwise(F.lit("changed"))))
    classes = classified.groupBy("feed_date").agg(
        F.count(F.when(F.col("_class") == "new", 1)).alias("new_users"),
        F.count(F.when(F.col("_class") == "changed", 1)).alias("changed_users"),
        F.count(F.when(F.col("_class") == "unchanged", 1)).alias("unchanged_users"),
    )
    rows = users.groupBy("feed_date").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(classes, "feed_date", "inner").select(
        "feed_date", "rows", "new_users", "changed_users", "unchanged_users")


def trimmed_address(email: str) -> F.Column:
    """An address without surrounding white space, in lower case."""
    return folded(email)


def bad_email(email: str) -> F.Column:
    """Whether an address is missing or can't be mailed as it is written."""
    return F.col(email).isNull() | ~F.col(email).rlike(WELL_FORMED_EMAIL)


def email_shared_by_users(users: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) carried by at least two user ids."""
    pairs = (users
             .select(trimmed_address("user_email").alias("email"), "user_id")
             .where(F.col("email").isNotNull() & (F.col("email") != ""))
             .distinct())
    return (pairs
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.array_sort(F.collect_list("user_id")).alias("user_ids"))
            .where(F.col("users") >= 2))


def user_feed_issues(users: DataFrame) -> DataFrame:
    """User-feed rows breaking basic quality rules, with sorted issue codes."""
    name, device = F.col("user_name"), F.col("user_device_type")
    issues = sorted_codes(
        ("missing_name", name.isNull() | name.rlike(WHITESPACE_ONLY)),
        ("name_blanks", name.rlike(EDGE_WHITESPACE)),
        ("bad_email", bad_email("user_email")),
        ("unknown_device", device.isNull() | ~device.isin(*KNOWN_DEVICES)),
        ("missing_geo", F.col("user_country").isNull() | F.col("user_state").isNull()),
    )
    return (users
            .select("user_id", "feed_date", "user_name", "user_email", "user_device_type",
                    issues.alias("issues"))
            .where(F.size("issues") > 0))


CURRENT_SNAPSHOT_SQL = """
SELECT user_id, user_name, user_email, user_country, user_state, user_timezone,
       user_last_activity, user_device_type, feed_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY feed_date DESC,
        user_name DESC NULLS LAST, user_email DESC NULLS LAST, user_country DESC NULLS LAST,
        user_state DESC NULLS LAST, user_timezone DESC NULLS LAST,
        user_last_activity DESC NULLS LAST, user_device_type DESC NULLS LAST) AS rn
      FROM user_details)
WHERE rn = 1
"""

EMAIL_SHARED_SQL = """
SELECT email, count(*) AS users, list_sort(list(user_id)) AS user_ids
FROM (SELECT DISTINCT lower(trim(user_email)) AS email, user_id FROM user_details
      WHERE user_email IS NOT NULL AND trim(user_email) <> '')
GROUP BY email HAVING count(*) >= 2
"""

_TRACKED_SQL = "user_name, user_email, user_country, user_state, user_timezone, user_device_type"
_WALK_SQL = ("feed_date, user_name NULLS FIRST, user_email NULLS FIRST, user_country NULLS FIRST, "
             "user_state NULLS FIRST, user_timezone NULLS FIRST, user_device_type NULLS FIRST")

USER_HISTORY_VERSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, feed_date, {_TRACKED_SQL} FROM user_details),
w AS (SELECT *, lag(struct_pack({_TRACKED_SQL})) OVER (PARTITION BY user_id ORDER BY {_WALK_SQL}) AS prev
      FROM r),
s AS (SELECT * FROM w WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_TRACKED_SQL}))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY {_WALK_SQL}) AS INTEGER) AS version,
       {_TRACKED_SQL}, feed_date AS valid_from,
       lead(feed_date) OVER (PARTITION BY user_id ORDER BY {_WALK_SQL}) AS valid_to,
       lead(feed_date) OVER (PARTITION BY user_id ORDER BY {_WALK_SQL}) IS NULL AS is_current
FROM s
"""

USER_DELIVERY_DIFF_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, feed_date, {_TRACKED_SQL} FROM user_details),
last_of_day AS (
  SELECT user_id, feed_date, struct_pack({_TRACKED_SQL}) AS attrs,
         row_number() OVER (PARTITION BY user_id, feed_date ORDER BY {_WALK_SQL.replace("feed_date, ", "")}) AS rn_asc,
         count(*) OVER (PARTITION BY user_id, feed_date) AS n
  FROM r),
day_last AS (SELECT user_id, feed_date, attrs FROM last_of_day WHERE rn_asc = n),
prev AS (SELECT user_id, feed_date,
                lag(attrs) OVER (PARTITION BY user_id ORDER BY feed_date) AS before FROM day_last),
cls AS (
  SELECT p.feed_date, p.user_id,
         CASE WHEN p.before IS NULL THEN 'new'
              WHEN bool_or(struct_pack({", ".join(c.strip() + " := r." + c.strip() for c in _TRACKED_SQL.split(","))})
                           IS DISTINCT FROM p.before) THEN 'changed'
              ELSE 'unchanged' END AS cls
  FROM prev p JOIN r ON r.user_id = p.user_id AND r.feed_date = p.feed_date
  GROUP BY p.feed_date, p.user_id, p.before)
SELECT t.feed_date, t.rows, count(*) FILTER (WHERE cls = 'new') AS new_users,
       count(*) FILTER (WHERE cls = 'changed') AS changed_users,
       count(*) FILTER (WHERE cls = 'unchanged') AS unchanged_users
FROM (SELECT feed_date, count(*) AS rows FROM user_details GROUP BY 1) t JOIN cls ON cls.feed_date = t.feed_date
GROUP BY t.feed_date, t.rows
"""

USER_FEED_ISSUES_SQL = r"""
SELECT * FROM (
  SELECT user_id, feed_date, user_name, user_email, user_device_type, list_sort(list_filter([
      CASE WHEN user_name IS NULL OR regexp_full_match(user_name, '\s*') THEN 'missing_name' END,
      CASE WHEN regexp_matches(user_name, '^\s|\s$') THEN 'name_blanks' END,
      CASE WHEN user_email IS NULL OR NOT regexp_full_match(user_email, '[^@\s]+@[^@\s]+') THEN 'bad_email' END,
      CASE WHEN user_device_type IS NULL OR user_device_type NOT IN ('mobile', 'tablet', 'laptop')
           THEN 'unknown_device' END,
      CASE WHEN user_country IS NULL OR user_state IS NULL THEN 'missing_geo' END],
    lambda x: x IS NOT NULL)) AS issues
  FROM user_details)
WHERE len(issues) > 0
"""
