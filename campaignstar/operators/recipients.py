"""Who the recipients are, whom to mail next and when, and what was known of
them at each send."""

from __future__ import annotations

import datetime
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.functions.columns import MICROS_PER_HOUR, folded, utc_date
from campaignstar.operators.components import component_labels
from campaignstar.operators.engagement import suppression_list
from campaignstar.operators.users import SNAPSHOT_TIE_ORDER, bad_email, trimmed_address, user_current_snapshot
from campaignstar.sources.storage import store


def recipient_identities(users: DataFrame, messages: DataFrame) -> DataFrame:
    """The person behind each account: accounts that ever carried the same
    address, directly or through a chain of others, belong together.

    Every account of an address is linked to the smallest one only, so an
    address shared by very many accounts has no more links than accounts.
    Tables that grow with the accounts are joined by sorting, never broadcast.
    """
    carried = store(users.select("user_id", trimmed_address("user_email").alias("address"))
                    .union(messages.select("user_id", trimmed_address("recipient_email")))
                    .distinct(), "account-addresses")
    known = carried.where("address <> ''")
    first = store(known.groupBy("address").agg(F.min("user_id").alias("first_id"), F.count("*").alias("n"))
                  .where("n > 1").select("address", "first_id"), "shared-addresses")
    links = (known.join(first.hint("merge"), "address").where("user_id <> first_id")
             .select(F.col("user_id").alias("a"), F.col("first_id").alias("b")).distinct())
    labels = component_labels(links)
    sizes = store(labels.groupBy("label").agg(F.count("*").alias("accounts")), "people")
    people = labels.join(sizes.hint("merge"), "label").select(F.col("node").alias("user_id"), "label", "accounts")
    return (carried.select("user_id").distinct().join(people.hint("merge"), "user_id", "left")
            .select("user_id", F.coalesce("label", "user_id").alias("person_id"),
                    F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")))


def mailing_plan(listed: DataFrame, users: DataFrame, events: DataFrame, messages: DataFrame, day: datetime.date,
                 default_hour: int = 10) -> DataFrame:
    """(email, user_id, local_hour, send_at): the listed users, one per person,
    without anyone who unsubscribed under any of their accounts.

    A person's hour is the one at which they opened most mails, the earliest of
    equals, over all their accounts. `send_at` is when the clocks of the user's
    time zone show it on `day`; where the zone isn't known, those of UTC.
    Like the accounts, people are joined by sorting.
    """
    people = store(recipient_identities(users, messages).select("user_id", "person_id"), "people-of-accounts").hint("merge")
    gone = (suppression_list(events).select("user_id").union(messages.where("event_type = 'unsubscribe'").select("user_id"))
            .distinct().join(people, "user_id").select("person_id").distinct())
    mailed = (listed.join(people, "user_id").join(gone.hint("merge"), "person_id", "left_anti")
              .groupBy("person_id").agg(F.min_by(F.struct("email", "user_id", "user_timezone"), "user_id").alias("mail")))
    local = F.unix_micros("event_time") + F.col("utc_offset_minutes").cast("long") * 60_000_000
    opens = (messages.where("event_type = 'open' and event_time is not null and utc_offset_minutes is not null").distinct()
             .groupBy("user_id", F.pmod(F.floor(local / MICROS_PER_HOUR), F.lit(24)).cast("int").alias("hour")).agg(F.count("*").alias("n")))
    hours = (opens.join(people, "user_id").groupBy("person_id", "hour").agg(F.sum("n").alias("n"))
             .groupBy("person_id").agg(F.max_by("hour", F.struct("n", -F.col("hour"))).alias("hour")))
    zone = F.when(F.col("mail.user_timezone").isin(*sorted(available_timezones())), F.col("mail.user_timezone"))

    def moment(of: Column) -> Column:
        return F.try_make_timestamp(*map(F.lit, (day.year, day.month, day.day)), F.col("local_hour"), F.lit(0), F.lit(0), of)

    return (mailed.join(hours.hint("merge"), "person_id", "left").withColumn("local_hour", F.coalesce("hour", F.lit(default_hour)))
            .select("mail.email", "mail.user_id", "local_hour", F.coalesce(moment(zone), moment(F.lit("UTC"))).alias("send_at")))


def mistyped_addresses(users: DataFrame) -> DataFrame:
    """Pairs of addresses under one name that differ by one character inserted,
    deleted or replaced, each with the users who carried it.

    Such addresses become equal once a character is left out of the longer one,
    or of both. So each address is listed under itself and under every form
    that lacks one character, and only addresses that meet there are compared.
    """
    carried = store(users.select(folded("user_name").alias("name"), trimmed_address("user_email").alias("address"), "user_id")
                    .where("name <> '' and address <> ''").distinct(), "named-addresses")
    addresses = carried.select("name", "address").distinct()
    several = addresses.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    forms = F.expr("""concat(array(xxhash64(name, address)), transform(sequence(1, length(address)),
                      i -> xxhash64(name, concat(left(address, i - 1), substring(address, i + 1)))))""")
    listed = store(addresses.join(several, "name", "left_semi")
                   .select("name", "address", F.explode(F.array_distinct(forms)).alias("form")), "address-forms")
    one_apart = F.expr("l.form = r.form and l.name = r.name and l.address < r.address and levenshtein(l.address, r.address) = 1")
    pairs = store(listed.alias("l").join(listed.alias("r"), one_apart)
                  .select("l.name", F.col("l.address").alias("address_a"), F.col("r.address").alias("address_b")).distinct(), "mistyped")
    found = pairs.select("name", F.explode(F.array("address_a", "address_b")).alias("address")).distinct()
    holders = store(carried.join(found, ["name", "address"]).groupBy("name", "address")
                    .agg(F.array_sort(F.collect_set("user_id")).alias("users")), "address-holders")
    a = holders.select("name", F.col("address").alias("address_a"), F.col("users").alias("users_a"))
    b = holders.select("name", F.col("address").alias("address_b"), F.col("users").alias("users_b"))
    return (pairs.join(a, ["name", "address_a"]).join(b, ["name", "address_b"])
            .select("name", "address_a", "address_b", "users_a", "users_b"))


def send_list_reasons(users: DataFrame, events: DataFrame) -> DataFrame:
    """Every current user with the first reason that keeps them off the next
    mailing: bad_email, unsubscribed (anyone with this address did) or
    shared_address (a smaller user_id has it). NULL for those to be mailed."""
    gone = suppression_list(events).select("user_id", F.lit(True).alias("gone"))
    candidates = store(
        user_current_snapshot(users).join(gone.hint("merge"), "user_id", "left")
        .select(F.lower("user_email").alias("email"), "user_id", "user_name", "user_timezone",
                bad_email("user_email").alias("bad"), F.coalesce("gone", F.lit(False)).alias("gone")), "candidates")
    addresses = store(candidates.where("not bad").groupBy("email")
                      .agg(F.max("gone").alias("any_gone"), F.min("user_id").alias("first_id")), "addresses")
    reason = (F.when(F.col("bad"), "bad_email").when(F.col("any_gone"), "unsubscribed")
              .when(F.col("user_id") != F.col("first_id"), "shared_address"))
    return (candidates.join(addresses.hint("merge"), "email", "left")
            .select("email", "user_id", "user_name", "user_timezone", reason.alias("reason")))


CAMPAIGN_SEND_LIST_SQL = r"""
WITH snapshot AS (
  SELECT * FROM user_details
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY feed_date DESC, user_name DESC NULLS LAST,
    user_email DESC NULLS LAST, user_country DESC NULLS LAST, user_state DESC NULLS LAST,
    user_timezone DESC NULLS LAST, user_last_activity DESC NULLS LAST, user_device_type DESC NULLS LAST) = 1),
gone AS (SELECT DISTINCT lower(user_email) AS email FROM snapshot WHERE user_email IS NOT NULL AND user_id IN
  (SELECT user_id FROM campaign_events WHERE event_type = 'unsubscribe' AND event_status = 1))
SELECT lower(user_email) AS email, user_id, user_name, user_timezone FROM snapshot
WHERE regexp_full_match(user_email, '[^@\s]+@[^@\s]+') AND lower(user_email) NOT IN (SELECT email FROM gone)
QUALIFY row_number() OVER (PARTITION BY lower(user_email) ORDER BY user_id) = 1
"""


def recipient_profile_at_send(events: DataFrame, users: DataFrame) -> DataFrame:
    """For each successful send, the recipient's profile and engagement as
    known when that day began, and whether they opened the campaign.

    Deliveries, first sends and opens are reduced to one row per recipient and
    day. Running totals over these days then give what was known before each,
    so even a very frequent recipient has no more rows than days.
    """
    sent, opened = F.col("event_type") == "sent", F.col("event_type") == "open"
    mails = events.where((sent | opened) & (F.col("event_status") == 1)).withColumn("day", utc_date("received_at"))
    pairs = store(mails.groupBy("campaign_id", "user_id").agg(
        F.min(F.when(sent, F.col("day"))).alias("first_sent"), F.min(F.when(opened, F.col("day"))).alias("first_open"),
        F.collect_set(F.when(sent, F.col("campaign_date"))).alias("dates")), "mailed-pairs")
    sends = pairs.select("campaign_id", "user_id", F.explode("dates").alias("day"),
                         F.col("first_open").isNotNull().alias("opened"))

    profile = F.struct("feed_date", *SNAPSHOT_TIE_ORDER)
    changes = [
        sends.select("user_id", "day"),
        pairs.select("user_id", F.col("first_sent").alias("day"), F.lit(1).alias("sent")),
        pairs.select("user_id", F.col("first_open").alias("day"), F.lit(1).alias("open")),
        mails.where(opened).select("user_id", "day", F.col("campaign_date").alias("last_open")),
        users.select("user_id", F.col("feed_date").alias("day"), profile.alias("profile")),
    ]
    days = changes[0]
    for change in changes[1:]:
        days = days.unionByName(change, allowMissingColumns=True)
    days = days.where("day is not null").groupBy("user_id", "day").agg(
        F.sum("sent").alias("sent"), F.sum("open").alias("open"), F.max("last_open").alias("last_open"),
        F.max("profile").alias("profile"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = store(days.select(
        "user_id", "day", F.coalesce(F.sum("sent").over(before), F.lit(0)).alias("campaigns_sent"),
        F.coalesce(F.sum("open").over(before), F.lit(0)).alias("campaigns_opened"),
        F.max("last_open").over(before).alias("last_open_date"), F.max("profile").over(before).alias("profile")), "known-days")
    return sends.join(known, ["user_id", "day"]).select(
        "campaign_id", "user_id", F.col("day").alias("campaign_date"), F.col("profile.feed_date").alias("profile_date"),
        "profile.user_state", "profile.user_timezone", "profile.user_device_type", "profile.user_last_activity",
        "campaigns_sent", "campaigns_opened", "last_open_date", "opened")


RECIPIENT_PROFILE_AT_SEND_SQL = """
WITH sends AS (SELECT DISTINCT campaign_id, user_id, campaign_date FROM campaign_events
  WHERE event_type = 'sent' AND event_status = 1 AND campaign_date IS NOT NULL),
past AS (SELECT s.campaign_id, s.user_id, s.campaign_date,
    count(DISTINCT e.campaign_id) FILTER (WHERE e.event_type = 'sent') AS campaigns_sent,
    count(DISTINCT e.campaign_id) FILTER (WHERE e.event_type = 'open') AS campaigns_opened,
    max(e.campaign_date) FILTER (WHERE e.event_type = 'open') AS last_open_date
  FROM sends s LEFT JOIN campaign_events e ON e.user_id = s.user_id AND e.event_status = 1
    AND e.received_at < CAST(s.campaign_date AS TIMESTAMP) GROUP BY ALL),
profiles AS (SELECT s.campaign_id, s.user_id, s.campaign_date, u.* EXCLUDE (user_id)
  FROM sends s JOIN user_details u ON u.user_id = s.user_id AND u.feed_date < s.campaign_date
  QUALIFY row_number() OVER (PARTITION BY s.campaign_id, s.user_id, s.campaign_date ORDER BY feed_date DESC,
    user_name DESC NULLS LAST, user_email DESC NULLS LAST, user_country DESC NULLS LAST, user_state DESC NULLS LAST,
    user_timezone DESC NULLS LAST, user_last_activity DESC NULLS LAST, user_device_type DESC NULLS LAST) = 1)
SELECT p.campaign_id, p.user_id, p.campaign_date, f.feed_date AS profile_date, f.user_state, f.user_timezone,
  f.user_device_type, f.user_last_activity, campaigns_sent, campaigns_opened, last_open_date,
  EXISTS (SELECT 1 FROM campaign_events o WHERE o.campaign_id = p.campaign_id AND o.user_id = p.user_id
          AND o.event_type = 'open' AND o.event_status = 1) AS opened
FROM past p LEFT JOIN profiles f USING (campaign_id, user_id, campaign_date)
"""


def _around(values: list[Column], hour: int, reach: int = 2) -> Column:
    """Sum over the hours at most `reach` from `hour`, around midnight."""
    return sum(values[(hour + k) % 24] for k in range(-reach, reach + 1))


def best_send_hour(messages: DataFrame, before: datetime.datetime, prior: float = 8.0) -> DataFrame:
    """The hour, on each recipient's own clock, at which they are likeliest to
    open, learned from what happened before the moment `before` (with a time zone).

    An hour's open rate counts the recipient's messages sent up to two hours
    from it, and `prior` more messages opened as often as everybody's at that
    time. So a recipient with few messages gets an hour that suits most people.
    """
    early = F.unix_micros("event_time") < int(before.timestamp()) * 1_000_000
    sent, opened = F.col("event_type") == "sent", F.col("event_type") == "open"
    local = F.unix_micros("event_time") + F.col("utc_offset_minutes").cast("long") * 60_000_000
    mails = (messages.groupBy("message_id", "campaign_id", "user_id")
             .agg(F.max(F.when(sent, early)).alias("trains"), F.max(F.when(sent, local)).alias("any_local"),
                  F.min(F.when(sent & early, local)).alias("local"),
                  F.coalesce(F.max(opened & early), F.lit(False)).alias("opened"))
             .where("trains and any_local is not null")
             .withColumn("hour", F.pmod(F.floor(F.col("local") / MICROS_PER_HOUR), F.lit(24))))
    counts = store(mails.groupBy("user_id").agg(
        *[F.count_if(F.col("hour") == h).alias(f"sent_{h}") for h in range(24)],
        *[F.count_if((F.col("hour") == h) & F.col("opened")).alias(f"open_{h}") for h in range(24)]), "send-hours")

    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns[1:]]).first()
    rates = [total[f"open_{h}"] / max(1, total[f"sent_{h}"]) for h in range(24)]
    sends, opens = ([F.col(f"{kind}_{h}") for h in range(24)] for kind in ("sent", "open"))
    scores = [F.struct(((_around(opens, h) + prior * _around(rates, h) / 5) / (_around(sends, h) + prior)).alias("rate"),
                       F.lit(h).alias("hour")) for h in range(24)]
    return counts.select("user_id", F.array_max(F.array(*scores))["hour"].alias("best_hour"))
