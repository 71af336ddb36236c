"""Building blocks of the referral programme: typed tables, dimensions and lookups.

Every function maps raw DataFrames to DataFrames; nothing is collected. The
raw tables are read as stored and cleaned here:

* text times become UTC instants (:func:`parse_instant`), expiry text a date;
* the three history tables collapse to one row per key (member, referral, lead);
* the two lookups parse their free text once, on the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.text import first_whole_number, title_case
from ledgerlint.functions.timestamps import parse_calendar_date, parse_instant
from ledgerlint.operators.latest import latest_per_key, newest_by_time_then_id

# Text time columns per table, parsed to instants.
TIME_COLUMNS = {
    "lead_logs": ("created_at",),
    "paid_transactions": ("transaction_at",),
    "referral_rewards": ("created_at",),
    "user_referral_logs": ("created_at",),
    "user_referral_statuses": ("created_at",),
    "user_referrals": ("referral_at", "updated_at"),
}
# Text date columns per table, parsed to calendar dates.
DATE_COLUMNS = {"user_logs": ("membership_expired_date",)}

# Zone columns per table.
ZONE_COLUMNS = {
    "user_logs": ("timezone_homeclub",),
    "lead_logs": ("timezone_location",),
    "paid_transactions": ("timezone_transaction",),
}

SUCCESSFUL = "Berhasil"
PENDING_OR_FAILED = ("Menunggu", "Tidak Berhasil")


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """The table with its text times as instants and text dates as dates."""
    parsed = {c: parse_instant(c) for c in TIME_COLUMNS.get(name, ())}
    parsed.update({c: parse_calendar_date(c) for c in DATE_COLUMNS.get(name, ())})
    return df.withColumns(parsed) if parsed else df


def latest_members(user_logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each member's snapshot with the highest id, all columns as stored.

    ``by`` adds grouping columns (such as a split of a hot key's copies).
    """
    return latest_per_key(user_logs, ["user_id", *by], [F.col("id").desc_nulls_last()])


def latest_leads(lead_logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each lead's latest snapshot by parsed time (unknown time counts as latest), then id."""
    typed = typed_table(lead_logs, "lead_logs")
    latest = latest_per_key(typed, ["lead_id", *by], newest_by_time_then_id("created_at", "id"))
    return latest.select(
        "lead_id", "id", "source_category", "created_at",
        "preferred_location", "timezone_location", "current_status", *by,
    )


def latest_referral_logs(logs: DataFrame) -> DataFrame:
    """Each referral's latest log event by parsed time (unknown counts as latest), then id."""
    typed = typed_table(logs, "user_referral_logs")
    latest = latest_per_key(typed, ["user_referral_id"], newest_by_time_then_id("created_at", "id"))
    return latest.select(
        "user_referral_id",
        F.col("id").alias("referral_details_id"),
        "source_transaction_id",
        "created_at",
        "is_reward_granted",
    )


def grant_summaries(logs: DataFrame) -> DataFrame:
    """Per referral in the log: whether any event granted the reward, and the first grant time."""
    typed = typed_table(logs, "user_referral_logs")
    granted = F.coalesce(F.col("is_reward_granted"), F.lit(False))
    return typed.groupBy("user_referral_id").agg(
        F.bool_or(granted).alias("is_reward_granted_any"),
        F.min(F.when(granted, F.col("created_at"))).alias("reward_granted_at"),
    )


def referral_log_facts(logs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Latest event and grant summary per referral, from one shuffle of the log.

    One aggregate keyed by referral carries both: ``max_by`` picks the latest
    event (unknown time first, then time, then id) while ``bool_or`` and ``min``
    summarise grants. Partial aggregation before the exchange means a referral
    with a large share of all events costs one row per map task.
    """
    typed = typed_table(logs, "user_referral_logs")
    granted = F.coalesce(F.col("is_reward_granted"), F.lit(False))
    newest = F.struct(
        F.col("created_at").isNull().alias("unknown_time"),
        F.col("created_at").alias("time"),
        F.col("id").alias("id"),
    )
    event = F.struct(
        F.col("id").alias("referral_details_id"),
        "source_transaction_id",
        F.col("created_at").alias("latest_referral_log_at"),
        F.col("is_reward_granted").alias("latest_is_reward_granted"),
    )
    return typed.groupBy("user_referral_id", *by).agg(
        F.max_by(event, newest).alias("latest"),
        F.bool_or(granted).alias("is_reward_granted_any"),
        F.min(F.when(granted, F.col("created_at"))).alias("reward_granted_at"),
    ).select("user_referral_id", *by, "latest.*", "is_reward_granted_any", "reward_granted_at")


def reward_lookup(rewards: DataFrame) -> DataFrame:
    """Reward id, its text and the number of reward days read from the text."""
    return rewards.select(
        "id", "reward_value", first_whole_number("reward_value").alias("num_reward_days")
    )


def status_lookup(statuses: DataFrame) -> DataFrame:
    """Status id and its description in title case, the form every status rule compares."""
    return statuses.select("id", title_case("description").alias("referral_status"))


def source_category(source: str, lead_category: str) -> F.Column:
    """Online or Offline from the stored source text; lead referrals take the lead's category.

    Matching is on the stored text, case-sensitive, before any re-casing.
    """
    s = F.col(source)
    return (
        F.when(s == "User Sign Up", F.lit("Online"))
        .when(s == "Draft Transaction", F.lit("Offline"))
        .when(s == "Lead", F.col(lead_category))
    )
