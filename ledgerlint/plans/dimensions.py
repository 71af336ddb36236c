"""Jobs that expose the programme's dimensions and lookups on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.functions.text import title_case
from ledgerlint.functions.timestamps import parse_instant
from ledgerlint.operators.lookup import left_lookup
from ledgerlint.operators.skew import hot_keys, hot_split_join, join_split, shuffle_parts, with_split
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_table


def latest_member_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member dimension: each member's snapshot with the highest id, as stored."""
    return model.latest_members(read_table(spark, data_dir, "user_logs"))


def latest_referral_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest event per referral: source of the fallback transaction id and details id."""
    use_utc(spark)
    return model.latest_referral_logs(read_table(spark, data_dir, "user_referral_logs"))


def latest_lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot per lead, which gives lead referrals their source category."""
    use_utc(spark)
    return model.latest_leads(read_table(spark, data_dir, "lead_logs"))


def referral_grant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referral in the log: whether any event granted the reward, and when first."""
    use_utc(spark)
    return model.grant_summaries(read_table(spark, data_dir, "user_referral_logs"))


def reward_days_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward days read out of each reward's free-text value."""
    return model.reward_lookup(read_table(spark, data_dir, "referral_rewards"))


def referral_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status descriptions in title case, the form every status rule compares."""
    return model.status_lookup(read_table(spark, data_dir, "user_referral_statuses"))


def grant_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each referral to the first granting of its reward."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", parse_instant("referral_at").alias("referral_at")
    )
    grants = model.grant_summaries(read_table(spark, data_dir, "user_referral_logs")).select(
        "user_referral_id", "reward_granted_at"
    ).where(F.col("reward_granted_at").isNotNull())
    joined = hot_split_join(
        referrals.where(F.col("referral_at").isNotNull()), grants, "referral_id", "user_referral_id", "inner"
    )
    latency = F.unix_micros("reward_granted_at") - F.unix_micros("referral_at")
    # Whole seconds, rounded toward zero.
    seconds = F.when(latency >= 0, F.floor(latency / 1_000_000)).otherwise(
        -F.floor(-latency / 1_000_000)
    )
    return joined.select(
        "referral_id", "referral_at", "reward_granted_at",
        seconds.cast("bigint").alias("latency_seconds"),
    )


def resolved_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referral's transaction id, falling back to its latest log's, and that log's id."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").select("referral_id", "transaction_id")
    latest = model.latest_referral_logs(read_table(spark, data_dir, "user_referral_logs")).select(
        "user_referral_id", "referral_details_id", "source_transaction_id"
    )
    df = hot_split_join(referrals, latest, "referral_id", "user_referral_id")
    return df.select(
        "referral_id", "referral_details_id",
        F.coalesce("transaction_id", "source_transaction_id").alias("transaction_id"),
    )


def _referee_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referee_id", "referee_name", "referee_phone"
    )
    members = model.latest_members(read_table(spark, data_dir, "user_logs")).select(
        "user_id", F.col("name").alias("__member_name"), F.col("phone_number").alias("__member_phone")
    )
    df = hot_split_join(referrals, members, "referee_id", "user_id")
    return df.select(
        "referral_id", "referee_id",
        F.coalesce("referee_name", "__member_name").alias("referee_name"),
        F.coalesce("referee_phone", "__member_phone").alias("referee_phone"),
    )


def referee_contact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing referee name and phone filled, independently, from the referee's latest snapshot."""
    return _referee_backfilled(spark, data_dir)


def referee_contact_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrals whose referee still lacks a name or phone after the backfill."""
    df = _referee_backfilled(spark, data_dir)
    missing_name = F.col("referee_name").isNull()
    missing_phone = F.col("referee_phone").isNull()
    return df.where(missing_name | missing_phone).select(
        "referral_id", "referee_id",
        missing_name.alias("missing_name"), missing_phone.alias("missing_phone"),
    )


def referral_source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online or Offline per referral; lead referrals take their lead's latest category."""
    use_utc(spark)
    return _source_categories(spark, data_dir).select(
        "referral_id", "referral_source", "referral_source_category"
    )


def _source_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referral_source", "referee_id"
    )
    leads = model.latest_leads(read_table(spark, data_dir, "lead_logs")).select(
        "lead_id", "source_category"
    )
    df = hot_split_join(referrals, leads, "referee_id", "lead_id")
    category = model.source_category("referral_source", "source_category")
    return df.select(
        "referral_id",
        title_case("referral_source").alias("referral_source"),
        title_case(category).alias("referral_source_category"),
    )


def referral_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of referrals by (re-cased) source and source category."""
    use_utc(spark)
    counts = _source_categories(spark, data_dir).groupBy(
        "referral_source", "referral_source_category"
    ).agg(F.count(F.lit(1)).alias("referrals"))
    # The category lookup neither drops nor repeats referrals.
    total = read_table(spark, data_dir, "user_referrals").agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "referral_source", "referral_source_category", "referrals",
        (F.col("referrals") / total).alias("share"),
    )


def lead_status_of_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far referred leads got, by their latest lead status, for lead referrals."""
    use_utc(spark)
    referrals = read_table(spark, data_dir, "user_referrals").where(
        F.col("referral_source") == "Lead"
    ).select("referral_id", "referee_id")
    leads = model.latest_leads(read_table(spark, data_dir, "lead_logs")).select(
        "lead_id", "current_status"
    )
    df = hot_split_join(referrals, leads, "referee_id", "lead_id")
    return df.groupBy(title_case(F.trim("current_status")).alias("current_status")).agg(
        F.count(F.lit(1)).alias("referrals")
    )


def referee_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the polymorphic referee id resolves (lead, member, both, neither) per source."""
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "referral_source", "referee_id"
    )
    lead_ids = read_table(spark, data_dir, "lead_logs").select(
        F.col("lead_id").alias("__id")).distinct().withColumn("__is_lead", F.lit(True))
    member_ids = read_table(spark, data_dir, "user_logs").select(
        F.col("user_id").alias("__id")).distinct().withColumn("__is_member", F.lit(True))
    # Both lookups share one exchange of the referrals, with hot referees split.
    hot = hot_keys(referrals, "referee_id", shuffle_parts(referrals))
    df = with_split(
        referrals.withColumn("__position", F.monotonically_increasing_id()),
        "referee_id", hot, F.col("__position"), "__referee",
    )
    df = join_split(df, lead_ids, "referee_id", "__id", hot, "__referee")
    df = join_split(df, member_ids, "referee_id", "__id", hot, "__referee")
    lead = F.coalesce("__is_lead", F.lit(False))
    member = F.coalesce("__is_member", F.lit(False))
    kind = (
        F.when(F.col("referee_id").isNull(), "none")
        .when(lead & member, "both")
        .when(lead, "lead")
        .when(member, "member")
        .otherwise("unknown")
    )
    return df.groupBy("referral_source", kind.alias("referee_kind")).agg(
        F.count(F.lit(1)).alias("referrals")
    )


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty members who referred the most distinct referrals, with their latest name."""
    referrals = read_table(spark, data_dir, "user_referrals").where(F.col("referrer_id").isNotNull())
    # Distinct pairs first, then a plain count: a hot referrer is pre-aggregated map-side.
    counts = referrals.select("referrer_id", "referral_id").distinct().groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals")
    )
    top = counts.orderBy(F.col("referrals").desc(), F.col("referrer_id").asc()).limit(20)
    # Twenty ids, so only their snapshots are collapsed.
    wanted = F.broadcast(top.select(F.col("referrer_id").alias("user_id")))
    snapshots = read_table(spark, data_dir, "user_logs").join(wanted, "user_id", "left_semi")
    members = model.latest_members(snapshots).select("user_id", title_case("name").alias("name"))
    ranked = left_lookup(top, members, "referrer_id", "user_id")
    # Ranks over the twenty kept rows only.
    w = F.row_number().over(Window.orderBy(F.col("referrals").desc(), F.col("referrer_id").asc()))
    return ranked.select(w.cast("bigint").alias("rank"), "referrer_id", "name", "referrals")


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

LATEST_MEMBER_SNAPSHOT_SQL = f"SELECT * FROM {sql.latest_member()}"

LATEST_REFERRAL_LOG_SQL = f"""
SELECT user_referral_id, id AS referral_details_id, source_transaction_id,
       created_ts AS created_at, is_reward_granted
FROM {sql.latest_log()}"""

LATEST_LEAD_STATE_SQL = f"""
SELECT lead_id, id, source_category, created_ts AS created_at, preferred_location,
       timezone_location, current_status
FROM {sql.latest_lead()}"""

REFERRAL_GRANT_SUMMARY_SQL = f"SELECT * FROM {sql.grants()}"

REWARD_DAYS_LOOKUP_SQL = f"SELECT * FROM {sql.rewards()}"

REFERRAL_STATUS_LOOKUP_SQL = f"SELECT * FROM {sql.statuses()}"

GRANT_LATENCY_SQL = f"""
SELECT r.referral_id, {sql.instant('r.referral_at')} AS referral_at, g.reward_granted_at,
       CAST(trunc(epoch_us(g.reward_granted_at - {sql.instant('r.referral_at')}) / 1000000) AS BIGINT)
         AS latency_seconds
FROM user_referrals r JOIN {sql.grants()} g ON g.user_referral_id = r.referral_id
WHERE {sql.instant('r.referral_at')} IS NOT NULL AND g.reward_granted_at IS NOT NULL"""

RESOLVED_TRANSACTION_IDS_SQL = f"""
SELECT r.referral_id, l.id AS referral_details_id,
       coalesce(r.transaction_id, l.source_transaction_id) AS transaction_id
FROM user_referrals r LEFT JOIN {sql.latest_log()} l ON l.user_referral_id = r.referral_id"""

REFEREE_CONTACT_BACKFILL_SQL = f"""
SELECT r.referral_id, r.referee_id, coalesce(r.referee_name, m.name) AS referee_name,
       coalesce(r.referee_phone, m.phone_number) AS referee_phone
FROM user_referrals r LEFT JOIN {sql.latest_member()} m ON m.user_id = r.referee_id"""

REFEREE_CONTACT_GAPS_SQL = f"""
SELECT referral_id, referee_id, referee_name IS NULL AS missing_name,
       referee_phone IS NULL AS missing_phone
FROM ({REFEREE_CONTACT_BACKFILL_SQL}) b
WHERE referee_name IS NULL OR referee_phone IS NULL"""

_SOURCE_CATEGORIES = f"""
SELECT r.referral_id, {sql.title('r.referral_source')} AS referral_source,
       {sql.title('''CASE r.referral_source WHEN 'User Sign Up' THEN 'Online'
                  WHEN 'Draft Transaction' THEN 'Offline'
                  WHEN 'Lead' THEN l.source_category END''')} AS referral_source_category
FROM user_referrals r LEFT JOIN {sql.latest_lead()} l ON l.lead_id = r.referee_id"""

REFERRAL_SOURCE_CATEGORY_SQL = _SOURCE_CATEGORIES

REFERRAL_SOURCE_MIX_SQL = f"""
SELECT referral_source, referral_source_category, CAST(count(*) AS BIGINT) AS referrals,
       count(*) / sum(count(*)) OVER () AS share
FROM ({_SOURCE_CATEGORIES}) c GROUP BY ALL"""

LEAD_STATUS_OF_REFEREES_SQL = f"""
SELECT {sql.title('trim(l.current_status)')} AS current_status, CAST(count(*) AS BIGINT) AS referrals
FROM user_referrals r LEFT JOIN {sql.latest_lead()} l ON l.lead_id = r.referee_id
WHERE r.referral_source = 'Lead' GROUP BY 1"""

REFEREE_KIND_COUNTS_SQL = """
SELECT referral_source,
       CASE WHEN referee_id IS NULL THEN 'none'
            WHEN is_lead AND is_member THEN 'both' WHEN is_lead THEN 'lead'
            WHEN is_member THEN 'member' ELSE 'unknown' END AS referee_kind,
       CAST(count(*) AS BIGINT) AS referrals
FROM (SELECT r.referral_source, r.referee_id,
             r.referee_id IN (SELECT lead_id FROM lead_logs) AS is_lead,
             r.referee_id IN (SELECT user_id FROM user_logs) AS is_member
      FROM user_referrals r) GROUP BY 1, 2"""

TOP_REFERRERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.referrals DESC, c.referrer_id) AS BIGINT) AS rank,
       c.referrer_id, {sql.title('m.name')} AS name, c.referrals
FROM (SELECT referrer_id, CAST(count(DISTINCT referral_id) AS BIGINT) AS referrals
      FROM user_referrals WHERE referrer_id IS NOT NULL GROUP BY 1) c
LEFT JOIN {sql.latest_member()} m ON m.user_id = c.referrer_id
ORDER BY rank LIMIT 20"""
