"""The referral validation report: enrich, localise, re-case and judge each referral.

One lazy plan from the seven raw tables:

1. the fact (one row per ``user_referrals`` row, repeated rows kept) takes its
   latest log event and grant summary, shuffled once on the referral id;
2. status and reward are looked up;
3. the transaction id falls back to the latest log's and joins the payments;
   a payment id on several rows yields one report row per payment row;
4. the referee id is looked up as a lead and as a member over one exchange;
5. the referrer joins the latest member snapshot;
6. times become wall-clock times in the referrer's zone (the payment's zone for
   the payment time), text is title-cased, and the rules decide the verdict.

Null join keys never match. Every shuffled lookup spreads null keys, and
splits keys that hold a large share of the fact (a busy referrer, many copies
of one referral, a shared transaction), over several tasks
(:mod:`ledgerlint.operators.skew`).

The payment and referral times are compared as wall-clock times in their two
zones, not as instants: a payment a few seconds after a referral in a zone one
hour east can look an hour earlier. This mirrors how the programme reads its
own records and is kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.text import title_case
from ledgerlint.functions.timestamps import month_start, parse_calendar_date, to_wall_clock
from ledgerlint.functions.zones import with_safe_zone
from ledgerlint.operators.lookup import left_lookup
from ledgerlint.operators.rules import Rule, RuleSet, apply_rules, holds
from ledgerlint.operators.skew import (
    SPLIT,
    hot_list,
    join_replicated,
    key_counts,
    replicate_hot,
    shuffle_parts,
    split_hot_join,
    with_split,
)
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_tables

VERDICT = "is_business_logic_valid"


KEYS = ("referral_id", "referee_id", "referrer_id", "transaction_id")


def _hot(tables: dict[str, DataFrame]) -> dict[str, DataFrame | None]:
    """Hot keys of the fact's key columns, from one pass over the fact and one over the log.

    A referral without its own transaction id takes the one on its latest log, so a
    payment key's rows are at most its own uses plus its log rows; both are counted,
    which finds every key above the share (and perhaps a few below it, which are
    split needlessly but joined exactly).
    """
    fact, logs = tables["user_referrals"], tables["user_referral_logs"]
    parts = shuffle_parts(fact)
    rows, counts = key_counts(fact, list(KEYS), parts)
    logged = key_counts(logs, ["source_transaction_id"], parts)[1]["source_transaction_id"]
    own = counts["transaction_id"]
    counts["transaction_id"] = {k: own.get(k, 0) + logged.get(k, 0) for k in own | logged}
    return {k: hot_list(fact, k, counts[k], rows, parts) for k in KEYS}


# Position of each fact row, taken once: it spreads a hot key's rows (repeated
# copies of one referral included) and null keys over splits.
ROW = "__row"


def _with_logs_and_lookups(tables: dict[str, DataFrame], hot: DataFrame | None) -> DataFrame:
    fact = model.typed_table(tables["user_referrals"], "user_referrals").withColumn(
        ROW, F.monotonically_increasing_id()
    )
    logs = model.referral_log_facts(
        replicate_hot(tables["user_referral_logs"], "user_referral_id", hot), by=(SPLIT,)
    )
    df = with_split(fact, "referral_id", hot, F.col(ROW), "__log")
    df = join_replicated(df, logs, "referral_id", "user_referral_id", "__log").drop(
        "__log_key", "__log_split"
    )

    statuses = model.status_lookup(tables["user_referral_statuses"])
    df = left_lookup(df, statuses, "user_referral_status_id", "id")
    rewards = model.reward_lookup(tables["referral_rewards"])
    df = left_lookup(df, rewards, "referral_reward_id", "id")
    return df.withColumn(
        "transaction_id_final", F.coalesce("transaction_id", "source_transaction_id")
    )


def _with_payment(df: DataFrame, payments_raw: DataFrame, hot: DataFrame | None) -> DataFrame:
    payments = model.typed_table(payments_raw, "paid_transactions").select(
        F.col("transaction_id").alias("__payment_id"),
        "transaction_status", "transaction_at", "transaction_location",
        "timezone_transaction", "transaction_type",
    )
    return split_hot_join(df, payments, "transaction_id_final", "__payment_id", hot, F.col(ROW))


def _with_referee(df: DataFrame, user_logs: DataFrame, lead_logs: DataFrame, hot: DataFrame | None) -> DataFrame:
    # The lead and the member lookups share one exchange of the fact; each
    # dimension is collapsed already partitioned by key and split.
    df = with_split(df, "referee_id", hot, F.col(ROW), "__referee")
    leads = model.latest_leads(replicate_hot(lead_logs, "lead_id", hot), by=(SPLIT,)).select(
        "lead_id", SPLIT, "source_category"
    )
    df = join_replicated(df, leads, "referee_id", "lead_id", "__referee")
    referees = model.latest_members(replicate_hot(user_logs, "user_id", hot), by=(SPLIT,)).select(
        "user_id", SPLIT,
        F.col("name").alias("__referee_member_name"),
        F.col("phone_number").alias("__referee_member_phone"),
    )
    df = join_replicated(df, referees, "referee_id", "user_id", "__referee")
    return df.withColumns({
        "referee_name": F.coalesce("referee_name", "__referee_member_name"),
        "referee_phone": F.coalesce("referee_phone", "__referee_member_phone"),
        "referral_source_category": model.source_category("referral_source", "source_category"),
    }).drop("__referee_key", "__referee_split", "__referee_member_name", "__referee_member_phone")


def _with_referrer(df: DataFrame, user_logs: DataFrame, hot: DataFrame | None) -> DataFrame:
    members = model.latest_members(replicate_hot(user_logs, "user_id", hot), by=(SPLIT,))
    referrers = members.select(
        "user_id", SPLIT,
        F.col("name").alias("referrer_name"),
        F.col("phone_number").alias("referrer_phone_number"),
        F.col("homeclub").alias("referrer_homeclub"),
        F.col("timezone_homeclub").alias("referrer_timezone"),
        parse_calendar_date("membership_expired_date").alias("referrer_membership_expired_date"),
        F.col("is_deleted").alias("referrer_is_deleted"),
    )
    df = with_split(df, "referrer_id", hot, F.col(ROW), "__referrer")
    return join_replicated(df, referrers, "referrer_id", "user_id", "__referrer").drop(
        "__referrer_key", "__referrer_split"
    )


def _localised(df: DataFrame) -> DataFrame:
    df = with_safe_zone(df, "referrer_timezone", "__referrer_zone")
    df = with_safe_zone(df, "timezone_transaction", "__payment_zone")
    return df.withColumns({
        "referral_at_local": to_wall_clock("referral_at", "__referrer_zone"),
        "updated_at_local": to_wall_clock("updated_at", "__referrer_zone"),
        "reward_granted_at_local": to_wall_clock("reward_granted_at", "__referrer_zone"),
        "transaction_at_local": to_wall_clock("transaction_at", "__payment_zone"),
    }).drop("__referrer_zone", "__payment_zone")


RECASED_COLUMNS = (
    "referral_source", "referral_source_category", "transaction_status",
    "transaction_type", "transaction_location", "referrer_name", "referee_name",
)


def referral_rules() -> RuleSet:
    """Accept and reject rules over an enriched, localised and re-cased referral."""
    days = F.col("num_reward_days")
    status = F.col("referral_status")
    tx_at = F.col("transaction_at_local")
    ref_at = F.col("referral_at_local")

    has_reward = holds(days > 0)
    successful = holds(status == model.SUCCESSFUL)
    pending_or_failed = holds(status.isin(*model.PENDING_OR_FAILED))
    has_transaction_id = F.col("transaction_id_final").isNotNull()
    paid = holds(F.col("transaction_status") == "Paid")
    new_purchase = holds(F.col("transaction_type") == "New")
    paid_after = holds(tx_at > ref_at)
    paid_before = holds(tx_at < ref_at)
    same_month = holds(month_start(tx_at) == month_start(ref_at))
    membership_active = holds(F.col("referrer_membership_expired_date") >= F.to_date(ref_at))
    referrer_not_deleted = ~holds(F.col("referrer_is_deleted"))
    granted = holds(F.col("is_reward_granted_any"))

    return RuleSet(
        accept=(
            Rule(
                "accept_earned_reward",
                has_reward & successful & has_transaction_id & paid & new_purchase
                & paid_after & same_month & membership_active & referrer_not_deleted & granted,
                "successful, granted, new paid transaction later in the same month, "
                "active undeleted referrer",
            ),
            Rule("accept_no_reward_due", pending_or_failed & ~has_reward,
                 "pending or failed without reward"),
        ),
        reject=(
            Rule("reject_reward_without_success", has_reward & ~successful,
                 "reward on a status other than successful"),
            Rule("reject_reward_without_transaction", has_reward & ~has_transaction_id,
                 "reward without any transaction id"),
            Rule("reject_payment_without_reward", ~has_reward & has_transaction_id & paid & paid_after,
                 "paid transaction after the referral that earned no reward"),
            Rule("reject_success_without_reward", successful & ~has_reward,
                 "successful referral without reward"),
            Rule("reject_transaction_before_referral", paid_before,
                 "transaction earlier than the referral"),
        ),
    )


# Flag column of every rule, accept rules first.
RULE_NAMES = (
    "accept_earned_reward", "accept_no_reward_due",
    "reject_reward_without_success", "reject_reward_without_transaction",
    "reject_payment_without_reward", "reject_success_without_reward",
    "reject_transaction_before_referral",
)


def judged_referrals(tables: dict[str, DataFrame], with_referee: bool = True) -> DataFrame:
    """Every enriched referral row with one flag per rule and the verdict.

    ``with_referee=False`` skips the lead and referee lookups, which only feed
    display columns, for jobs that need just the rules.
    """
    hot = _hot(tables)
    df = _with_logs_and_lookups(tables, hot["referral_id"])
    df = _with_payment(df, tables["paid_transactions"], hot["transaction_id"])
    if with_referee:
        df = _with_referee(df, tables["user_logs"], tables["lead_logs"], hot["referee_id"])
    df = _with_referrer(df, tables["user_logs"], hot["referrer_id"])
    df = _localised(df).drop(ROW)
    df = df.withColumns({c: title_case(c) for c in RECASED_COLUMNS if c in df.columns})
    return apply_rules(df, referral_rules(), VERDICT)


def report_projection(judged: DataFrame) -> DataFrame:
    """The 22 report columns; local times and the resolved id take the original names."""
    return judged.select(
        F.col("referral_details_id").cast("bigint"),
        "referral_id", "referral_source", "referral_source_category",
        F.col("referral_at_local").alias("referral_at"),
        "referrer_id", "referrer_name", "referrer_phone_number", "referrer_homeclub",
        "referee_id", "referee_name", "referee_phone", "referral_status",
        F.col("num_reward_days").cast("bigint"),
        F.col("transaction_id_final").alias("transaction_id"),
        "transaction_status",
        F.col("transaction_at_local").alias("transaction_at"),
        "transaction_location", "transaction_type",
        F.col("updated_at_local").alias("updated_at"),
        F.col("reward_granted_at_local").alias("reward_granted_at"),
        VERDICT,
    )


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    return report_projection(judged_referrals(tables))


def referral_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship audit: one row per referral and matching payment, with the verdict."""
    use_utc(spark)
    return validation_report(read_tables(spark, data_dir))


# --- Reference SQL (DuckDB, over views named after the tables) stating the report.

JUDGED_REFERRALS_SQL = f"""
WITH zones AS {sql.zone_names()},
enriched AS (
  SELECT r.referral_id, r.referral_source, r.referrer_id, r.referee_id,
         {sql.instant('r.referral_at')} AS referral_at_utc, {sql.instant('r.updated_at')} AS updated_at_utc,
         l.id AS referral_details_id,
         coalesce(r.transaction_id, l.source_transaction_id) AS transaction_id_final,
         g.is_reward_granted_any, g.reward_granted_at,
         s.referral_status, w.num_reward_days,
         p.transaction_status, {sql.instant('p.transaction_at')} AS transaction_at_utc,
         p.transaction_location, p.timezone_transaction, p.transaction_type,
         CASE r.referral_source WHEN 'User Sign Up' THEN 'Online' WHEN 'Draft Transaction' THEN 'Offline'
              WHEN 'Lead' THEN ld.source_category END AS source_category_raw,
         coalesce(r.referee_name, ee.name) AS referee_name_raw,
         coalesce(r.referee_phone, ee.phone_number) AS referee_phone,
         er.name AS referrer_name_raw, er.phone_number AS referrer_phone_number,
         er.homeclub AS referrer_homeclub, er.timezone_homeclub AS referrer_timezone,
         {sql.calendar_date('er.membership_expired_date')} AS expiry, er.is_deleted
  FROM user_referrals r
  LEFT JOIN {sql.latest_log()} l ON l.user_referral_id = r.referral_id
  LEFT JOIN {sql.grants()} g ON g.user_referral_id = r.referral_id
  LEFT JOIN {sql.statuses()} s ON s.id = r.user_referral_status_id
  LEFT JOIN {sql.rewards()} w ON w.id = r.referral_reward_id
  LEFT JOIN paid_transactions p ON p.transaction_id = coalesce(r.transaction_id, l.source_transaction_id)
  LEFT JOIN {sql.latest_lead()} ld ON ld.lead_id = r.referee_id
  LEFT JOIN {sql.latest_member()} ee ON ee.user_id = r.referee_id
  LEFT JOIN {sql.latest_member()} er ON er.user_id = r.referrer_id
),
localised AS (
  SELECT e.*,
         {sql.wall_clock('referral_at_utc', 'referrer_timezone', 'zr.zone_name')} AS referral_at_local,
         {sql.wall_clock('updated_at_utc', 'referrer_timezone', 'zr.zone_name')} AS updated_at_local,
         {sql.wall_clock('reward_granted_at', 'referrer_timezone', 'zr.zone_name')} AS reward_granted_at_local,
         {sql.wall_clock('transaction_at_utc', 'timezone_transaction', 'zt.zone_name')} AS transaction_at_local,
         {sql.title('referral_source')} AS referral_source_t,
         {sql.title('source_category_raw')} AS referral_source_category,
         {sql.title('transaction_status')} AS transaction_status_t,
         {sql.title('transaction_type')} AS transaction_type_t,
         {sql.title('transaction_location')} AS transaction_location_t,
         {sql.title('referrer_name_raw')} AS referrer_name,
         {sql.title('referee_name_raw')} AS referee_name
  FROM enriched e
  LEFT JOIN zones zr ON zr.zone_key = lower(e.referrer_timezone)
  LEFT JOIN zones zt ON zt.zone_key = lower(e.timezone_transaction)
),
leaves AS (
  SELECT *,
    coalesce(num_reward_days > 0, false) AS has_reward,
    coalesce(referral_status = 'Berhasil', false) AS successful,
    coalesce(referral_status IN ('Menunggu', 'Tidak Berhasil'), false) AS pending_or_failed,
    transaction_id_final IS NOT NULL AS has_tx,
    coalesce(transaction_status_t = 'Paid', false) AS paid,
    coalesce(transaction_type_t = 'New', false) AS new_purchase,
    coalesce(transaction_at_local > referral_at_local, false) AS paid_after,
    coalesce(transaction_at_local < referral_at_local, false) AS paid_before,
    coalesce(date_trunc('month', transaction_at_local) = date_trunc('month', referral_at_local), false)
      AS same_month,
    coalesce(expiry >= CAST(referral_at_local AS DATE), false) AS membership_active,
    NOT coalesce(is_deleted, false) AS not_deleted,
    coalesce(is_reward_granted_any, false) AS granted
  FROM localised
),
judged AS (
  SELECT *,
    has_reward AND successful AND has_tx AND paid AND new_purchase AND paid_after AND same_month
      AND membership_active AND not_deleted AND granted AS accept_earned_reward,
    pending_or_failed AND NOT has_reward AS accept_no_reward_due,
    has_reward AND NOT successful AS reject_reward_without_success,
    has_reward AND NOT has_tx AS reject_reward_without_transaction,
    NOT has_reward AND has_tx AND paid AND paid_after AS reject_payment_without_reward,
    successful AND NOT has_reward AS reject_success_without_reward,
    paid_before AS reject_transaction_before_referral
  FROM leaves
)
SELECT *, (accept_earned_reward OR accept_no_reward_due) AND NOT (
  reject_reward_without_success OR reject_reward_without_transaction OR reject_payment_without_reward
  OR reject_success_without_reward OR reject_transaction_before_referral) AS is_business_logic_valid
FROM judged"""

REFERRAL_VALIDATION_REPORT_SQL = f"""
SELECT referral_details_id, referral_id, referral_source_t AS referral_source, referral_source_category,
       referral_at_local AS referral_at, referrer_id, referrer_name, referrer_phone_number,
       referrer_homeclub, referee_id, referee_name, referee_phone, referral_status,
       num_reward_days, transaction_id_final AS transaction_id, transaction_status_t AS transaction_status,
       transaction_at_local AS transaction_at, transaction_location_t AS transaction_location,
       transaction_type_t AS transaction_type, updated_at_local AS updated_at,
       reward_granted_at_local AS reward_granted_at, is_business_logic_valid
FROM ({JUDGED_REFERRALS_SQL})"""
