"""Jobs over the event and snapshot histories: states at a time, late arrivals, unbroken periods."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.functions.timestamps import month_start, parse_instant
from ledgerlint.operators.ordered import exact_medians, running_max, with_ranges
from ledgerlint.operators.skew import hot_keys, hot_list, hot_split_join, key_counts, shuffle_parts, split_hot_join
from ledgerlint.plans import model
from ledgerlint.plans import sqltext as sql
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_table

DAY_MICROS = 86_400_000_000


def state_as_of(
    facts: DataFrame, states: DataFrame, fact_key: str, state_key: str, fact_time: str, state_time: str, name: str
) -> DataFrame:
    """Add to every fact the latest state of its key at or before the fact's time, as a struct.

    ``states`` has the key, a time and further columns, of which the first breaks ties between
    equal times, the highest winning. The struct ``name`` holds the time and these columns; it is
    null where no state precedes the fact or the fact has no time. Facts with a null key
    and states without a key or time count for nothing. Facts and states are laid into one
    sequence per key, cut by time, so a key with a large share of all rows spreads over tasks.
    """
    fields = [c for c in states.columns if c != state_key]
    state = F.struct(state_time, *(c for c in fields if c != state_time))
    right = states.where(F.col(state_key).isNotNull() & F.col(state_time).isNotNull()).select(
        F.col(state_key).alias("__key"), F.unix_micros(state_time).alias("__time"), state.alias("__state")
    )
    left = facts.select(
        F.col(fact_key).alias("__key"), F.unix_micros(fact_time).alias("__time"), F.struct(*facts.columns).alias("__fact")
    )
    rows = with_ranges(left.unionByName(right, allowMissingColumns=True), "__time")
    found = running_max(rows, "__time", F.col("__state"), name, keys=["__key"])
    usable = F.col("__time").isNotNull() & F.col("__key").isNotNull()
    return found.where("__fact is not null").select("__fact.*", F.when(usable, F.col(name)).alias(name))


def lead_state_at_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state every referred lead was in when it was referred, copies of a referral counted once."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "lead_logs").select(
        "lead_id", "id", parse_instant("created_at").alias("at"), "current_status"
    )
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", F.col("referee_id").alias("lead_id"), parse_instant("referral_at").alias("referral_at")
    ).dropDuplicates(["referral_id"])
    known = leads.select(F.col("lead_id").alias("known_id")).distinct()
    referred = hot_split_join(referrals, known, "lead_id", "known_id", "left_semi")
    found = state_as_of(referred, leads, "lead_id", "lead_id", "referral_at", "at", "state")
    return found.select(
        "referral_id", "lead_id", "referral_at",
        F.col("state.id").alias("lead_log_id"), F.col("state.at").alias("lead_at"), F.col("state.current_status").alias("current_status"),
    )


def late_log_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many log events of a referral came so many days after a later one had arrived.

    Events arrive in the order of their id. A stream over the log needs a late-arrival window
    of at least the delays shown here.
    """
    use_utc(spark)
    logs = read_table(spark, data_dir, "user_referral_logs").select(
        "id", "user_referral_id", F.unix_micros(parse_instant("created_at")).alias("time")
    )
    events = running_max(with_ranges(logs.where("time is not null"), "id"), "id", F.col("time"), "latest", before=True)
    # Deliveries of one event stand together in their range.
    previous = F.lag("id").over(Window.partitionBy("__range").orderBy("id"))
    late = events.withColumn("repeated", F.coalesce(previous == F.col("id"), F.lit(False))).where("latest > time and not repeated")
    delay = F.floor((F.col("latest") - F.col("time")) / DAY_MICROS).cast("bigint")
    return late.groupBy("user_referral_id", delay.alias("delay_days")).agg(F.count("*").alias("events"))


def referral_conversion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of referral: referrals, those followed by a new paid membership, and the median days to it."""
    use_utc(spark)
    logs = model.latest_referral_logs(read_table(spark, data_dir, "user_referral_logs")).select(
        "user_referral_id", "source_transaction_id"
    )
    referrals = read_table(spark, data_dir, "user_referrals").select(
        "referral_id", "transaction_id", parse_instant("referral_at").alias("referral_at")
    )
    referrals = referrals.where("referral_at is not null").dropDuplicates(["referral_id"])
    # One row on either side, so no key of this join can be hot.
    named = referrals.join(logs, referrals.referral_id == logs.user_referral_id, "left").select(
        "referral_at", F.coalesce("transaction_id", "source_transaction_id").alias("transaction_id"),
        F.col("referral_id").alias("spread"),
    )
    new_paid = (F.lower("transaction_status") == "paid") & (F.lower("transaction_type") == "new")
    payments = read_table(spark, data_dir, "paid_transactions").where(new_paid).select(
        F.col("transaction_id").alias("payment_id"), parse_instant("transaction_at").alias("paid_at")
    ).dropDuplicates(["payment_id"])
    hot = hot_keys(referrals, "transaction_id", shuffle_parts(referrals))
    paid = split_hot_join(named, payments, "transaction_id", "payment_id", hot, F.col("spread"))
    wait = F.when(F.col("paid_at") > F.col("referral_at"), F.unix_micros("paid_at") - F.unix_micros("referral_at"))
    waits = paid.select(month_start("referral_at").alias("month"), wait.alias("wait"))
    months = waits.groupBy("month").agg(F.count("*").alias("referrals"), F.count("wait").alias("converted"))
    medians = exact_medians(waits, "month", "wait")
    return months.join(medians, "month", "left").select(
        "month", "referrals", "converted", (F.col("median") / DAY_MICROS).alias("median_days")
    )


STATE_COLUMNS = ("name", "phone_number", "homeclub", "timezone_homeclub", "is_deleted")


def member_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken state of a member, from successive snapshots that agree in ``STATE_COLUMNS``.

    A snapshot that differs only in its expiry date continues a period. Members hold few
    snapshots each; one with a large share of all rows is spread by ranges of the id.
    """
    members = read_table(spark, data_dir, "user_logs")
    parts = shuffle_parts(members)
    rows, counts = key_counts(members, ["user_id"], parts)
    hot = hot_list(members, "user_id", counts["user_id"], rows, parts)
    # One range, found without a pass over the ids, where no member has to be spread.
    snapshots = with_ranges(members, "id", parts=1 if hot is None else parts)
    return state_periods(snapshots, "user_id", "id", STATE_COLUMNS, ("membership_expired_date",), hot)


def state_periods(
    snapshots: DataFrame, key: str, order: str, state: tuple[str, ...], latest: tuple[str, ...], hot: DataFrame | None = None
) -> DataFrame:
    """Merge a key's successive rows that agree in ``state`` (null equals null) into one row each.

    ``snapshots`` comes from :func:`with_ranges` on ``order``. The rows of a key are shuffled once, to
    one task. Only for keys in ``hot``, from :func:`hot_list`, periods are first found within a range and
    then joined across ranges, so what meets in one task are periods and not rows. Columns in
    ``latest`` are taken from a period's last row.
    """
    if hot is None:
        merged = _merged(snapshots, [key], state, latest, order, order, "count(*)")
    else:
        is_hot = F.col(key) == F.col("__hot_key")
        few, many = (snapshots.join(F.broadcast(hot), is_hot, how) for how in ("left_anti", "left_semi"))
        in_range = _merged(many, [key, "__range"], state, latest, order, order, "count(*)")
        across = _merged(in_range, [key], state, latest, "first_id", "last_id", "sum(snapshots)")
        merged = _merged(few, [key], state, latest, order, order, "count(*)").unionByName(across)
    return merged.select(key, "first_id", "last_id", "snapshots", *state[:-1], *latest, state[-1])


def _merged(
    rows: DataFrame, keys: list[str], state: tuple[str, ...], latest: tuple[str, ...], first: str, last: str, snapshots: str
) -> DataFrame:
    """Merge successive rows, snapshots or periods, that agree in ``state``; ``first`` and ``last`` hold their ids."""
    in_order = Window.partitionBy(*keys).orderBy(first)
    # Plain columns cross the shuffle: structs and repeated ids would make its rows longer.
    same = reduce(and_, (F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in state))
    changed = ~same | (F.row_number().over(in_order) == 1)
    numbered = rows.withColumn("__starts", changed.cast("int")).withColumn(
        "__period", F.sum("__starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "__period").agg(
        F.min(first).alias("first_id"), F.max(last).alias("last_id"), F.expr(snapshots).alias("snapshots"),
        *[F.any_value(c).alias(c) for c in state], *[F.max_by(c, last).alias(c) for c in latest],
    ).drop("__period")


# --- Reference SQL (DuckDB, over views named after the tables) stating each job's result.

LEAD_STATE_AT_REFERRAL_SQL = f"""
WITH r AS (SELECT DISTINCT referral_id, referee_id AS lead_id, {sql.instant('referral_at')} AS referral_at FROM user_referrals
           WHERE referee_id IN (SELECT lead_id FROM lead_logs)),
l AS (SELECT lead_id, id, {sql.instant('created_at')} AS lead_at, current_status FROM lead_logs)
SELECT r.referral_id, r.lead_id, r.referral_at, l.id AS lead_log_id, l.lead_at, l.current_status
FROM r LEFT JOIN l ON l.lead_id = r.lead_id AND l.lead_at <= r.referral_at
QUALIFY row_number() OVER (PARTITION BY r.referral_id ORDER BY l.lead_at DESC NULLS LAST, l.id DESC) = 1"""

LATE_LOG_ARRIVALS_SQL = f"""
WITH e AS (SELECT DISTINCT id, user_referral_id, {sql.instant('created_at')} AS t FROM user_referral_logs),
m AS (SELECT *, max(t) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e WHERE t IS NOT NULL)
SELECT user_referral_id, CAST(floor((epoch_us(latest) - epoch_us(t)) / 86400000000) AS BIGINT) AS delay_days,
       CAST(count(*) AS BIGINT) AS events
FROM m WHERE latest > t GROUP BY 1, 2"""

REFERRAL_CONVERSION_BY_MONTH_SQL = f"""
WITH r AS (SELECT DISTINCT referral_id, transaction_id, {sql.instant('referral_at')} AS referred_at FROM user_referrals),
p AS (SELECT DISTINCT transaction_id, {sql.instant('transaction_at')} AS paid_at FROM paid_transactions
      WHERE lower(transaction_status) = 'paid' AND lower(transaction_type) = 'new'),
w AS (SELECT r.referred_at, CASE WHEN p.paid_at > r.referred_at THEN epoch_us(p.paid_at) - epoch_us(r.referred_at) END AS wait
      FROM r LEFT JOIN {sql.latest_log()} l ON l.user_referral_id = r.referral_id
      LEFT JOIN p ON p.transaction_id = coalesce(r.transaction_id, l.source_transaction_id)
      WHERE r.referred_at IS NOT NULL)
SELECT CAST(date_trunc('month', referred_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS referrals,
       CAST(count(wait) AS BIGINT) AS converted, median(wait) / 86400000000 AS median_days
FROM w GROUP BY 1"""

MEMBER_STATE_PERIODS_SQL = """
WITH s AS (SELECT *, row(name, phone_number, homeclub, timezone_homeclub, is_deleted) AS state FROM user_logs),
c AS (SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS starts
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY id)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY id) AS period FROM c)
SELECT user_id, min(id) AS first_id, max(id) AS last_id, CAST(count(*) AS BIGINT) AS snapshots,
       arg_min(name, id) AS name, arg_min(phone_number, id) AS phone_number, arg_min(homeclub, id) AS homeclub,
       arg_min_null(timezone_homeclub, id) AS timezone_homeclub,
       arg_max_null(membership_expired_date, id) AS membership_expired_date, arg_min_null(is_deleted, id) AS is_deleted
FROM p GROUP BY user_id, period"""
