"""Referrers whose referrals differ from what is usual, as a lead on reward abuse that fixed rules miss.

For each sign (such as payments within a day) the model learns how often it is met and how much
referrers differ in it by nature. A referrer's number of such referrals is then measured in
standard deviations from what is expected for as many referrals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.rules import holds
from ledgerlint.plans.validation import VERDICT, judged_referrals
from ledgerlint.session import use_utc
from ledgerlint.sources.catalog import read_tables

SIGNS = ("rewarded", "paid_within_a_day", "at_night", "against_the_rules")
# Standard deviations from which on a sign stands out.
UNUSUAL = 4.0


def referral_signs(judged: DataFrame) -> DataFrame:
    """One row per referral with its referrer and a flag per sign, from judged report rows."""
    at, paid = F.col("referral_at_local"), F.col("transaction_at_local")
    signs = {
        "rewarded": F.col("num_reward_days") > 0,
        "paid_within_a_day": (F.col("transaction_status") == "Paid") & (paid >= at) & (paid < at + F.expr("interval 1 day")),
        "at_night": F.hour(at) < 5,
        "against_the_rules": ~F.col(VERDICT),
    }
    rows = judged.where("referrer_id is not null").groupBy("referral_id", "referrer_id")
    return rows.agg(*(F.bool_or(holds(signs[s])).alias(s) for s in SIGNS))


def usual_rates(referrers: DataFrame) -> dict[str, tuple[float, float]]:
    """Per sign its rate among all referrals, and the correlation between referrals of one referrer.

    Only one row of sums reaches the driver. Squares are divided by a referrer's number of
    referrals, so that a single very busy one does not decide what is usual.
    """
    n = F.col("n_referrals")
    sums = referrers.agg(
        F.count("*").alias("referrers"), F.sum(n).alias("n"),
        *(F.sum(s).alias(s) for s in SIGNS), *(F.sum(F.col(s) * F.col(s) / n).alias(f"{s}_squared") for s in SIGNS),
    ).first()
    rates = {}
    for sign in SIGNS:
        rate = (sums[sign] or 0) / (sums["n"] or 1)
        spread, beyond_first = rate * (1 - rate), (sums["n"] or 0) - sums["referrers"]
        seen = (sums[f"{sign}_squared"] or 0) - rate * (sums[sign] or 0)
        alike = (seen - sums["referrers"] * spread) / (spread * beyond_first) if spread and beyond_first else 0.0
        rates[sign] = rate, min(max(alike, 0.0), 1.0)
    return rates


def _deviation(sign: str, rate: float, alike: float) -> Column:
    n = F.col("n_referrals")
    if not 0 < rate < 1:
        return F.lit(0.0)
    return (F.col(sign) - n * rate) / F.sqrt(n * rate * (1 - rate) * (1 + (n - 1) * alike))


def rank_unusual(referrals: DataFrame, least: float = UNUSUAL) -> DataFrame:
    """Referrers with a sign ``least`` or more deviations above what is usual, the most unusual first.

    Returns ``referrer_id``, ``n_referrals``, the number of referrals with each sign, ``score`` (the
    largest deviation) and ``stands_out_in`` (the signs beyond the limit). Null flags count as false.
    """
    counts = (F.count_if(F.coalesce(s, F.lit(False))).alias(s) for s in SIGNS)
    referrers = referrals.groupBy("referrer_id").agg(F.count("*").alias("n_referrals"), *counts)
    deviation = {s: _deviation(s, *r) for s, r in usual_rates(referrers).items()}
    scored = referrers.withColumns({
        "score": F.greatest(*deviation.values()),
        "stands_out_in": F.concat_ws(",", *(F.when(d >= least, F.lit(s)) for s, d in deviation.items())),
    })
    return scored.where(F.col("score") >= least).orderBy(F.desc("score"), "referrer_id")


def unusual_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referrers whose referrals stand out from those of all others."""
    use_utc(spark)
    return rank_unusual(referral_signs(judged_referrals(read_tables(spark, data_dir), with_referee=False)))
