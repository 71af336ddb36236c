"""Verdicts on one hand-built referral, changed one way per case.

The base referral is successful, carries a 10-day reward, was granted by its
one log, and was paid (a new purchase) a day later in the same month, by an
active referrer in Asia/Jakarta. All rows are made up for the test.
"""

from __future__ import annotations

import copy

import pytest

from ledgerlint.plans.validation import RULE_NAMES, VERDICT, judged_referrals

SCHEMAS = {
    "user_referrals": "referral_at string, referral_id string, referee_id string, referee_name string, "
    "referee_phone string, referral_reward_id bigint, referral_source string, referrer_id string, "
    "transaction_id string, updated_at string, user_referral_status_id bigint",
    "user_referral_logs": "id bigint, user_referral_id string, source_transaction_id string, "
    "created_at string, is_reward_granted boolean",
    "user_logs": "id bigint, user_id string, name string, phone_number string, homeclub string, "
    "timezone_homeclub string, membership_expired_date string, is_deleted boolean",
    "lead_logs": "id bigint, lead_id string, source_category string, created_at string, "
    "preferred_location string, timezone_location string, current_status string",
    "paid_transactions": "transaction_id string, transaction_status string, transaction_at string, "
    "transaction_location string, timezone_transaction string, transaction_type string",
    "referral_rewards": "id bigint, reward_value string, created_at string, reward_type bigint",
    "user_referral_statuses": "id bigint, description string, created_at string",
}

BASE = {
    "user_referrals": [dict(
        referral_at="2024-05-10T03:00:00Z", referral_id="r1", referee_id="m2", referee_name=None,
        referee_phone=None, referral_reward_id=1, referral_source="User Sign Up", referrer_id="m1",
        transaction_id="t1", updated_at="2024-05-12T03:00:00Z", user_referral_status_id=2)],
    "user_referral_logs": [dict(id=1, user_referral_id="r1", source_transaction_id=None,
                                created_at="2024-05-11T04:00:00Z", is_reward_granted=True)],
    "user_logs": [
        dict(id=1, user_id="m1", name="ani", phone_number="081", homeclub="NORTH GATE",
             timezone_homeclub="Asia/Jakarta", membership_expired_date="2024-12-31", is_deleted=False),
        dict(id=2, user_id="m2", name="budi", phone_number="082", homeclub="LAKEVIEW",
             timezone_homeclub="Asia/Jakarta", membership_expired_date="2024-12-31", is_deleted=False),
    ],
    "lead_logs": [dict(id=1, lead_id="l1", source_category="online", created_at="2024-01-01 00:00:00",
                       preferred_location="X", timezone_location="Asia/Jakarta", current_status="New")],
    "paid_transactions": [dict(transaction_id="t1", transaction_status="PAID",
                               transaction_at="2024-05-11T03:00:00Z", transaction_location="NORTH GATE",
                               timezone_transaction="Asia/Jakarta", transaction_type="NEW")],
    "referral_rewards": [
        dict(id=1, reward_value="10 days", created_at="2022-10-15 15:02:31", reward_type=1),
        dict(id=2, reward_value="0 days", created_at="2022-10-15 15:02:31", reward_type=1),
        dict(id=3, reward_value="voucher", created_at="2022-10-15 15:02:31", reward_type=1),
    ],
    "user_referral_statuses": [
        dict(id=1, description="menunggu", created_at="2022-09-23 00:00:00"),
        dict(id=2, description="BERHASIL", created_at="2022-09-23 00:00:00"),
        dict(id=3, description="tidak berhasil", created_at="2022-09-23 00:00:00"),
    ],
}


def referral(t, **kw):
    t["user_referrals"][0].update(kw)


def payment(t, **kw):
    t["paid_transactions"][0].update(kw)


def referrer(t, **kw):
    t["user_logs"][0].update(kw)


def log(t, **kw):
    t["user_referral_logs"][0].update(kw)


def add_log(t, **kw):
    row = dict(t["user_referral_logs"][0], id=len(t["user_referral_logs"]) + 1)
    row.update(kw)
    t["user_referral_logs"].append(row)


V1, V2 = "accept_earned_reward", "accept_no_reward_due"
I1, I2, I3, I4, I5 = (
    "reject_reward_without_success", "reject_reward_without_transaction",
    "reject_payment_without_reward", "reject_success_without_reward",
    "reject_transaction_before_referral",
)
NO_REWARD = dict(referral_reward_id=None)

CASES = [
    ("base", lambda t: None, {V1}, True),
    ("later log not granted", lambda t: add_log(t, created_at="2024-05-12T00:00:00Z", is_reward_granted=False), {V1}, True),
    ("log not granted", lambda t: log(t, is_reward_granted=False), set(), False),
    ("no log", lambda t: t.update(user_referral_logs=[]), set(), False),
    ("rejoin", lambda t: payment(t, transaction_type="REJOIN"), set(), False),
    ("refunded", lambda t: payment(t, transaction_status="REFUNDED"), set(), False),
    ("paid at referral instant", lambda t: payment(t, transaction_at="2024-05-10T03:00:00Z"), set(), False),
    ("paid a day before", lambda t: payment(t, transaction_at="2024-05-09T03:00:00Z"), {I5}, False),
    ("paid in June locally", lambda t: payment(t, transaction_at="2024-05-31T17:30:00Z"), set(), False),
    ("paid a year later", lambda t: payment(t, transaction_at="2025-05-11T03:00:00Z"), set(), False),
    ("expires on referral day", lambda t: referrer(t, membership_expired_date="2024-05-10"), {V1}, True),
    ("expired the day before", lambda t: referrer(t, membership_expired_date="2024-05-09"), set(), False),
    ("expiry unreadable", lambda t: referrer(t, membership_expired_date="2/30/2024"), set(), False),
    ("referrer deleted", lambda t: referrer(t, is_deleted=True), set(), False),
    ("deleted flag null", lambda t: referrer(t, is_deleted=None), {V1}, True),
    ("id only on latest log", lambda t: (referral(t, transaction_id=None), log(t, source_transaction_id="t1")), {V1}, True),
    ("id only on older log", lambda t: (
        referral(t, transaction_id=None), log(t, source_transaction_id="t1"),
        add_log(t, created_at="2024-05-12T00:00:00Z", source_transaction_id=None)), {I2}, False),
    ("no id anywhere", lambda t: referral(t, transaction_id=None), {I2}, False),
    ("pending with reward", lambda t: referral(t, user_referral_status_id=1), {I1}, False),
    ("unknown status", lambda t: referral(t, user_referral_status_id=9), {I1}, False),
    ("reward null", lambda t: referral(t, **NO_REWARD), {I3, I4}, False),
    ("reward 0 days", lambda t: referral(t, referral_reward_id=2), {I3, I4}, False),
    ("reward voucher", lambda t: referral(t, referral_reward_id=3), {I3, I4}, False),
    ("pending, no reward, no id", lambda t: referral(t, user_referral_status_id=1, transaction_id=None, **NO_REWARD), {V2}, True),
    ("pending, no reward, unmatched id", lambda t: referral(t, user_referral_status_id=1, transaction_id="zz", **NO_REWARD), {V2}, True),
    ("pending, no reward, paid later", lambda t: referral(t, user_referral_status_id=1, **NO_REWARD), {V2, I3}, False),
    ("pending, no reward, paid at instant", lambda t: (
        referral(t, user_referral_status_id=1, **NO_REWARD), payment(t, transaction_at="2024-05-10T03:00:00Z")), {V2}, True),
    ("failed, no reward, paid before", lambda t: (
        referral(t, user_referral_status_id=3, **NO_REWARD), payment(t, transaction_at="2024-05-09T03:00:00Z")), {V2, I5}, False),
    ("referrer an hour east", lambda t: (
        referrer(t, timezone_homeclub="Asia/Makassar"), payment(t, transaction_at="2024-05-10T03:30:00Z")), {I5}, False),
    ("referrer zone null", lambda t: referrer(t, timezone_homeclub=None), {V1}, True),
    ("referrer zone blank", lambda t: referrer(t, timezone_homeclub=" "), {V1}, True),
    ("referrer zone unknown", lambda t: referrer(t, timezone_homeclub="Mars/X"), {V1}, True),
    ("referrer id null", lambda t: referral(t, referrer_id=None), set(), False),
    ("referrer unknown", lambda t: referral(t, referrer_id="nobody"), set(), False),
    ("referral time junk", lambda t: referral(t, referral_at="N/A"), set(), False),
]


def build(spark, spec):
    return {
        name: spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMAS[name].split(", ")) for r in rows],
                                    SCHEMAS[name])
        for name, rows in spec.items()
    }


@pytest.mark.parametrize("label, change, fired, valid", CASES, ids=[c[0] for c in CASES])
def test_rule_case(spark, label, change, fired, valid):
    spec = copy.deepcopy(BASE)
    change(spec)
    rows = judged_referrals(build(spark, spec)).collect()
    assert len(rows) == 1
    row = rows[0]
    assert {r for r in RULE_NAMES if row[r]} == fired
    assert row[VERDICT] is valid


def test_repeated_payment_multiplies_rows(spark):
    spec = copy.deepcopy(BASE)
    spec["paid_transactions"].append(dict(spec["paid_transactions"][0]))
    assert judged_referrals(build(spark, spec)).count() == 2


def test_verdict_is_reduced_form(spark, data_root):
    from ledgerlint.sources.catalog import read_tables

    judged = judged_referrals(read_tables(spark, f"{data_root}/odd"))
    bad = judged.where(
        judged[VERDICT].isNull()
        | (judged[VERDICT] != (judged[V1] | (judged[V2] & ~judged[I3] & ~judged[I5])))
    )
    assert bad.count() == 0
