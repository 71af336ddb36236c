"""Erasing deleted members, drift between exports, and referrers that stand out."""

from __future__ import annotations

import collections
import random

import pytest

from ledgerlint.plans.behaviour import SIGNS, rank_unusual, unusual_referrers
from ledgerlint.plans.drift import column_drift, export_drift
from ledgerlint.plans.privacy import ERASED_RECORDS_SQL, deleted_member_erasure
from ledgerlint.sources.catalog import read_table


def test_drift_of_an_empty_export(spark):
    some = spark.createDataFrame([("x",), (None,)], "code string")
    assert [tuple(r) for r in column_drift(some.limit(0), some).collect()] == [("code", None, 1, 0)]
    assert [tuple(r) for r in column_drift(some.limit(0), some.limit(0)).collect()] == [("code", None, 0, 0)]


def test_a_referrer_unlike_all_others_is_found(spark, odd_dir):
    # Made-up referrals: "night" refers at night only, "busy" has very many ordinary ones.
    rng = random.Random(8)
    rows = [(who, *(rng.random() < 0.2 for _ in SIGNS)) for who in [f"r{k % 300}" for k in range(3000)] + ["busy"] * 1500]
    rows += [("night", False, False, True, None)] * 30
    flags = ", ".join(f"{s} boolean" for s in SIGNS)
    df = spark.createDataFrame(rows, f"referrer_id string, {flags}")
    found = rank_unusual(df).collect()
    assert (found[0]["referrer_id"], found[0]["stands_out_in"], found[0]["n_referrals"]) == ("night", "at_night", 30)
    assert "busy" not in {r["referrer_id"] for r in found} and len(found) < 5
    assert rank_unusual(df.limit(0)).count() == 0
    assert unusual_referrers(spark, odd_dir).columns == ["referrer_id", "n_referrals", *SIGNS, "score", "stands_out_in"]
