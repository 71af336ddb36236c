"""Column overlaps by brute force, and chains of referrals against a plain loop."""

from __future__ import annotations

import os
import random

import duckdb
import pytest

from ledgerlint.plans.relations import chains_to_roots, column_overlaps, inclusion_dependencies
from ledgerlint.sources.catalog import REFERRAL_TABLES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inclusion_dependencies_equal_sets_of_values(spark, data_root, folder):
    columns = []
    for name in REFERRAL_TABLES:
        table = duckdb.read_parquet(os.path.join(data_root, folder, f"{name}.parquet"))
        for column, kind in zip(table.columns, map(str, table.types), strict=True):
            if kind != "BOOLEAN":
                values = {v for v, in table.select(f'"{column}"').distinct().fetchall()} - {None}
                columns.append((name, column, kind, values))
    want = {
        (a[0], a[1], b[0], b[1], len(a[3]), len(a[3] - b[3]))
        for a in columns for b in columns if a is not b and a[2] == b[2] and a[3] & b[3]
    }
    got = [tuple(r) for r in inclusion_dependencies(spark, os.path.join(data_root, folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    by_pair = {g[:4]: g[5] for g in got}
    assert ("user_referrals", "transaction_id", "paid_transactions", "transaction_id") in by_pair
    assert ("user_referrals", "referrer_id", "user_logs", "user_id") in by_pair


def test_overlaps_of_more_columns_than_one_number_marks(spark):
    wide = spark.range(3).selectExpr(*(f"id + {k} as c{k}" for k in range(70)))
    got = {tuple(r) for r in column_overlaps({"t": wide}).collect()}
    assert got == {("t", f"c{a}", "t", f"c{b}", 3, abs(a - b)) for a in range(70) for b in range(70) if 0 < abs(a - b) < 3}


def test_chains_equal_a_loop_with_circles_long_chains_and_a_hot_parent(spark):
    # Made-up people: a chain of 40, a circle of 3 with followers, one who refers themselves, and a busy referrer.
    rng = random.Random(11)
    parent = {f"c{k}": f"c{k - 1}" for k in range(1, 40)} | {"x": "y", "y": "z", "z": "x", "w": "x", "v": "w", "self": "self"}
    parent |= {f"m{k}": "busy" for k in range(300)} | {f"n{k}": f"m{rng.randrange(300)}" for k in range(100)} | {"busy": "c39"}
    got = {r["node"]: tuple(r)[1:] for r in chains_to_roots(spark.createDataFrame(list(parent.items()), "child string, parent string")).collect()}
    for node in parent.keys() | set(parent.values()):
        at, steps = node, 0
        while at in parent and steps < 1000:
            at, steps = parent[at], steps + 1
        assert got.pop(node) == ((None, None, True) if steps == 1000 else (at, steps, False)), node
    assert not got


def test_no_parents_give_no_chains(spark):
    assert chains_to_roots(spark.createDataFrame([("a", None)], "child string, parent string")).count() == 0
