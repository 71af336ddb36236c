"""Running maxima, as-of states, medians and periods against plain loops, hot keys and ties included."""

from __future__ import annotations

import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators.ordered import exact_medians, running_max, with_ranges
from ledgerlint.plans.history import late_log_arrivals, member_state_periods, state_as_of, state_periods


@pytest.mark.parametrize("before", [True, False])
def test_running_max_over_the_whole_table_equals_a_loop(spark, before):
    # Made-up rows with repeated orders, one value missing.
    rng = random.Random(5)
    rows = [(rng.randrange(400), rng.randrange(1000) if k % 9 else None, k) for k in range(1000)]
    df = with_ranges(spark.createDataFrame(rows, "at bigint, value bigint, id bigint").repartition(5), "at")
    got = {r["id"]: r["top"] for r in running_max(df, "at", F.col("value"), "top", before=before).collect()}
    want = {}
    for at, _, k in rows:
        seen = [v for a, v, _ in rows if v is not None and (a < at if before else a <= at)]
        want[k] = max(seen, default=None)
    assert got == want


def test_running_max_has_no_window_over_the_whole_table(spark, data_root):
    plan = late_log_arrivals(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[__range" in line for line in windows)


def test_state_as_of_with_a_hot_key_ties_and_facts_before_the_first_state(spark):
    # Made-up leads: "hot" has half of all rows.
    rng = random.Random(7)
    def key(): return "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}"
    states = [(key(), rng.randrange(50, 300), k, f"s{k}") for k in range(600)] + [("hot", None, 9999, "no time"), (None, 1, 1, "no key")]
    facts = [(k, key(), rng.randrange(0, 300)) for k in range(600)] + [(600, "nobody", 100), (601, "hot", None), (602, None, 100), (603, "hot", 0)]
    s = spark.createDataFrame(states, "lead string, at bigint, id bigint, status string").withColumn("at", F.timestamp_seconds("at"))
    f = spark.createDataFrame(facts, "n bigint, lead string, t bigint").withColumn("t", F.timestamp_seconds("t"))
    found = state_as_of(f, s, "lead", "lead", "t", "at", "state")
    got = {r["n"]: r["status"] for r in found.select("n", "state.status").collect()}
    for n, lead, t in facts:
        past = [] if t is None else [x for x in states if x[0] == lead and lead is not None and x[1] is not None and x[1] <= t]
        assert got[n] == (max(past, key=lambda x: (x[1], x[2]))[3] if past else None), (n, lead, t)
    assert len(got) == len(facts)


def test_exact_medians_equal_sorted_middles_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if k % 3 else f"g{k % 8}", rng.choice([rng.randrange(10**12), 5, None])) for k in range(3000)] + [("one", 7), ("none", None)]
    got = {r["g"]: r["median"] for r in exact_medians(spark.createDataFrame(rows, "g string, v bigint"), "g", "v").collect()}
    groups = {g for g, v in rows if v is not None}
    assert got == {g: float(statistics.median([v for h, v in rows if h == g and v is not None])) for g in groups}


@pytest.mark.parametrize("hot", [(), ("a",), ("a", "b")])
def test_state_periods_join_across_ranges_and_tell_returning_states_apart(spark, hot):
    # Made-up snapshots: a long run of one member over all ranges, a state that returns, missing values.
    rows = [(k, "a", "x", f"e{k}") for k in range(0, 200, 2)]
    rows += [(1, "b", None, "e1"), (51, "b", None, None), (101, "b", "y", "e3"), (151, "b", None, "e4")]
    # Rows without a key belong together; a snapshot delivered twice counts twice.
    rows += [(3, None, "x", "e1"), (153, None, "x", "e2"), (5, "c", "x", "e1"), (5, "c", "x", "e1")]
    df = with_ranges(spark.createDataFrame(rows, "id bigint, who string, state string, expiry string"), "id")
    spread = spark.createDataFrame([(k, 4) for k in hot], "__hot_key string, __splits int") if hot else None
    found = state_periods(df, "who", "id", ("state",), ("expiry",), spread)
    got = {tuple(r) for r in found.select("who", "first_id", "last_id", "snapshots", "state", "expiry").collect()}
    assert got == {
        (None, 3, 153, 2, "x", "e2"), ("c", 5, 5, 2, "x", "e1"),
        ("a", 0, 198, 100, "x", "e198"), ("b", 1, 51, 2, None, None), ("b", 101, 101, 1, "y", "e3"), ("b", 151, 151, 1, None, "e4"),
    }


def test_member_snapshots_are_shuffled_twice_only_where_a_member_is_hot(spark, data_root):
    # Made-up members: the same table with and without one member who holds a third of all rows.
    snapshots = spark.read.parquet(f"{data_root}/sf0.01/user_logs.parquet")
    busy = snapshots.withColumn("user_id", F.when(F.col("id") % 3 == 0, "busy").otherwise(F.col("user_id")))
    for df, shuffles in ((snapshots, 1), (busy, 3)):
        folder = tempfile.mkdtemp(prefix="members-")
        df.write.parquet(f"{folder}/user_logs.parquet")
        periods = member_state_periods(spark, folder)
        plan = periods._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles
        assert periods.agg(F.sum("snapshots")).first()[0] == snapshots.count()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "g string, v bigint")
    assert exact_medians(none, "g", "v").count() == 0
    assert running_max(with_ranges(none, "v"), "v", F.col("v"), "top").count() == 0
    folder = tempfile.mkdtemp(prefix="members-")
    members = "id bigint, user_id string, name string, phone_number string, homeclub string, timezone_homeclub string, membership_expired_date string, is_deleted boolean"
    spark.createDataFrame([], members).write.parquet(f"{folder}/user_logs.parquet")
    assert member_state_periods(spark, folder).count() == 0
