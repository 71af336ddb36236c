"""Bursts in batches of a stream: late events, repeated deliveries and restarts."""

from __future__ import annotations

from ledgerlint.streaming.bursts import event_bursts, replay_bursts_stream


def _write(spark, folder, rows):
    kind = "id bigint, user_referral_id string, source_transaction_id string, created_at string, is_reward_granted boolean"
    table = [(i, r, None, t and f"2024-05-01 {t}", False) for i, r, t in rows]
    spark.createDataFrame(table, kind).coalesce(1).write.mode("append").parquet(f"{folder}/user_referral_logs.parquet")


def test_a_late_event_joins_two_bursts(spark, tmp_path):
    # Made-up events; 6 comes late and stands between two bursts, 2 is delivered again in the second batch.
    source, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _write(spark, source, [(1, "a", "10:00:00"), (2, "a", "11:00:00"), (3, "a", "12:30:00"), (4, "a", "13:00:00"), (5, "b", "10:00:00"), (9, "a", None)])
    def found():
        return {
            (r["user_referral_id"], r["burst_start"].strftime("%H:%M"), r["burst_end"].strftime("%H:%M"), r["events"], r["deliveries"])
            for r in replay_bursts_stream(spark, source, out).collect()
        }
    assert found() == {("a", "10:00", "11:00", 2, 2), ("a", "12:30", "13:00", 2, 2)}
    _write(spark, source, [(6, "a", "11:45:00"), (2, "a", "11:00:00"), (7, "b", "11:00:01")])
    assert found() == {("a", "10:00", "13:00", 5, 6)}


def test_a_hot_key_has_the_same_bursts_as_a_loop(spark):
    times = sorted(k * 7 % 1000 * (3 if k % 5 else 50) for k in range(900))
    df = spark.createDataFrame([("hot", t, 1) for t in times], "k string, t bigint, deliveries bigint")
    want, start = [], 0
    for k in range(1, len(times) + 1):
        if k == len(times) or times[k] - times[k - 1] > 20:
            want.append((times[start], times[k - 1], k - start))
            start = k
    got = event_bursts(df, "k", "t", pause=20).select("burst_start", "burst_end", "events").collect()
    assert sorted(map(tuple, got)) == want
