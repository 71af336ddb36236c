"""CSV exports read back losslessly; profiles and the dictionary against brute force."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import profile
from ledgerlint.operators.profile import column_dictionary, column_profile, note_examples
from ledgerlint.plans import cleaning, exports, profiling
from ledgerlint.sources.catalog import REFERRAL_TABLES, MissingTableError, read_table
from ledgerlint.sources.csv import csv_catalog_scan, csv_path, read_csv_table, write_csv
from ledgerlint.sources.intermediate import stored
from tests.compare import normalised


def test_csv_round_trip_keeps_text(spark):
    # Made-up awkward values: commas, quotes, line breaks, padding and unicode.
    rows = [
        ("a,b", 'say "hi"', "line1\nline2", "  padded  ", 1),
        ("", None, "ünïcödé", "'quoted'", None),
        ("\\back\\slash", "tab\there", "x", " ", -7),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n bigint")
    folder = tempfile.mkdtemp(prefix="csv-")
    assert write_csv(df, csv_path(folder, "things")) == 3
    back = csv_catalog_scan(spark, folder, ("things",))["things"]
    assert back.columns == ["a", "b", "c", "d", "n"]
    expected = {tuple(None if v in ("", None) else str(v) for v in r) for r in rows}
    assert {tuple(r) for r in back.collect()} == expected
    # Empty text and null stay apart for a reader that asks for it.
    exact = read_csv_table(spark, csv_path(folder, "things"), keep_empty=True)
    assert {tuple(r) for r in exact.collect()} == {
        tuple(None if v is None else str(v) for v in r) for r in rows
    }


def test_outputs_are_replaced_by_a_rerun(spark, data_root):
    odd = f"{data_root}/odd"
    folder = tempfile.mkdtemp(prefix="outputs-")
    for job in (profiling.profile_tables, profiling.data_dictionary, cleaning.typed_referral_tables):
        first, second = (normalised(job(spark, odd, f"{folder}/{job.__name__}").collect()) for _ in range(2))
        assert first == second
    runs = [exports.audit_run_manifest(spark, odd, f"{folder}/audit").collect() for _ in range(2)]
    assert runs[0] == runs[1]
    written = {r["product"]: r["row_count"] for r in runs[0]}
    assert written["profile"] == written["dictionary"] == 44
    for product, rows in written.items():
        assert read_csv_table(spark, f"{folder}/audit/{product}").count() == rows


def test_audit_counts_distinct_values_once(spark, data_root, monkeypatch):
    odd, folder = f"{data_root}/odd", tempfile.mkdtemp(prefix="outputs-")
    expected = normalised(profiling.data_dictionary(spark, odd).fillna("").collect())
    counted = []
    for module in (profile, profiling):
        monkeypatch.setattr(module, "column_profile", lambda df, table, *exact: counted.append(table) or column_profile(df, table, *exact))
    scanned = []
    monkeypatch.setattr(exports, "dictionary_of", lambda *a, **k: scanned.append(profiling.dictionary_of(*a, **k)) or scanned[-1])
    exports.audit_run_manifest(spark, odd, folder)
    assert counted == list(REFERRAL_TABLES)
    assert not any(odd in path for path in scanned[0].inputFiles())
    written = read_csv_table(spark, f"{folder}/dictionary").fillna("")
    assert normalised(written.withColumns({c: F.col(c).cast("bigint") for c in ("null_count", "distinct_count")}).collect()) == expected


def test_examples_noted_by_the_profile_spare_reading_the_table(spark):
    # Made-up table: first values missing, a column without values, a repeated row, long and empty text.
    rows = [(None, None, None, None), (1, None, "y" * 300, ""), (1, None, "y" * 300, ""), (2, None, "", "z")]
    path = f"{tempfile.mkdtemp(prefix='noted-')}/t"
    spark.createDataFrame(rows, "a bigint, b string, c string, d string").coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    noted, seen = note_examples(df, profiling.stored_order())
    profile = stored(column_profile(noted, "t"), "profile")
    found = column_dictionary(df, "t", profiling.stored_order(), profile, seen)
    assert {r["column_name"]: r["example_value"] for r in found.collect()} == {"a": "1", "b": "", "c": "y" * 200, "d": ""}
    assert normalised(found.collect()) == normalised(column_dictionary(df, "t", profiling.stored_order()).collect())
    assert not any(path in file for file in found.inputFiles())


def test_audit_describes_an_empty_table(spark, data_root):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in REFERRAL_TABLES:
        df = read_table(spark, f"{data_root}/odd", name)
        (df.limit(0) if name == "lead_logs" else df).write.parquet(f"{folder}/{name}.parquet")
    exports.run_audit(spark, folder, f"{folder}/audit")
    written = read_csv_table(spark, f"{folder}/audit/dictionary").fillna("")
    expected = profiling.data_dictionary(spark, folder).fillna("")
    assert normalised(written.collect()) == normalised(expected.select([F.col(c).cast("string") for c in expected.columns]).collect())


def test_profile_reads_its_table_once(spark, data_root):
    referrals = read_table(spark, f"{data_root}/odd", "user_referrals")
    plan = column_profile(referrals, "t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_profile_and_dictionary_keep_their_few_rows_in_one_task(spark, data_root):
    referrals = column_profile(read_table(spark, f"{data_root}/odd", "user_referrals"), "t")
    assert referrals.rdd.getNumPartitions() == 1
    plan = profiling.dictionary_of(spark, f"{data_root}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
    assert "ExistingRDD" not in plan


def test_csv_scan_names_missing_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with pytest.raises(MissingTableError, match="nothing.csv"):
        csv_catalog_scan(spark, folder, ("nothing",))


def test_missing_table_stops_with_its_name(spark, data_root):
    folder = tempfile.mkdtemp(prefix="partial-")
    for name in REFERRAL_TABLES:
        if name != "user_referrals":
            read_table(spark, f"{data_root}/odd", name).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(MissingTableError, match="user_referrals"):
        profiling.profile_tables(spark, folder)


def test_report_csv_keeps_microseconds(spark, data_root):
    folder = tempfile.mkdtemp(prefix="report-")
    written = exports.export_report(spark, f"{data_root}/odd", f"{folder}/report")
    back = spark.read.option("header", "true").csv(f"{folder}/report")
    assert back.count() == written
    stamp = back.where(F.col("transaction_at").isNotNull()).first()["transaction_at"]
    assert len(stamp.split(".")[1]) == 6


def test_profile_csv_export_reads_back_the_profile(spark, data_root):
    folder = tempfile.mkdtemp(prefix="profile-")
    back = exports.export_profile(spark, f"{data_root}/odd", f"{folder}/profile")
    direct = profiling.profile_tables(spark, f"{data_root}/odd")
    assert {tuple(r) for r in back.collect()} == {tuple(str(v) for v in r) for r in direct.collect()}


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_dictionary_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r["table_name"], r["column_name"]): r for r in profiling.data_dictionary(spark, data_dir).collect()}
    ordered = [(r["table_name"], r["column_name"]) for r in profiling.data_dictionary(spark, data_dir).collect()]
    assert ordered == sorted(ordered)
    for table in REFERRAL_TABLES:
        arrow = pq.read_table(f"{data_dir}/{table}.parquet")
        for name in arrow.column_names:
            values = arrow.column(name).to_pylist()
            present = [v for v in values if v is not None]
            row = got[(table, name)]
            assert row["null_count"] == len(values) - len(present)
            assert row["distinct_count"] == len(set(present))
            assert row["example_value"] == (_text(present[0])[:200] if present else "")
            assert row["business_description"] == ""


def test_approx_profile_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): r["distinct_count"] for r in profiling.profile_tables(spark, data_dir).collect()}
    for r in profiling.approx_profile_tables(spark, data_dir).collect():
        want = exact[(r["table_name"], r["column_name"])]
        if want == 0:
            assert r["distinct_estimate"] == 0
        else:
            assert abs(r["distinct_estimate"] - want) <= 0.05 * want


def test_profile_of_all_null_and_empty_tables(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    nulls = spark.createDataFrame([(None, None), (None, None)], "a bigint, b string")
    for df, rows in ((empty, 0), (nulls, 2)):
        prof = {r["column_name"]: r for r in column_profile(df, "t").collect()}
        assert set(prof) == {"a", "b"}
        assert all(p["row_count"] == rows and p["distinct_count"] == 0 for p in prof.values())
        dic = column_dictionary(df, "t").collect()
        assert {r["example_value"] for r in dic} == {""}


def test_read_table_reads_folders_too(spark, data_root):
    folder = tempfile.mkdtemp(prefix="tables-")
    read_table(spark, f"{data_root}/odd", "referral_rewards").repartition(2).write.parquet(
        f"{folder}/referral_rewards.parquet"
    )
    assert read_table(spark, folder, "referral_rewards").count() == read_table(
        spark, f"{data_root}/odd", "referral_rewards"
    ).count()
