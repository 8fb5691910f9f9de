"""Sources and sinks: CSV round trips, bundles, snapshot checks and quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from trialscope.sources import load_bundle, read_csv, read_tsv, save_bundle, write_csv, write_lines
from trialscope.sources.ingest import SchemaMismatch, ingest_snapshot
from trialscope.sources.jdbc import fetch_by_keys


def test_csv_round_trip_with_na(spark, scratch):
    # Made-up rows for the test.
    df = spark.createDataFrame([("NCT1", None, 3), ("NCT2", "", None), ("NCT3", 'a "quoted", text', 1)],
                               "nct_id string, a string, n int")
    write_csv(df, f"{scratch}/q", null_value="NA", single_file=True)
    back = read_csv(spark, f"{scratch}/q", schema=df.schema)
    assert sorted(back.collect(), key=lambda r: r.nct_id) == [
        ("NCT1", None, 3), ("NCT2", None, None), ("NCT3", 'a "quoted", text', 1)]
    text = "".join(open(os.path.join(f"{scratch}/q", f)).read() for f in os.listdir(f"{scratch}/q") if f.endswith(".csv"))
    assert "NCT1,NA,3" in text


def test_bundle_round_trip(spark, scratch):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    save_bundle({"a": a, "b": a.withColumn("d", F.current_date())}, f"{scratch}/bundle")
    back = load_bundle(spark, f"{scratch}/bundle", ("a", "b"))
    assert back["a"].collect() == a.collect() and back["b"].schema["d"].dataType.typeName() == "date"


def test_write_lines(spark, scratch):
    write_lines(spark.createDataFrame([("A10BH-Title",)], "legend string"), "legend", f"{scratch}/l")
    files = [f for f in os.listdir(f"{scratch}/l") if f.startswith("part-")]
    assert "".join(open(f"{scratch}/l/{f}").read() for f in files).strip() == "A10BH-Title"


def test_fetch_by_keys_semi_and_literal(spark):
    src = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "nct_id string, v int")
    keys = spark.createDataFrame([("a",), ("c",), ("c",)], "nct_id string")
    assert sorted(r.v for r in fetch_by_keys(src, keys).collect()) == [1, 3]
    assert [r.v for r in fetch_by_keys(src, ("b",)).collect()] == [2]


def test_ingest_counts_and_quarantine(spark, data_dir, scratch):
    out = ingest_snapshot(spark, f"{data_dir}/odd", f"{scratch}/bundle", names=("trials", "review_log"))
    rows = {r.table_name: r for r in out.collect()}
    for r in rows.values():
        assert r.rows_read == r.rows_stored + r.rows_quarantined
    assert rows["trials"].rows_read == spark.read.parquet(f"{data_dir}/odd/trials.parquet").count()


def test_ingest_rejects_missing_column(spark, scratch):
    snap = f"{scratch}/snap"
    spark.createDataFrame([("NCT1",)], "nct_id string").write.parquet(f"{snap}/conditions_lkp.parquet")
    with pytest.raises(SchemaMismatch):
        ingest_snapshot(spark, snap, f"{scratch}/bundle", names=("conditions_lkp",))


def test_ingest_quarantines_null_promise(spark, scratch):
    snap = f"{scratch}/snap"
    spark.createDataFrame([("NCT1", "Asthma", None), (None, "Asthma", None), ("NCT1", "Asthma", None)],
                          "nct_id string, condition_preferred string, mesh_broad_label string") \
        .write.parquet(f"{snap}/conditions_lkp.parquet")
    r = ingest_snapshot(spark, snap, f"{scratch}/bundle", names=("conditions_lkp",)).first()
    assert (r.rows_read, r.rows_stored, r.rows_quarantined) == (3, 2, 1)
    q = spark.read.parquet(f"{scratch}/bundle/quarantine/conditions_lkp").first()
    assert q.failed_rule == "nct_id is null"


def test_read_tsv_and_multiline(spark, scratch):
    path = f"{scratch}/t.txt"
    with open(path, "w") as f:
        # Made-up rows for the test: a tab-separated file with a quoted line break and NA.
        f.write('nct_id\tnote\tn\nNCT1\t"two\nlines"\t3\nNCT2\tNA\t\n')
    df = read_tsv(spark, path)
    rows = sorted(df.collect(), key=lambda r: r.nct_id)
    assert rows[0].note == "two\nlines" and rows[0].n == 3
    assert rows[1].note is None and rows[1].n is None


def test_cli_runs_a_job(spark, data_dir, scratch):
    from trialscope.__main__ import main, resolve
    assert resolve("plans.cohort.class_summary").__name__ == "class_summary_job"
    main(["plans.cohort.design_counts", f"{data_dir}/sf0.001", "--out", f"{scratch}/dc"])
    assert spark.read.parquet(f"{scratch}/dc").count() > 0
