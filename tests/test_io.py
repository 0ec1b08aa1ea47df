import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators import cleaning, reporting
from panelkit.plans.report import publish_report
from panelkit.session import case_sensitive_names, fresh_dir
from panelkit.sources import csv as pcsv
from panelkit.sources import publish as pub
from panelkit.operators.schema import conform_columns

from tests.fixtures import FEED_DDL, summary_rows


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up location names chosen to stress quoting.
    rows = [(" padded ", dt.date(2021, 1, 1), 1.0, 3.0, 0.1 + 0.2),
            ('with "quotes", commas', dt.date(2021, 1, 2), -2.5, 1e20, 0.0),
            ("line\nbreak\tand tab", dt.date(2021, 1, 3), 1 / 3, 7.0, 5.0),
            ("Ñandú ciudad", dt.date(2029, 12, 31), 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, cleaning.CLEAN_SCHEMA)
    target = fresh_dir(spark, "csv-test")
    pcsv.write_csv(df, target)
    pcsv.write_csv(df, target)
    back = pcsv.read_csv_typed(spark, target, cleaning.CLEAN_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_scan_attaches_file_order(spark):
    target = fresh_dir(spark, "scan-test")
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("v"))
    (df.repartitionByRange(5, F.col("v").cast("int")).sortWithinPartitions(F.col("v").cast("int"))
     .write.options(**pcsv.WRITE_OPTIONS).csv(target))
    back = pcsv.read_csv_text(spark, target, pcsv.text_schema(["v"]))
    got = [(r["source_index"], int(r["v"])) for r in back.orderBy("source_index").collect()]
    assert got == [(i, i) for i in range(500)]


def test_csv_file_split_over_tasks_keeps_its_order(spark):
    target = fresh_dir(spark, "split-scan-test")
    spark.range(0, 2000, numPartitions=2).select(F.col("id").cast("string").alias("v")).write.options(
        **pcsv.WRITE_OPTIONS).csv(target)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        back = pcsv.read_csv_text(spark, target, pcsv.text_schema(["v"]), multi_line=False).orderBy("source_index")
        plain = pcsv.read_csv_text(spark, target, pcsv.text_schema(["v"]), with_order=False, multi_line=False)
        assert plain.rdd.getNumPartitions() > 2
        assert [(r["source_index"], int(r["v"])) for r in back.collect()] == [(i, i) for i in range(2000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_readers_always_find_a_complete_version(spark):
    root = fresh_dir(spark, "publish-test")
    assert pub.publish(spark.range(3), root, "t") == 3
    reading = pub.read_dataset(spark, f"{root}/t")
    # A version whose write stopped before its end has files but no mark.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/v00000002")
    assert pub.read_dataset(spark, f"{root}/t").count() == 3
    assert pub.publish(spark.range(5), root, "t") == 5
    assert pub.read_dataset(spark, f"{root}/t").count() == 5
    assert reading.count() == 3


def test_comparison_of_names_that_need_care(spark):
    names = ["Valdoria", "valdoria", "a`b", "Date", "x.y"]
    rows = [(dt.date(2021, 1, day), name, k + day / 10) for day in (2, 1) for k, name in enumerate(names)]
    metric = spark.createDataFrame(rows, "date date, location string, value double")
    root = fresh_dir(spark, "names-test")
    assert pub.publish(reporting.pivot_by_location(metric, "value"), root, "wide") == 2
    with case_sensitive_names(spark):
        back = pub.read_dataset(spark, f"{root}/wide")
        found = [dict(zip(back.columns, row)) for row in sorted(back.collect())]
    assert found == [{"date": dt.date(2021, 1, day)} | {n: k + day / 10 for k, n in enumerate(names)} for day in (1, 2)]
    assert reporting.pivot_by_location(metric, "absent").columns == ["date"]


def _members(spark, names):
    return spark.createDataFrame([(n,) for n in names], "location string")


def test_report_publishes_six_tables(spark):
    raw = conform_columns(spark.createDataFrame(summary_rows(), FEED_DDL), append_missing=False)
    root = fresh_dir(spark, "report-test")
    manifest = {r["table_name"]: r["n_rows"] for r in
                publish_report(spark, raw, _members(spark, ["Highland", "Lowland"]), root).collect()}
    assert manifest == {"clean": 28, "incidence_7d": 28, "growth_factor_7d": 28,
                        "compare_incidence": 14, "compare_growth": 1, "latest_summary": 2}
    assert pub.read_dataset(spark, f"{root}/compare_growth").columns == ["date", "Highland"]


def test_report_on_empty_input_publishes_empty_tables(spark):
    raw = conform_columns(spark.createDataFrame([], FEED_DDL), append_missing=False)
    root = fresh_dir(spark, "report-empty")
    manifest = {r["table_name"]: r["n_rows"] for r in
                publish_report(spark, raw, _members(spark, ["Highland"]), root, run_checks=True).collect()}
    assert set(manifest) == {"clean", "incidence_7d", "growth_factor_7d", "compare_incidence",
                             "compare_growth", "latest_summary"}
    assert all(v == 0 for v in manifest.values())
    assert pub.read_dataset(spark, f"{root}/compare_incidence").columns == ["date"]
    assert len(pub.read_dataset(spark, f"{root}/latest_summary").columns) == 8


def test_records_are_numbered_without_a_shuffle(spark, tmp_path, capsys):
    from panelkit.sources.csv import read_csv_text, text_schema
    (tmp_path / "part-0.csv").write_text("x\na\nb\n")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for a feed whose size rules out a broadcast
    try:
        read_csv_text(spark, str(tmp_path), text_schema(["x"])).explain()
    finally:
        spark.conf.set(name, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
