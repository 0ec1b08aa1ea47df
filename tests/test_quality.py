import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators import quality
from panelkit.operators.schema import conform_columns

from tests.fixtures import FEED_DDL, dirty_rows, feed_row


def _raw(spark, rows):
    return conform_columns(spark.createDataFrame(rows, FEED_DDL), append_missing=False)


def test_future_dates(spark):
    raw = _raw(spark, dirty_rows())
    ok = quality.check_no_future_dates(raw, as_of="2021-01-04").first()
    assert ok["passed"] and ok["max_date"] == dt.date(2021, 1, 5) and ok["tolerance_days"] == 1
    assert ok["rows_used"] == 11
    assert not quality.check_no_future_dates(raw, as_of="2021-01-03").first()["passed"]
    only_bad = _raw(spark, [feed_row(5, "A", "n/a", "3", "100000")])
    assert not quality.check_no_future_dates(only_bad, as_of="2021-01-04").first()["passed"]
    no_signal = _raw(spark, [feed_row(5, "A", "2099-01-01", "x", "100000")])
    r = quality.check_no_future_dates(no_signal, as_of="2021-01-04").first()
    assert r["passed"] and r["rows_used"] == 0


def test_key_columns(spark):
    r = quality.check_key_columns(_raw(spark, dirty_rows())).first()
    assert not r["passed"]
    assert (r["total_rows"], r["null_location"], r["null_date"], r["null_population"]) == (11, 1, 1, 1)
    ten = [feed_row(i, "A", f"2021-01-{i:02d}", "1", "5") for i in range(1, 11)]
    one_null = ten[:9] + [feed_row(10, "A", "2021-01-10", "1", None)]
    two_null = ten[:8] + [feed_row(9, "A", "2021-01-09", "1", None), feed_row(10, "A", "2021-01-10", "1", "?")]
    assert quality.check_key_columns(_raw(spark, one_null)).first()["passed"]
    assert not quality.check_key_columns(_raw(spark, two_null)).first()["passed"]


def test_value_range_and_sample(spark):
    inc = spark.createDataFrame(
        [("A", dt.date(2021, 1, i), v) for i, v in enumerate([0.0, 2000.0, 2000.001, -1.0, None], 1)],
        "location string, date date, incidence_7d double")
    r = quality.check_value_range(inc).first()
    assert (r["passed"], r["rows_checked"], r["violations"]) == (False, 5, 3)
    reasons = [x["reason"] for x in quality.incidence_out_of_range(inc).orderBy("date").collect()]
    assert reasons == ["above", "below", "null"]
    assert quality.violation_sample(inc, n=2).count() == 2


def test_ratio_sanity_always_passes(spark):
    vals = [None, float("nan"), float("inf"), float("-inf"), 0.0, 10.0, 10.5]
    g = spark.createDataFrame([("A", dt.date(2021, 1, i + 1), v) for i, v in enumerate(vals)],
                              "location string, date date, growth_factor_7d double")
    r = quality.check_ratio_sanity(g).first()
    assert (r["passed"], r["rows_checked"], r["non_finite"], r["non_positive"], r["extreme"]) == (
        True, 7, 4, 1, 1)
    flags = quality.growth_factor_flags(g).agg(
        F.count_if("missing"), F.count_if("non_positive"), F.count_if("extreme")).first()
    assert tuple(flags) == (4, 1, 1)


def test_empty_inputs_pass(spark):
    raw = _raw(spark, [])
    assert quality.check_no_future_dates(raw, as_of="2021-01-01").first()["passed"]
    assert quality.check_key_columns(raw).first()["passed"]
    empty_inc = spark.createDataFrame([], "location string, date date, incidence_7d double")
    assert quality.check_value_range(empty_inc).first()["passed"]


def test_all_checks_as_one_table(spark):
    figures = quality.input_check_figures(_raw(spark, dirty_rows()))
    day = dt.date(2021, 1, 1)
    both = spark.createDataFrame(
        [("A", day, 1.0, 11.0), ("B", day, None, None), ("C", day, 2001.0, -1.0)],
        "location string, date date, incidence_7d double, growth_factor_7d double")
    table = quality.input_checks_from_figures(figures, as_of="2021-01-03").unionByName(
        quality.output_checks_from_metrics(both))
    assert sorted(map(tuple, table.collect())) == sorted([
        ("no_future_dates", "rows_used", 11, False), ("key_columns", "total_rows", 11, False),
        ("key_columns", "null_location", 1, False), ("key_columns", "null_date", 1, False),
        ("key_columns", "null_population", 1, False), ("incidence_range", "rows_checked", 3, False),
        ("incidence_range", "violations", 2, False), ("growth_factor_sanity", "rows_checked", 3, True),
        ("growth_factor_sanity", "non_finite", 1, True), ("growth_factor_sanity", "non_positive", 1, True),
        ("growth_factor_sanity", "extreme", 1, True)])


def test_checks_name_absent_columns(spark):
    table = spark.createDataFrame([("A",)], "location string")
    found = {row.check_name: (row.passed, row.missing_columns) for check in (
        quality.check_no_future_dates, quality.check_key_columns, quality.check_value_range, quality.check_ratio_sanity)
        for row in check(table).collect()}
    assert found == {"no_future_dates": (False, ["date"]), "key_columns": (False, ["date", "population"]),
                     "incidence_range": (False, ["incidence_7d"]), "growth_factor_sanity": (True, ["growth_factor_7d"])}


def test_a_signal_in_any_column_counts(spark):
    raw = spark.createDataFrame([("n/a", " 5 "), ("1", None), ("", "x"), (None, None)], "new_cases string, new_deaths string")
    found = raw.select(quality.has_signal(raw).alias("any"), (quality.signal_count(raw) > 0).alias("counted")).collect()
    assert [r["any"] for r in found] == [r["counted"] for r in found] == [True, True, False, False]
