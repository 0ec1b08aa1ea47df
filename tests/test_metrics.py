import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.operators import cleaning, metrics, reporting

from tests.fixtures import FEED_DDL, dirty_rows, flat_rows, summary_rows
from panelkit.operators.schema import conform_columns


def _clean(spark, rows):
    raw = conform_columns(spark.createDataFrame(rows, FEED_DDL), append_missing=False)
    return cleaning.clean_panel(cleaning.parse_feed(raw))


def test_incidence_partial_windows_and_zero_population(spark):
    inc = {(r["location"], r["date"]): r for r in metrics.incidence_7d(_clean(spark, dirty_rows())).collect()}
    assert inc[("A", dt.date(2021, 1, 1))]["incidence_7d"] == pytest.approx(5.0)
    assert inc[("A", dt.date(2021, 1, 4))]["incidence_7d"] == pytest.approx(1.5)
    assert inc[("B", dt.date(2021, 1, 1))]["incidence_7d"] is None
    assert inc[("B", dt.date(2021, 1, 1))]["daily_incidence"] is None


def test_growth_factor_on_a_flat_series_with_gaps(spark):
    rows = metrics.growth_factor_7d(_clean(spark, flat_rows())).orderBy("date").collect()
    sums = [r["cases_7d"] for r in rows]
    assert sums == [10, 20, 30, 40, 50, 60] + [70] * 9
    factors = [r["growth_factor_7d"] for r in rows]
    assert factors[:7] == [None] * 7
    assert factors[7:] == pytest.approx([7, 7 / 2, 7 / 3, 7 / 4, 7 / 5, 7 / 6, 1, 1])


def test_strict_metrics_on_a_flat_series(spark):
    rows = metrics.metrics_strict(_clean(spark, flat_rows())).orderBy("date").collect()
    assert [r["cases_7d"] for r in rows] == [None] * 6 + [70.0] * 9
    assert [r["growth_factor_7d"] for r in rows] == [None] * 13 + [1.0, 1.0]
    assert [r["incidence_7d"] for r in rows][:6] == [None] * 6
    assert rows[6]["incidence_7d"] == pytest.approx(10.0)


def test_strict_and_guarded_agree_from_row_14(spark):
    clean = _clean(spark, flat_rows(30))
    strict = metrics.metrics_strict(clean).orderBy("date").collect()
    guarded = metrics.growth_factor_7d(clean).orderBy("date").collect()
    for s, g in list(zip(strict, guarded))[13:]:
        if g["cases_7d_prev"] and g["cases_7d_prev"] > 0:
            assert s["growth_factor_7d"] == pytest.approx(g["growth_factor_7d"])


def test_windows_count_rows_and_report_spans(spark):
    clean = _clean(spark, flat_rows())
    spans = metrics.window_span_days(clean).orderBy("date").collect()
    assert [r["window_rows"] for r in spans] == [1, 2, 3, 4, 5, 6] + [7] * 9
    assert max(r["span_days"] for r in spans) == 9
    gaps = metrics.reporting_gaps(clean).collect()
    assert len(gaps) == 3 and all(g["missing_days"] == 1 for g in gaps)


def test_locations_do_not_affect_each_other(spark):
    both = metrics.incidence_7d(_clean(spark, flat_rows() + dirty_rows()))
    alone = metrics.incidence_7d(_clean(spark, flat_rows()))
    assert sorted(map(tuple, both.where(F.col("location") == "Flat").collect())) == sorted(
        map(tuple, alone.collect()))


def test_latest_summary_of_two_locations(spark):
    clean = _clean(spark, summary_rows())
    summary = reporting.latest_summary_from_metrics(metrics.panel_metrics(clean))
    got = {r["location"]: r for r in summary.collect()}
    day = dt.date(2025, 8, 10)
    lo, hi = got["Lowland"], got["Highland"]
    assert (lo["last_data_date"], lo["incidence_date"], lo["growth_date"]) == (day, day, day)
    assert (lo["incidence_7d"], lo["growth_factor_7d"], lo["cases_7d"], lo["cases_7d_prev"]) == (
        0.0, None, 0.0, 0.0)
    assert (hi["incidence_7d"], hi["growth_factor_7d"], hi["cases_7d"], hi["cases_7d_prev"]) == (
        0.003, 0.8, 8.0, 10.0)


def test_compare_growth_drops_empty_dates_and_locations(spark):
    clean = _clean(spark, summary_rows())
    wide = reporting.pivot_by_location(metrics.growth_factor_7d(clean), "growth_factor_7d")
    assert wide.columns == ["date", "Highland"]
    assert [tuple(r) for r in wide.collect()] == [(dt.date(2025, 8, 10), 0.8)]


def test_compare_incidence_is_rounded_and_sorted(spark):
    clean = _clean(spark, summary_rows())
    wide = reporting.pivot_by_location(metrics.incidence_7d(clean), "incidence_7d")
    rows = wide.collect()
    assert wide.columns == ["date", "Highland", "Lowland"]
    assert [r["date"] for r in rows] == sorted(r["date"] for r in rows)
    assert len(rows) == 14
    assert rows[-1]["Highland"] == 0.003


def test_empty_panel_gives_empty_reports(spark):
    empty = spark.createDataFrame([], cleaning.CLEAN_SCHEMA)
    inc = metrics.incidence_7d(empty)
    wide = reporting.pivot_by_location(inc, "incidence_7d")
    assert wide.columns == ["date"] and wide.count() == 0
    summary = reporting.latest_summary_from_metrics(metrics.panel_metrics(empty))
    assert summary.count() == 0 and len(summary.columns) == 8
    assert tuple(reporting.panel_summary(empty).first()) == (0, None, None, "")


def test_panel_metrics_can_keep_the_values_they_come_from(spark):
    clean = spark.createDataFrame([("A", "2021-01-01", 5.0, 1000.0)], "location string, date string, new_cases double, population double")
    row = metrics.panel_metrics(clean, keep=("new_cases",)).first()
    assert (row["new_cases"], row["daily_incidence"], row["cases_7d"]) == (5.0, 500.0, 5.0)
