"""The panel's history and the monthly summaries against plain recomputation from the feed."""

import datetime as dt
import os

import numpy as np
import pytest

from panelkit.operators import cleaning, history, metrics
from panelkit.operators.schema import conform_columns
from panelkit.plans import feed
from panelkit.plans import history as history_jobs

from tests.fixtures import FEED_DDL, feed_row
from tests.oracle import normalized_rows, spark_rows

DAY = "2021-01-01"


def _at(hour):
    return dt.datetime(2021, 1, 2, hour)


def _parsed(spark, rows):
    return cleaning.parse_feed(conform_columns(spark.createDataFrame(rows, FEED_DDL), append_missing=False))


def test_periods_begin_only_with_changed_values(spark):
    rows = [
        feed_row(5, "A", DAY, "5", "100", ingested=_at(1)),
        feed_row(6, "A", DAY, "5", "100", ingested=_at(2)),  # changes nothing
        feed_row(7, "A", DAY, "8", "100", "3", ingested=_at(3)),  # revises the day
        feed_row(8, "A", DAY, "x", "100", ingested=_at(4)),  # incomplete, so not a revision
        feed_row(2, "A", DAY, None, "100", ingested=_at(5)),  # takes the day from the published panel
        feed_row(1, "A", DAY, "4", "100", ingested=_at(5)),  # arrives with it and counts before it
        feed_row(9, "B", DAY, None, "100", ingested=_at(1)),  # never complete
        feed_row(10, None, DAY, "1", "100", ingested=_at(1)),
    ]
    got = history.panel_history(_parsed(spark, rows)).orderBy("valid_from").collect()
    assert [tuple(r)[2:] for r in got] == [
        (5.0, 100.0, 0.0, 5.0, 100.0, _at(1), _at(3)),
        (5.0, 100.0, 0.0, 8.0, 100.0, _at(3), _at(5)),
        (4.0, 100.0, 0.0, 8.0, 100.0, _at(5), None)]
    lost = history.panel_history(_parsed(spark, rows[:5])).orderBy("valid_from").collect()[-1]
    assert tuple(lost)[2:] == (None, None, None, 8.0, 100.0, _at(5), None)
    assert history.panel_history(_parsed(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_past_panels_and_their_metrics_come_from_the_stored_history(spark, test_data_root, folder):
    data = os.path.join(test_data_root, folder)
    if not os.path.isdir(data):
        pytest.skip(f"no {folder} folder")
    stored = history_jobs.panel_history(spark, data)
    parsed = feed.parsed_feed(spark, data)
    for moment in ("2019-01-01", "2021-07-15 12:00:00", "2023-02-01"):
        received = parsed.where(parsed.ingested_at <= moment)
        then = cleaning.clean_panel(received)
        past = history.panel_as_of(stored, moment)
        for got, want in ((past, then), (metrics.incidence_7d(past), metrics.incidence_7d(then))):
            assert got.columns == want.columns
            assert normalized_rows(spark_rows(got)) == normalized_rows(spark_rows(want))
        complete = received.where("new_cases IS NOT NULL AND population IS NOT NULL")
        last = cleaning.keyed_rows(complete).groupBy("location", "date").agg({"seq": "max"})
        revised = complete.join(last.withColumnRenamed("max(seq)", "seq"), ["location", "date", "seq"])
        want = revised.select("location", "date", "new_cases", "population")
        assert normalized_rows(spark_rows(history.revised_panel_as_of(stored, moment))) == normalized_rows(spark_rows(want))


def test_spans_of_months_match_the_feed(spark, sf0001):
    raw = feed.parsed_feed(spark, sf0001, ("new_cases",)).selectExpr(
        "cast(date_trunc('month', ingested_at) AS date) AS month", "location", "date", "new_cases").toPandas()
    spans = history_jobs.approx_delivery_spans(spark, sf0001).collect()
    months = sorted(set(raw.month))
    assert sorted((s.first_month, s.last_month) for s in spans) == [
        (a, b) for a in months for b in months if a <= b]
    for span in spans:
        rows = raw[(raw.month >= span.first_month) & (raw.month <= span.last_month)]
        values = np.sort(rows.new_cases.dropna())
        days = rows.dropna(subset=["location", "date"])[["location", "date"]].drop_duplicates()
        assert (span.n_rows, span.n_values) == (len(rows), len(values))
        assert abs(span.approx_locations - rows.location.nunique()) <= 0.05 * rows.location.nunique()
        assert abs(span.approx_location_days - len(days)) <= 0.05 * len(days)
        for q, value in ((0.5, span.p50), (0.9, span.p90), (0.99, span.p99)):
            if len(values) == 0:
                assert value is None
                continue
            first, last = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert first <= last
            assert max(first - q * len(values), q * len(values) - last) <= 0.01 * len(values) + 1


def test_months_without_values_or_rows(spark):
    from panelkit.operators import delivery_summaries
    spans = lambda rows: delivery_summaries.delivery_spans(delivery_summaries.monthly_summaries(_parsed(spark, rows)))
    assert spans([]).count() == 0
    only = spans([feed_row(1, None, "n/a", "x", "1")]).first()
    assert tuple(only)[2:] == (1, 0, 0, 0, None, None, None)
