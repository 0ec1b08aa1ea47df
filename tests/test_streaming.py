import datetime as dt

from panelkit.operators import cleaning, metrics
from panelkit.operators.schema import conform_columns

from tests.fixtures import FEED_DDL, feed_row


def _arrivals():
    """Three deliveries; later ones re-send, displace and insert days."""
    base = dt.datetime(2021, 2, 1)
    first = [feed_row(10 + i, "A", f"2021-01-{i + 1:02d}", str(10 + i), "1000", ingested=base)
             for i in range(12)]
    first += [feed_row(40 + i, "B", f"2021-01-{i + 1:02d}", "5", "500", ingested=base) for i in range(9)]
    second = [
        # A late row with a smaller seq and no cases removes 2021-01-03 of A.
        feed_row(3, " A", "2021-01-03", "n/a", "1000", ingested=base + dt.timedelta(days=30)),
        # A day sent for the first time, months late: later windows of B shift.
        feed_row(90, "B", "2020-12-31", "50", "500", ingested=base + dt.timedelta(days=30)),
        feed_row(91, None, "2021-01-01", "1", "1", ingested=base + dt.timedelta(days=30)),
    ]
    third = [
        # A repeat with a larger seq never displaces the kept row.
        feed_row(95, "A", "2021-01-05", "999", "1000", ingested=base + dt.timedelta(days=60)),
        feed_row(96, "C", "2021-01-01", "1", "100", ingested=base + dt.timedelta(days=60)),
    ]
    return [first, second, third]


def _batch_outputs(spark, rows):
    raw = conform_columns(spark.createDataFrame(rows, FEED_DDL), append_missing=False)
    parsed = cleaning.parse_feed(raw)
    clean = cleaning.clean_panel(parsed)
    return {"clean": clean, "rejects": cleaning.clean_rejects(parsed),
            "incidence_7d": metrics.incidence_7d(clean),
            "growth_factor_7d": metrics.growth_factor_7d(clean)}


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(*a.columns).collect()), key=str)


def test_merge_with_an_empty_store_or_an_empty_batch(spark, sf0001):
    from panelkit.plans import feed, incremental
    want = feed.clean_panel(spark, sf0001)
    for cutoff in ("1990-01-01 00:00:00", "2099-01-01 00:00:00"):
        _same(incremental.merge_clean_panel(spark, sf0001, cutoff=cutoff), want)
