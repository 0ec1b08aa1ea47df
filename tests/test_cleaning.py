import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators import cleaning
from panelkit.operators.schema import conform_columns, require_columns

from tests.fixtures import FEED_DDL, dirty_rows, feed_row


def _parsed(spark, rows):
    raw = require_columns(conform_columns(spark.createDataFrame(rows, FEED_DDL), append_missing=False))
    return cleaning.parse_feed(raw)


def test_clean_panel_keeps_first_received_row(spark):
    clean = cleaning.clean_panel(_parsed(spark, dirty_rows()))
    got = sorted(tuple(r) for r in clean.collect())
    assert got == [
        ("A", dt.date(2021, 1, 1), 5.0, 100000.0, 0.0),
        ("A", dt.date(2021, 1, 4), -2.0, 100000.0, 4.0),
        ("B", dt.date(2021, 1, 1), 4.0, 0.0, 0.0),
        ("Z", dt.date(2021, 1, 1), 1.0, 100000.0, 0.0),
    ]


def test_rejects_reasons_and_law(spark):
    parsed = _parsed(spark, dirty_rows())
    rejects = {r["seq"]: r["reason"] for r in cleaning.clean_rejects(parsed).collect()}
    assert rejects == {2: "duplicate", 3: "bad_new_cases", 4: "duplicate", 5: "bad_date",
                       7: "bad_population", 10: "no_location", 11: "no_location"}
    assert set(rejects.values()) <= set(cleaning.REJECT_REASONS)
    kept = cleaning.first_rows(parsed).where(F.col("new_cases").isNotNull() & F.col("population").isNotNull())
    assert kept.count() + len(rejects) == len(dirty_rows())


def test_day_lost_to_incomplete_first_row(spark):
    parsed = _parsed(spark, dirty_rows())
    lost = [tuple(r) for r in cleaning.days_lost_to_first_duplicate(parsed).collect()]
    assert lost == [("A", dt.date(2021, 1, 2), 3, 4, 2)]


def test_first_delivery_and_revisions(spark):
    parsed = _parsed(spark, dirty_rows())
    first = {(r["location"], r["date"]): r for r in cleaning.first_delivery_per_day(parsed).collect()}
    a1 = first[("A", dt.date(2021, 1, 1))]
    assert (a1["first_seq"], a1["n_rows"], a1["first_new_cases"], a1["valid_rows"]) == (1, 2, 5.0, 2)
    conflicts = [tuple(r) for r in cleaning.revision_conflicts(parsed).orderBy("date").collect()]
    assert conflicts == [("A", dt.date(2021, 1, 1), 2, 2, 5.0, 9.0, 5.0, 9.0)]


def test_equal_numbers_are_one_value(spark):
    rows = [feed_row(1, "A", "2021-01-01", "12", "10"), feed_row(2, "A", "2021-01-01", "12.0", "10"),
            feed_row(3, "A", "2021-01-01", " 12 ", "10")]
    assert cleaning.revision_conflicts(_parsed(spark, rows)).count() == 0


def test_results_do_not_depend_on_row_order_or_partitions(spark):
    rows = dirty_rows()
    a = cleaning.clean_panel(_parsed(spark, rows))
    b = cleaning.clean_panel(_parsed(spark, list(reversed(rows))).repartition(5))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_delivery_stats(spark):
    stats = {r["location"]: r for r in cleaning.delivery_stats(_parsed(spark, dirty_rows())).collect()}
    a = stats["A"]
    assert (a["raw_rows"], a["dated_rows"], a["distinct_days"], a["repeat_rows"], a["clean_rows"]) == (
        7, 6, 4, 2, 2)
    assert None not in stats
