"""Small hand-built feeds with known answers."""

from __future__ import annotations

import datetime as dt

FEED_DDL = ("seq long, source_file string, ingested_at timestamp, country string, code string, "
            "continent string, date string, population string, new_cases string, total_cases string, "
            "new_deaths string, total_deaths string, people_vaccinated string, "
            "people_fully_vaccinated string, total_vaccinations string")

T0 = dt.datetime(2021, 1, 6, 12, 0, 0)


def feed_row(seq, country, date, new_cases, population, vacc=None, ingested=T0, total_cases=None):
    return (seq, "deliveries/x/batch-01_compact.csv", ingested, country, None, None, date,
            population, new_cases, total_cases, None, None, vacc, None, None)


def dirty_rows():
    """Entities A and B with padding, repeats, bad values and a zero population."""
    return [
        feed_row(1, " A ", "2021-01-01", "5", "100000", None),
        feed_row(2, "A", "2021-01-01", "9", "100000", "1"),
        feed_row(3, "A", "2021-01-02", "x", "100000", "1"),
        feed_row(4, "A", "2021-01-02", "7", "100000", "1"),
        feed_row(5, "A", "n/a", "3", "100000", "1"),
        feed_row(6, "A", "2021-01-04", "-2", "100000", "4"),
        feed_row(7, "A", "2021-01-05", "1", None, "4"),
        feed_row(8, "Z", "2021-01-01", "1", "100000", "0"),
        feed_row(9, "B", "2021-01-01", "4", "0", "0"),
        feed_row(10, None, "2021-01-01", "4", "10", "0"),
        feed_row(11, "　", "2021-01-01", "4", "10", "0"),
    ]


def flat_rows(n=15, cases="10", population="100000", start=dt.date(2021, 3, 1), gap_every=4):
    """One location, ``n`` rows of equal cases, dates with gaps."""
    rows, day = [], start
    for i in range(n):
        rows.append(feed_row(100 + i, "Flat", day.isoformat(), cases, population))
        day += dt.timedelta(days=2 if (i + 1) % gap_every == 0 else 1)
    return rows


def summary_rows():
    """The worked example of the latest summary, with its counts: 14 daily rows each up to
    2025-08-10.  Only the names of the two locations are changed."""
    rows, seq = [], 1000
    for i in range(14):
        day = dt.date(2025, 7, 28) + dt.timedelta(days=i)
        rows.append(feed_row(seq, "Lowland", day.isoformat(), "0", "18000000"))
        seq += 1
        cases = {dt.date(2025, 8, 3): "10", dt.date(2025, 8, 10): "8"}.get(day, "0")
        rows.append(feed_row(seq, "Highland", day.isoformat(), cases, "34000000"))
        seq += 1
    return rows
