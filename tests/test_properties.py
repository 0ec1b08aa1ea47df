"""Cleaning and metrics against plain-Python versions of the rules, on
generated feeds with dirty values."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.functions.text import WHITESPACE_CHARS
from panelkit.operators import cleaning, metrics
from panelkit.operators.schema import conform_columns

from tests.fixtures import FEED_DDL, feed_row

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

names = st.sampled_from(["A", " A", "A\t", "a", "B", "　B", "  ", "", None, "C "])
dates = st.sampled_from(["2021-01-01", "2021-01-02", "2021-01-03", "2021-01-05", "2021-02-31",
                         " 2021-01-01", "2021/01/02", "n/a", "", None, "2021-01-04 00:00:00"])
numbers = st.sampled_from(["5", "12", " 7 ", "0", "-3", "2.5", "1e2", "12.0", "NaN", "inf", "1,204",
                           "12d", "x", "", None, "100000", "\t250\n"])
rows = st.lists(st.tuples(names, dates, numbers, numbers, numbers), min_size=0, max_size=25)


def _trim(v):
    if v is None:
        return None
    t = v.strip(WHITESPACE_CHARS)
    return t or None


def _num(v):
    if v is None:
        return None
    t = v.strip(WHITESPACE_CHARS)
    return float(t) if NUMBER.fullmatch(t) else None


def _date(v):
    if v is None or not DATE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def brute_clean(raw_rows):
    first = {}
    for seq, (name, day, cases, pop, vacc) in enumerate(raw_rows):
        loc, d = _trim(name), _date(day)
        if loc is None or d is None:
            continue
        if (loc, d) not in first:
            first[(loc, d)] = (_num(cases), _num(pop), _num(vacc))
    return sorted((loc, d, c, p, 0.0 if v is None else v)
                  for (loc, d), (c, p, v) in first.items() if c is not None and p is not None)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_clean_panel_matches_the_rules(spark, raw_rows):
    feed = [feed_row(i, n, d, c, p, v) for i, (n, d, c, p, v) in enumerate(raw_rows)]
    raw = conform_columns(spark.createDataFrame(feed, FEED_DDL), append_missing=False)
    got = sorted(tuple(r) for r in cleaning.clean_panel(cleaning.parse_feed(raw)).collect())
    assert got == brute_clean(raw_rows)


def brute_metrics(series):
    """series: (date, cases, population) in date order for one location."""
    out, sums = [], []
    for i, (d, c, p) in enumerate(series):
        window = series[max(0, i - 6): i + 1]
        rates = [x[1] / x[2] * 100000 for x in window if x[2] != 0]
        inc = sum(rates) / len(rates) if rates else None
        s = sum(x[1] for x in window)
        sums.append(s)
        prev = sums[i - 7] if i >= 7 else None
        g = s / prev if prev is not None and prev > 0 else None
        out.append((d, inc, s, prev, g))
    return out


panels = st.lists(st.tuples(st.integers(0, 40), st.integers(-5, 500), st.sampled_from([0, 1000, 50000])),
                  min_size=1, max_size=30, unique_by=lambda t: t[0])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(panels)
def test_metrics_match_plain_rolling_windows(spark, panel):
    start = dt.date(2021, 1, 1)
    rows = [("L", start + dt.timedelta(days=o), float(c), float(p), 0.0) for o, c, p in panel]
    clean = spark.createDataFrame(rows, cleaning.CLEAN_SCHEMA)
    got = {r["date"]: r for r in metrics.panel_metrics(clean).collect()}
    series = sorted((r[1], r[2], r[3]) for r in rows)
    for d, inc, s, prev, g in brute_metrics(series):
        r = got[d]
        assert (r["incidence_7d"] is None) == (inc is None)
        if inc is not None:
            assert abs(r["incidence_7d"] - inc) <= 1e-9 * max(1.0, abs(inc))
        assert r["cases_7d"] == s and r["cases_7d_prev"] == prev
        assert (r["growth_factor_7d"] is None) == (g is None)
        if g is not None:
            assert abs(r["growth_factor_7d"] - g) <= 1e-12 * max(1.0, abs(g))
