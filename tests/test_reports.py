"""Jobs without a DuckDB statement, checked against brute-force answers."""

import math
import os
from collections import defaultdict

import pytest

from panelkit.plans import feed
from panelkit.sources import tables


@pytest.fixture(scope="module")
def data(test_data_root):
    return os.path.join(test_data_root, "sf0.01")


def _half_even_3(x):
    return None if x is None else round(x * 1000) / 1000


def _first_set(spark, data):
    rows = tables.analysis_sets(spark, data).collect()
    first = min(r["set_id"] for r in rows)
    return {r["location"] for r in rows if r["set_id"] == first}


@pytest.mark.parametrize("job,long_job,value", [
    (feed.compare_incidence, feed.incidence_7d, "incidence_7d"),
    (feed.compare_growth, feed.growth_factor_7d, "growth_factor_7d"),
])
def test_comparison_equals_the_long_table(spark, data, job, long_job, value):
    members = _first_set(spark, data)
    want = defaultdict(dict)
    for r in long_job(spark, data).collect():
        if r["location"] in members and r[value] is not None:
            want[r["date"]][r["location"]] = _half_even_3(r[value])
    wide = job(spark, data)
    locations = sorted({loc for cells in want.values() for loc in cells})
    assert sorted(wide.columns[1:]) == locations
    rows = wide.collect()
    assert [r["date"] for r in rows] == sorted(want)
    for r in rows:
        for loc in locations:
            assert r[loc] == want[r["date"]].get(loc)


def test_named_set_and_unknown_set(spark, data):
    sets = tables.analysis_sets(spark, data).collect()
    name = sets[0]["set_name"]
    members = {r["location"] for r in sets if r["set_name"] == name}
    got = feed.filter_analysis_set(spark, data, set_name=name)
    assert {r["location"] for r in got.select("location").distinct().collect()} <= members
    assert feed.filter_analysis_set(spark, data, set_name="no such set").count() == 0
    listing = feed.empty_set_diagnostics(spark, data, set_name="no such set").collect()
    names = sorted({r["location"] for r in feed.parsed_feed(spark, data).select("location").collect()
                    if r["location"] is not None})
    assert [(r["rank"], r["location"]) for r in listing] == list(enumerate(names[:20], 1))
    assert feed.empty_set_diagnostics(spark, data, set_name=name).count() in (0, 20)


def test_sketch_estimates_are_within_five_percent(spark, data):
    parsed = feed.parsed_feed(spark, data)
    exact_locations = parsed.select("location").where("location IS NOT NULL").distinct().count()
    exact_days = parsed.select("location", "date").where(
        "location IS NOT NULL AND date IS NOT NULL").distinct().count()
    est = feed.approx_distinct_locations(spark, data).first()
    assert abs(est["approx_locations"] - exact_locations) <= 0.05 * exact_locations
    assert abs(est["approx_location_days"] - exact_days) <= 0.05 * exact_days
    assert est["approx_locations"] == math.floor(est["approx_locations"])


def test_quantiles_meet_the_rank_bound(spark, data):
    values = defaultdict(list)
    for r in feed.clean_panel(spark, data).select("location", "new_cases").collect():
        values[r["location"]].append(r["new_cases"])
    for r in feed.approx_new_cases_quantiles(spark, data).collect():
        xs = sorted(values[r["location"]])
        n = len(xs)
        assert r["n_rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r["location"], q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
