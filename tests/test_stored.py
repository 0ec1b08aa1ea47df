"""Jobs that keep their results: what is stored equals what the plan computes."""

import pytest

from panelkit.plans import feed, feed_files, stored
from panelkit.session import fresh_dir
from panelkit.sources.check_results import read_check_results
from panelkit.sources.publish import latest_version, read_dataset


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", ["clean_panel", "clean_rejects", "incidence_7d", "growth_factor_7d", "latest_summary",
                                  "compare_incidence", "compare_growth", "clean_feed_files"])
def test_result_is_stored(spark, sf0001, name):
    root = fresh_dir(spark, "stored")
    returned = getattr(stored, name)(spark, sf0001, output_root=root)
    wanted = getattr(feed_files if name == "clean_feed_files" else feed, name)(spark, sf0001)
    assert returned.columns == wanted.columns
    assert _rows(read_dataset(spark, f"{root}/{name}")) == _rows(returned) == _rows(wanted)


def test_profile_and_sample_are_stored_as_csv(spark, sf0001):
    root = fresh_dir(spark, "stored")
    returned = stored.profile_table(spark, sf0001, output_root=root)
    assert _rows(returned) == _rows(feed.profile_table(spark, sf0001))
    sample = spark.read.option("header", True).csv(latest_version(spark, f"{root}/sorted_sample"))
    assert sample.count() == 50 and "location" in sample.columns
    assert spark.read.option("header", True).csv(latest_version(spark, f"{root}/profile_table")).count() == 1


def test_a_repeated_run_replaces_only_its_own_check_results(spark, sf0001):
    root = fresh_dir(spark, "stored")
    assert read_check_results(spark, root).count() == 0
    stored.quality_checks(spark, sf0001, as_of="2020-01-01", output_root=root, run_id="monday")
    stored.quality_checks(spark, sf0001, as_of="2020-01-01", output_root=root, run_id="tuesday")
    first = {(r.run_id, r.check_name): r for r in read_check_results(spark, root).collect()}
    returned = stored.quality_checks(spark, sf0001, as_of="2030-01-01", output_root=root, run_id="tuesday")
    again = {(r.run_id, r.check_name): r for r in read_check_results(spark, root).collect()}
    assert len(again) == len(first) == 8
    assert all(again[key] == first[key] for key in first if key[0] == "monday")
    assert not first["tuesday", "no_future_dates"].passed and again["tuesday", "no_future_dates"].passed
    for row in returned.collect():
        kept = again["tuesday", row.check_name]
        assert kept.passed == row.passed and kept.figures[row.metric] == str(row.value)


def test_single_checks_are_recorded_beside_each_other(spark, sf0001):
    root = fresh_dir(spark, "stored")
    checks = {"no_future_dates": stored.check_no_future_dates, "key_columns": stored.check_key_columns,
              "incidence_range": stored.check_value_range, "growth_factor_sanity": stored.check_ratio_sanity}
    shown = {name: job(spark, sf0001, output_root=root, run_id="day").first().asDict() for name, job in checks.items()}
    kept = {r.check_name: r for r in read_check_results(spark, root).collect()}
    assert set(kept) == set(checks)
    for name, row in shown.items():
        assert kept[name].passed == row["passed"]
        assert kept[name].figures == {k: str(v) for k, v in row.items() if k not in ("check_name", "passed")}
