"""The physical plans have the shape the jobs are designed for."""

import os

import pytest

from panelkit.plans import feed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(test_data_root):
    return os.path.join(test_data_root, "sf0.001")


@pytest.mark.parametrize("job", [feed.clean_panel, feed.incidence_7d, feed.growth_factor_7d,
                                 feed.latest_summary, feed.clean_rejects, feed.profile_table,
                                 feed.location_name_variants, feed.revision_conflicts])
def test_no_python_in_the_data_path(spark, data, job):
    plan = _plan(job(spark, data))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data):
    plan = _plan(feed.incidence_7d(spark, data))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("total_deaths", "people_fully_vaccinated", "continent", "source_file"):
        assert unused not in read_schema


def test_dedup_combines_before_the_shuffle(spark, data):
    plan = _plan(feed.clean_panel(spark, data))
    assert "partial_min_by" in plan or "partial_min(" in plan


def test_metrics_window_is_partitioned_by_location(spark, data):
    plan = _plan(feed.incidence_7d(spark, data))
    assert "Window" in plan and "hashpartitioning(location" in plan
    assert "SinglePartition" not in plan


def _exchanges(plan):
    return [line for line in plan.split("\n") if "Exchange" in line and "Broadcast" not in line]


def test_both_metrics_of_a_stored_panel_take_one_shuffle(spark, data):
    from panelkit.operators import metrics
    from panelkit.session import fresh_dir
    path = fresh_dir(spark, "plan-panel")
    feed.clean_panel(spark, data).write.parquet(path)
    plan = _plan(metrics.panel_metrics(spark.read.parquet(path)))
    assert len(_exchanges(plan)) == 1 and "hashpartitioning(location" in plan


def test_cleaning_then_metrics_shuffles_the_deduplicated_rows(spark, data):
    # Dedup combines repeats per (location, date) before its shuffle; only the
    # deduplicated panel is then shuffled by location for the windows.
    plan = _plan(feed.incidence_7d(spark, data))
    exchanges = _exchanges(plan)
    assert len(exchanges) == 2
    assert any("hashpartitioning(location#" in e and "date#" in e for e in exchanges)


def _logical_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rejects_are_matched_by_unique_seq(spark, data):
    joins = [line for line in _logical_plan(feed.clean_rejects(spark, data)).splitlines() if "Join" in line]
    assert len(joins) == 1 and "seq" in joins[0] and "location" not in joins[0]


def test_all_checks_scan_the_feed_twice(spark, data):
    assert _logical_plan(feed.quality_checks(spark, data)).count("Relation [") == 2


def test_validation_keeps_texts_out_of_joins(spark, data):
    from panelkit.plans import feed_files
    plan = _logical_plan(feed_files.feed_file_validation(spark, data))
    above = plan[: plan.index("octet_length")]
    assert "body" not in above



def test_cutoff_filter_reaches_the_scan(spark, data):
    from pyspark.sql import functions as F

    cut = F.lit("2023-01-01 00:00:00").cast("timestamp")
    plan = _plan(feed.raw_feed(spark, data).where(F.col("ingested_at") < cut))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThan(ingested_at" in plan
