"""Small summaries of what was delivered in each month, which add up to any span of months.

A month's summary holds exact row counts, sketches of its distinct locations and
location days, and a sketch of its case counts.  Its size does not grow with the feed, so
spans are answered from a few kilobytes a month without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Registers of a distinct count, as a power of two: a standard error of about 0.8 %.
DISTINCT_SIZE = 14
#: Values kept per level of a quantile sketch: ranks are off by about 0.2 % at most.
QUANTILE_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(parsed: DataFrame) -> DataFrame:
    """One summary per month (of UTC) in which rows were delivered.

    Days are counted by a 64-bit hash of location and date, as sketches take one value.
    """
    located, dated = F.col("location").isNotNull(), F.col("date").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    return parsed.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("n_rows"), F.count("new_cases").alias("n_values"),
        F.hll_sketch_agg("location", DISTINCT_SIZE).alias("locations"),
        F.hll_sketch_agg(F.when(located & dated, F.xxhash64("location", "date")), DISTINCT_SIZE).alias("location_days"),
        F.kll_sketch_agg_double("new_cases", QUANTILE_SIZE).alias("values"))


def delivery_spans(summaries: DataFrame) -> DataFrame:
    """One row per pair of delivery months, covering both and all months between them.

    Every first month goes through the later months once, adding one summary at a time.
    """
    months = summaries.select(F.collect_set("month")).scalar()
    begun = summaries.withColumn("months", months).withColumn("first_month", F.explode("months")).where(
        "first_month <= month")
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = begun.select(
        "first_month", F.col("month").alias("last_month"),
        F.sum("n_rows").over(so_far).alias("n_rows"), F.sum("n_values").over(so_far).alias("n_values"),
        F.hll_union_agg("locations").over(so_far).alias("locations"),
        F.hll_union_agg("location_days").over(so_far).alias("location_days"),
        F.kll_merge_agg_double("values", QUANTILE_SIZE).over(so_far).alias("values"))
    return spans.select(
        "first_month", "last_month", "n_rows", "n_values",
        F.hll_sketch_estimate("locations").alias("approx_locations"),
        F.hll_sketch_estimate("location_days").alias("approx_location_days"),
        *(F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name)
          for name, q in QUANTILES.items()))
