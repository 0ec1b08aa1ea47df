"""Data-quality checks.

Each check is one aggregate that returns a single row with its verdict and
figures; none of them stops a job.  A check whose columns are absent returns its
verdict and their names in ``missing_columns``.  Input checks look at the raw feed as
received (untrimmed, with repeats); output checks look at the metrics.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.parse import is_number, parse_date

# The columns that carry an epidemiological signal, in the order listed.
SIGNAL_COLUMNS = ("new_cases", "total_cases", "new_deaths", "total_deaths",
                  "people_vaccinated", "people_fully_vaccinated", "total_vaccinations")


def _as_of_col(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def signal_count(raw: DataFrame, columns=SIGNAL_COLUMNS) -> Column:
    """How many of the signal columns present in ``raw`` hold a number."""
    present = [c for c in columns if c in raw.columns]
    if not present:
        return F.lit(0)
    total = None
    for c in present:
        term = is_number(c).cast("int")
        total = term if total is None else total + term
    return total


def has_signal(raw: DataFrame, columns=SIGNAL_COLUMNS) -> Column:
    """Whether any signal column present in ``raw`` holds a number.

    Columns after the first number are not parsed, so this costs far less than counting them.
    """
    return reduce(or_, [is_number(c) for c in columns if c in raw.columns], F.lit(False))


def _not_checked(df: DataFrame, check_name: str, columns, passed: bool = False) -> DataFrame | None:
    """The verdict of a check whose columns are absent, naming them; None if all are there."""
    absent = [c for c in columns if c not in df.columns]
    if not absent:
        return None
    return df.sparkSession.range(1).select(
        F.lit(check_name).alias("check_name"), F.lit(passed).alias("passed"),
        F.array(*map(F.lit, absent)).alias("missing_columns"))


def rows_with_signal(raw: DataFrame, order: str = "seq") -> DataFrame:
    """Raw rows carrying at least one readable signal, with how many."""
    return (raw.select(F.col(order).alias("seq"), signal_count(raw).cast("int").alias("n_signals"))
            .where(F.col("n_signals") > 0))


def check_no_future_dates(raw: DataFrame, as_of=None, tolerance_days: int = 1) -> DataFrame:
    """Latest signal-carrying date must not lie beyond as_of + tolerance.

    With no signal columns at all, every row is used.  No rows passes; rows
    with no parseable date fail.
    """
    if (absent := _not_checked(raw, "no_future_dates", ["date"])) is not None:
        return absent
    present = [c for c in SIGNAL_COLUMNS if c in raw.columns]
    used = raw.where(has_signal(raw)) if present else raw
    as_of_c = _as_of_col(as_of)
    agg = used.agg(F.count(F.lit(1)).alias("rows_used"),
                   F.max(parse_date("date")).alias("max_date"))
    limit = F.date_add(as_of_c, tolerance_days)
    return agg.select(
        F.lit("no_future_dates").alias("check_name"),
        ((F.col("rows_used") == 0)
         | F.coalesce(F.col("max_date") <= limit, F.lit(False))).alias("passed"),
        "rows_used",
        as_of_c.alias("as_of"),
        F.lit(tolerance_days).cast("int").alias("tolerance_days"),
        "max_date",
    )


def check_key_columns(raw: DataFrame, max_null_population_share: float = 0.10) -> DataFrame:
    """No missing location or date, and few rows without a readable population."""
    if (absent := _not_checked(raw, "key_columns", ["location", "date", "population"])) is not None:
        return absent
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("location").isNull(), 1)).alias("null_location"),
        F.count(F.when(parse_date("date").isNull(), 1)).alias("null_date"),
        F.count(F.when(~is_number("population"), 1)).alias("null_population"),
    )
    ok = ((F.col("null_location") == 0) & (F.col("null_date") == 0)
          & (F.col("null_population") <= F.lit(max_null_population_share) * F.col("total_rows")))
    return agg.select(
        F.lit("key_columns").alias("check_name"),
        ((F.col("total_rows") == 0) | ok).alias("passed"),
        "total_rows", "null_location", "null_date", "null_population",
    )


def out_of_range(value: Column, lower: float, upper: float) -> Column:
    """Reason a value fails an inclusive range: 'null', 'below', 'above' or null."""
    return (F.when(value.isNull() | F.isnan(value), "null")
            .when(value < lower, "below")
            .when(value > upper, "above"))


def incidence_out_of_range(incidence: DataFrame, lower: float = 0.0,
                           upper: float = 2000.0) -> DataFrame:
    """Incidence rows that are missing or outside [lower, upper]."""
    return (incidence.withColumn("reason", out_of_range(F.col("incidence_7d"), lower, upper))
            .where(F.col("reason").isNotNull())
            .select("location", "date", "incidence_7d", "reason"))


def violation_sample(incidence: DataFrame, lower: float = 0.0, upper: float = 2000.0,
                     n: int = 10) -> DataFrame:
    """The first ``n`` failing rows by location and date (a top-k, not a sort)."""
    return (incidence_out_of_range(incidence, lower, upper)
            .orderBy("location", "date").limit(n)
            .select("location", "date", "incidence_7d"))


def check_value_range(incidence: DataFrame, lower: float = 0.0, upper: float = 2000.0) -> DataFrame:
    """Every incidence value must be present and within [lower, upper]."""
    if (absent := _not_checked(incidence, "incidence_range", ["incidence_7d"])) is not None:
        return absent
    bad = out_of_range(F.col("incidence_7d"), lower, upper).isNotNull()
    agg = incidence.agg(F.count(F.lit(1)).alias("rows_checked"),
                        F.count(F.when(bad, 1)).alias("violations"))
    return agg.select(F.lit("incidence_range").alias("check_name"),
                      (F.col("violations") == 0).alias("passed"),
                      "rows_checked", "violations")


def ratio_flags(value: Column, extreme_above: float = 10.0):
    """(missing, non_positive, extreme) flags; a missing value is only missing."""
    missing = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    non_positive = ~missing & (value <= 0)
    extreme = ~missing & (value > extreme_above)
    return missing, non_positive, extreme


def growth_factor_flags(growth: DataFrame, extreme_above: float = 10.0) -> DataFrame:
    """Every growth factor flagged as missing, non-positive or extreme."""
    missing, non_pos, extreme = ratio_flags(F.col("growth_factor_7d"), extreme_above)
    return growth.select("location", "date", "growth_factor_7d",
                         missing.alias("missing"), non_pos.alias("non_positive"),
                         extreme.alias("extreme"))


def check_ratio_sanity(growth: DataFrame, extreme_above: float = 10.0) -> DataFrame:
    """Counts of missing, non-positive and extreme growth factors; always passes."""
    if (absent := _not_checked(growth, "growth_factor_sanity", ["growth_factor_7d"], passed=True)) is not None:
        return absent
    missing, non_pos, extreme = ratio_flags(F.col("growth_factor_7d"), extreme_above)
    agg = growth.agg(F.count(F.lit(1)).alias("rows_checked"),
                     F.count(F.when(missing, 1)).alias("non_finite"),
                     F.count(F.when(non_pos, 1)).alias("non_positive"),
                     F.count(F.when(extreme, 1)).alias("extreme"))
    return agg.select(F.lit("growth_factor_sanity").alias("check_name"), F.lit(True).alias("passed"),
                      "rows_checked", "non_finite", "non_positive", "extreme")


def input_check_exprs(raw: DataFrame, used: Column | None = None) -> list:
    """Aggregate expressions of the input-check figures of raw rows.

    They can run as their own aggregate, or be observed while another job
    scans the same rows (``DataFrame.observe``), which saves a scan.  ``used``
    tells which rows the date check looks at: by default those with a signal.
    """
    if used is None:
        used = has_signal(raw) if any(c in raw.columns for c in SIGNAL_COLUMNS) else F.lit(True)
    day = parse_date("date")
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("location").isNull(), 1)).alias("null_location"),
        F.count(F.when(day.isNull(), 1)).alias("null_date"),
        F.count(F.when(~is_number("population"), 1)).alias("null_population"),
        F.count(F.when(used, 1)).alias("rows_used"),
        F.max(F.when(used, day)).alias("max_date"),
    ]


FIGURES_DDL = ("total_rows bigint, null_location bigint, null_date bigint, null_population bigint, "
               "rows_used bigint, max_date date")


def input_check_figures(raw: DataFrame) -> DataFrame:
    """One row of additive figures for the input checks of a set of raw rows.

    Figures of separate deliveries combine (sums and a maximum) into the
    figures of all of them, so the checks over everything received need no
    pass over the history.
    """
    return raw.agg(*input_check_exprs(raw))


INPUT_CHECKS = {"no_future_dates": ["rows_used"],
                "key_columns": ["total_rows", "null_location", "null_date", "null_population"]}
OUTPUT_CHECKS = {"incidence_range": ["rows_checked", "violations"],
                 "growth_factor_sanity": ["rows_checked", "non_finite", "non_positive", "extreme"]}


def check_verdicts(as_of=None, tolerance_days: int = 1, max_null_population_share: float = 0.10) -> dict[str, Column]:
    """Whether each check passes, given a row with the figures of all of them."""
    return {
        "no_future_dates": (F.col("rows_used") == 0) | F.coalesce(
            F.col("max_date") <= F.date_add(_as_of_col(as_of), tolerance_days), F.lit(False)),
        "key_columns": (F.col("total_rows") == 0) | (
            (F.col("null_location") == 0) & (F.col("null_date") == 0)
            & (F.col("null_population") <= F.lit(max_null_population_share) * F.col("total_rows"))),
        "incidence_range": F.col("violations") == 0,
        "growth_factor_sanity": F.lit(True)}


def input_checks_from_figures(figures: DataFrame, as_of=None, tolerance_days: int = 1,
                              max_null_population_share: float = 0.10) -> DataFrame:
    """Both input checks, as one long table, from combined per-delivery figures."""
    total = figures.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_rows", "null_location", "null_date", "null_population", "rows_used")],
        F.max("max_date").alias("max_date"))
    verdicts = check_verdicts(as_of, tolerance_days, max_null_population_share)
    return _as_rows(total, {name: (verdicts[name], metrics) for name, metrics in INPUT_CHECKS.items()})


def output_checks(incidence: DataFrame, growth: DataFrame) -> DataFrame:
    """Both output checks as one long table."""
    return (_long(check_value_range(incidence), ["rows_checked", "violations"])
            .unionByName(_long(check_ratio_sanity(growth),
                               ["rows_checked", "non_finite", "non_positive", "extreme"]))
            .select("check_name", "metric", "value", "passed"))


OUTPUT_FIGURES = ("rows_checked", "violations", "non_finite", "non_positive", "extreme")


def output_check_exprs(lower: float = 0.0, upper: float = 2000.0, extreme_above: float = 10.0) -> list:
    """Aggregate expressions of the output-check figures of a table with both metrics."""
    bad = out_of_range(F.col("incidence_7d"), lower, upper).isNotNull()
    flags = (F.lit(True), bad, *ratio_flags(F.col("growth_factor_7d"), extreme_above))
    return [F.count(F.when(flag, 1)).alias(name) for name, flag in zip(OUTPUT_FIGURES, flags)]


def output_checks_from_figures(figures: DataFrame) -> DataFrame:
    """Both output checks, as one long table, from figures that are added up.

    A change of the table may count what it takes away as negative figures.
    """
    total = figures.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in OUTPUT_FIGURES])
    verdicts = check_verdicts()
    return _as_rows(total, {name: (verdicts[name], metrics) for name, metrics in OUTPUT_CHECKS.items()})


def output_checks_from_metrics(metrics_df: DataFrame, lower: float = 0.0, upper: float = 2000.0,
                               extreme_above: float = 10.0) -> DataFrame:
    """Both output checks, as one long table, from one aggregate over a table
    holding incidence_7d and growth_factor_7d for every clean row."""
    return output_checks_from_figures(metrics_df.agg(*output_check_exprs(lower, upper, extreme_above)))


def _as_rows(figures: DataFrame, checks: dict[str, tuple[Column, list[str]]]) -> DataFrame:
    """Turn one row of figures into a row per check and metric, reading it once."""
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(metric).alias("metric"),
                     F.col(metric).cast("bigint").alias("value"), passed.alias("passed"))
            for name, (passed, metrics) in checks.items() for metric in metrics]
    return figures.select(F.inline(F.array(*rows)))


def _long(check: DataFrame, metrics) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in metrics)
    return check.selectExpr("check_name", "passed",
                            f"stack({len(metrics)}, {pairs}) AS (metric, value)")
