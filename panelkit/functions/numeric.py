"""Arithmetic that stays finite or null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_per_capita(cases: Column | str, population: Column | str,
                    per: float = 100_000.0) -> Column:
    """cases / population x per; null when population is 0 or null."""
    return F.try_divide(_col(cases), _col(population)) * F.lit(per)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den only when den > 0, else null."""
    d = _col(den)
    return F.when(d > 0, _col(num) / d)


def unguarded_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den for any non-zero den, negatives included; null for 0."""
    return F.try_divide(_col(num), _col(den))


def non_finite_to_null(c: Column | str) -> Column:
    """NaN and +/- infinity become null."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Round as value x 10^digits to the nearest integer, ties to even, then
    divide back.  0.5015 gives 0.501 here, where Spark's round and bround give
    0.502, because 0.5015 x 1000 is just below 501.5 in binary."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
