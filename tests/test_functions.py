import datetime as dt

from pyspark.sql import functions as F

from panelkit.functions import (
    normalize_header_name,
    null_tokens_to_null,
    parse_date,
    parse_number,
    round_half_even,
    trim_text,
)
from panelkit.functions.text import python_normalize_header_name


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_white_space_and_keeps_inner(spark):
    values = ["　 A  b\t\n", " x ", "   ", "", None, " y ", "plain"]
    assert _one(spark, values, trim_text) == ["A  b", "x", None, None, None, "y", "plain"]


def test_parse_number_accepts_plain_decimals_only(spark):
    values = ["12", " 12.0\t", "-3", "+4", "1e3", "2.5E-1", "NaN", "inf", "1,204", "12d",
              "n/a", "-", "?", "", None, "1.", ".5", "0x10", "１２"]
    got = _one(spark, values, parse_number)
    assert got == [12.0, 12.0, -3.0, 4.0, 1000.0, 0.25] + [None] * 13


def test_parse_date_is_strict(spark):
    values = ["2021-01-05", "2021-02-31", " 2021-01-05", "2021/01/05", "05/01/2021",
              "20210105", "2021-01-05 00:00:00", "n/a", None, "2029-12-31", "2021-04-31"]
    got = _one(spark, values, parse_date)
    assert got == [dt.date(2021, 1, 5), None, None, None, None, None, None, None, None,
                   dt.date(2029, 12, 31), None]


def test_round_half_even_on_the_scaled_value(spark):
    values = [0.0625, 0.1875, 0.5015, 2.0035, None, -0.0625]
    got = _one(spark, values, round_half_even, "v double")
    assert got == [0.062, 0.188, 0.501, 2.003, None, -0.062]


def test_header_normal_form(spark):
    names = [" Country ", "Nuevos Casos", "source url", "NEW_CASES", "　Fecha\t", "Total  Deaths"]
    want = ["country", "nuevos_casos", "source_url", "new_cases", "fecha", "total__deaths"]
    assert _one(spark, names, normalize_header_name) == want
    assert [python_normalize_header_name(n) for n in names] == want
    # Normalising a normalised name changes nothing.
    assert _one(spark, want, normalize_header_name) == want


def test_null_tokens(spark):
    values = ["NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "", " NA", "0", None]
    assert _one(spark, values, null_tokens_to_null) == [None] * 10 + [" NA", "0", None]
