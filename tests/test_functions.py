import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart import functions as SF


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_parse_date_month_first_with_or_without_padding(spark):
    got = one(spark, ["2/1/2019", "02/01/2019", "2/30/2019", "13/1/2019", "2019-02-01", "NA", " 2/1/2019"], SF.parse_date)
    assert got == [dt.date(2019, 2, 1), dt.date(2019, 2, 1), None, None, None, None, None]


def test_parse_date_flexible_falls_back_to_iso(spark):
    got = one(spark, ["2/1/2019", "2019-02-01", "2019-2-1", "2019-02-30"], SF.parse_date_flexible)
    assert got == [dt.date(2019, 2, 1), dt.date(2019, 2, 1), None, None]


def test_parse_time_forms(spark):
    got = one(spark, ["6:05", "23:55", "18:33:14", "4:05 PM", "12:00 AM", "12:30 PM", "25:00", " 6:05", "6:5",
                      "13:00 PM", "N/A", "", "4:05 pm", "6:05:60", "1:2:3:4"], SF.parse_time)
    assert got == ["06:05:00", "23:55:00", "18:33:14", "16:05:00", "00:00:00", "12:30:00", None, None, None,
                   None, None, None, None, None, None]


def test_decimal_and_quantity_parsing(spark):
    assert one(spark, ["20.10", " 7 ", "12,50", "1e3", "-1.5", ".5"], SF.parse_plain_decimal) == [
        Decimal("20.1000"), Decimal("7.0000"), None, None, Decimal("-1.5000"), Decimal("0.5000")]
    assert one(spark, ["7", "7.0", "7.5", "12,50", "99999999999"], SF.parse_quantity) == [7, 7, None, None, None]


def test_round_half_away_from_zero_and_fit(spark):
    df = spark.createDataFrame([("1.005",), ("99.95",), ("-1.005",)], "v string")
    d = SF.parse_plain_decimal(F.col("v"))
    got = df.select(SF.round_to_store(d, 10, 2).alias("a"), SF.round_to_store(d, 3, 1).alias("b")).collect()
    assert [r.a for r in got] == [Decimal("1.01"), Decimal("99.95"), Decimal("-1.01")]
    assert got[1].b is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2019, 2, 1),), (dt.date(2019, 3, 6),), (dt.date(2019, 4, 29),)], "d date")
    names = [r[0] for r in df.select(SF.weekday_name(F.col("d"))).collect()]
    assert names == ["Friday   ", "Wednesday", "Monday   "]
    parts = df.select(*[v.alias(k) for k, v in SF.date_parts(F.col("d")).items()]).collect()
    assert [(p.year, p.quarter, p.month, p.day) for p in parts] == [(2019, 1, 2, 1), (2019, 1, 3, 6), (2019, 2, 4, 29)]


def test_null_tokens(spark):
    got = one(spark, ["NA", "n/a", "", " ", "None", "x", None], SF.is_missing)
    assert got == [True, True, True, False, True, False, True]
