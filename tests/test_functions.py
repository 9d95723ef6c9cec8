import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickgem.functions.calendar import date_attributes, epoch_text_date
from clickgem.functions.ipv4 import ipv4_number
from clickgem.functions.keys import surrogate_key
from clickgem.functions.prices import parse_price

PRICE_CASES = [
    ("1,234.56", 1234.56), ("12.50", 12.5), ("1.234,56", 1234.56), ("12,50", 12.5),
    ("1234.56", 1234.56), ("1234,56", 1234.56), ("1'234.50", 1234.5), ("1,234", 1234.0),
    ("1.234", 1.234), ("1 234,56", 123456.0), ("12,5", 125.0), ("-5.00", 5.0),
    ("1.234.567", None), ("", None), (None, None), ("$12.00", 12.0), ("12.50\n", 12.5),
]


@pytest.mark.parametrize("text,expected", PRICE_CASES)
def test_price_rules(spark, text, expected):
    got = spark.createDataFrame([(text,)], "p string").select(parse_price(F.col("p")).alias("x")).first().x
    assert got == expected


DATE_CASES = [
    (1577836800, 20200101, 0, 4, "Wednesday"),
    (1586044799, 20200404, 13, 7, "Saturday"),
    (1586044800, 20200405, 14, 1, "Sunday"),
    (1609459200, 20210101, 0, 6, "Friday"),
]


@pytest.mark.parametrize("ts,key,week,dow,name", DATE_CASES)
def test_calendar_attributes(spark, ts, key, week, dow, name):
    r = spark.createDataFrame([(str(ts),)], "t string").select(
        *date_attributes(epoch_text_date(F.col("t")))).first()
    assert (r.date_key, r.week_of_year, r.day_of_week, r.day_name) == (key, week, dow, name)


def test_sunday_weeks_match_strftime(spark):
    start = dt.date(1995, 1, 1)
    days = spark.range(0, 13149).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r.full_date: r.week_of_year for r in days.select(*date_attributes(F.col("d"))).collect()}
    assert len(got) == 13149
    assert all(int(d.strftime("%U")) == w for d, w in got.items())


def test_non_integer_time_text_has_no_date(spark):
    r = spark.createDataFrame([("12.5",), ("x",), (None,)], "t string").select(
        epoch_text_date(F.col("t")).alias("d")).collect()
    assert [x.d for x in r] == [None, None, None]


IP_CASES = [
    ("10.0.0.1", 167772161), ("0.0.0.0", 0), ("255.255.255.255", 4294967295),
    ("10.00.0.1", None), (" 10.0.0.1", None), ("10.0.0.256", None), ("10.0.0", None),
    ("::1", None), ("-", None), ("", None), ("10.0.0.1\n", None),
]


@pytest.mark.parametrize("ip,n", IP_CASES)
def test_ipv4_number(spark, ip, n):
    assert spark.createDataFrame([(ip,)], "ip string").select(ipv4_number(F.col("ip")).alias("n")).first().n == n


def test_surrogate_key_marks_nulls(spark):
    import hashlib

    r = spark.createDataFrame([("7", None)], "a string, b string").select(surrogate_key("a", "b").alias("k")).first()
    assert r.k == hashlib.md5(b"7-_dbt_utils_surrogate_key_null_").hexdigest()
