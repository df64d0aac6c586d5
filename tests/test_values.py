"""Field conversions, one table-driven case per defect the feed carries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storefeed.functions import values as V


def evaluate(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", fn(F.col("t")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_clean_rating(spark):
    texts = ["4.1", "19", "NaN", "", "abc", "4,5", "4.1 stars", " 3.5 ", "-1e1", ".5", None]
    assert evaluate(spark, texts, V.clean_rating) == [4.1, 19.0, None, None, None, None, None, 3.5, -10.0, 0.5, None]


def test_clean_reviews(spark):
    texts = ["120", "3.0M", "1,204", " 12", "", "3000000000", "007", "+5", "-2147483648", "2147483648"]
    assert evaluate(spark, texts, V.clean_reviews) == [120, None, None, None, None, None, 7, 5, -2147483648, None]


def test_clean_installs_both_widths(spark):
    texts = ["10,000+", "1,000,000,000+", "5,000,000,000+", "Free", "", "0", "500+"]
    assert evaluate(spark, texts, lambda c: V.clean_installs(c, 32)) == [
        10000, 1000000000, None, None, None, 0, 500]
    assert evaluate(spark, texts, lambda c: V.clean_installs(c, 64)) == [
        10000, 1000000000, 5000000000, None, None, 0, 500]


def test_clean_price(spark):
    texts = ["$4.99", "0", "$1,299.99", "Everyone", "", "$$2"]
    assert evaluate(spark, texts, V.clean_price) == [4.99, 0.0, None, None, None, 2.0]


def approx(values):
    return [None if v is None else pytest.approx(v, abs=1e-9) for v in values]


def test_size_lenient(spark):
    texts = ["19M", "8.7M", "201K", "201k", "1500000", "1M2K", "Varies with device", "xM", ""]
    assert evaluate(spark, texts, V.size_mb_lenient) == approx(
        [19.0, 8.7, 0.201, 0.201, 1.5, 0.012, None, None, None])


def test_size_strict(spark):
    texts = ["19M", "201k", "8.7m", "1500000", "Varies with device", "1M2K", "xM", ""]
    size = evaluate(spark, texts, lambda c: V.size_mb_strict(c)[0])
    ok = evaluate(spark, texts, lambda c: V.size_mb_strict(c)[1])
    assert size == approx([19.0, 0.201, 8.7, None, None, None, None, None])
    assert ok == [True, True, True, True, True, False, False, True]


def test_size_step(spark):
    texts = ["19M", "201K", "201k", "8.7m", "1500000", "Varies with device", "xM", "", None]
    size = evaluate(spark, texts, lambda c: V.size_mb_step(c)[0])
    ok = evaluate(spark, texts, lambda c: V.size_mb_step(c)[1])
    assert size == approx([19.0, 0.201, None, None, None, None, None, None, None])
    assert ok == [True, True, True, True, True, True, False, False, False]


def test_parse_date_strict(spark):
    texts = ["January 7, 2018", "january 7, 2018", "Jan 7, 2018", "February 30, 2018",
             "2018-01-07", "1.0.19", "", "March 3, 2017 (updated)", "December 31, 2017"]
    assert evaluate(spark, texts, V.parse_date_strict) == [
        dt.date(2018, 1, 7), dt.date(2018, 1, 7), None, None, None, None, None, None,
        dt.date(2017, 12, 31)]


def test_parse_date_lenient(spark):
    texts = ["January 7, 2018", "Jan 7, 2018", "February 30, 2018", "March 3, 2017 (updated)",
             "1.0.19", "2018-01-07", "", "SEP 0, 2016", "Sept 1, 2016", "May 99999999999, 2016"]
    assert evaluate(spark, texts, V.parse_date_lenient) == [
        dt.date(2018, 1, 7), dt.date(2018, 1, 7), dt.date(2018, 3, 2), dt.date(2017, 3, 3),
        None, None, None, dt.date(2016, 8, 31), None, None]


def test_format_date_iso(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 7),), (None,), (dt.date(905, 3, 4),)], "d date")
    out = [r.iso for r in df.select(V.format_date_iso("d").alias("iso")).collect()]
    assert out == ["2018-01-07", None, "0905-03-04"]


def test_emission_time_can_be_pinned(spark):
    pinned = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    out = spark.range(3).select(V.emission_time(pinned).alias("ts")).collect()
    assert {r.ts for r in out} == {dt.datetime(2024, 3, 1, 12, 0)}
