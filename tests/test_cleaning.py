"""The three profiles on hand-written listing lines, one defect per line.

Each case is the base row with one change; the app names and values are made
up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storefeed.operators import cleaning
from storefeed.plans import batch, lines as line_plans
from storefeed.schemas import HEADER_LINE

BASE = ["Sketch Pad", "ART", "4.1", "120", "19M", '"10,000+"', "Free", "0", "Everyone",
        "Art & Design", '"January 7, 2018"', "1.0.0", "4.0.3 and up"]


def row(**changes):
    fields = list(BASE)
    order = ["app", "category", "rating", "reviews", "size", "installs", "type", "price",
             "content_rating", "genres", "last_updated", "current_ver", "android_ver"]
    for name, value in changes.items():
        fields[order.index(name)] = value
    return ",".join(fields)


CASES = [
    # (name, line, lenient, strict, step)
    ("none", row(), "kept", "kept", "kept"),
    ("app_quoted", row(app='"Notes, ""Pro"" 日本"'), "kept", "kept", "kept"),
    ("app_empty", row(app=""), "kept", "kept", "bad"),
    ("category_number", row(category="1.9"), "kept", "drop", "kept"),
    ("category_omitted", ",".join(BASE[:1] + BASE[2:]), "reject", "drop", "drop"),
    ("rating_nan", row(rating="NaN"), "kept", "kept", "kept"),
    ("rating_abc", row(rating="abc"), "kept", "fail", "bad"),
    ("reviews_suffix", row(reviews="3.0M"), "reject", "fail", "bad"),
    ("reviews_wide", row(reviews="3000000000"), "reject", "kept", "kept"),
    ("size_lower_k", row(size="201k"), "kept", "kept", "kept"),
    ("size_bytes", row(size="1500000"), "kept", "kept", "kept"),
    ("size_two_suffixes", row(size="1M2K"), "kept", "fail", "fail"),
    ("size_empty", row(size=""), "reject", "kept", "fail"),
    ("installs_wide", row(installs='"5,000,000,000+"'), "kept", "kept", "kept"),
    ("installs_free", row(installs="Free"), "kept", "fail", "fail"),
    ("price_dollars", row(price="$4.99"), "kept", "kept", "kept"),
    ("price_text", row(price="Everyone"), "reject", "fail", "bad"),
    ("date_short", row(last_updated='"Jan 7, 2018"'), "kept", "fail", "fail"),
    ("date_overflow", row(last_updated='"February 30, 2018"'), "kept", "fail", "fail"),
    ("date_version", row(last_updated="1.0.19"), "kept", "fail", "fail"),
    ("android_nan", row(android_ver="NaN"), "kept", "kept", "drop"),
    ("android_empty", row(android_ver=""), "kept", "kept", "drop"),
    ("android_omitted", ",".join(BASE[:12]), "reject", "kept", "drop"),
    ("extra_field", row() + ",extra", "kept", "kept", "fail"),
    ("header", HEADER_LINE, "drop", "fail", "fail"),
    ("empty", "", "drop", "drop", "drop"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    data = [("f.csv", 1, HEADER_LINE)] + [("f.csv", i + 2, c[1]) for i, c in enumerate(CASES)]
    lines = spark.createDataFrame(data, "source_file string, line_no long, value string")
    return {r.line_no: r for r in line_plans.profile_outcomes(lines).collect()}


@pytest.mark.parametrize("i,case", list(enumerate(CASES)), ids=[c[0] for c in CASES])
def test_profile_outcomes(outcomes, i, case):
    _, _, lenient, strict, stepped = case
    r = outcomes[i + 2]
    assert r.lenient == lenient
    assert r.strict == strict
    assert r.step == stepped


def test_profiles_on_odd_lines(spark):
    """Made-up lines: line feeds within a line, broken quotes, repeats and missing parts."""
    good = 'App,TOOLS,4.1,159,19M,"10,000+",Free,0,Everyone,Tools,"January 7, 2018",1.0,4.0 and up'
    cases = [
        ("f", 2, good, "kept", "kept", "kept"),
        ("f", 2, good, "kept", "kept", "kept"),
        ("f", 3, good.replace("App", '"A\nB"'), "kept", "kept", "kept"),
        ("f", 4, good.replace("App", '"A" b'), "reject", "kept", "kept"),
        ("f", 5, good.replace("4.0 and up", '"4.0'), "reject", "kept", "kept"),
        ("f", 6, good.replace("4.0 and up", "\n4.0"), "kept", "kept", "drop"),
        ("f", 7, None, "reject", "fail", "drop"),
        ("f", 8, "", "drop", "drop", "drop"),
        ("f", None, good, "kept", "kept", "kept"),
        (None, 1, good, "kept", "drop", "fail"),
    ]
    frame = spark.createDataFrame([c[:3] for c in cases], "source_file string, line_no bigint, value string")
    got = [tuple(r) for r in line_plans.profile_outcomes(frame).collect()]
    assert sorted(got, key=repr) == sorted([c[:2] + c[3:] for c in cases], key=repr)


def test_lenient_values(spark):
    values = [row(), row(size="1M2K"), row(installs='"5,000,000,000+"'), row(last_updated='"February 30, 2018"'),
              row(rating="NaN", current_ver=""), row(last_updated="1.0.19")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    out = {r.line_no: r for r in cleaning.clean_lenient(df).collect()}
    assert (out[0].rating, out[0].reviews, out[0].size, out[0].installs, out[0].price) == (4.1, 120, 19.0, 10000, 0.0)
    assert out[0].last_updated == dt.date(2018, 1, 7)
    assert out[1].size == pytest.approx(0.012)
    assert out[2].installs is None
    assert out[3].last_updated == dt.date(2018, 3, 2)
    assert out[4].rating is None and out[4].current_ver == ""
    assert out[5].last_updated is None


def test_reject_reasons_in_order(spark):
    values = ['x,"open', "a,b", row(reviews='"1,204"'), row(size=""), row(price='"$1,299.99"'), "   "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    got = {r.line_no: r.reason for r in cleaning.rejected_rows(df).collect()}
    assert got == {0: "malformed", 1: "too_few_fields", 2: "reviews", 3: "size", 4: "price", 5: "too_few_fields"}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_lines_partition_into_outcomes(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    lines = line_plans.listing_lines(spark, tables)
    total = lines.count()
    kept = line_plans.clean_lenient(spark, tables)
    rejected = line_plans.rejected_rows(spark, tables)
    report = line_plans.line_accounting_per_file(spark, tables).agg(
        *[F.sum(c).alias(c) for c in ["lines", "header_lines", "empty_lines", "rejected", "kept"]]
    ).first()
    assert report.lines == total
    assert report.header_lines + report.empty_lines + report.rejected + report.kept == total
    assert kept.count() == report.kept and rejected.count() == report.rejected
    keys = kept.select("source_file", "line_no").intersect(rejected.select("source_file", "line_no"))
    assert keys.count() == 0


def test_strict_rows_fail_on_bad_line(spark):
    lines = spark.createDataFrame(
        [("f", 1, HEADER_LINE), ("f", 2, row()), ("f", 3, row(rating="abc"))],
        "source_file string, line_no long, value string",
    )
    with pytest.raises(Exception, match="strict load refused"):
        batch.strict_rows(lines).collect()
    good = batch.strict_rows(lines.where("line_no < 3")).collect()
    assert len(good) == 1 and good[0].reviews == 120
