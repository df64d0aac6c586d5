"""Properties of the CSV splitting, on random lines."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storefeed.functions import csvtext

LINES = st.text(alphabet='ab ,"é', max_size=60)
FIELDS = st.lists(st.text(alphabet='ab ,"\r日', max_size=5), min_size=1, max_size=8)


def rfc_quote(value: str) -> str:
    if any(ch in value for ch in ',"\r\n') or value.startswith('"'):
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=6, deadline=None)
@given(st.lists(LINES, min_size=40, max_size=40), st.lists(FIELDS, min_size=20, max_size=20))
def test_split_properties(spark, lines, records):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    raw = csvtext.raw_fields("v")
    out = df.select(
        "i", "v",
        csvtext.is_well_formed("v").alias("by_regex"),
        csvtext.well_formed_from_raw("v", raw).alias("by_round_trip"),
        csvtext.field_values("v").alias("values"),
    ).collect()
    for r in out:
        assert r.by_regex == r.by_round_trip, r.v
        if r.by_regex and r.v:
            assert r.values == next(csv.reader(io.StringIO(r.v, newline=""))), r.v

    joined = [",".join(rfc_quote(f) for f in rec) for rec in records]
    back = spark.createDataFrame([(i, v) for i, v in enumerate(joined)], "i int, v string").select(
        "i", csvtext.is_well_formed("v").alias("ok"), csvtext.field_values("v").alias("values")
    ).orderBy("i").collect()
    assert all(r.ok for r in back)
    assert [r.values for r in back] == records


def test_round_trip_of_made_up_fields(spark):
    values = ['Notes, "Pro"', "", '"', "plain", "a\rb"]
    line = ",".join(rfc_quote(v) for v in values)
    got = spark.createDataFrame([(line,)], "v string").select(csvtext.field_values("v").alias("x")).first().x
    assert got == values
    assert spark.range(1).select(csvtext.is_well_formed(F.lit(line)).alias("ok")).first().ok
