"""CSV splitting and record explosion."""

import os

import pytest

from storefeed.functions import csvtext
from storefeed.operators import records
from storefeed.schemas import HEADER_LINE

BASE = 'Sketch Pad,ART,4.1,120,19M,"10,000+",Free,0,Everyone,Art & Design,"January 7, 2018",1.0.0,4.0.3 and up'


def lines_df(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, value string")


def test_split_checked(spark):
    values = [
        BASE,
        '"Notes, ""Pro"" 日本",ART,4.1,120,19M,0,Free,0,E,G,"Jan 7, 2018",1,2',
        BASE + ",extra",
        'Silent Tiles 4,FINANCE,4.6,207,23M,"5',       # unclosed quote
        '"abc"x,1,2,3,4,5,6,7,8,9,10,11,12',           # text after a closing quote
        "   ",                                         # blank only
        'a"b,1,2,3,4,5,6,7,8,9,10,11,12',              # quote inside an unquoted field
        "a,b",
    ]
    out = {r.line_no: r for r in records.split_checked(lines_df(spark, values)).collect()}
    assert out[1].ok and out[1].n_fields == 13 and out[1].fields[5] == "10,000+"
    assert out[2].fields[0] == 'Notes, "Pro" 日本'
    assert out[3].ok and out[3].n_fields == 14 and len(out[3].fields) == 13
    assert out[4].n_fields is None and not out[4].ok and out[4].fields is None
    assert out[5].n_fields is None and not out[5].ok
    assert out[6].n_fields == 1 and not out[6].ok
    assert out[7].ok and out[7].fields[0] == 'a"b'
    assert out[8].n_fields == 2 and not out[8].ok


def test_split_padded(spark):
    values = [BASE, "a,b,,d", HEADER_LINE, BASE + ",x,y"]
    out = {r.line_no: r.fields for r in records.split_padded(lines_df(spark, values)).collect()}
    assert out[2] == ["a", "b", "", "d"] + [None] * 9
    assert out[3][10] == "Last Updated"
    assert len(out[4]) == 13 and out[4][12] == "4.0.3 and up"


def test_filter_header_lines(spark):
    values = [HEADER_LINE, BASE, HEADER_LINE + " ", HEADER_LINE.lower(), "", HEADER_LINE]
    out = records.filter_header_lines(lines_df(spark, values)).collect()
    assert sorted(r.line_no for r in out) == [2, 3, 4, 5]


def test_drop_numeric_category(spark):
    values = [BASE, "a,1.9,c", "a,,c", "a,-1,c", "a,1 2,c", "a,19", "a"]
    df = records.split_padded(lines_df(spark, values))
    kept = sorted(r.line_no for r in records.drop_numeric_category(df).collect())
    assert kept == [1, 3, 4, 5, 7]


def test_explode_message_records(spark):
    messages = [
        ("m1", "a,b\nc,d"),
        ("m2", 'a,"x\ny",b\r\nc\n'),
        ("m3", ""),
        ("m4", "\n\nz"),
        ("m5", '"unclosed\nrest'),
    ]
    df = spark.createDataFrame(messages, "message_id string, value string")
    out = [(r.message_id, r.record_no, r.record)
           for r in records.explode_message_records(df).orderBy("message_id", "record_no").collect()]
    assert out == [
        ("m1", 1, "a,b"), ("m1", 2, "c,d"),
        ("m2", 1, 'a,"x\ny",b'), ("m2", 2, "c"),
        ("m4", 1, "z"),
        ("m5", 1, '"unclosed\nrest'),
    ]


def split_message(text):
    """Brute force: cut at line feeds outside quoted fields, one character at a time."""
    pieces, current, state = [], [], "start"
    i = 0
    while i < len(text):
        ch = text[i]
        if state == "quoted":
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                current.append('""')
                i += 2
                continue
            current.append(ch)
            if ch == '"':
                state = "plain"
        elif ch == "\n":
            pieces.append("".join(current))
            current, state = [], "start"
        else:
            current.append(ch)
            if ch == ",":
                state = "start"
            elif state == "start":
                state = "quoted" if ch == '"' else "plain"
        i += 1
    pieces.append("".join(current))
    out = [p[:-1] if p.endswith("\r") else p for p in pieces]
    return [p for p in out if p != ""]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_message_records_match_brute_force(spark, data_dir, scale):
    msgs = spark.read.parquet(os.path.join(data_dir, scale, "feed_messages.parquet"))
    rows = msgs.select("value", csvtext.message_records("value").alias("records")).collect()
    for r in rows:
        assert r.records == split_message(r.value), r.value


def python_fields(line):
    """Brute force: the fields of a line, or None when a quoted field is unclosed or followed by text."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_line_split_matches_brute_force(spark, data_dir, scale):
    lines = spark.read.parquet(os.path.join(data_dir, scale, "listing_lines.parquet"))
    rows = records.split_checked(lines.where("value != ''").select("value")).collect()
    for r in rows:
        want = python_fields(r.value)
        assert (r.n_fields is None) == (want is None), r.value
        if want is not None:
            assert r.n_fields == len(want)
            assert r.fields == (want[:13] if len(want) >= 13 else None)
