"""The lenient profile against a plain-Python version of its rules, line by line."""

import calendar
import datetime as dt
import os
import re

import pytest

from storefeed.operators import cleaning
from storefeed.schemas import APP_COLUMNS, HEADER_LINE
from test_records import python_fields

NUMBER = re.compile(r"[\x00-\x20]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*")
MONTHS = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}
MONTHS.update({name.lower(): i for i, name in enumerate(calendar.month_abbr) if name})
DATE = re.compile(r"([A-Za-z]+) ([0-9]+), ([0-9]{4})")


def number(text):
    return float(text) if NUMBER.fullmatch(text) else None


def integer(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def size_mb(text):
    if text == "":
        return None
    last = text[-1].lower()
    mult = 1000.0 if last == "k" else 1e6 if last == "m" else 1.0
    x = number(re.sub("[kKmM]", "", text))
    return None if x is None else x * mult / 1e6


def lenient_date(text):
    m = DATE.match(text)
    if not m or m.group(1).lower() not in MONTHS:
        return None
    first = dt.date(int(m.group(3)), MONTHS[m.group(1).lower()], 1)
    try:
        return first + dt.timedelta(days=int(m.group(2)) - 1)
    except OverflowError:
        return None


def judge(value):
    if value == "":
        return "empty", None, None
    if value == HEADER_LINE:
        return "header", None, None
    f = python_fields(value)
    if f is None:
        return "rejected", "malformed", None
    if len(f) < 13:
        return "rejected", "too_few_fields", None
    reviews = integer(f[3], 32)
    if reviews is None:
        return "rejected", "reviews", None
    if f[4] == "":
        return "rejected", "size", None
    price = number(f[7].replace("$", ""))
    if price is None:
        return "rejected", "price", None
    typed = dict(zip(APP_COLUMNS, f[:13]))
    typed.update(rating=number(f[2]), reviews=reviews, size=size_mb(f[4]),
                 installs=integer(f[5].replace("+", "").replace(",", ""), 32),
                 price=price, last_updated=lenient_date(f[10]))
    return "kept", None, typed


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lenient_matches_python(spark, data_dir, scale):
    lines = spark.read.parquet(os.path.join(data_dir, scale, "listing_lines.parquet"))
    rows = cleaning.judge_lenient(lines.select("value")).collect()
    for r in rows:
        outcome, reason, typed = judge(r.value)
        assert (r.outcome, r.reason) == (outcome, reason), r.value
        if typed:
            for name in APP_COLUMNS:
                got, want = r[name], typed[name]
                if isinstance(want, float):
                    assert got == pytest.approx(want, abs=1e-6), (name, r.value)
                else:
                    assert got == want, (name, r.value)
