"""The strict profile against a plain-Python version of its rules, line by line."""

import calendar
import datetime as dt
import os
import re

import pytest

from storefeed.plans import lines as line_plans
from test_lenient_brute_force import integer, number
from test_records import python_fields

FULL = {name.lower(): i for i, name in enumerate(calendar.month_name) if name}
STRICT_DATE = re.compile(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})")
NAN = re.compile(r"[\x00-\x20]*[+-]?nan[\x00-\x20]*", re.IGNORECASE)


def strict_date(text):
    m = STRICT_DATE.fullmatch(text or "")
    if not m or m.group(1).lower() not in FULL:
        return None
    try:
        return dt.date(int(m.group(3)), FULL[m.group(1).lower()], int(m.group(2)))
    except ValueError:
        return None


def strict_size(text):
    """(size, ok) of the strict rule."""
    if text and text[-1] in "kKmM":
        x = number(text[:-1])
        mult = 1000.0 if text[-1] in "kK" else 1e6
        return (None, False) if x is None else (x * mult / 1e6, True)
    return None, True


def outcome(line_no, value):
    if line_no == 1 or value == "":
        return "drop"
    f = python_fields(value)
    if f is None:
        return None
    f = (f + [None] * 13)[:13]
    if f[1] is not None and re.fullmatch(r"[0-9]+", f[1].replace(".", "")):
        return "drop"
    rating_ok = f[2] not in (None, "") and (NAN.fullmatch(f[2]) or number(f[2]) is not None)
    size, size_ok = strict_size(f[4])
    ok = (rating_ok and f[4] is not None and size_ok
          and f[7] is not None and number(f[7].replace("$", "")) is not None
          and f[5] is not None and integer(f[5].replace("+", "").replace(",", ""), 64) is not None
          and strict_date(f[10]) is not None)
    reviews_ok = f[3] is not None and integer(f[3], 64) is not None
    return "kept" if ok and reviews_ok else "fail"


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_strict_matches_python(spark, data_dir, scale):
    lines = line_plans.listing_lines(spark, os.path.join(data_dir, scale))
    for r in line_plans.profile_outcomes(lines).join(lines, ["source_file", "line_no"]).collect():
        want = outcome(r.line_no, r.value)
        if want is not None:
            assert r.strict == want, (r.line_no, r.value)
