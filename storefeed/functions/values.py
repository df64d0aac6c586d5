"""Column transforms that type one listing field.

Every function maps a string Column to a typed Column and stays inside the
JVM: regular expressions guard each cast, because Spark's casts trim blanks and
accept literals such as ``4.1f`` that the feed must treat as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, with blanks (characters up to U+0020) around.
DECIMAL = r"\A[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
# An integer: optional sign and ASCII digits, nothing else.
INTEGER = r"\A[+-]?[0-9]+\z"

# English month names, in calendar order.
FULL_MONTHS = (
    "january|february|march|april|may|june|july|august|september|october|november|december"
)
# Three-letter month keys in calendar order; a key's offset / 3 + 1 is its month.
MONTH_KEYS = "janfebmaraprmayjunjulaugsepoctnovdec"

# A month as its full name or its first three letters: "jan(?:uary)?", "may(?:)?".
FULL_OR_SHORT = "|".join(m[:3] + "(?:" + m[3:] + ")?" for m in FULL_MONTHS.split("|"))

# The last date that Spark can write as text and read again.
LAST_DATE = "9999-12-31"

STRICT_DATE = r"(?i)\A(" + FULL_MONTHS + r") ([0-9]{1,2}), ([0-9]{4})\z"
LENIENT_DATE = r"(?i)\A(" + FULL_OR_SHORT + r") ([0-9]+), ([0-9]{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(c: Column | str) -> Column:
    """The value of a decimal-number text, else null (NaN, blanks, junk)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL), F.regexp_extract(c, DECIMAL, 1).try_cast("double"))


def integer_number(c: Column | str, bits: int = 64) -> Column:
    """The value of a plain signed integer text within the given width, else null."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(c.rlike(INTEGER), c.try_cast(target)).cast("bigint")


def clean_rating(c: Column | str) -> Column:
    """Rating text to a number; NaN, empty and unreadable text give null. No range check."""
    return decimal_number(c)


def clean_reviews(c: Column | str) -> Column:
    """Reviews text to a 32-bit count: sign and digits only, else null."""
    return integer_number(c, bits=32)


def strip_installs(c: Column | str) -> Column:
    """Installs text with every ``+`` and comma removed."""
    return F.translate(_col(c), "+,", "")


def clean_installs(c: Column | str, bits: int = 32) -> Column:
    """Install bucket text such as ``10,000+`` to an integer of the given width."""
    return integer_number(strip_installs(c), bits=bits)


def clean_price(c: Column | str) -> Column:
    """Price text to dollars: every ``$`` removed, then a decimal number; commas stay."""
    return decimal_number(F.translate(_col(c), "$", ""))


def _scaled(number: Column, multiplier: Column) -> Column:
    return number * multiplier / F.lit(1_000_000.0)


def size_mb_lenient(c: Column | str) -> Column:
    """Size to megabytes: a final k/K means 10^3, m/M 10^6, anything else bytes.

    Every k, K, m and M is removed before the number is read, so ``1M2K`` is
    12 thousand bytes. Empty text gives null.
    """
    c = _col(c)
    last = F.lower(F.substring(c, -1, 1))
    multiplier = (
        F.when(last == "k", F.lit(1_000.0)).when(last == "m", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    )
    number = decimal_number(F.translate(c, "kKmM", ""))
    return F.when(c != "", _scaled(number, multiplier))


def _suffix_size(c: Column, suffix_k: Column, suffix_m: Column) -> tuple[Column, Column, Column]:
    multiplier = F.when(suffix_k, F.lit(1_000.0)).when(suffix_m, F.lit(1_000_000.0))
    number = decimal_number(c.substr(F.lit(1), F.length(c) - F.lit(1)))
    has_suffix = suffix_k | suffix_m
    return has_suffix, number, multiplier


def size_mb_strict(c: Column | str) -> tuple[Column, Column]:
    """Size to megabytes the strict way: only a final K or M (either case) counts.

    Returns ``(size_mb, ok)``. With a suffix, the rest must be a number, else
    ``ok`` is false. Without one, the size is null and ``ok`` true.
    """
    c = _col(c)
    last = F.lower(F.substring(c, -1, 1))
    has_suffix, number, multiplier = _suffix_size(c, last == "k", last == "m")
    value = F.when(has_suffix, _scaled(number, multiplier))
    ok = F.when(has_suffix, number.isNotNull()).otherwise(F.lit(True))
    return value, ok


def size_mb_step(c: Column | str) -> tuple[Column, Column]:
    """Size to megabytes the step way: only an upper-case final K or M counts.

    Returns ``(size_mb, ok)``. A missing or empty size is not ok; with a
    suffix the rest must be a number; any other text gives null and is ok.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    has_suffix, number, multiplier = _suffix_size(c, last == "K", last == "M")
    value = F.when(has_suffix, _scaled(number, multiplier))
    ok = (
        F.when(c.isNull() | (c == ""), F.lit(False))
        .when(has_suffix, number.isNotNull())
        .otherwise(F.lit(True))
    )
    return value, ok


def _month_number(name: Column) -> Column:
    key = F.lower(F.substring(name, 1, 3))
    return ((F.instr(F.lit(MONTH_KEYS), key) + F.lit(2)) / F.lit(3)).cast("int")


def parse_date_strict(c: Column | str) -> Column:
    """``January 7, 2018`` to a date: full month name, a real day, nothing after the year."""
    c = _col(c)
    month = _month_number(F.regexp_extract(c, STRICT_DATE, 1))
    day = F.regexp_extract(c, STRICT_DATE, 2)
    year = F.regexp_extract(c, STRICT_DATE, 3)
    text = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(c.rlike(STRICT_DATE), F.try_to_date(text, "yyyy-M-d"))


def parse_date_lenient(c: Column | str) -> Column:
    """Last Updated read leniently: short month names and trailing text are accepted,
    and days past the month's end roll over into the next months.
    """
    c = _col(c)
    month = _month_number(F.regexp_extract(c, LENIENT_DATE, 1))
    day = F.regexp_extract(c, LENIENT_DATE, 2).try_cast("int")
    year = F.regexp_extract(c, LENIENT_DATE, 3)
    first = F.try_to_date(F.concat_ws("-", year, month.cast("string"), F.lit("1")), "yyyy-M-d")
    # A day that leads past the last date there is stays unread.
    in_range = day.cast("bigint") <= F.datediff(F.lit(LAST_DATE).cast("date"), first) + F.lit(1)
    return F.when(c.rlike(LENIENT_DATE), F.when(in_range, F.date_add(first, day - F.lit(1))))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date, else null."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def format_date_iso(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text for text sinks; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def emission_time(pinned=None) -> Column:
    """Wall-clock time of emission, or a pinned instant so tests can fix it."""
    return F.current_timestamp() if pinned is None else F.lit(pinned).cast("timestamp")
