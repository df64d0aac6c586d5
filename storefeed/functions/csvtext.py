"""RFC 4180 splitting as JVM-side Column expressions.

A line is a comma-separated sequence of fields. A field starting with a double
quote is quoted: it runs to a quote followed by a comma or the end, inner quotes
doubled. Any other field runs to the next comma and is taken literally. The
patterns use possessive quantifiers, so matching is linear and never
backtracks; runs of ordinary characters are consumed in one step, which keeps
the regex engine's recursion shallow on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a well-formed line: quoted, unquoted (not starting with a quote),
# or empty.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
# A whole well-formed line.
WELL_FORMED = r"\A" + FIELD + r"(?:," + FIELD + r")*+\z"
# Each field of a line, found after a comma that is prefixed to the line.
FIELD_AFTER_COMMA = r",(" + FIELD + r")"

# One cell of a record inside a message or file text. A quoted cell may hold line
# feeds; an unclosed quote runs to the end of the text; text after a closing
# quote belongs to the cell. Unquoted cells stop at a comma or line feed.
CELL = r'(?:"(?:[^"]++|"")*+"?+[^,\n]*+|[^",\n][^,\n]*+|)'
# A record: cells joined by commas, ending at a line feed outside quotes.
RECORD = CELL + r"(?:," + CELL + r")*+"
# A line all of whose quoted fields are closed.
CLOSED_CELL = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
CLOSED_LINE = r"(?s)\A" + CLOSED_CELL + r"(?:," + CLOSED_CELL + r")*+\z"
# Body and trailing text of a quoted field.
QUOTED_PARTS = r'(?s)\A"((?:[^"]++|"")*+)"?+(.*+)\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(line: Column | str, raw: Column | None = None) -> Column:
    """True when every quoted field of the line is closed and ends at a comma or the end.

    With the line's ``raw_fields`` at hand, they tell it without another search.
    """
    return _col(line).rlike(WELL_FORMED) if raw is None else well_formed_from_raw(line, raw)


def raw_fields(line: Column | str) -> Column:
    """The field texts of a well-formed line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """A cell's value: outer quotes dropped and doubled quotes undoubled.

    A quoted cell with text after its closing quote keeps that text; an
    unclosed one runs to the end.
    """
    body = F.regexp_extract(field, QUOTED_PARTS, 1)
    tail = F.regexp_extract(field, QUOTED_PARTS, 2)
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail),
    ).otherwise(field)


def unquote_field(field: Column) -> Column:
    """A field's value, for fields found by ``FIELD``: a quoted one is always
    closed with nothing after it, so its value is its inside, quotes undoubled.
    """
    inside = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inside, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(line: Column | str, raw: Column | None = None) -> Column:
    """All field values of a line, in order, from its ``raw_fields`` if they are at hand."""
    return values_of_raw(raw_fields(line) if raw is None else raw)


def values_of_raw(raw: Column) -> Column:
    """Field values from the field texts of ``raw_fields``."""
    return F.transform(raw, unquote_field)


def well_formed_from_raw(line: Column | str, raw: Column) -> Column:
    """True when the line is well formed, given its ``raw_fields``.

    The fields found by ``FIELD``, joined by commas, give back the line
    exactly when the line is well formed; broken quoting makes the search
    skip characters.
    """
    return F.array_join(raw, ",") == _col(line)


def pad_fields(values: Column, width: int) -> Column:
    """Exactly ``width`` entries: missing trailing fields null, extra ones dropped."""
    nulls = F.array_repeat(F.lit(None).cast("string"), width)
    return F.slice(F.concat(values, nulls), 1, width)


def message_records(text: Column | str) -> Column:
    """The records of a message or file text, in order.

    The text is cut at line feeds outside quoted fields; a carriage return
    before the line feed is dropped; empty pieces are left out.
    """
    pieces = F.regexp_extract_all(_col(text), F.lit(RECORD), 0)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, r"\r\z", ""))
    return F.filter(stripped, lambda p: p != "")


def ends_in_quotes(line: Column | str) -> Column:
    """True when a line that starts outside quotes ends inside a quoted field.

    A quote opens a field only at the field's start; later ones are literal.
    """
    return ~_col(line).rlike(CLOSED_LINE)


def count_quotes(text: Column | str) -> Column:
    """Number of double-quote characters in the text."""
    t = _col(text)
    return F.length(t) - F.length(F.translate(t, '"', ""))


# Each cell of a record, found after a comma that is prefixed to the record.
CELL_AFTER_COMMA = r"(?s),(" + CELL + r")"


def record_values(record: Column | str) -> Column:
    """Field values of a record as a forgiving CSV reader gives them.

    Text after a closing quote is appended to the field, an unclosed quote
    runs to the end of the record, and quoted fields may hold line feeds.
    """
    cells = F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(CELL_AFTER_COMMA), 1)
    return F.transform(cells, unquote)
