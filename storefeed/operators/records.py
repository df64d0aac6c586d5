"""Record-level operators: DataFrame in, DataFrame out, no shuffle.

Each operator keeps the columns it is given and adds or filters; callers choose
which to project at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.functions import csvtext
from storefeed.schemas import HEADER_LINE

WIDTH = 13


def filter_header_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop every line exactly equal to the header, wherever it stands."""
    return df.where(F.col(value) != F.lit(HEADER_LINE))


def with_split(df: DataFrame, value: str = "value") -> DataFrame:
    """Split ``value`` once, adding ``_well_formed`` and ``_values``.

    The split runs inside a generator, so later filters and projections read
    its result instead of repeating the regular expressions.
    """
    raw = materialize(df, {"_raw": csvtext.raw_fields(value)})
    split = materialize(raw, {
        "_well_formed": csvtext.well_formed_from_raw(value, F.col("_raw")),
        "_values": csvtext.values_of_raw(F.col("_raw")),
    })
    return split.drop("_raw")


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns computed exactly once per row.

    The expressions run inside a generator, so expressions built on the new
    columns read them as plain attributes: Catalyst cannot inline (and so
    repeat) them into later conditions and projections.
    """
    if not columns:
        return df
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def project_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns in their own projection.

    Catalyst keeps a projection separate when merging it would repeat a
    non-trivial expression that later steps read more than once, so each
    value is computed once; columns nobody reads are pruned away.
    """
    return df.select("*", *[col.alias(name) for name, col in columns.items()])


def split_checked(df: DataFrame, value: str = "value") -> DataFrame:
    """Split lines into their 13 fields by RFC 4180, flagging broken ones.

    Adds ``n_fields`` (null when quoting is broken), ``ok`` (well formed with
    at least 13 fields) and ``fields`` (the first 13 values when ok).
    """
    split = with_split(df, value)
    n_fields = F.when(F.col("_well_formed"), F.size("_values"))
    ok = F.col("_well_formed") & (F.size("_values") >= WIDTH)
    return split.select(
        *[c for c in df.columns],
        n_fields.cast("int").alias("n_fields"),
        ok.alias("ok"),
        F.when(ok, F.slice("_values", 1, WIDTH)).alias("fields"),
    )


def split_padded(df: DataFrame, value: str = "value") -> DataFrame:
    """Split lines into exactly 13 fields by position; absent trailing fields are null."""
    return materialize(df, {"fields": csvtext.pad_fields(csvtext.field_values(value), WIDTH)})


def explode_message_records(df: DataFrame, value: str = "value", record: str = "record") -> DataFrame:
    """One row per CSV record of each message, with its 1-based ``record_no``.

    Messages are cut at line feeds outside quoted fields; empty pieces give
    nothing. Other columns of the message are carried to each of its records.
    """
    others = [c for c in df.columns if c != value]
    return df.select(
        *others,
        F.posexplode(csvtext.message_records(value)).alias("record_no", record),
    ).withColumn("record_no", (F.col("record_no") + 1).cast("int"))


def numeric_category(category: Column) -> Column:
    """True when the text, dots removed, is non-empty and all digits: fields shifted left."""
    return F.coalesce(F.translate(category, ".", "").rlike(r"\A[0-9]+\z"), F.lit(False))


def drop_numeric_category(df: DataFrame, fields: str = "fields") -> DataFrame:
    """Drop records whose Category field is a number once dots are removed."""
    return df.where(~numeric_category(F.get(F.col(fields), 1)))


def drop_missing(df: DataFrame, column: str = "android_ver") -> DataFrame:
    """Drop rows whose column is null, before any conversion."""
    return df.where(F.col(column).isNotNull())
