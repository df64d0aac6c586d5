"""Batch loads of listing files into the app table.

``load_lenient`` replaces the table with every line the lenient profile keeps
and writes the rejects, with their cause, to a reject table, in one pass over
the input. ``load_strict`` is all or nothing: any line that does not convert
aborts the write and the table keeps its old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import cleaning
from storefeed.schemas import APP_COLUMNS
from storefeed.tables import catalog, writes


def load_lenient(spark: SparkSession, lines: DataFrame, table: str, reject_table: str | None = None) -> None:
    """Replace ``table`` with the lenient rows of ``lines``; rejects go to ``reject_table``.

    ``lines`` has a ``value`` column and optionally ``source_file`` and
    ``line_no``, which are kept in the reject table. The target must exist.
    """
    catalog.table_fields(spark, table)
    judged = cleaning.judge_lenient(lines).where(F.col("outcome").isin("kept", "rejected"))
    where = [c for c in ("source_file", "line_no") if c in lines.columns]
    rejected = F.col("reason").isNotNull()
    rows = judged.select(
        *APP_COLUMNS,
        *where,
        F.when(rejected, F.col("value")).alias("value"),
        "reason",
    )
    writes.replace_with_rejects(
        spark, table, rows, kept=~rejected,
        reject_columns=[*where, "value", "reason"], reject_table=reject_table,
    )


def strict_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of a strict load, each raising if its line does not convert.

    ``lines`` holds ``source_file``, ``line_no`` and ``value``; each file's
    first line and empty lines are skipped, shifted rows dropped.
    """
    converted = cleaning.clean_strict(cleaning.strict_records(lines))
    reviews = V.integer_number(F.col("reviews"), bits=64)
    failing = ~F.col("ok") | reviews.isNull()
    message = F.concat(
        F.lit("strict load refused line "), F.col("line_no").cast("string"),
        F.lit(" of "), F.coalesce(F.col("source_file"), F.lit("?")),
    )
    guarded = F.when(failing, F.raise_error(message).cast("bigint")).otherwise(reviews)
    cols = [guarded.alias("reviews") if c == "reviews" else F.col(c) for c in APP_COLUMNS]
    return converted.select(*cols)


def load_strict(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Replace ``table`` with the strict rows of ``lines``, or fail and leave it unchanged."""
    writes.replace_contents(spark, table, strict_rows(lines))
