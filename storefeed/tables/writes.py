"""Writes into existing target tables.

``replace_contents`` never empties a table on failure: new rows go to a fresh
folder beside the table's data and the table is switched to it only after the
write has committed. ``append_rows`` relies on the write being one job: a
contract violation raises inside the job, so no file of it is committed.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.tables import catalog

_VERSION_SUFFIX = re.compile(r"-v\d{14}-[0-9a-f]{8}(/outcome=\w+)?$")
FILE_FORMATS = ("parquet", "orc")
TRANSACTIONAL_FORMATS = {"delta", "iceberg", "hudi"}


def _provider(spark: SparkSession, table: str) -> str:
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if r.col_name == "Provider":
            return (r.data_type or "").lower()
    return ""


def file_format(spark: SparkSession, table: str) -> str:
    """The format of a table made of plain files; any other is refused."""
    kind = _provider(spark, table)
    if kind not in FILE_FORMATS:
        raise catalog.TableContractError(f"{table} is a {kind or 'unknown'} table; only {', '.join(FILE_FORMATS)} can be written")
    return kind


def new_version_location(spark: SparkSession, table: str) -> str:
    """A fresh folder beside the table's current data, named for this write."""
    base = _VERSION_SUFFIX.sub("", catalog.table_location(spark, table).rstrip("/"))
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{base}-v{stamp}-{uuid.uuid4().hex[:8]}"


def switch_location(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION {catalog._literal(location)}")
    spark.sql(f"REFRESH TABLE {table}")


def replace_contents(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace an existing table's rows; on any failure the old rows stay.

    Rows are validated against the table's contract while they are written,
    so the data is read once. Transactional table formats overwrite in place.
    """
    fields = catalog.table_fields(spark, table)
    conformed = catalog.conform(rows, fields, table)
    if _provider(spark, table) in TRANSACTIONAL_FORMATS:
        conformed.write.insertInto(table, overwrite=True)
        return
    kind = file_format(spark, table)
    location = new_version_location(spark, table)
    conformed.write.mode("errorifexists").format(kind).save(location)
    switch_location(spark, table, location)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to an existing table, conformed to its contract; the table is never created."""
    conformed = catalog.enforce_table_contract(spark, rows, table)
    conformed.write.insertInto(table)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of one write, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def replace_with_rejects(spark: SparkSession, table: str, judged: DataFrame, kept: Column,
                         reject_columns: list[str], reject_table: str | None = None) -> None:
    """Replace a table with the kept rows of a judged frame and set rejects aside, in one pass.

    ``judged`` holds the table's columns (null on rejected rows) and the
    ``reject_columns``; ``kept`` tells kept rows from rejected ones. Both kinds
    are written by one job into a fresh folder, split by outcome; the table is
    then switched to the kept half and the reject table to the other.
    """
    kind = file_format(spark, table)
    fields = catalog.table_fields(spark, table)
    table_cols = catalog.conform(judged, fields, table, guard=kept, keep=reject_columns)
    staged = table_cols.withColumn("outcome", F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")))
    location = new_version_location(spark, table)
    # Two outcome folders: one open writer each, so tasks need not sort their rows by outcome.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        staged.write.mode("errorifexists").partitionBy("outcome").format(kind).save(location)
    kept_dir = f"{location}/outcome=kept"
    rejected_dir = f"{location}/outcome=rejected"
    _ensure_folder(spark, kept_dir, staged.drop("outcome"), kind)
    switch_location(spark, table, kept_dir)
    if reject_table:
        _ensure_folder(spark, rejected_dir, staged.drop("outcome"), kind)
        rejects = spark.read.format(kind).load(rejected_dir).select(*reject_columns)
        _point_table(spark, reject_table, rejected_dir, rejects, kind)


def _ensure_folder(spark: SparkSession, path: str, like: DataFrame, kind: str) -> None:
    """Write an empty dataset at ``path`` if no rows landed there."""
    try:
        spark.read.format(kind).load(path).schema
    except Exception:
        spark.createDataFrame([], like.schema).write.mode("errorifexists").format(kind).save(path)


def _point_table(spark: SparkSession, table: str, path: str, rows: DataFrame, kind: str) -> None:
    """Make ``table`` read the data at ``path``, creating it over that path if missing."""
    if spark.catalog.tableExists(table):
        if file_format(spark, table) != kind:
            raise catalog.TableContractError(f"{table} is not a {kind} table like the one it holds rejects of")
        switch_location(spark, table, path)
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {kind} LOCATION {catalog._literal(path)}")
