"""Keep a listing table equal to the files in the upload store.

Notifications of uploads and deletions arrive as a stream, in any order and more
than once. Per file, the greatest generation that any of them carries is the
current version, and the file is live unless a deletion carries that generation.
A versions table remembers this, so late notifications change nothing.

The listing table is partitioned by groups of files, as a partition per file would
be a folder per file, and writing those takes longer than all else. A trigger reads
the files it names and rewrites their groups: the rows of other files as they are,
those of deleted files left out. Doing so again after a crash gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefeed.operators import cleaning
from storefeed.plans.arrivals import FINALIZE, WATCHED_BUCKET
from storefeed.schemas import APP_COLUMNS, APP_SCHEMA
from storefeed.streaming.jobs import with_trigger
from storefeed.tables.loads import put_loads
from storefeed.tables.saved import saved
from storefeed.tables.writes import session_setting

DELETE = "OBJECT_DELETE"
FILE = "source_file"
GROUP = "file_group"
GROUPS = 512


def create_synced_tables(spark: SparkSession, table: str) -> None:
    """The listing table, with ``<table>_rejects`` and ``<table>_versions`` beside it, where they don't exist yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in APP_SCHEMA)
    for name, fields in ((table, columns), (f"{table}_rejects", "line_no BIGINT, value STRING, reason STRING")):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}, {FILE} STRING, {GROUP} INT) "
                  f"USING parquet PARTITIONED BY ({GROUP})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_versions (name STRING, generation BIGINT, deleted BOOLEAN) USING parquet")


def current_versions(versions: DataFrame) -> DataFrame:
    """(name, generation, deleted): the greatest generation of each name, and whether a deletion carries it."""
    latest = F.max(F.struct("generation", "deleted"))  # true is greater than false
    return versions.groupBy("name").agg(latest.alias("_latest")).select("name", "_latest.*")


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.withColumn(GROUP, F.pmod(F.xxhash64(FILE), F.lit(GROUPS)).cast("int"))


def replace_files(spark: SparkSession, table: str, rows: DataFrame, files: DataFrame) -> None:
    """Make ``rows`` all that ``table`` holds of ``files``; the rows of other files stay as they are."""
    def groups(df: DataFrame) -> set[int]:  # at most GROUPS numbers
        return {r[0] for r in df.select(GROUP).distinct().collect()}

    touched = groups(_grouped(files))
    others = spark.table(table).where(F.col(GROUP).isin(*touched)).join(files, FILE, "left_anti")
    fresh = _grouped(rows).select(*spark.table(table).columns)
    gone = touched - groups(others) - groups(fresh)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        (fresh.unionByName(others).hint("rebalance", GROUP).select(*spark.table(table).columns)
         .write.insertInto(table, overwrite=True))
    # An overwrite leaves partitions that get no rows.
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({GROUP} = {g})" for g in sorted(gone)))


def start_file_sync(spark: SparkSession, events: DataFrame, lines: DataFrame | Callable[[DataFrame], DataFrame],
                    table: str, checkpoint: str, bucket: str = WATCHED_BUCKET, available_now: bool = False,
                    processing_time: str | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the lenient rows of the live files that the stream ``events`` tells of.

    ``lines`` gives ``(source_file, line_no, value)``: a table of uploaded lines,
    or a function that reads the files of a ``name`` column, such as
    ``storefeed.sources.files.named_files``. Rejected lines are kept in
    ``<table>_rejects`` with their reason, file by file like the rows.
    """
    create_synced_tables(spark, table)
    counting = events.where(F.col("event_type").isin(FINALIZE, DELETE) & (F.col("bucket") == bucket)).select(
        "name", "generation", (F.col("event_type") == DELETE).alias("deleted"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        put_loads(spark, f"{table}_versions", current_versions(batch), checkpoint, F.lit(batch_id))
        known = spark.table(f"{table}_versions").join(batch.select("name").distinct(), "name", "left_semi")
        files = saved(current_versions(known), "files")
        live = files.where("not deleted").select("name")
        found = lines(live) if callable(lines) else lines.join(live.withColumnRenamed("name", FILE), FILE, "left_semi")
        judged = saved(cleaning.judge_lenient(found.select(FILE, "line_no", "value")), "judged")
        named = files.select(F.col("name").alias(FILE))
        replace_files(spark, table, judged.where("outcome = 'kept'").select(FILE, *APP_COLUMNS), named)
        replace_files(spark, f"{table}_rejects", judged.where("outcome = 'rejected'"), named)

    writer = counting.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()
