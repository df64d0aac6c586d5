"""The file-arrival load as a stream over upload notifications.

Notifications arrive as Parquet files in a folder (or glob). Each micro-batch
takes the names its finalize events mention, drops names already processed
(the ledger table survives restarts), and runs the step load on the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefeed.plans import arrivals
from storefeed.schemas import FILE_EVENT_SCHEMA
from storefeed.tables import catalog
from storefeed.tables.saved import saved


def start_step_load(spark: SparkSession, events_path: str, lines: DataFrame | Callable[[DataFrame], DataFrame], table: str,
                    staging_dir: str, processed_table: str, checkpoint: str, budget: int = 1,
                    bucket: str = arrivals.WATCHED_BUCKET, available_now: bool = False,
                    processing_time: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load each newly uploaded file once, as its notifications arrive.

    ``lines`` gives ``(source_file, line_no, value)``: a table of uploaded
    lines, or a function that takes the names of a trigger and reads just those
    files, such as ``storefeed.sources.files.named_files`` of the upload folder.
    A file such a function does not see yet is not recorded, so the next
    notification of it loads it.
    """
    catalog.table_fields(spark, table)
    arrivals.create_processed_table(spark, processed_table)
    reader = spark.readStream.schema(FILE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = arrivals.counting_events(reader.parquet(events_path), bucket).select("name")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not callable(lines):
            arrivals.load_arrived_files(spark, batch, lines, table, staging_dir, processed_table, budget, all_uploads=True)
            return
        there = lines(batch)
        seen = there.select(F.col("source_file").alias("name")).distinct()
        arrivals.load_arrived_files(spark, seen, there, table, staging_dir, processed_table, budget)

    writer = names.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def create_seen_files_table(spark: SparkSession, name: str) -> None:
    """The table of detected uploads, if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} (name STRING, generation BIGINT, event_time TIMESTAMP, "
            f"delivered_at TIMESTAMP, notifications BIGINT) USING parquet"
        )


def start_new_file_detection(spark: SparkSession, events_path: str, seen_table: str, checkpoint: str,
                             bucket: str = arrivals.WATCHED_BUCKET, available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each newly uploaded name to ``seen_table`` once, as notifications arrive.

    Per micro-batch, the batch's finalize events are reduced to one row per
    name (earliest delivery, notification count) and names already in the
    table are left out, so a name seen in an earlier trigger or run is never
    emitted again.
    """
    create_seen_files_table(spark, seen_table)
    reader = spark.readStream.schema(FILE_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = spark.table(seen_table).select("name")
        fresh = arrivals.detect_new_files(batch, bucket).join(seen, "name", "left_anti")
        fresh.write.insertInto(seen_table)
        spark.catalog.refreshTable(seen_table)

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_folder_load(spark: SparkSession, upload_dir: str, table: str, staging_dir: str,
                      processed_table: str, checkpoint: str, budget: int = 1,
                      max_files_per_trigger: int = 1000, available_now: bool = False) -> StreamingQuery:
    """Load each file that lands in ``upload_dir`` once, watching the folder itself.

    The folder is a file stream source: its checkpoint records which files
    were taken, and each trigger takes at most ``max_files_per_trigger`` new
    ones. Per trigger, only those files are read (in splits, lines numbered)
    and loaded with the step profile; the processed-files ledger keeps a file
    that reappears from loading twice. Names are relative to ``upload_dir``.
    """
    from storefeed.sources import files

    catalog.table_fields(spark, table)
    arrivals.create_processed_table(spark, processed_table)
    root = upload_dir.rstrip("/")
    landed = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .text(upload_dir)
        .select(F.col("_metadata.file_path").alias("path"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # At most max_files_per_trigger paths: the same list the file source itself plans with.
        paths = [r.path for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        lines = saved(files.number_lines(spark.read.option("lineSep", "\n").text(paths)).select(
            files.relative_name(F.col("_path"), root).alias("source_file"), "line_no", "value"
        ), "lines")
        names = lines.select(F.col("source_file").alias("name")).distinct()
        arrivals.load_arrived_files(spark, names, lines, table, staging_dir, processed_table, budget)

    writer = landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
