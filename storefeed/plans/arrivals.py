"""File-arrival loads: upload notifications trigger the step profile file by file.

``detect_new_files`` turns notifications into one row per uploaded object.
``load_arrived_files`` cleans those files, stages them as CSV, loads the
staged files into the app table within the bad-record budget, and returns a
report with one row per file. A ledger table of processed names makes a file
load at most once, across repeated notifications, re-uploads and restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.plans import step
from storefeed.sources.tables import read_table
from storefeed.tables import catalog
from storefeed.tables.loads import put_loads
from storefeed.tables.saved import saved

WATCHED_BUCKET = "listing-uploads"
FINALIZE = "OBJECT_FINALIZE"


def counting_events(events: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """Finalize notifications of the watched bucket; deletes and other buckets do not count."""
    return events.where((F.col("event_type") == FINALIZE) & (F.col("bucket") == bucket))


def detect_new_files(events: DataFrame, bucket: str = WATCHED_BUCKET) -> DataFrame:
    """One row per uploaded name: its earliest-delivered notification and how many named it.

    Earliest means smallest ``delivered_at``, ties broken by the smaller
    ``event_id`` as text. Aggregates partially per task, so a name notified
    many times is no hot spot.
    """
    first = F.min(F.struct("delivered_at", "event_id", "generation", "event_time")).alias("_first")
    return (
        counting_events(events, bucket)
        .groupBy("name")
        .agg(first, F.count(F.lit(1)).alias("notifications"))
        .select(
            "name",
            F.col("_first.generation").alias("generation"),
            F.col("_first.event_time").alias("event_time"),
            F.col("_first.delivered_at").alias("delivered_at"),
            "notifications",
        )
    )


def detect_new_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded objects of the notification table, each once."""
    return detect_new_files(read_table(spark, tables_dir, "file_events"))


REPORT_COLUMNS = "name STRING, outcome STRING, rows_appended BIGINT"


def create_processed_table(spark: SparkSession, name: str) -> None:
    """The ledger of processed files (with their outcome), if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({REPORT_COLUMNS}) USING parquet")


def load_arrived_files(spark: SparkSession, names: DataFrame, lines: DataFrame, table: str,
                       staging_dir: str, processed_table: str, budget: int = 1, all_uploads: bool = False) -> DataFrame:
    """Load every named file not yet processed; return this run's per-file report.

    ``names`` has a ``name`` column (repeats allowed); ``lines`` gives
    ``(source_file, line_no, value)`` of uploaded files and is read only for
    the new names. Outcomes: ``not_a_file`` (no lines), ``clean_failed``,
    ``over_budget`` or ``loaded``. Rows are appended, then the files are
    recorded as processed. A load that stopped in between is repeated file by
    file: each file's rows replace those of its earlier attempt.

    ``all_uploads`` says that ``lines`` holds all files ever uploaded. Runs after
    the first then need few of them, and pick these out once.
    """
    fields = catalog.table_fields(spark, table)
    create_processed_table(spark, processed_table)
    done = spark.table(processed_table).select("name")
    new = saved(names.select("name").distinct().join(done, "name", "left_anti"), "names")
    file_lines = lines.join(new.withColumnRenamed("name", step.FILE), step.FILE, "left_semi")
    if all_uploads and not done.isEmpty():
        file_lines = saved(file_lines, "new_lines")
    cleaned, verdict = step.step_outcomes(file_lines)
    staged = saved(step.staged_records(cleaned), "staged")
    # A refused file has nothing to stage; the number of files written is what takes the time here.
    step.stage_records(staged, verdict.where("clean_ok"), staging_dir)
    # What has just been staged is loaded from the same records, without reading the CSV again.
    judged = step.judge_records(staged, step.FILE, [f.name for f in fields if f.required])
    budget_rows = saved(step.budget_verdict(judged, verdict, budget, step.FILE), "budget")
    appended = step.rows_to_append(judged, budget_rows, step.FILE)
    put_loads(spark, table, catalog.conform(appended, fields, table, keep=[step.FILE]), staging_dir, F.col(step.FILE))

    report = (
        new.join(verdict.withColumnRenamed(step.FILE, "name"), "name", "left")
        .join(budget_rows.withColumnRenamed(step.FILE, "name"), "name", "left")
        .select(
            "name",
            F.when(F.col("clean_ok").isNull(), F.lit("not_a_file"))
            .when(~F.col("clean_ok"), F.lit("clean_failed"))
            .when(~F.coalesce(F.col("loaded"), F.lit(True)), F.lit("over_budget"))
            .otherwise(F.lit("loaded")).alias("outcome"),
            F.coalesce(F.col("appended"), F.lit(0)).cast("bigint").alias("rows_appended"),
        )
    )
    # One load for the whole run: names recorded here are never loaded again, so none has an earlier attempt to replace.
    put_loads(spark, processed_table, report, staging_dir, F.lit(uuid.uuid4().hex))
    return spark.table(processed_table).join(new, "name", "left_semi")
