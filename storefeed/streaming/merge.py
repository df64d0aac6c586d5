"""Keep the app table current from the listing topic.

Each app of the stream ends with one row, its latest record, however late or often
messages arrive. A versions table remembers, for each app, the values of its latest
record and when it was published. Every micro-batch adds its own latest records to
it, so nothing depends on the order of arrival, and a batch that is replayed
changes nothing. ``merge_versions`` then brings the app table up to date: one
rewrite to a fresh folder, which readers see at once and in full. With a large
table, merge once in many triggers, or with a job of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefeed.schemas import APP_COLUMNS, APP_SCHEMA
from storefeed.streaming import jobs
from storefeed.tables import catalog, writes
from storefeed.tables.loads import put_loads

# A greater one is later; texts compare by code point.
VERSION = ["publish_time", "message_id", "delivery_attempt", "record_no"]


def create_versions_table(spark: SparkSession, name: str) -> None:
    """The table that remembers the latest record per app, if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in APP_SCHEMA)
        spark.sql(f"CREATE TABLE {name} ({columns}, publish_time TIMESTAMP, message_id STRING, delivery_attempt INT, "
                  "record_no INT) USING parquet")


def latest_records(records: DataFrame) -> DataFrame:
    """The latest record of each app, told apart by exact text.

    Spark keeps one candidate per app and task before the shuffle, so an app
    with very many records is no hot spot.
    """
    others = [c for c in APP_COLUMNS if c != "app"]
    latest = F.max(F.struct(*VERSION, *others)).alias("_latest")
    return records.groupBy("app").agg(latest).select("app", *[F.col("_latest")[c].alias(c) for c in others + VERSION])


def merge_versions(spark: SparkSession, table: str, versions_table: str) -> None:
    """Give every app of ``versions_table`` one row in ``table``, its latest; rows of other apps stay.

    The versions table is cut down to one row per app. Both can be repeated.
    """
    writes.replace_contents(spark, versions_table, latest_records(spark.table(versions_table)))
    latest = spark.table(versions_table).select(*APP_COLUMNS)
    others = spark.table(table).join(latest.select("app"), "app", "left_anti").select(*APP_COLUMNS)
    writes.replace_contents(spark, table, others.unionByName(latest))


def start_merge(spark: SparkSession, messages: DataFrame, table: str, versions_table: str, checkpoint: str,
                reject_table: str | None = None, merge_every: int = 1, available_now: bool = False,
                processing_time: str | None = None) -> StreamingQuery:
    """Merge the lenient rows of the stream ``messages`` into ``table``, which must exist.

    The table is brought up to date after every ``merge_every`` triggers (0:
    never; call ``merge_versions``). Rejected records change no row and go to
    ``reject_table`` when given.
    """
    catalog.table_fields(spark, table)
    jobs.check_reject_table(spark, reject_table)
    create_versions_table(spark, versions_table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = latest_records(batch.where(F.col("outcome") == "kept"))
        put_loads(spark, versions_table, kept, checkpoint, F.lit(batch_id))
        jobs.put_rejects(spark, reject_table, batch, checkpoint, batch_id)
        batch.unpersist()
        if merge_every and (batch_id + 1) % merge_every == 0:
            merge_versions(spark, table, versions_table)

    writer = jobs.judged_records(messages).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return jobs.with_trigger(writer, available_now, processing_time).start()
