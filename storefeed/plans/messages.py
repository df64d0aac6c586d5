"""Batch jobs over the listing topic: records, event time and window means.

A message normally holds one CSV line but may hold several; each record is
judged alone by the lenient profile, and its event time is the publish time of
its message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import aggregates, cleaning, records
from storefeed.sources.tables import read_table

WINDOW_30S = "30 seconds"
WINDOW_DAY = "1 day"
WATERMARK_DELAYS_S = (0, 10, 60, 600, 3600, 21600)


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages")


def message_records(messages: DataFrame) -> DataFrame:
    """One row per record of every delivery, with its message's id, attempt and publish time."""
    cols = messages.select("message_id", "delivery_attempt", "publish_time", "value")
    return records.explode_message_records(cols, value="value", record="record")


def kept_records(messages: DataFrame) -> DataFrame:
    """Records the lenient profile keeps, typed, with ``event_time`` = publish time."""
    recs = message_records(messages)
    kept = cleaning.clean_lenient(
        recs, value="record", keep=["message_id", "record_no", "publish_time"]
    )
    return kept.withColumnRenamed("publish_time", "event_time")


def explode_message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every delivery, headers included."""
    return message_records(feed_messages(spark, tables_dir)).select(
        "message_id", "delivery_attempt", "publish_time", "record_no", "record"
    )


def stream_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records with the publish time of their message as event time."""
    return kept_records(feed_messages(spark, tables_dir)).select(
        "message_id", "record_no", "event_time", "category", "rating"
    )


def tumbling_window_assign(spark: SparkSession, tables_dir: str, length: str = WINDOW_30S) -> DataFrame:
    """Each kept record's epoch-aligned, half-open window of publish time."""
    recs = stream_event_time(spark, tables_dir)
    return aggregates.assign_window(recs, "event_time", length).select(
        "message_id", "record_no", "event_time", "window_start", "window_end"
    )


def window_means(messages: DataFrame, length: str) -> DataFrame:
    """Mean rating per (window, category) over all deliveries, as one batch."""
    return aggregates.window_means(kept_records(messages), "event_time", length)


def batch_window_mean_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category in each 30-second window of publish time."""
    return window_means(feed_messages(spark, tables_dir), WINDOW_30S)


def batch_window_mean_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category per UTC day of publish time."""
    return window_means(feed_messages(spark, tables_dir), WINDOW_DAY)


def emit_timestamp(spark: SparkSession, tables_dir: str, pinned=None) -> DataFrame:
    """30-second window means stamped with the time they are produced."""
    means = batch_window_mean_30s(spark, tables_dir)
    return means.select("window_start", "category", V.emission_time(pinned).alias("timestamp"))


def to_window_rows(spark: SparkSession, tables_dir: str, pinned=None) -> DataFrame:
    """30-second window means in the window table's three-column form."""
    means = batch_window_mean_30s(spark, tables_dir)
    return to_window_table_rows(means, pinned)


def to_window_table_rows(means: DataFrame, pinned=None) -> DataFrame:
    """(timestamp, category, rating): emission time, key and mean; bounds are not carried."""
    return means.select(
        V.emission_time(pinned).alias("timestamp"), "category", "rating"
    )


def message_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message id: deliveries, distinct texts, highest attempt, arrival span and worst delay.

    Sizes redeliveries and late arrivals before an ingest: ``deliveries``
    counts every row, exact repeats included; ``max_delay_s`` is the largest
    gap between publish and receipt, in seconds. One aggregate, partial per
    task before the shuffle on message id.
    """
    msgs = feed_messages(spark, tables_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)
    return msgs.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("value").alias("texts"),
        F.max("delivery_attempt").alias("max_attempt"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max(delay).alias("max_delay_s"),
    )


def with_greatest_earlier(rows: DataFrame, event_time: str, arrival: str) -> DataFrame:
    """Add ``watermark``: the greatest event time among rows that arrived strictly earlier, in microseconds.

    Taken over whole minutes of arrival first, then within each minute, so
    only one row per minute is sorted in one place.
    """
    rows = rows.withColumns({"_minute": F.date_trunc("minute", arrival), "_at": F.unix_micros(arrival),
                             "_event": F.unix_micros(event_time)})
    minutes = rows.groupBy("_minute").agg(F.max("_event").alias("_greatest")).withColumn(
        "_before", F.max("_greatest").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)))
    within = F.max("_event").over(
        Window.partitionBy("_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_within", within).join(minutes.select("_minute", "_before"), "_minute")
            .withColumn("watermark", F.greatest("_before", "_within"))
            .drop("_minute", "_at", "_event", "_within", "_before"))


def rated_with_watermark(deliveries: DataFrame, length: str = WINDOW_30S) -> DataFrame:
    """Rated records of all deliveries with their window, and the ``watermark`` that a stream had reached before each."""
    msgs = deliveries.select("publish_time", "received_at", "value")
    kept = cleaning.clean_lenient(records.explode_message_records(msgs, value="value", record="record"),
                                  value="record", keep=["publish_time", "received_at"])
    timed = with_greatest_earlier(kept.select("publish_time", "received_at", "category", "rating"),
                                  "publish_time", "received_at")
    return aggregates.assign_window(timed.where("rating is not null"), "publish_time", length)


def watermark_delay_cost(spark: SparkSession, tables_dir: str,
                         delays: tuple[int, ...] = WATERMARK_DELAYS_S) -> DataFrame:
    """For each watermark delay in seconds, the ratings a 30-second windowed mean would drop as late.

    ``means_hit`` counts the (window, category) means that lose a rating.
    """
    rated = rated_with_watermark(feed_messages(spark, tables_dir))
    behind = F.col("watermark") - F.unix_micros("window_end")
    means = rated.groupBy("window_end", "category").agg(
        F.count("*").alias("rated"), *[F.count_if(behind >= d * 1_000_000).alias(f"late_{d}") for d in delays])
    totals = means.agg(F.coalesce(F.sum("rated"), F.lit(0)).alias("rated"), *[
        F.struct(F.coalesce(F.sum(f"late_{d}"), F.lit(0)).alias("late"),
                 F.count_if(F.col(f"late_{d}") > 0).alias("means_hit")).alias(f"of_{d}") for d in delays])
    each = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_seconds"), "rated", f"of_{d}.late", f"of_{d}.means_hit")
                     for d in delays])
    return totals.select(F.inline(each))
