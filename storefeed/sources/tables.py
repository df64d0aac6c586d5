"""Readers for the feed's Parquet tables and message topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storefeed.schemas import TOPIC_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A message topic stored as Parquet files, read as a bounded batch."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message topic stored as Parquet files, read as an unbounded stream.

    ``path`` is a folder that publishers append files to, or a glob. Files are
    taken in the order they arrive; offsets live in the query's checkpoint.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table's Parquet data, usable as a stream source path."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def stream_kafka_topic(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic read as a stream in the topic layout.

    Needs Spark's Kafka connector on the classpath. The message id is the
    record's partition and offset, the publish time its timestamp; every
    record is a first delivery.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("timestamp").alias("received_at"),
        F.lit(1).alias("delivery_attempt"),
        F.col("value").cast("string").alias("value"),
    )
