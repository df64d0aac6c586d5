"""Keyed and windowed means of ratings.

Means are computed as a float sum and a count, so Spark aggregates partially on
each map task before the shuffle: a category holding a large share of the rows
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_sum_and_count(rating: str = "rating") -> list[Column]:
    """Partial-aggregation friendly pieces of the mean, each rating as a 32-bit float."""
    as_float = F.col(rating).cast("float").cast("double")
    return [F.sum(as_float).alias("_rating_sum"), F.count(rating).alias("n_ratings")]


def finish_mean(df: DataFrame) -> DataFrame:
    """Turn ``_rating_sum`` and ``n_ratings`` into ``rating``; keys without a rating give no row."""
    return (
        df.where(F.col("n_ratings") > 0)
        .withColumn("rating", F.col("_rating_sum") / F.col("n_ratings"))
        .drop("_rating_sum")
    )


def category_rating_pairs(df: DataFrame, category: str = "category", rating: str = "rating") -> DataFrame:
    """Rows whose category and rating are both present; the empty string is a valid key."""
    return df.where(F.col(category).isNotNull() & F.col(rating).isNotNull())


def mean_per_key(df: DataFrame, keys: list[str | Column], rating: str = "rating") -> DataFrame:
    """Unweighted mean rating per key, counting each row; unrated keys give no row."""
    return finish_mean(df.groupBy(*keys).agg(*rating_sum_and_count(rating)))


def assign_window(df: DataFrame, event_time: str, length: str) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned, half-open window."""
    w = F.window(event_time, length)
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def window_means(df: DataFrame, event_time: str, length: str, category: str = "category",
                 rating: str = "rating") -> DataFrame:
    """Mean rating per (tumbling window, category); windows without a rating give no row."""
    grouped = df.groupBy(F.window(event_time, length).alias("_w"), F.col(category).alias("category"))
    out = finish_mean(grouped.agg(*rating_sum_and_count(rating)))
    return out.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "category",
        "rating",
        "n_ratings",
    )
