"""Put right windowed means that lack ratings because they came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.operators import aggregates
from storefeed.plans import messages
from storefeed.tables import writes

WINDOW = ["window_start", "window_end", "category"]


def timed_ratings(deliveries: DataFrame, length: str = messages.WINDOW_30S) -> DataFrame:
    """Rated records of all deliveries: window, category, rating, and whether a watermark without delay had passed."""
    rated = messages.rated_with_watermark(deliveries, length)
    late = F.coalesce(F.col("watermark") >= F.unix_micros("window_end"), F.lit(False))
    return rated.select(*WINDOW, "rating", late.alias("late"))


def late_corrections(means: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per window and category with a late rating: the mean held, the mean of all ratings, and how many were late.

    ``means`` are the rows of the window table with their bounds; a pair that
    has none there has a null ``old_rating``.
    """
    whole = aggregates.finish_mean(ratings.groupBy(*WINDOW).agg(
        *aggregates.rating_sum_and_count("rating"), F.count_if("late").alias("late_ratings")).where("late_ratings > 0"))
    held = means.select(*[F.col(c).alias(f"_{c}") for c in WINDOW], F.col("rating").alias("old_rating"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in WINDOW]
    return whole.join(held, same, "left").select(*WINDOW, "old_rating", "rating", "late_ratings")


def mend_window_table(spark: SparkSession, table: str, corrections: DataFrame) -> None:
    """Give every corrected pair one row with its new mean; all other rows of ``table`` stay.

    The table holds window bounds. Rows that it has besides ``rating`` keep their
    place: a count of ratings or an emission time is null in a mended row.
    """
    new = corrections.select(*WINDOW, "rating")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in WINDOW]
    others = spark.table(table).alias("old").join(new.alias("new"), same, "left_anti")
    writes.replace_contents(spark, table, others.unionByName(new, allowMissingColumns=True))
