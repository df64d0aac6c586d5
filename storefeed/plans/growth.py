"""Reports that compare an app's records over time and between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefeed.operators import cleaning
from storefeed.plans import messages
from storefeed.plans.lines import listing_lines
from storefeed.schemas import APP_COLUMNS
from storefeed.streaming.merge import latest_records

PLACES = 10


def fastest_growing(rows: DataFrame, places: int = PLACES) -> DataFrame:
    """Per category, the apps that gained the most reviews from their first to their last record.

    ``rows`` are typed listing rows with ``source_file`` (whose names carry the
    upload day) and ``line_no``. Equal gains share a place, so a category can
    have more than ``places`` apps. An app counts in its last record's category.
    """
    at = ("source_file", "line_no")
    ends = rows.groupBy("app").agg(
        F.min(F.struct(*at, "reviews"))["reviews"].alias("_before"),
        F.max(F.struct(*at, "reviews", "category")).alias("_last"))
    grown = ends.select("app", F.col("_last.category").alias("category"), F.col("_last.reviews").alias("reviews"),
                        (F.col("_last.reviews").cast("long") - F.col("_before")).alias("gained")).where("gained > 0")
    # Spark drops apps beyond the last place in each task before the shuffle.
    place = F.rank().over(Window.partitionBy("category").orderBy(F.desc("gained")))
    return grown.withColumn("place", place.cast("long")).where(F.col("place") <= places).select(
        "category", "place", "app", "gained", F.col("reviews").cast("long").alias("reviews"))


def fastest_growing_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten apps per category that gained the most reviews over successive uploads."""
    return fastest_growing(cleaning.clean_lenient(listing_lines(spark, tables_dir)))


def feed_differences(uploads: DataFrame, topic: DataFrame) -> DataFrame:
    """Per app of either feed, the table columns in which its two records differ.

    Both hold one typed record per app. ``differs`` is empty if they agree and
    null if one feed lacks the app.
    """
    others = [c for c in APP_COLUMNS if c != "app"]
    sides = [rows.select("app", F.struct(*others).alias(name)) for name, rows in (("_u", uploads), ("_t", topic))]
    unlike = F.array(*[F.when(~F.col(f"_u.{c}").eqNullSafe(F.col(f"_t.{c}")), F.lit(c)) for c in others])
    both = F.col("_u").isNotNull() & F.col("_t").isNotNull()
    return sides[0].join(sides[1], "app", "full").select(
        "app", F.col("_u").isNotNull().alias("in_uploads"), F.col("_t").isNotNull().alias("in_topic"),
        F.when(both, F.array_join(unlike, ",")).alias("differs"))


def topic_upload_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each app's latest message and its last uploaded record disagree."""
    others = [c for c in APP_COLUMNS if c != "app"]
    rows = cleaning.clean_lenient(listing_lines(spark, tables_dir))
    last = rows.groupBy("app").agg(F.max(F.struct("source_file", "line_no", *others)).alias("_last"))
    deliveries = cleaning.clean_lenient(messages.message_records(messages.feed_messages(spark, tables_dir)), value="record")
    return feed_differences(last.select("app", *[F.col("_last")[c].alias(c) for c in others]), latest_records(deliveries))
