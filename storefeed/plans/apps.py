"""Jobs over the typed app table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import aggregates
from storefeed.sources.tables import read_table


def app_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_listings")


def mean_rating_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean rating per exact category text; repeated rows count each time."""
    apps = app_listings(spark, tables_dir).select("category", "rating")
    pairs = aggregates.category_rating_pairs(apps)
    return aggregates.mean_per_key(pairs, ["category"]).select("category", "rating", "n_ratings")


def format_date_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app row's Last Updated date and its ISO text."""
    apps = app_listings(spark, tables_dir).select("last_updated")
    return apps.withColumn("iso", V.format_date_iso(F.col("last_updated")))


def enforce_table_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App rows checked against the app table's declared fields before any write."""
    from storefeed.tables import catalog

    fields = read_table(spark, tables_dir, "schema_fields")
    return catalog.enforce_declared_contract(app_listings(spark, tables_dir), fields, "app_listings")


def category_daily_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per category per Last Updated day of the app table, for a quality trend.

    Rows without category, rating or date are left out; each rating counts
    as a 32-bit float, repeated rows each time. Aggregates partially before
    its one shuffle.
    """
    apps = app_listings(spark, tables_dir).select("category", "last_updated", "rating")
    rated = apps.where(F.col("last_updated").isNotNull())
    pairs = aggregates.category_rating_pairs(rated)
    return aggregates.mean_per_key(pairs, ["category", "last_updated"]).select(
        "category", "last_updated", "rating", "n_ratings"
    )
