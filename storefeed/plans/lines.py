"""Jobs over uploaded listing lines: one row per line of each file.

Every job takes the Spark session and the folder holding the feed tables, reads
``listing_lines`` and returns a lazy DataFrame. All of them are narrow
(scan, split, project, filter) except the per-file and per-column reports,
which aggregate partially before their one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import aggregates, cleaning, records
from storefeed.schemas import APP_COLUMNS, HEADER_LINE
from storefeed.sources.tables import read_table

KEY = ["source_file", "line_no"]


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_lines").select("source_file", "line_no", "value")


def filter_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines other than exact copies of the header."""
    return records.filter_header_lines(listing_lines(spark, tables_dir))


def split_csv_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty, non-header line split into its 13 fields, broken lines flagged."""
    lines = listing_lines(spark, tables_dir)
    body = lines.where((F.col("value") != "") & (F.col("value") != F.lit(HEADER_LINE)))
    return records.split_checked(body).select(*KEY, "n_fields", "ok", "fields")


def split_csv_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty line split into exactly 13 positional fields."""
    lines = listing_lines(spark, tables_dir).where(F.col("value") != "")
    return records.split_padded(lines).select(*KEY, "fields")


def drop_numeric_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded rows without a shifted (numeric) Category."""
    return records.drop_numeric_category(split_csv_padded(spark, tables_dir))


def clean_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines typed into the 13 app columns under the lenient profile."""
    return cleaning.clean_lenient(listing_lines(spark, tables_dir), keep=KEY)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the lenient profile rejects, with their first cause."""
    return cleaning.rejected_rows(listing_lines(spark, tables_dir), keep=KEY)


def to_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows in the app table's 13 columns and order."""
    return clean_lenient(spark, tables_dir).select(*APP_COLUMNS)


def category_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category, rating) of each lenient row where both are present."""
    rows = clean_lenient(spark, tables_dir).select(*KEY, "category", "rating")
    return aggregates.category_rating_pairs(rows)


def clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict conversion of every record a strict load would read, failures marked."""
    rows = cleaning.strict_records(listing_lines(spark, tables_dir))
    return cleaning.clean_strict(rows).select(*KEY, "ok", *APP_COLUMNS)


def line_accounting_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read = header + empty + rejected + kept lines."""
    judged = cleaning.judge_lenient(listing_lines(spark, tables_dir))
    o = F.col("outcome")
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(o == "header").alias("header_lines"),
        F.count_if(o == "empty").alias("empty_lines"),
        F.count_if(o == "rejected").alias("rejected"),
        F.count_if(o == "kept").alias("kept"),
    )


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rejects counted per file and cause."""
    rejects = rejected_rows(spark, tables_dir)
    return rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app column, how many lenient rows hold null there.

    One pass computes all 13 counts as a single global aggregate; the result is
    then unpivoted into one row per column.
    """
    rows = clean_lenient(spark, tables_dir)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in APP_COLUMNS],
    )
    stacked = counts.select(
        "rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in APP_COLUMNS
        ])),
    )
    return stacked.select("column_name", "rows", "nulls")


def profile_outcome_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each line, what the lenient, strict and step profiles do with it.

    One narrow pass: each line is split once (as a checked line and as the
    step reader's cells) and all three outcomes are expressions over that
    split, so the report needs no join and no shuffle.
    """
    return profile_outcomes(listing_lines(spark, tables_dir))


def profile_outcomes(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, lenient, strict, step)`` for every line.

    Each line is split once for the lenient and the strict profile. The step
    reader splits a well-formed line without line feeds in the same way, so only
    other lines are split again for it. It comes after the other two outcomes:
    all checks in one step would make a method too large for the JVM to compile.
    """
    from storefeed.functions import csvtext
    from storefeed.plans import step as step_plan

    v, n = F.col("value"), F.col("line_no")
    raw = records.materialize(lines.select(*KEY, "value"), {"_raw": csvtext.raw_fields("value")})
    split = records.materialize(raw, {
        "_well_formed": csvtext.is_well_formed("value", F.col("_raw")),
        "_values": csvtext.field_values("value", F.col("_raw")),
    })
    typed = cleaning.typed_lenient("_values")
    lenient_typed = {k: typed[k] for k in ("reviews", "price")}
    split = records.project_once(split, {f"_l_{k}": v for k, v in lenient_typed.items()})
    split, strict_parts = cleaning.strict_stage(split, "_values")
    typed.update({k: F.col(f"_l_{k}") for k in lenient_typed})
    lenient, _, _ = cleaning.lenient_outcome(v, F.col("_well_formed"), "_values", typed)
    split = records.project_once(split, {
        "_lenient": lenient, "_strict": cleaning.strict_outcome(n, v, "_values", strict_parts)})

    same_split = F.col("_well_formed") & ~F.contains("value", F.lit("\n"))
    split = records.materialize(split, {
        "_cells": F.when(same_split, F.col("_values")).otherwise(csvtext.record_values("value"))})
    split, step_parts = step_plan.step_stage(split, "_cells")
    lenient = F.col("_lenient")
    return split.select(
        *KEY,
        F.when(lenient.isin("empty", "header"), F.lit("drop"))
        .when(lenient == "rejected", F.lit("reject")).otherwise(F.lit("kept")).alias("lenient"),
        F.col("_strict").alias("strict"),
        step_plan.step_outcome(n, v, "_cells", step_parts).alias("step"),
    )


# ------------------------------------------------------------ single fields


def _nth_field(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The n-th field text of every non-empty, non-header, well-formed line with at least n fields."""
    lines = listing_lines(spark, tables_dir)
    body = lines.where((F.col("value") != "") & (F.col("value") != F.lit(HEADER_LINE)))
    split = records.with_split(body)
    return split.where(F.col("_well_formed") & (F.size("_values") >= n)).select(
        *KEY, F.get(F.col("_values"), n - 1).alias("raw")
    )


def clean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating text and its value."""
    raw = _nth_field(spark, tables_dir, 3)
    return raw.withColumn("rating", V.clean_rating("raw"))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews text and its 32-bit count."""
    raw = _nth_field(spark, tables_dir, 4)
    return raw.withColumn("reviews", V.clean_reviews("raw"))


def size_mb_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size text and its megabytes, lenient rule."""
    raw = _nth_field(spark, tables_dir, 5)
    return raw.withColumn("size_mb", V.size_mb_lenient("raw"))


def size_mb_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size text, its megabytes by the strict rule, and whether it converts."""
    raw = _nth_field(spark, tables_dir, 5)
    size, ok = V.size_mb_strict(F.col("raw"))
    return raw.select(*KEY, "raw", size.alias("size_mb"), ok.alias("ok"))


def size_mb_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size text, its megabytes by the step rule, and whether it converts."""
    raw = _nth_field(spark, tables_dir, 5)
    size, ok = V.size_mb_step(F.col("raw"))
    return raw.select(*KEY, "raw", size.alias("size_mb"), ok.alias("ok"))


def clean_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs text as a 32-bit and a 64-bit integer."""
    raw = _nth_field(spark, tables_dir, 6)
    return raw.withColumns({
        "installs": V.clean_installs("raw", bits=32),
        "installs_wide": V.clean_installs("raw", bits=64),
    })


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text and its dollars."""
    raw = _nth_field(spark, tables_dir, 8)
    return raw.withColumn("price", V.clean_price("raw"))


def parse_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last Updated text and its date, strict rule."""
    raw = _nth_field(spark, tables_dir, 11)
    return raw.withColumn("last_updated", V.parse_date_strict("raw"))


def parse_date_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last Updated text and its date, lenient rule."""
    raw = _nth_field(spark, tables_dir, 11)
    return raw.withColumn("last_updated", V.parse_date_lenient("raw"))
