"""Bounded, repeatable samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16  # ranges of hashes that a label's rows are counted in: 2 to this power


def labelled_ids(labelled: DataFrame, per_label: int, salt: str) -> DataFrame:
    """(id, label) of at most ``per_label`` rows of each label, chosen by a hash of the id.

    Rows are counted per label and range of hashes first, which each task does
    for itself before the shuffle. Only rows in the ranges that are needed to
    fill the sample are then put in order, so a label that holds most rows stays
    cheap. Null ids and labels are left out.
    """
    rows = (labelled.select("id", "label").where("id is not null and label is not null")
            .withColumn("hash", F.xxhash64("id", F.lit(salt))).withColumn("range", F.shiftright("hash", 64 - RANGE_BITS)))
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (rows.groupBy("label", "range").agg(F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < per_label)
              .groupBy("label").agg(F.max("range").alias("last")))
    order = Window.partitionBy("label").orderBy("hash", "id")
    return (rows.join(F.broadcast(needed), "label").where(F.col("range") <= F.col("last"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).select("id", "label").distinct())
