"""A second pass over rejected lines: mend those that have one plain reading.

A rejected line is mended if these cures, in this order, make it readable:

1. Category was left out, so that a number stands in its place: it is null.
2. The last one or two fields are missing: they are null.
3. Reviews and Price may have thousands commas; Reviews may be a decimal number of
   thousands (``K``) or millions (``M``) that comes to a whole one, and any 64-bit
   integer. An empty Size is null.

All other values are read as the lenient profile reads them. Lines with broken
quoting have no plain reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import cleaning, records
from storefeed.plans import lines as line_plans
from storefeed.schemas import APP_COLUMNS
from storefeed.tables import catalog, writes
from storefeed.tables.loads import put_loads

GROUPED = r"\A[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?[KkMm]?\z"  # 1,204 or 1,299.99, not 4,5
WHOLE_IN_UNITS = r"\A[+-]?([0-9]+(\.([0-9]{0,3}0*[Kk]|[0-9]{0,6}0*[Mm])|[KkMm])|\.([0-9]{1,3}0*[Kk]|[0-9]{1,6}0*[Mm]))\z"


def _ungrouped(text: Column) -> Column:
    return F.when(text.rlike(GROUPED), F.replace(text, F.lit(","))).otherwise(text)


def _reviews(text: Column) -> Column:
    plain = _ungrouped(text)
    unit = F.when(F.lower(F.right(plain, F.lit(1))) == "k", 1_000).otherwise(1_000_000).cast("decimal(7,0)")
    number = plain.substr(F.lit(1), F.length(plain) - 1).try_cast("decimal(31,6)")
    return F.when(plain.rlike(WHOLE_IN_UNITS), (number * unit).try_cast("bigint")).otherwise(V.integer_number(plain, bits=64))


def mend(rejects: DataFrame, value: str = "value") -> DataFrame:
    """``rejects`` with ``mended`` and the 13 typed app columns, null where a line can't be mended."""
    split = records.with_split(rejects, value)
    n = F.size("_values")
    shifted = (n < records.WIDTH) & F.coalesce(records.numeric_category(F.get("_values", F.lit(1))), F.lit(False))
    none = F.array(F.lit(None).cast("string"))
    placed = F.when(shifted, F.concat(F.slice("_values", 1, 1), none, F.slice("_values", 2, records.WIDTH))).otherwise(
        F.col("_values"))
    split = records.materialize(split, {"_placed": placed})
    field = {name: F.get("_placed", F.lit(k)) for k, name in enumerate(APP_COLUMNS)}
    typed = cleaning.typed_lenient("_placed") | {
        "reviews": _reviews(field["reviews"]), "price": V.clean_price(_ungrouped(F.replace(field["price"], F.lit("$"))))}
    split = records.project_once(split, {f"_t_{name}": column for name, column in typed.items()})
    mended = F.coalesce(F.col("_well_formed") & (F.size("_placed") >= records.WIDTH - 2)
                        & F.col("_t_reviews").isNotNull() & F.col("_t_price").isNotNull(), F.lit(False))
    return split.select(*rejects.columns, mended.alias("mended"),
                        *[F.when(mended, F.col(f"_t_{name}")).alias(name) for name in APP_COLUMNS])


def recover_rejects(spark: SparkSession, reject_table: str, table: str) -> None:
    """Append the mended lines of ``reject_table`` to ``table`` and leave only the others, with their reason.

    A run that stopped half way can be repeated.
    """
    fields = catalog.table_fields(spark, table)
    rejects = spark.table(reject_table)
    judged = mend(rejects)
    lines = catalog.conform(judged.where("mended").select(*APP_COLUMNS), fields, table)
    put_loads(spark, table, lines, catalog.table_location(spark, reject_table), F.lit("mended"))
    writes.replace_contents(spark, reject_table, judged.where("not mended").select(*rejects.columns))


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the lines that the lenient load rejects and that can be mended."""
    rejected = line_plans.rejected_rows(spark, tables_dir)
    return mend(rejected).where("mended").select("source_file", "line_no", *APP_COLUMNS)
