"""Appends that can be repeated.

A load is what one micro-batch, or one uploaded file, gives a table. After a crash
the same load may be asked for again. Each is therefore a partition folder of its
own inside the table's folder, and writing it replaces what an earlier attempt
left there (Spark's dynamic partition overwrite). The table itself has no such
column: it reads its folder and all folders below as one set of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.tables import catalog, writes

LOAD = "load_key"
NESTED = "recursiveFileLookup"


def _read_nested(spark: SparkSession, table: str) -> None:
    """Let ``table`` read the folders below its own."""
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if f"{NESTED}=true" not in described.get("Storage Properties", ""):
        if "# Partition Information" in described:
            raise catalog.TableContractError(f"{table} has partition columns of its own")
        spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('{NESTED}' = 'true')")


def put_loads(spark: SparkSession, table: str, rows: DataFrame, owner: str, key: Column) -> None:
    """Append ``rows`` to ``table`` as the loads that ``key`` tells apart, each in place of its earlier attempt.

    ``rows`` have the table's columns, and may have others. ``owner`` keeps
    loads of different jobs apart; a job's checkpoint or staging folder will do.
    A load without rows changes nothing.
    """
    kind = writes.file_format(spark, table)
    _read_nested(spark, table)
    name = F.sha2(F.concat_ws("\n", F.lit(owner), key.cast("string")), 256)
    columns = [F.col(f"`{c}`") for c in spark.table(table).columns]
    (rows.select(*columns, name.alias(LOAD)).write.format(kind).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).save(catalog.table_location(spark, table)))
    spark.catalog.refreshTable(table)
