"""Target tables: creation from declared field lists, and the write contract.

A write never creates its table. Columns are matched to the table's by name,
ignoring case, cast to the table's types and put in its order; a required
column holding a null aborts the write. Parquet tables accept ``NOT NULL`` but
do not enforce it, so required columns are also recorded in a table property
and enforced here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefeed.schemas import DECLARED_TYPES

REQUIRED_PROPERTY = "storefeed.required"


class TableContractError(ValueError):
    """Rows or a table do not meet the target table's declared contract."""


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: str
    required: bool
    comment: str = ""


def declared_fields(schema_fields: DataFrame) -> DataFrame:
    """Declared field lists mapped to Spark types: one row per field."""
    mapped = F.coalesce(*[
        F.when(F.upper(F.col("type")) == declared, F.lit(sql_type))
        for declared, sql_type in DECLARED_TYPES.items()
    ])
    return schema_fields.select(
        "table_name",
        "ordinal",
        F.col("name").alias("column_name"),
        mapped.alias("spark_type"),
        (F.upper(F.col("mode")) != "REQUIRED").alias("nullable"),
        F.col("description").alias("comment"),
    )


def fields_by_table(schema_fields: DataFrame) -> dict[str, list[Field]]:
    """Declared fields per table, in ordinal order.

    Field lists are table metadata (a few rows per table), so they are
    brought to the driver to issue DDL.
    """
    rows = declared_fields(schema_fields).orderBy("table_name", "ordinal").collect()
    tables: dict[str, list[Field]] = {}
    for r in rows:
        if r.spark_type is None:
            raise TableContractError(f"unknown declared type for {r.table_name}.{r.column_name}")
        tables.setdefault(r.table_name, []).append(
            Field(r.column_name, r.spark_type, not r.nullable, r.comment or "")
        )
    return tables


def fields_from_json(spark: SparkSession, path: str) -> list[Field]:
    """Declared fields from a JSON file: a list of objects with name, type, mode and description, in column order.

    Types and modes are those of ``declared_fields``; a field without a mode may be null.
    """
    text = "".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
    fields = []
    for item in json.loads(text):
        if (declared := str(item.get("type")).upper()) not in DECLARED_TYPES:
            raise TableContractError(f"unknown declared type {item.get('type')} for {item.get('name')}")
        fields.append(Field(item["name"], DECLARED_TYPES[declared], str(item.get("mode")).upper() == "REQUIRED",
                            item.get("description") or ""))
    return fields


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def create_table(spark: SparkSession, name: str, fields: list[Field], fmt: str = "parquet") -> None:
    """Create one empty table; an existing table is an error and stays as it is."""
    if spark.catalog.tableExists(name):
        raise TableContractError(f"table {name} already exists")
    columns = ", ".join(
        f"{_quote(f.name)} {f.spark_type}{' NOT NULL' if f.required else ''} COMMENT {_literal(f.comment)}"
        for f in fields
    )
    required = ",".join(f.name for f in fields if f.required)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING {fmt} "
        f"TBLPROPERTIES ({_literal(REQUIRED_PROPERTY)} = {_literal(required)})"
    )


def create_tables_from_schema(spark: SparkSession, schema_fields: DataFrame, database: str,
                              location: str | None = None) -> DataFrame:
    """Create the database if missing and one empty table per declared table.

    If any of the tables already exists, nothing is created. Returns the
    declared fields as created.
    """
    tables = fields_by_table(schema_fields)
    create_database(spark, database, location)
    existing = [t for t in tables if spark.catalog.tableExists(f"{database}.{t}")]
    if existing:
        raise TableContractError(f"tables already exist: {', '.join(sorted(existing))}")
    for table, fields in tables.items():
        create_table(spark, f"{database}.{table}", fields)
    return declared_fields(schema_fields)


def table_fields(spark: SparkSession, name: str) -> list[Field]:
    """The declared fields of an existing table, read from the catalog."""
    if not spark.catalog.tableExists(name):
        raise TableContractError(f"table {name} does not exist")
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    required = {c for c in props.get(REQUIRED_PROPERTY, "").split(",") if c}
    fields = []
    for field in spark.table(name).schema.fields:
        fields.append(Field(field.name, field.dataType.simpleString().upper(),
                            field.name in required or not field.nullable,
                            field.metadata.get("comment", "")))
    return fields


def conform(df: DataFrame, fields: list[Field], table: str = "target",
            guard: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Rows shaped to a declared field list, with required columns guarded.

    Frame columns match declared names ignoring case; a declared column the
    frame lacks is null; a frame column that is not declared is an error,
    unless it is listed in ``keep``, which passes through after the table's
    columns. A null in a required column raises when the rows are produced
    (only on rows where ``guard`` holds, if given), so a write of the result
    aborts and commits nothing.
    """
    keep = keep or []
    by_lower = {}
    for c in df.columns:
        if c in keep:
            continue
        if c.lower() in by_lower:
            raise TableContractError(f"column {c} appears twice ignoring case")
        by_lower[c.lower()] = c
    declared = {f.name.lower() for f in fields}
    unknown = [c for c in by_lower.values() if c.lower() not in declared]
    if unknown:
        raise TableContractError(f"columns not in {table}: {', '.join(unknown)}")
    cols: list[Column] = []
    for f in fields:
        source = by_lower.get(f.name.lower())
        value = F.col(source).cast(f.spark_type) if source else F.lit(None).cast(f.spark_type)
        if f.required:
            violated = value.isNull() if guard is None else (guard & value.isNull())
            message = F.lit(f"null in required column {f.name} of {table}")
            value = F.when(violated, F.raise_error(message).cast(f.spark_type)).otherwise(value)
        cols.append(value.alias(f.name))
    return df.select(*cols, *keep)


def enforce_table_contract(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Rows conformed to an existing table; a missing table is an error, never created."""
    return conform(df, table_fields(spark, table), table)


def enforce_declared_contract(df: DataFrame, schema_fields: DataFrame, table_name: str) -> DataFrame:
    """Rows conformed to a table's declared field list (not its catalog entry)."""
    tables = fields_by_table(schema_fields.where(F.col("table_name") == table_name))
    if table_name not in tables:
        raise TableContractError(f"table {table_name} is not declared")
    return conform(df, tables[table_name], table_name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise TableContractError(f"table {name} has no location")
