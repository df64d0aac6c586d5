"""The command-line entry points, run in-process on files the test writes.

The listing rows below are made up for the test.
"""

import os

import pytest

from storefeed.plans import cli
from storefeed.schemas import HEADER_LINE

GOOD = 'Sketch Pad,ART,4.1,120,19M,"10,000+",Free,0,Everyone,Art,"January 7, 2018",1.0,4.0 and up'


def test_create_then_load(spark, scratch, data_dir):
    db = "c" + os.path.basename(scratch).replace("-", "_").lower()
    fields = os.path.join(data_dir, "sf0.001", "schema_fields.parquet")
    cli.main(["create-tables", "--fields", fields, "--database", db, "--location", os.path.join(scratch, "db")])
    assert spark.catalog.tableExists(f"{db}.app_listings")

    uploads = os.path.join(scratch, "uploads", "2024-03-01")
    os.makedirs(uploads)
    with open(os.path.join(uploads, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join([HEADER_LINE, GOOD, GOOD.replace("120", "3.0M"), "", GOOD]) + "\n")

    cli.main(["batch-lenient", "--input", os.path.join(scratch, "uploads"), "--table", f"{db}.app_listings",
              "--rejects", f"{db}.rejects"])
    assert spark.table(f"{db}.app_listings").count() == 2
    assert [r.reason for r in spark.table(f"{db}.rejects").collect()] == ["reviews"]

    with pytest.raises(Exception, match="strict load refused"):
        cli.main(["batch-strict", "--input", os.path.join(scratch, "uploads"), "--table-output", f"{db}.app_listings"])
    assert spark.table(f"{db}.app_listings").count() == 2


def test_load_staged_and_merge(spark, scratch):
    """A table made from a JSON field list takes staged files, then the latest records of a topic."""
    import datetime as dt
    import json

    from storefeed.schemas import APP_SCHEMA, TOPIC_SCHEMA
    from storefeed.tables import catalog

    db = "l" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, db, os.path.join(scratch, "db"))
    types = {"string": "STRING", "double": "FLOAT", "bigint": "INTEGER", "date": "DATE"}
    fields = [{"name": f.name, "type": types[f.dataType.simpleString()], "mode": "REQUIRED" if f.name == "app" else "NULLABLE"}
              for f in APP_SCHEMA]
    staged = "Sketch Pad,ART,4.1,120,19.0,10000,Free,0,Everyone,Art,2018-01-07,1.0,4.0"
    for name, text in {"fields.json": json.dumps(fields), "staged.csv": f"{HEADER_LINE}\n{staged}\n{staged}\n"}.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    load = ["load-staged", "--input", os.path.join(scratch, "staged.csv"), "--table", f"{db}.apps"]
    cli.main([*load, "--create-from", os.path.join(scratch, "fields.json")])
    cli.main(load)
    assert spark.table(f"{db}.apps").count() == 4

    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    topic = os.path.join(scratch, "topic")
    spark.createDataFrame([("1", at, at, 1, GOOD.replace("120", "121"))], TOPIC_SCHEMA).write.parquet(topic)
    cli.main(["stream-merge", "--topic", topic, "--table", f"{db}.apps", "--versions", f"{db}.versions",
              "--checkpoint", os.path.join(scratch, "ck"), "--once"])
    assert [r.reviews for r in spark.table(f"{db}.apps").collect()] == [121]
