"""Step profile: multi-line records, file failure, staging, budgets, file arrivals.

Listing rows and file names below are made up for the tests.
"""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from storefeed.plans import arrivals
from storefeed.schemas import APP_SCHEMA, HEADER_LINE
from storefeed.sources.tables import read_table
from storefeed.tables import catalog

GOOD = 'Sketch Pad,ART,4.1,120,19M,"10,000+",Free,$0.99,Everyone,Art,"January 7, 2018",1.0,4.0 and up'


def lines_df(spark, files):
    data = [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values)]
    return spark.createDataFrame(data, "source_file string, line_no long, value string")


def python_records(values):
    """Brute force: Python's CSV reader over the joined file text."""
    text = "\n".join(values) + "\n"
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def staged(spark, files):
    data = [(name, i + 1, v) for name, values in files.items() for i, v in enumerate(values)]
    return spark.createDataFrame(data, "staged_file string, line_no long, value string")


ROW = "A,ART,4.1,120,19.0,10000,Free,$0.99,Everyone,Art,2018-01-07,1.0,4.0"


def test_detect_new_files_matches_brute_force(spark, data_dir):
    events = read_table(spark, os.path.join(data_dir, "odd"), "file_events")
    got = {r.name: r for r in arrivals.detect_new_files(events).collect()}
    rows = [r for r in events.collect() if r.event_type == "OBJECT_FINALIZE" and r.bucket == "listing-uploads"]
    want = {}
    for r in rows:
        best = want.get(r.name)
        if best is None or (r.delivered_at, r.event_id) < (best[0].delivered_at, best[0].event_id):
            want[r.name] = (r, (best[1] if best else 0))
        want[r.name] = (want[r.name][0], want[r.name][1] + 1)
    assert set(got) == set(want)
    for name, (first, n) in want.items():
        assert (got[name].generation, got[name].delivered_at, got[name].notifications) == \
            (first.generation, first.delivered_at, n)


def test_arrivals_load_each_file_once(spark, scratch):
    db = "a" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, db, os.path.join(scratch, "db"))
    fields = [catalog.Field(f.name, f.dataType.simpleString().upper(), f.name == "app") for f in APP_SCHEMA]
    catalog.create_table(spark, f"{db}.apps", fields)
    lines = lines_df(spark, {"a.csv": [HEADER_LINE, GOOD], "b.csv": [HEADER_LINE, GOOD, GOOD]})
    names = spark.createDataFrame([("a.csv",), ("a.csv",), ("missing.csv",)], "name string")
    staging, ledger = os.path.join(scratch, "staged"), f"{db}.processed"
    arrivals.load_arrived_files(spark, names, lines, f"{db}.apps", staging, ledger)
    assert spark.table(f"{db}.apps").count() == 1
    again = spark.createDataFrame([("a.csv",), ("b.csv",)], "name string")
    report = arrivals.load_arrived_files(spark, again, lines, f"{db}.apps", staging, ledger)
    assert [(r.name, r.outcome, r.rows_appended) for r in report.collect()] == [("b.csv", "loaded", 2)]
    assert spark.table(f"{db}.apps").count() == 3
    outcomes = {r.name: r.outcome for r in spark.table(ledger).collect()}
    assert outcomes == {"a.csv": "loaded", "b.csv": "loaded", "missing.csv": "not_a_file"}
    assert spark.table(f"{db}.apps").where(F.col("price") == 0.99).count() == 3


def test_new_file_detection_stream_emits_each_name_once(spark, scratch):
    import datetime as dt

    from storefeed.schemas import FILE_EVENT_SCHEMA
    from storefeed.streaming import file_arrival

    db = "n" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, db, os.path.join(scratch, "db"))
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def event(i, name, kind="OBJECT_FINALIZE", bucket="listing-uploads", minutes=0):
        at = t0 + dt.timedelta(minutes=minutes)
        return (f"e{i}", kind, bucket, name, i, 10, "text/csv", at, at)

    events_dir, ck, seen = os.path.join(scratch, "events"), os.path.join(scratch, "ck"), f"{db}.seen"
    first = [event(1, "a.csv"), event(2, "a.csv", minutes=1), event(3, "b.csv", kind="OBJECT_DELETE"),
             event(4, "c.csv", bucket="listing-archive")]
    spark.createDataFrame(first, FILE_EVENT_SCHEMA).write.mode("append").parquet(events_dir)
    file_arrival.start_new_file_detection(spark, events_dir, seen, ck, available_now=True).awaitTermination()
    second = [event(5, "a.csv", minutes=5), event(6, "d.csv", minutes=6)]
    spark.createDataFrame(second, FILE_EVENT_SCHEMA).write.mode("append").parquet(events_dir)
    file_arrival.start_new_file_detection(spark, events_dir, seen, ck, available_now=True).awaitTermination()
    rows = sorted((r.name, r.generation, r.notifications) for r in spark.table(seen).collect())
    assert rows == [("a.csv", 1, 2), ("d.csv", 6, 1)]


def test_folder_load_takes_each_landed_file_once(spark, scratch):
    from storefeed.streaming import file_arrival

    db = "f" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, db, os.path.join(scratch, "db"))
    fields = [catalog.Field(f.name, f.dataType.simpleString().upper(), f.name == "app") for f in APP_SCHEMA]
    catalog.create_table(spark, f"{db}.apps", fields)
    uploads = os.path.join(scratch, "uploads")

    def land(name, rows):
        path = os.path.join(uploads, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(r + "\n" for r in rows))

    def run():
        file_arrival.start_folder_load(spark, uploads, f"{db}.apps", os.path.join(scratch, "staged"),
                                       f"{db}.processed", os.path.join(scratch, "ck"),
                                       available_now=True).awaitTermination()

    land("2024-03-01/a.csv", [HEADER_LINE, GOOD, GOOD])
    land("2024-03-01/bad.csv", [HEADER_LINE, GOOD.replace('"10,000+"', "Free")])
    run()
    assert spark.table(f"{db}.apps").count() == 2
    land("2024-03-02/b.csv", [HEADER_LINE, GOOD])
    run()
    assert spark.table(f"{db}.apps").count() == 3
    outcomes = {r.name: r.outcome for r in spark.table(f"{db}.processed").collect()}
    assert outcomes == {"2024-03-01/a.csv": "loaded", "2024-03-01/bad.csv": "clean_failed",
                        "2024-03-02/b.csv": "loaded"}


def apps_table(spark, scratch, name="apps"):
    db = "t" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, db, os.path.join(scratch, "db"))
    fields = [catalog.Field(f.name, f.dataType.simpleString().upper(), f.name == "app") for f in APP_SCHEMA]
    catalog.create_table(spark, f"{db}.{name}", fields)
    return f"{db}.{name}"


FIELD_LIST = """[
  {"name": "app", "type": "STRING", "mode": "REQUIRED", "description": "the app's name"},
  {"name": "category", "type": "STRING"}, {"name": "rating", "type": "FLOAT", "mode": "NULLABLE"},
  {"name": "reviews", "type": "INTEGER"}, {"name": "size", "type": "FLOAT"}, {"name": "installs", "type": "INTEGER"},
  {"name": "type", "type": "STRING", "mode": "REQUIRED"}, {"name": "price", "type": "FLOAT"},
  {"name": "content_rating", "type": "STRING"}, {"name": "genres", "type": "STRING"},
  {"name": "last_updated", "type": "DATE"}, {"name": "current_ver", "type": "STRING"}, {"name": "android_ver", "type": "STRING"}
]"""


def test_unknown_type_in_a_field_list(spark, scratch):
    path = os.path.join(scratch, "fields.json")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('[{"name": "a", "type": "MAP"}]')
    with pytest.raises(catalog.TableContractError, match="MAP"):
        catalog.fields_from_json(spark, path)


def test_arrived_files_that_are_refused_are_not_staged(spark, scratch):
    table, staging = apps_table(spark, scratch), os.path.join(scratch, "staged")
    lines = lines_df(spark, {"a.csv": [HEADER_LINE, GOOD], "headless.csv": [GOOD], "empty.csv": [HEADER_LINE]})
    names = lines.select(F.col("source_file").alias("name"))
    report = arrivals.load_arrived_files(spark, names, lines, table, staging, f"{table}_done")
    assert {r.name: (r.outcome, r.rows_appended) for r in report.collect()} == {
        "a.csv": ("loaded", 1), "headless.csv": ("clean_failed", 0), "empty.csv": ("loaded", 0)}
    assert sorted(n for n in os.listdir(staging) if "=" in n) == ["source_file=a.csv", "source_file=empty.csv"]
