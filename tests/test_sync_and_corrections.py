"""File sync and mended window means. Events, rows and files are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from storefeed.operators import aggregates
from storefeed.plans import corrections, lines, messages
from storefeed.schemas import FILE_EVENT_SCHEMA, HEADER_LINE
from storefeed.sources.tables import read_table
from storefeed.streaming import file_sync, jobs
from storefeed.tables import catalog

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ROW = 'Pad,ART,4.1,120,19M,10+,Free,0,Everyone,Art,"January 7, 2018",1.0,4.0'


def event(name, generation, deleted=False, bucket="listing-uploads", number=0):
    kind = "OBJECT_DELETE" if deleted else "OBJECT_FINALIZE"
    return (f"e{number}", kind, bucket, name, generation, 10, "text/csv", AT, AT)


@pytest.fixture()
def db(spark, scratch):
    name = "y" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, name, os.path.join(scratch, "db"))
    return name


@pytest.mark.parametrize("seed,triggers", [(1, 1), (2, 4)])
def test_table_equals_live_files_in_any_order(spark, scratch, db, seed, triggers, monkeypatch):
    uploads = {"up/a b'.csv": 2, "b.csv": 1, "c.csv": 3, "d.csv": 1, "silent.csv": 1}
    rows = [(f, k + 1, v) for f, n in uploads.items() for k, v in enumerate([HEADER_LINE, *[ROW] * n, "broken"])]
    there = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    told = [event("up/a b'.csv", 1), event("up/a b'.csv", 1, deleted=True), event("up/a b'.csv", 2), event("b.csv", 5),
            event("b.csv", 5, deleted=True), event("c.csv", 7), event("c.csv", 6, deleted=True), event("d.csv", 1),
            event("d.csv", 9, deleted=True), event("silent.csv", 1, bucket="listing-archive"), event("nowhere.csv", 1)] * 2
    random.Random(seed).shuffle(told)
    events, ck = os.path.join(scratch, "events"), os.path.join(scratch, "ck")
    replace, calls = file_sync.replace_files, []

    def dies_once(*rest):
        calls.append(rest)
        if len(calls) == 2:
            raise OSError("made up for the test")
        replace(*rest)

    monkeypatch.setattr(file_sync, "replace_files", dies_once)
    run = lambda: file_sync.start_file_sync(spark, spark.readStream.schema(FILE_EVENT_SCHEMA).parquet(events), there,
                                            f"{db}.synced", ck, available_now=True).awaitTermination()
    for k in range(triggers):
        spark.createDataFrame(told[k::triggers], FILE_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(events)
        if k == 0:
            with pytest.raises(Exception, match="made up"):
                run()
        run()
    counted = spark.table(f"{db}.synced").groupBy("source_file").count().collect()
    assert dict(map(tuple, counted)) == {"up/a b'.csv": 2, "c.csv": 3}
    rejects = spark.table(f"{db}.synced_rejects").collect()
    assert sorted((r.source_file, r.reason) for r in rejects) == [("c.csv", "too_few_fields"), ("up/a b'.csv", "too_few_fields")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_late_means_are_mended_once(spark, db, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    ratings = corrections.timed_ratings(read_table(spark, folder, "feed_messages")).cache()
    table = f"{db}.means"
    jobs.create_window_detail_table(spark, table)
    left = aggregates.mean_per_key(ratings.where("not late"), corrections.WINDOW)
    catalog.enforce_table_contract(spark, left, table).write.insertInto(table)
    changes = corrections.late_corrections(spark.table(table), ratings).toPandas()
    cost = messages.watermark_delay_cost(spark, folder).where("delay_seconds = 0").first()
    assert len(changes) == cost.means_hit > 0
    whole = {(r.window_start, r.category): r.rating for r in messages.batch_window_mean_30s(spark, folder).collect()}
    for _ in range(2):  # the second run changes nothing
        corrections.mend_window_table(spark, table, corrections.late_corrections(spark.table(table), ratings))
        held = [((r.window_start, r.category), r.rating) for r in spark.table(table).collect()]
        assert len(held) == len(whole) and dict(held) == pytest.approx(whole)


def test_published_lines_window_rows_and_windows(spark, scratch, data_dir):
    """Values of three small jobs against plain Python."""
    from storefeed.plans import publish

    folder = os.path.join(data_dir, "sf0.001")
    source = lines.listing_lines(spark, folder)
    publish.publish_lines(source, os.path.join(scratch, "topic"))
    sent = spark.read.parquet(os.path.join(scratch, "topic"))
    key = lambda rows: sorted((r.source_file, r.line_no, r.value) for r in rows)
    assert key(sent.collect()) == key(source.collect()) and sent.where("publish_time is null").count() == 0

    at = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    means = messages.batch_window_mean_30s(spark, folder).collect()
    rows = messages.to_window_rows(spark, folder, pinned=at).collect()
    assert sorted((r.category, r.rating) for r in rows) == sorted((r.category, r.rating) for r in means)
    assert len({r.timestamp for r in rows}) == 1

    for r in messages.tumbling_window_assign(spark, folder).collect():
        start = r.event_time.replace(microsecond=0, second=r.event_time.second // 30 * 30)
        assert (r.window_start, r.window_end) == (start, start + dt.timedelta(seconds=30))


def test_files_share_partitions(spark, db, monkeypatch):
    monkeypatch.setattr(file_sync, "GROUPS", 2)
    table = f"{db}.grouped"
    file_sync.create_synced_tables(spark, table)
    names = [f"f{k}.csv" for k in range(8)]

    def put(found, named):
        rows = spark.createDataFrame([(n, n) for n in found], "source_file string, app string")
        rows = rows.select("source_file", *[F.col("app") if c == "app" else F.lit(None).cast(t).alias(c)
                                            for c, t in spark.table(table).dtypes if c not in ("source_file", file_sync.GROUP)])
        file_sync.replace_files(spark, table, rows, spark.createDataFrame([(n,) for n in named], "source_file string"))
        return sorted(r.app for r in spark.table(table).collect())

    assert put(names, names) == names
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2
    assert put(["f1.csv"], ["f0.csv", "f1.csv"]) == names[1:]
    assert put([], names) == [] and spark.sql(f"SHOW PARTITIONS {table}").count() == 0
