"""Stream runs over small topic folders built by the tests.

Every step is one availableNow run on the same checkpoint, as a restarted job
would run. Listing rows below are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storefeed.schemas import APP_SCHEMA, TOPIC_SCHEMA, WINDOW_SCHEMA
from storefeed.sources.tables import stream_topic
from storefeed.streaming import jobs, merge
from storefeed.tables import catalog

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def line(category, rating, app="Sketch Pad"):
    return f'{app},{category},{rating},120,19M,"10,000+",Free,0,Everyone,Art,"January 7, 2018",1.0,4.0 and up'


def publish(spark, topic, rows):
    """rows: (seconds after T0, message text)."""
    data = [
        (f"m{i}-{s}", T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), 1, text)
        for i, (s, text) in enumerate(rows)
    ]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def make_table(spark, name, schema, required):
    fields = [catalog.Field(f.name, f.dataType.simpleString().upper(), f.name in required) for f in schema]
    catalog.create_table(spark, name, fields)


@pytest.fixture()
def db(spark, scratch):
    name = "s" + os.path.basename(scratch).replace("-", "_").lower()
    catalog.create_database(spark, name, os.path.join(scratch, "db"))
    return name


def run_windows(spark, topic, db, checkpoint):
    q = jobs.start_window_means(spark, stream_topic(spark, topic), f"{db}.windows", checkpoint,
                                detail_table=f"{db}.detail", available_now=True)
    q.awaitTermination()
    return q


def test_emit_on_close_late_rows_and_restart(spark, scratch, db):
    make_table(spark, f"{db}.windows", WINDOW_SCHEMA, {"timestamp", "category", "rating"})
    jobs.create_window_detail_table(spark, f"{db}.detail")
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")

    publish(spark, topic, [(0, line("A", 4.0)), (29.999, line("A", 5.0)), (10, line("B", 3.0)), (30, line("A", 2.0))])
    run_windows(spark, topic, db, ck)
    got = {(r.window_start.minute * 60 + r.window_start.second, r.category): r.rating
           for r in spark.table(f"{db}.detail").collect()}
    assert got == {(0, "A"): 4.5, (0, "B"): 3.0}

    # Three late records of one window and category, one of another.
    late = [(5, line("A", 1.0)), (6, line("A", 1.0)), (6, line("A", 1.0)), (7, line("B", "NaN"))]
    publish(spark, topic, [*late, (45, line("A", 3.0))])
    with jobs.ProgressLog(spark) as log:
        q = run_windows(spark, topic, db, ck)
        report = jobs.trigger_report(spark, log, q).collect()
    assert spark.table(f"{db}.detail").count() == 2
    assert sum(r.late_rows_dropped for r in report) == 4 and sum(r.input_rows for r in report) == 5

    publish(spark, topic, [(600, line("Z", 0.0))])
    run_windows(spark, topic, db, ck)
    rows = {(r.window_start.minute * 60 + r.window_start.second, r.category): r.rating
            for r in spark.table(f"{db}.detail").collect()}
    assert rows == {(0, "A"): 4.5, (0, "B"): 3.0, (30, "A"): 2.5}
    three = spark.table(f"{db}.windows")
    assert three.columns == ["timestamp", "category", "rating"]
    assert three.where(F.col("timestamp").isNull()).count() == 0


def test_unrated_records_close_windows(spark, scratch, db):
    make_table(spark, f"{db}.windows", WINDOW_SCHEMA, {"timestamp", "category", "rating"})
    jobs.create_window_detail_table(spark, f"{db}.detail")
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    publish(spark, topic, [(1, line("A", 4.0)), (100, line("A", "NaN"))])
    run_windows(spark, topic, db, ck)
    assert [(r.category, r.rating) for r in spark.table(f"{db}.detail").collect()] == [("A", 4.0)]


def test_ingest_appends_repeats_and_survives_restart(spark, scratch, db):
    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    jobs.create_quarantine_table(spark, f"{db}.rejects")
    spark.createDataFrame([("Old App",) + (None,) * 12], APP_SCHEMA).write.insertInto(f"{db}.apps")
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    header = "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,Last Updated,Current Ver,Android Ver"
    publish(spark, topic, [(0, header), (1, line("A", 4.1) + "\n" + line("B", 3.0)), (2, line("A", 4.1))])
    jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, f"{db}.rejects", available_now=True).awaitTermination()
    publish(spark, topic, [(3, "broken,line"), (4, line("C", "abc"))])
    jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, f"{db}.rejects", available_now=True).awaitTermination()
    apps = spark.table(f"{db}.apps")
    assert apps.count() == 5
    assert sorted(r.category or "" for r in apps.collect()) == ["", "A", "A", "B", "C"]
    assert apps.where("category = 'C'").first().rating is None
    rejects = spark.table(f"{db}.rejects").collect()
    assert [(r.record, r.reason) for r in rejects] == [("broken,line", "too_few_fields")]


def test_ingest_refuses_missing_table(spark, scratch, db):
    publish(spark, os.path.join(scratch, "topic"), [(0, line("A", 4.1))])
    with pytest.raises(catalog.TableContractError):
        jobs.start_ingest(spark, stream_topic(spark, os.path.join(scratch, "topic")), f"{db}.missing", os.path.join(scratch, "ck"))
    assert not spark.catalog.tableExists(f"{db}.missing")


def test_replayed_batch_appends_nothing_twice(spark, scratch, db):
    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    publish(spark, topic, [(0, line("A", 4.1))])
    jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, available_now=True).awaitTermination()
    # Forget the commit of the last batch, as a crash right after the write would.
    commits = os.path.join(ck, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, available_now=True).awaitTermination()
    assert spark.table(f"{db}.apps").count() == 1


def test_message_count(spark, scratch):
    topic = os.path.join(scratch, "topic")
    publish(spark, topic, [(0, ""), (1, "x"), (2, "x")])
    publish(spark, topic, [(3, "a\nb")])
    assert jobs.count_messages(spark, stream_topic(spark, topic), os.path.join(scratch, "ck")) == 4


def test_message_count_over_many_triggers(spark, scratch):
    topic = os.path.join(scratch, "topic")
    for k in range(120):
        publish(spark, topic, [(k, "x")])
    assert jobs.count_messages(spark, stream_topic(spark, topic, 1), os.path.join(scratch, "ck")) == 120


def test_crash_between_writes_leaves_no_row_twice(spark, scratch, db, monkeypatch):
    """The first run dies after the rows are appended and before the rejects are."""
    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    jobs.create_quarantine_table(spark, f"{db}.rejects")
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    publish(spark, topic, [(0, line("A", 4.1)), (1, "broken,line")])
    append = jobs.put_loads

    def dies(spark, table, *rest):
        if table.endswith("rejects"):
            raise OSError("made up for the test")
        append(spark, table, *rest)

    monkeypatch.setattr(jobs, "put_loads", dies)
    with pytest.raises(Exception, match="made up"):
        jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, f"{db}.rejects", available_now=True).awaitTermination()
    monkeypatch.setattr(jobs, "put_loads", append)
    jobs.start_ingest(spark, stream_topic(spark, topic), f"{db}.apps", ck, f"{db}.rejects", available_now=True).awaitTermination()
    assert (spark.table(f"{db}.apps").count(), spark.table(f"{db}.rejects").count()) == (1, 1)


def test_any_stream_in_the_topic_layout_will_do(spark, scratch, db):
    """Messages from a source that isn't a folder, as a broker's topic would be."""
    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    made = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 20).option("numPartitions", 2).load()
            .selectExpr("cast(value as string) message_id", "timestamp publish_time", "timestamp received_at",
                        "1 delivery_attempt", f"'{line('A', 4.1)}' value"))
    query = jobs.start_ingest(spark, made, f"{db}.apps", os.path.join(scratch, "ck"), available_now=True)
    query.awaitTermination()
    assert spark.table(f"{db}.apps").count() == 20


def deliveries(count):
    """Made-up deliveries of three apps, some repeated, some unreadable: (message_id, seconds, attempt, text)."""
    rows = [(str(k), (k * 7) % 40, 1, line("C%d" % k, k % 5, app="App %d" % (k % 3))) for k in range(count)]
    rows += [(m, s, 2, text) for m, s, _, text in rows[::4]] + rows[::5]
    rows.append(("9", 99, 1, "broken,line"))
    return rows + [("8", 50, 1, line("first", 1, app="app 0") + "\n" + line("second", "NaN", app="app 0"))]


@pytest.mark.parametrize("seed,triggers,merge_every", [(1, 1, 1), (2, 5, 1), (3, 4, 2)])
def test_merge_keeps_the_latest_record_in_any_order(spark, scratch, db, seed, triggers, merge_every):
    import random

    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    jobs.create_quarantine_table(spark, f"{db}.rejects")
    old = [("App 0",) + (None,) * 12, ("Other",) + (None,) * 12, ("Other",) + (None,) * 12]
    spark.createDataFrame(old, APP_SCHEMA).write.insertInto(f"{db}.apps")
    topic, ck, rows = os.path.join(scratch, "topic"), os.path.join(scratch, "ck"), deliveries(30)
    random.Random(seed).shuffle(rows)
    for k in range(triggers):  # each a run of its own, restarted from the checkpoint
        data = [(m, T0 + dt.timedelta(seconds=s), T0, attempt, text) for m, s, attempt, text in rows[k::triggers]]
        spark.createDataFrame(data, TOPIC_SCHEMA).write.mode("append").parquet(topic)
        merge.start_merge(spark, stream_topic(spark, topic), f"{db}.apps", f"{db}.versions", ck, f"{db}.rejects",
                          merge_every, available_now=True).awaitTermination()
    latest = {}
    for m, s, attempt, text in deliveries(30):
        for k, record in enumerate(text.split("\n")):
            if record.count(",") > 5:
                app, category = record.split(",")[:2]
                latest[app] = max(latest.get(app, ((),)), ((s, m, attempt, k), category))
    want = sorted([(app, category) for app, (_, category) in latest.items()] + [("Other", "")] * 2)
    assert sorted((r.app, r.category or "") for r in spark.table(f"{db}.apps").collect()) == want
    assert spark.table(f"{db}.apps").where("app = 'app 0'").first().rating is None  # nulls of the latest count
    assert spark.table(f"{db}.rejects").count() == 1
    merge.merge_versions(spark, f"{db}.apps", f"{db}.versions")
    assert sorted((r.app, r.category or "") for r in spark.table(f"{db}.apps").collect()) == want


def test_merge_replayed_after_a_crash(spark, scratch, db, monkeypatch):
    """The first run dies between the versions and the table."""
    make_table(spark, f"{db}.apps", APP_SCHEMA, {"app"})
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    publish(spark, topic, [(0, line("A", 4.1)), (9, line("B", 3.1))])
    whole = merge.merge_versions

    def dies(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(merge, "merge_versions", dies)
    run = lambda: merge.start_merge(spark, stream_topic(spark, topic), f"{db}.apps", f"{db}.versions", ck,
                                    available_now=True).awaitTermination()
    with pytest.raises(Exception, match="made up"):
        run()
    assert spark.table(f"{db}.apps").count() == 0
    monkeypatch.setattr(merge, "merge_versions", whole)
    run()
    assert [r.category for r in spark.table(f"{db}.apps").collect()] == ["B"]
