"""Structured Streaming jobs over the listing topic.

Each job takes the topic as a streaming DataFrame in the topic layout (see
``storefeed.sources.tables``: a folder of Parquet messages, or a broker's topic),
splits each delivery into records and judges every record alone with the lenient
profile, exactly as the batch jobs do. Event time is the publish time of the
message.

* ``start_ingest`` appends the typed rows of every kept record to the app
  table and the rejects to a quarantine table.
* ``start_window_means`` keeps a running (float sum, count) per tumbling
  window and category in the state store and emits each window once, when the
  watermark passes its end.

Targets must exist; each micro-batch is checked against the table contract
before it is written, and each append can be repeated, so a micro-batch replayed
after a crash leaves no row twice.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from storefeed.functions import values as V
from storefeed.operators import aggregates, cleaning, records
from storefeed.schemas import APP_COLUMNS
from storefeed.tables import catalog
from storefeed.tables.loads import put_loads


def judged_records(messages: DataFrame) -> DataFrame:
    """Every record of every delivery, judged by the lenient profile."""
    cols = messages.select("message_id", "delivery_attempt", "publish_time", "value")
    recs = records.explode_message_records(cols, value="value", record="record")
    return cleaning.judge_lenient(recs, value="record")


def with_trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def check_reject_table(spark: SparkSession, reject_table: str | None) -> None:
    if reject_table and not spark.catalog.tableExists(reject_table):
        raise catalog.TableContractError(f"reject table {reject_table} does not exist")


def put_rejects(spark: SparkSession, reject_table: str | None, batch: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Append a judged micro-batch's rejected records, with their cause, to the quarantine table, if there is one."""
    if reject_table:
        rejects = batch.where(F.col("outcome") == "rejected")
        put_loads(spark, reject_table, rejects, checkpoint, F.lit(batch_id))


def start_ingest(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                 reject_table: str | None = None, available_now: bool = False,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append the lenient rows of every delivery in the stream ``messages`` to ``table``.

    Rejected records, with message id, record number, text, publish time and
    cause, are appended to ``reject_table`` when given. No de-duplication: a
    redelivered message gives its rows again.
    """
    fields = catalog.table_fields(spark, table)
    check_reject_table(spark, reject_table)
    judged = judged_records(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = batch.where(F.col("outcome") == "kept").select(*APP_COLUMNS)
        put_loads(spark, table, catalog.conform(kept, fields, table), checkpoint, F.lit(batch_id))
        put_rejects(spark, reject_table, batch, checkpoint, batch_id)
        batch.unpersist()

    writer = judged.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def create_quarantine_table(spark: SparkSession, name: str) -> None:
    """The table stream rejects are appended to, if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} (message_id STRING, record_no INT, record STRING, "
            f"publish_time TIMESTAMP, reason STRING) USING parquet"
        )


def window_state(messages: DataFrame, length: str, delay: str, count_late: bool = True) -> DataFrame:
    """Per (window, category): float sum and count of ratings, watermarked on publish time.

    Every kept record advances the watermark, rated or not; the mean is
    finished after aggregation so unrated records still close windows.

    Spark reports how many rows the watermark drops, but counts them after the
    records of a window and category have been added up. With ``count_late``,
    records first pass a step that looks at each alone (they carry ids of their
    own, so none is taken for a repeat), and late ones are counted there.
    """
    kept = judged_records(messages).where(F.col("outcome") == "kept").select(
        F.col("publish_time").alias("event_time"), "category", "rating"
    )
    rows = kept.withWatermark("event_time", delay).select(F.window("event_time", length).alias("_w"), "category", "rating")
    if count_late:
        rows = rows.withColumn("_id", F.expr("uuid()")).dropDuplicates(["_w", "_id"])
    return rows.groupBy("_w", "category").agg(*aggregates.rating_sum_and_count("rating"))


def finish_windows(state_rows: DataFrame, pinned=None) -> DataFrame:
    """Emitted window rows: bounds, category, mean, count and emission time."""
    done = aggregates.finish_mean(state_rows)
    return done.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "category",
        "rating",
        "n_ratings",
        V.emission_time(pinned).alias("timestamp"),
    )


def start_window_means(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                       length: str = "30 seconds", delay: str = "0 seconds",
                       detail_table: str | None = None, available_now: bool = False,
                       processing_time: str | None = None, pinned=None, count_late: bool = True) -> StreamingQuery:
    """Append the mean rating per category and tumbling window to the window table.

    ``table`` takes (timestamp, category, rating); ``detail_table``, when
    given, also keeps window bounds and counts. Late records, behind the
    watermark, are dropped and counted one by one (see ``ProgressLog``);
    without ``count_late`` the count is of groups, and state is smaller.
    """
    fields = catalog.table_fields(spark, table)
    detail_fields = catalog.table_fields(spark, detail_table) if detail_table else None
    state = window_state(messages, length, delay, count_late)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = finish_windows(batch, pinned).persist()
        means = catalog.conform(rows.select("timestamp", "category", "rating"), fields, table)
        put_loads(spark, table, means, checkpoint, F.lit(batch_id))
        if detail_fields:
            put_loads(spark, detail_table, catalog.conform(rows, detail_fields, detail_table), checkpoint, F.lit(batch_id))
        rows.unpersist()

    writer = (
        state.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, processing_time).start()


def create_window_detail_table(spark: SparkSession, name: str) -> None:
    """A table for emitted windows with their bounds and counts, if it does not exist yet."""
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} (window_start TIMESTAMP, window_end TIMESTAMP, category STRING, "
            f"rating DOUBLE, n_ratings BIGINT, timestamp TIMESTAMP) USING parquet"
        )


class ProgressLog(StreamingQueryListener):
    """What every trigger of the streams read and dropped, from when the log is opened.

    A query's own history keeps only its latest triggers. Use as a context
    manager around the streams' run.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._triggers: dict[str, dict[int, tuple]] = {}
        self._observed: dict[str, dict[int, dict]] = {}
        self._ended: dict[str, threading.Event] = {}
        self._lock = threading.Lock()

    def __enter__(self) -> ProgressLog:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._spark.streams.removeListener(self)

    def _end(self, run_id: str) -> threading.Event:
        with self._lock:
            return self._ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        self._end(str(event.runId))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        seen = {name: row.asDict() for name, row in p.observedMetrics.items()}
        with self._lock:
            self._triggers.setdefault(str(p.runId), {})[p.batchId] = (
                p.batchId, p.numInputRows, late, p.eventTime.get("watermark"))
            self._observed.setdefault(str(p.runId), {})[p.batchId] = seen

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._end(str(event.runId)).set()

    def triggers(self, query: StreamingQuery, wait_s: float = 120.0) -> list[tuple]:
        """(batch id, rows read, late records dropped, watermark) of each trigger of a query that has ended."""
        self._wait(query, wait_s)
        with self._lock:
            return sorted(self._triggers.get(str(query.runId), {}).values())

    def observed_sum(self, query: StreamingQuery, metric: str, field: str, wait_s: float = 120.0) -> int:
        """Sum of an observed metric over all triggers of a query that has ended."""
        self._wait(query, wait_s)
        with self._lock:
            return sum(seen[metric][field] for seen in self._observed.get(str(query.runId), {}).values() if metric in seen)

    def _wait(self, query: StreamingQuery, wait_s: float) -> None:
        if not self._end(str(query.runId)).wait(wait_s):
            raise TimeoutError(f"the end of query {query.runId} was not reported within {wait_s} s; its log is incomplete")


def trigger_report(spark: SparkSession, log: ProgressLog, *runs: StreamingQuery) -> DataFrame:
    """Per trigger of a query's runs, all ended: rows read, late records dropped and the watermark."""
    return spark.createDataFrame([trigger for run in runs for trigger in log.triggers(run)],
                                 "batch_id bigint, input_rows bigint, late_rows_dropped bigint, watermark string")


def count_messages(spark: SparkSession, messages: DataFrame, checkpoint: str, timeout_s: float | None = None) -> int:
    """Messages received from the stream ``messages`` during a bounded run, as a stream metric.

    Each trigger observes its row count, and the run ends when the topic is
    drained or at ``timeout_s``. Only the counts reach the driver.
    """
    observed = messages.observe("topic_messages", F.count(F.lit(1)).alias("messages"))
    with ProgressLog(spark) as log:
        query = (observed.writeStream.format("noop").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        return log.observed_sum(query, "topic_messages", "messages")
