"""Command-line entry points for the loads, meant for ``spark-submit`` or ``python -m``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from storefeed.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="storefeed")
    sub = p.add_subparsers(dest="command", required=True)

    lenient = sub.add_parser("batch-lenient", help="replace a table with the lenient rows of listing files")
    lenient.add_argument("--input", required=True, help="file, folder or glob of listing CSV files")
    lenient.add_argument("--table", required=True)
    lenient.add_argument("--rejects", help="table for rejected lines")

    strict = sub.add_parser("batch-strict", help="replace a table with listing files, all or nothing")
    strict.add_argument("--input", required=True)
    strict.add_argument("--table-output", required=True)

    ingest = sub.add_parser("stream-ingest", help="append a topic's lenient rows to a table")
    _topic_arguments(ingest)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--rejects")
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--once", action="store_true", help="drain what is there and stop")

    windows = sub.add_parser("stream-window-mean", help="mean rating per category per tumbling window")
    _topic_arguments(windows)
    windows.add_argument("--table", required=True)
    windows.add_argument("--checkpoint", required=True)
    windows.add_argument("--window", default="30 seconds")
    windows.add_argument("--delay", default="0 seconds")
    windows.add_argument("--once", action="store_true")

    merge = sub.add_parser("stream-merge", help="keep one row per app in a table, its latest on a topic")
    _topic_arguments(merge)
    merge.add_argument("--table", required=True)
    merge.add_argument("--versions", required=True, help="table that remembers each app's latest record")
    merge.add_argument("--rejects")
    merge.add_argument("--checkpoint", required=True)
    merge.add_argument("--merge-every", type=int, default=1, help="triggers between two rewrites of the table")
    merge.add_argument("--once", action="store_true")

    step = sub.add_parser("step-load", help="load uploaded files as their notifications arrive")
    step.add_argument("--events", required=True, help="folder of notification Parquet files")
    step.add_argument("--uploads", required=True, help="root folder of the uploaded files")
    step.add_argument("--table", required=True)
    step.add_argument("--staging", required=True)
    step.add_argument("--processed", required=True, help="ledger table of processed files")
    step.add_argument("--checkpoint", required=True)
    step.add_argument("--budget", type=int, default=1)
    step.add_argument("--max-files-per-trigger", type=int, help="notification files taken at once")
    step.add_argument("--once", action="store_true")

    folder = sub.add_parser("folder-load", help="load files as they land in an upload folder")
    folder.add_argument("--uploads", required=True, help="folder the files land in")
    folder.add_argument("--table", required=True)
    folder.add_argument("--staging", required=True)
    folder.add_argument("--processed", required=True, help="ledger table of processed files")
    folder.add_argument("--checkpoint", required=True)
    folder.add_argument("--budget", type=int, default=1)
    folder.add_argument("--max-files-per-trigger", type=int, default=1000)
    folder.add_argument("--once", action="store_true")

    load = sub.add_parser("load-staged", help="append staged CSV files to a table within a bad-record budget")
    load.add_argument("--input", required=True, help="file, folder or glob of staged CSV files")
    load.add_argument("--table", required=True)
    load.add_argument("--create-from", help="JSON field list of the table, which must not exist yet")
    load.add_argument("--budget", type=int, default=1)

    create = sub.add_parser("create-tables", help="create target tables from declared field lists")
    create.add_argument("--fields", required=True, help="Parquet table of declared fields")
    create.add_argument("--database", required=True)
    create.add_argument("--location")
    return p


def _topic_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("--topic", required=True, help="topic folder of Parquet messages, or a Kafka topic's name")
    command.add_argument("--servers", help="Kafka servers; without them the topic is a folder")
    command.add_argument("--max-files-per-trigger", type=int, help="message files taken at once from a folder")


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    from storefeed.sources import tables

    if args.servers:
        return tables.stream_kafka_topic(spark, args.servers, args.topic)
    return tables.stream_topic(spark, args.topic, args.max_files_per_trigger)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "batch-lenient":
        from storefeed.plans import batch
        from storefeed.sources.files import scan_lines

        batch.load_lenient(spark, scan_lines(spark, args.input), args.table, args.rejects)
    elif args.command == "batch-strict":
        from storefeed.plans import batch
        from storefeed.sources.files import read_numbered_lines

        batch.load_strict(spark, read_numbered_lines(spark, args.input), args.table_output)
    elif args.command == "stream-ingest":
        from storefeed.streaming import jobs

        if args.rejects:
            jobs.create_quarantine_table(spark, args.rejects)
        jobs.start_ingest(spark, _messages(spark, args), args.table, args.checkpoint, args.rejects,
                          available_now=args.once).awaitTermination()
    elif args.command == "stream-window-mean":
        from storefeed.streaming import jobs

        jobs.start_window_means(spark, _messages(spark, args), args.table, args.checkpoint, args.window, args.delay,
                                available_now=args.once).awaitTermination()
    elif args.command == "stream-merge":
        from storefeed.streaming import jobs, merge

        if args.rejects:
            jobs.create_quarantine_table(spark, args.rejects)
        merge.start_merge(spark, _messages(spark, args), args.table, args.versions, args.checkpoint, args.rejects,
                          args.merge_every, available_now=args.once).awaitTermination()
    elif args.command == "load-staged":
        from storefeed.plans import step
        from storefeed.sources.files import read_numbered_lines

        lines = read_numbered_lines(spark, args.input)
        if args.create_from:
            verdict = step.load_into_new_table(spark, args.create_from, lines, args.table, args.budget, step.FILE)
        else:
            verdict = step.load_staged(spark, lines, args.table, args.budget, step.FILE)
        verdict.where("not loaded").show(1000, truncate=False)
    elif args.command == "step-load":
        from storefeed.sources.files import named_files
        from storefeed.streaming import file_arrival

        lines = named_files(spark, args.uploads)
        file_arrival.start_step_load(spark, args.events, lines, args.table, args.staging, args.processed,
                                     args.checkpoint, args.budget, available_now=args.once,
                                     max_files_per_trigger=args.max_files_per_trigger).awaitTermination()
    elif args.command == "folder-load":
        from storefeed.streaming import file_arrival

        file_arrival.start_folder_load(spark, args.uploads, args.table, args.staging, args.processed,
                                       args.checkpoint, args.budget, args.max_files_per_trigger,
                                       available_now=args.once).awaitTermination()
    elif args.command == "create-tables":
        from storefeed.tables import catalog

        fields = spark.read.parquet(args.fields)
        catalog.create_tables_from_schema(spark, fields, args.database, args.location)


if __name__ == "__main__":
    main()
