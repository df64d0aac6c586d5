"""Backfill of listing files into the message topic.

Every line of the chosen files, header and empty lines included, becomes one
message appended to the topic folder. The work is one distributed write: no
line passes through the driver, and a re-run publishes the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_lines(lines: DataFrame, topic: str, only_files: DataFrame | None = None) -> None:
    """Append one message per line of ``lines`` to the topic folder.

    ``lines`` holds ``(source_file, line_no, value)``; ``only_files``, when
    given, holds the ``source_file`` names to publish. Message ids are new
    and unique; the publish time is the time of the write, the same for all
    lines of a run, so it never decreases along a file.
    """
    chosen = lines if only_files is None else lines.join(only_files.select("source_file"), "source_file", "left_semi")
    now = F.current_timestamp()
    messages = chosen.select(
        F.expr("uuid()").alias("message_id"),
        now.alias("publish_time"),
        now.alias("received_at"),
        F.lit(1).alias("delivery_attempt"),
        "value",
        "source_file",
        "line_no",
    )
    messages.write.mode("append").parquet(topic)
