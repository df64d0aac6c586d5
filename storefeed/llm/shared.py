"""Folders all executors share, and tables written there to cut lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    Only a session without that setting (a local one, as in tests) gets a
    folder of its own, kept for the rest of the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.sparkContext._jsc.sc().getCheckpointDir().getOrElse(None)
    if not base:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shared-"))
        base = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return f"{str(base).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, safe from lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``size`` bytes of text, so that memory follows ``size`` alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)
