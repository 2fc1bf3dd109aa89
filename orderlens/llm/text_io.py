"""Reading text columns inside Arrow tasks, and materialising intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.session import scratch_path, work_table

# Rows per emitted Arrow batch, so long texts never pile up in a worker.
ROWS_PER_BATCH = 512


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes; null reads as empty."""
    data = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for value in data:
        yield value.as_py() or b""


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_PER_BATCH) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end, not when
    Spark's driver next collects garbage. For results that are needed once. A
    frame that is collected must be made inside too."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the earlier steps to run again. The files are deleted
    when the application ends.
    """
    with brief_shuffles(df.sparkSession):
        return work_table(df, name)


@contextmanager
def written_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``written``, for rows that only the steps inside the block read: the
    files made here are deleted when it ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        with brief_shuffles(spark):
            df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lists_of(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per array."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))
