"""Session settings that the jobs assume, and where jobs keep their work files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# For rows that are de-duplicated whole: bytes of input files per shuffle partition
# and per reading task, and bytes that a task takes from a shuffle.
BYTES_PER_PARTITION = 4 << 20
BYTES_PER_SCAN = 8 << 20
BYTES_PER_SHUFFLE_READ = 32 << 20

# So many independent steps of a job run at the same time.
SIDE_BY_SIDE = 4

# Settings every job relies on: adaptive execution for partition sizing and
# skewed keys, UTC for all date arithmetic, Arrow for the few pandas steps,
# and RocksDB for streaming state (kept off the JVM heap, so per-group state
# of a large feed does not pressure executor memory).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``checkpoint_dir`` is only applied when the cluster names none, so a
    shared folder configured by the cluster always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for one run.

    Raises when the session names no checkpoint folder: jobs never fall back
    to a machine-local temporary folder.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running this job"
        )
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def partitions_by_size(rows: DataFrame) -> Iterator[None]:
    """Queries run inside use more tasks the larger the files of ``rows`` are, both
    to read them and after a shuffle, so that a task's share doesn't grow with
    them. A task still reads at least one row group of a file."""
    spark, partitions = rows.sparkSession, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    size = 0
    for name in rows.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
        size += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    usual = int(spark.conf.get(partitions, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        partitions: max(usual, size // BYTES_PER_PARTITION),
        "spark.sql.files.maxPartitionBytes": BYTES_PER_SCAN,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_SHUFFLE_READ,
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def side_by_side(spark: SparkSession, steps: list[Callable[[], object]]) -> list:
    """What the ``steps`` return, in their order. They run at the same time, so that
    one step's tasks fill the cores that another one leaves idle."""
    if not steps:
        return []
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPool(min(len(targets), SIDE_BY_SIDE)) as pool:
        return pool.map(lambda target: target(), targets, chunksize=1)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, for rows that a job uses several times.

    The files lie under the shared checkpoint folder, so a lost executor never
    forces earlier steps to run again, and are deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
