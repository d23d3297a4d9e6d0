"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "funnelab") -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    partitions = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Change a setting of the session for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def unsorted_writes(spark: SparkSession, folders: int):
    """Tasks write to up to ``folders`` partition folders at once, instead of sorting all their rows by folder first."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams that start meanwhile keep their state in RocksDB, on disk, as it may outgrow the Java heap.

    Settings that the session has already are left alone.  A stream that goes on from a checkpoint keeps its state store.
    """
    with ExitStack() as settings:
        for key, value in STATE_ON_DISK.items():
            if spark.conf.get(key, None) is None:
                settings.enter_context(session_setting(spark, key, value))
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage intermediate tables write below it.
    On a cluster it must be set by whoever runs the job, as executors do not
    see each other's local folders.  A local session without the setting gets
    a temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="funnelab-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, purpose: str, flag: str | None = None) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, and read back.

    Later reads neither repeat the work behind it nor depend on executors that held it.
    Rows are kept apart by the boolean column ``flag``, if given: who filters by it reads no others.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    if flag is None:
        df.write.parquet(folder)
    else:
        with unsorted_writes(df.sparkSession, 3):
            df.write.partitionBy(flag).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
