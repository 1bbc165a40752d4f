"""Table access and the shared working folder.

Tables are Parquet datasets named ``<data_dir>/<name>.parquet``.  Jobs that
must materialise intermediate results (snapshots, exports, checkpoints) write
under the cluster's shared ``spark.checkpoint.dir``; a private folder is only
created when the session runs in local mode and has none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the ticket platform, in the order a data set lists them.
PLATFORM_TABLES = [
    "tickets",
    "ticket_messages",
    "sheet_rows",
    "workbook_files",
    "mail_messages",
    "ticket_edits",
    "edit_decisions",
]

# Up to this many keys of unwanted rows are sent to every task.
BROADCAST_KEYS = 2_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data set."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names=PLATFORM_TABLES) -> list[str]:
    """Expose tables of a data set as temporary views under their names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is created and registered; on a cluster
    an unset value is an error, because executor-local folders do not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="ticketlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ticketlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back: computed once, however often they are used."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`stored` for rows that are needed within only; the folders it made are removed at the end."""
    made = []

    def store(rows: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        made.append(path)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    try:
        yield store
    finally:
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, made):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def rows_without(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not in the only column of ``unwanted``, a stored table.

    Up to ``BROADCAST_KEYS`` keys go to every task, so that the rows stay where
    they are; for more, both sides are shuffled.
    """
    unwanted = unwanted.toDF("unwanted_key")
    few = unwanted.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(unwanted) if few else unwanted, key == unwanted["unwanted_key"], "left_anti")


@contextmanager
def filtered_scans(spark: SparkSession) -> Iterator[None]:
    """Let joins that run within drop rows without a partner as they are read, before they are shuffled.

    Spark does so by a Bloom filter of the keys, if the side with fewer rows is
    a table with a condition.  By default it only does for very large tables.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g", "expectedNumItems": "4000000", "numBits": "33554432"}
    before = {key: spark.conf.get(name + key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(name + key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(name + key) if value is None else spark.conf.set(name + key, value)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    For CPU-heavy per-row parsing of inputs stored in few files; large inputs
    already have more splits than cores and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
