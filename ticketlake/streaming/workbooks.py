"""Structured Streaming: workbooks landing in a folder -> ticket table.

Each landed file is loaded once (the file source records it in the
checkpoint).  Micro-batches decode their files in parallel, read the legacy
fixed layout and replace the tickets they carry.  The table keeps, per
ticket, the (modification time, path) of the file that last wrote it, so a
later file wins whatever the batch boundaries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import merge, sheets
from ticketlake.schema import BINARY_FILE_SCHEMA, BUSINESS_NAMES, KEY, TICKET_NAMES, TICKET_SCHEMA
from ticketlake.sources import keyed, workbook
from ticketlake.sources.tables import spread
from ticketlake.streaming.messages import read_ticket_table

ORDER = "__file_order"


def stream_landed_files(spark: SparkSession, path: str, binary_folder: bool = False) -> DataFrame:
    """Landed files as a stream of (path, modification_time, length, content).

    ``binary_folder=True`` watches a folder of workbook files; otherwise
    ``path`` holds Parquet files with that listing (replays, tests).
    """
    if binary_folder:
        return spark.readStream.format("binaryFile").load(path).withColumn(
            "modification_time", F.col("modificationTime").cast("timestamp_ntz")
        ).select("path", "modification_time", "length", "content")
    return spark.readStream.schema(BINARY_FILE_SCHEMA).parquet(path)


def loadable(files: DataFrame) -> DataFrame:
    """Only paths ending in lower-case '.xlsx' are loaded."""
    return files.filter(F.col("path").endswith(".xlsx"))


def file_rows(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(legacy rows with their file order, undecodable files, decoded grid) of a set of files.

    The decoded grid is persisted because it feeds both outputs; the caller
    unpersists it when done.
    """
    files = loadable(files)
    decoded = workbook.workbook_rows(spread(files.select("path", "content"))).persist()
    rows = sheets.legacy_rows(workbook.grid(decoded))
    order = files.select(F.col("path").alias("file"), F.struct("modification_time", "path").alias(ORDER))
    return rows.join(order, "file"), workbook.decode_errors(decoded), decoded


def merge_by_file_order(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace tickets by the rows of the latest file, unless a later file wrote them."""
    latest = merge.dedupe_batch(rows, KEY, ORDER).select(
        *BUSINESS_NAMES,
        F.lit(None).cast("string").alias("source_file"),
        F.localtimestamp().alias("ingestion_timestamp"),
        ORDER,
    )
    cols = [*TICKET_NAMES, ORDER]
    cur = current.select(KEY, F.col(ORDER).alias("__cur"))
    accepted = latest.join(cur, KEY, "left").filter(
        F.col("__cur").isNull() | (F.col(ORDER) > F.col("__cur"))
    ).drop("__cur")
    kept = current.select(*cols).join(accepted.select(KEY), KEY, "left_anti")
    return kept.unionByName(accepted.select(*cols))


def _with_order(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        *TICKET_NAMES,
        F.lit(None).cast("struct<modification_time:timestamp_ntz,path:string>").alias(ORDER),
    )


# What a file that can't be decoded starts with, for the reason reported.
ZIP_START = b"PK"
ERRORS = "errors"


def error_reason(content: Column) -> Column:
    return (
        F.when(F.length(content) == 0, "empty")
        .when(F.substring(content, 1, 2) == F.lit(ZIP_START), "damaged workbook")
        .otherwise("not a workbook")
    )


class WorkbookSink:
    """``foreachBatch`` sink that merges landed workbooks into the parts of the table they touch.

    Files that can't be decoded are written to ``<table_root>-errors`` with the
    reason and the run that met them, one folder per batch, so a replayed batch
    repeats none.
    """

    def __init__(self, table_root: str, initial: DataFrame | None = None, run_id: str | None = None):
        self.table_root = table_root
        self.initial = initial
        self.run_id = run_id or uuid.uuid4().hex

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, errors, decoded = file_rows(batch)
        latest = merge.dedupe_batch(rows, KEY, ORDER).persist()
        try:
            initial = self.initial if self.initial is not None else batch.sparkSession.createDataFrame([], TICKET_SCHEMA)
            skipped = batch.join(errors.select(F.col("file").alias("path")), "path", "left_semi")
            report = skipped.select("path", "modification_time", "length", error_reason(F.col("content")).alias("reason"), F.lit(self.run_id).alias("run_id"))
            report.write.mode("overwrite").parquet(f"{errors_path(self.table_root)}/batch={batch_id:012d}")
            keyed.merge_batch(latest, self.table_root, batch_id, _with_order(initial), merge_by_file_order)
        finally:
            latest.unpersist()
            decoded.unpersist()


def errors_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}-{ERRORS}"


def read_errors(spark: SparkSession, table_root: str) -> DataFrame:
    """Landed files that could not be decoded, over all runs."""
    return spark.read.parquet(errors_path(table_root)).drop("batch")


def stream_workbooks(
    files: DataFrame, table_root: str, checkpoint: str, initial: DataFrame | None = None, available_now: bool = False
):
    """Start loading landed workbooks; returns the ``StreamingQuery``."""
    writer = files.writeStream.foreachBatch(WorkbookSink(table_root, initial)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table_version(spark: SparkSession, table_root: str, initial: DataFrame | None = None) -> DataFrame:
    """The ticket table as last committed (``initial`` if nothing is)."""
    return read_ticket_table(spark, table_root, initial)
