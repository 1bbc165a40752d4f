"""Structured Streaming: reporting mailbox -> archived attachments -> row messages.

Each mail is processed once: the stream source records processed files in
the checkpoint.  Per micro-batch, workbook attachments are extracted, their
original bytes archived under their archive keys, their first sheets decoded
and every ticket row emitted as a JSON row message carrying ``source_file``,
``minio_archive_path`` (the archive key) and ``ingestion_timestamp``.
Attachments that cannot be decoded are recorded with the reason.  Every
output of batch ``b`` goes to a folder named after ``b`` and is overwritten on
a replay, so a replayed batch leaves the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.operators.sheets import grid_fields
from ticketlake.sources import mail, workbook
from ticketlake.sources.messages import rows_to_messages

MAIL_SCHEMA = T.StructType(
    [
        T.StructField("mail_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("mailbox", T.StringType(), False),
        T.StructField("raw", T.BinaryType(), False),
    ]
)


def stream_mails(spark: SparkSession, path: str) -> DataFrame:
    """Raw mails landing as Parquet files of (mail_id, received_at, mailbox, raw)."""
    return spark.readStream.schema(MAIL_SCHEMA).parquet(path)


def mail_messages(mails: DataFrame, archive_path: str, at: dt.datetime | None = None, archive_mode: str = "append"):
    """(row messages, skipped attachments) of a batch of mails; archives the attachments."""
    stamp = F.lit(str(at or dt.datetime.now())).cast("timestamp_ntz")
    attachments = mail.mail_attachments(mails).persist()
    archived = mail.archive_raw(attachments, archive_path, at=stamp, mode=archive_mode)
    files = archived.withColumn("file", F.concat_ws("/", F.col("mail_id").cast("string"), F.col("part_pos").cast("string")))
    decoded = workbook.workbook_rows(files.select(F.col("file").alias("path"), "content")).persist()
    meta = files.select("file", "mail_id", "part_pos", "file_name", "archive_key")
    rows = grid_fields(workbook.grid(decoded)).join(meta, "file")
    messages = rows_to_messages(rows, source_file=F.col("file_name"), archive_path=F.col("archive_key"), at=stamp)
    skipped = workbook.decode_errors(decoded).join(meta, "file").select("mail_id", "file_name", "archive_key", "error")
    return messages.select("mail_id", "file_name", "row_idx", "value"), skipped, [attachments, decoded]


class MailSink:
    """``foreachBatch`` sink writing messages, skipped attachments and archives per batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        archive = f"{self.root}/archive/batch={batch_id:012d}"
        messages, skipped, cached = mail_messages(batch, archive, archive_mode="overwrite")
        try:
            skipped.write.mode("overwrite").parquet(f"{self.root}/skipped/batch={batch_id:012d}")
            messages.write.mode("overwrite").parquet(f"{self.root}/messages/batch={batch_id:012d}")
        finally:
            for df in cached:
                df.unpersist()


def stream_mail_messages(mails: DataFrame, root: str, checkpoint: str, available_now: bool = False):
    """Start the mailbox stream; returns the ``StreamingQuery``."""
    writer = mails.writeStream.foreachBatch(MailSink(root)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
