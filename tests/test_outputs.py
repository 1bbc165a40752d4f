"""What jobs write besides their result, and laws of the history, loss and flat-schema jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of_spark
from ticketlake.operators import clean
from ticketlake.plans import edits
from ticketlake.schema import KEY
from ticketlake.sources.export import export_filtered
from ticketlake.sources.tables import read_table, work_path


def test_extract_files_hold_exactly_the_rows(spark, sf001):
    # Made-up texts with spaces, quotes and line breaks, as spreadsheets must read them.
    odd = F.when(F.col("etat").isNotNull(), F.concat(F.lit(' say "'), F.col("etat"), F.lit('", \n'))).alias("etat")
    rows = clean.raw_data(read_table(spark, sf001, "tickets"), None, [2024, 2025], None).filter("client IS NOT NULL")
    rows = rows.select(KEY, odd, "client", "year_cloture")
    path = work_path(spark, "extracts")
    export_filtered(rows, path, rows_per_file=40)
    read = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).select(KEY, "etat", "client", "year_cloture")
    assert rows_of_spark(read) == rows_of_spark(rows.withColumn("year_cloture", F.col("year_cloture").cast("string")))
    folders = rows.select("client", "year_cloture").distinct().count()
    files = read.select(F.input_file_name()).distinct().count()
    assert folders <= files < folders + rows.count() / 10


def test_queue_and_statuses_are_stored(spark, sf001):
    path = work_path(spark, "edits")
    submitted, decisions = read_table(spark, sf001, "ticket_edits"), read_table(spark, sf001, "edit_decisions")
    routes = edits.queue_edits(submitted, path)
    queue = spark.read.parquet(f"{path}/queue")
    assert queue.count() == routes.filter("route = 'queued'").count() and {"old_row", "new_row", "status"} <= set(queue.columns)
    tickets = edits.review_edits(read_table(spark, sf001, "tickets"), submitted, decisions, f"{path}/review")
    assert os.path.basename(tickets.inputFiles()[0]).startswith("part-")
    assert rows_of_spark(spark.read.parquet(f"{path}/review/statuses")) == rows_of_spark(edits.edit_statuses_job(spark, sf001))
    ends = edits.edit_activity_job(spark, sf001)
    parts = [c for c in ends.columns if c not in ("utilisateur", "submissions")]
    assert ends.filter(F.col("submissions") != sum(F.col(c) for c in parts)).count() == 0
    assert ends.agg(F.sum("submissions")).first()[0] == submitted.count()
