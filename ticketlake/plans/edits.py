"""Reviewed-edit jobs over the edit log, the reviewer calls and the ticket table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import edits as E
from ticketlake.operators.clean import clean_messages
from ticketlake.sources.tables import read_table, spread, stored, work_path

log = logging.getLogger(__name__)

DECISION_SCHEMA = "edit_id long, decision string, decided_at timestamp_ntz, reviewer string"


def _edits(spark, data_dir):
    return read_table(spark, data_dir, "ticket_edits")


def edit_field_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.edit_changes(_edits(spark, data_dir)).select(
        "edit_id", "utilisateur", "numero_ticket", "field", "old_value", "new_value"
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _report(rows: DataFrame, by: str, what: str) -> None:
    counts = {row[0]: row[1] for row in rows.groupBy(by).count().collect()}
    log.info("%s: %s", what, counts or "none")


def queue_edits(edits: DataFrame, path: str) -> DataFrame:
    """Route submissions, store the review queue under ``path`` and report the counts.

    ``<path>/queue`` holds the queued edits with both row images and status
    PENDING.
    """
    routes = E.route_edits(edits)
    E.review_queue(edits).write.parquet(f"{path}/queue")
    _report(routes, "route", "edits by route")
    return routes


def submit_edits(tickets: DataFrame, edits: DataFrame, path: str) -> DataFrame:
    """Apply administrators' edits; queue the others and store failures under ``path``."""
    queue_edits(edits, path)
    changes = _written(E.edit_changes(edits), f"{path}/changes")
    no_calls = edits.sparkSession.createDataFrame([], DECISION_SCHEMA)
    _report(_written(E.edit_failures(changes, no_calls), f"{path}/failures"), "reason", "failed edits")
    return E.apply_admin_edits(tickets, changes)


def review_edits(tickets: DataFrame, edits: DataFrame, decisions: DataFrame, path: str) -> DataFrame:
    """Replay edits and reviewer calls; store final statuses, failures and tickets under ``path``."""
    changes = _written(E.edit_changes(edits), f"{path}/changes")
    E.review_statuses(changes, decisions).select("edit_id", "status").write.parquet(f"{path}/statuses")
    _report(_written(E.edit_failures(changes, decisions), f"{path}/failures"), "reason", "failed edits and approvals")
    return _written(E.review_replay(tickets, changes, decisions), f"{path}/tickets")


def edit_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_edits(_edits(spark, data_dir), work_path(spark, "edit-queue"))


def pending_review_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edits = _edits(spark, data_dir)
    return E.pending_changes(edits, E.route_edits(edits))


def edit_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return submit_edits(read_table(spark, data_dir, "tickets"), _edits(spark, data_dir), work_path(spark, "edit-submission"))


def edit_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = read_table(spark, data_dir, "edit_decisions")
    return review_edits(read_table(spark, data_dir, "tickets"), _edits(spark, data_dir), decisions, work_path(spark, "edit-review"))


def edit_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed corrections and approvals of the second review grid."""
    return E.edit_failures(read_table(spark, data_dir, "correction_edits"), read_table(spark, data_dir, "correction_calls"))


def edit_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every user's edits ended."""
    return E.edit_activity(_edits(spark, data_dir), read_table(spark, data_dir, "edit_decisions"))


def edit_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.review_statuses(_edits(spark, data_dir), read_table(spark, data_dir, "edit_decisions")).select(
        "edit_id", "status"
    )


def ticket_history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ticket table from messages, edits and reviewer calls, and store it with the final statuses."""
    path = work_path(spark, "ticket-history")
    edits, decisions = _written(E.edit_changes(_edits(spark, data_dir)), f"{path}/changes"), read_table(spark, data_dir, "edit_decisions")
    cleaned = clean_messages(spread(read_table(spark, data_dir, "ticket_messages")), keep=("msg_offset", "msg_time"))
    messages = stored(cleaned, "cleaned-messages")
    E.review_statuses(edits, decisions).select("edit_id", "status").write.parquet(f"{path}/statuses")
    return _written(E.history_replay(read_table(spark, data_dir, "tickets"), messages, edits, decisions), f"{path}/tickets")
