"""Monitoring streams over the standard tables, run until their sources are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.edits import edit_changes
from ticketlake.sources.tables import read_table, table_path, work_path
from ticketlake.streaming import monitoring
from ticketlake.streaming.clock import run_to_the_end
from ticketlake.streaming.messages import stream_messages


def sla_timer_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking tickets that were not restored within the time limit."""
    root = work_path(spark, "sla-alerts")
    events = monitoring.stream_ticket_events(spark, table_path(data_dir, "tickets") + "*")
    alerts = monitoring.sla_alerts(events, f"{root}/clock")
    run_to_the_end(spark, f"{root}/clock", lambda: monitoring.append_to(alerts, f"{root}/alerts", f"{root}/checkpoint"))
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def incident_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of incidents at a site; messages set aside as late or early are stored beside them."""
    root = work_path(spark, "incident-bursts")
    incidents = monitoring.incident_messages(stream_messages(spark, path=table_path(data_dir, "ticket_messages") + "*"))
    aside = monitoring.append_to(incidents.where("NOT in_time"), f"{root}/set-aside", f"{root}/set-aside-checkpoint")
    bursts = monitoring.incident_bursts(incidents, f"{root}/clock")
    run_to_the_end(spark, f"{root}/clock", lambda: monitoring.append_to(bursts, f"{root}/bursts", f"{root}/checkpoint"))
    aside.awaitTermination()
    return spark.read.schema(bursts.schema).parquet(f"{root}/bursts")


def edits_confirmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the source system said about each edited value."""
    root = work_path(spark, "confirmations")
    edits = read_table(spark, data_dir, "ticket_edits")
    submitted = spark.readStream.schema(edits.schema).parquet(table_path(data_dir, "ticket_edits") + "*")
    answers = monitoring.answers(submitted, stream_messages(spark, path=table_path(data_dir, "ticket_messages") + "*"))
    monitoring.append_to(answers, f"{root}/answers", f"{root}/checkpoint").awaitTermination()
    return monitoring.confirmations(edit_changes(edits), spark.read.schema(answers.schema).parquet(f"{root}/answers"))


# --- Reference SQL --------------------------------------------------------

SLA_TIMER_ALERTS_SQL = """
SELECT numero_ticket, client, site_client, date_creation AS opened_at, date_creation + INTERVAL 240 MINUTE AS alert_at
FROM tickets
WHERE criticite = 'Bloquant' AND date_creation IS NOT NULL
  AND coalesce(coalesce(date_retablissement, date_cloture) > date_creation + INTERVAL 240 MINUTE, true)
"""
