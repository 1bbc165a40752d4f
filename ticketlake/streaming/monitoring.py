"""Structured Streaming: alerts, bursts and confirmations while tickets come in.

All state has an end in event time, so it is dropped by watermark: an opened
ticket after its time limit, a burst once no message may join it, an edit and a
message once they can't match any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.policy import DEFAULT_POLICY, Policy, is_incident
from ticketlake.operators.clean import clean_messages
from ticketlake.operators.edits import castable, parse_edits, typed_value
from ticketlake.schema import BUSINESS_NAMES, KEY, TICKET_SCHEMA
from ticketlake.streaming.clock import AT, event_time, with_clock

OPENED, RESTORED = "opened", "restored"


def append_to(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream's rows to Parquet files, each exactly once, until the sources are read."""
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


# --- Time limits -----------------------------------------------------------


def stream_ticket_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Openings and restorations of the tickets in a folder of Parquet files, as a stream.

    A ticket is restored at its restoration date, or else at its closing date.
    One restored before it was opened counts as restored at once.  Tickets
    without a number or a creation date are left out.
    """
    reader = spark.readStream.schema(TICKET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tickets = reader.parquet(path).dropna(subset=[KEY, "date_creation"])
    restored = F.greatest(F.coalesce("date_retablissement", "date_cloture"), "date_creation")
    restored = F.when(F.coalesce("date_retablissement", "date_cloture").isNotNull(), restored)
    events = F.array(*(F.struct(F.lit(kind).alias("kind"), at.alias("at")) for kind, at in ((OPENED, F.col("date_creation")), (RESTORED, restored))))
    told = tickets.select(KEY, "client", "site_client", "criticite", F.inline(events)).where("at IS NOT NULL")
    return told.withColumn(AT, event_time(F.col("at")))


def sla_alerts(events: DataFrame, clock: str, policy: Policy = DEFAULT_POLICY, delay: str = "0 seconds") -> DataFrame:
    """One alert per blocking ticket that isn't restored within the time limit, raised when the limit passes.

    Each opening waits for its restoration in an outer join.  When the watermark
    passes the limit, an opening without one leaves the join as an alert.
    ``delay`` is how late events may come.
    """
    # Ticks get a number, or the join would drop them before they move its watermark.
    timed = with_clock(events, clock, delay).fillna("", [KEY])
    limit = F.expr(f"INTERVAL '{policy.sla_limit_minutes}' MINUTE")
    tick = F.col("kind").isNull()
    opened = timed.where(tick | ((F.col("kind") == OPENED) & (F.col("criticite") == policy.blocking_severity)))
    opened = opened.select(KEY, "client", "site_client", F.col("at").alias("opened_at"), F.col(AT).alias("opened_time"))
    restored = timed.where(tick | (F.col("kind") == RESTORED)).select(F.col(KEY).alias("restored_ticket"), F.col(AT).alias("restored_time"))
    in_time = (F.col(KEY) == F.col("restored_ticket")) & (F.col("restored_time") >= F.col("opened_time")) & (F.col("restored_time") <= F.col("opened_time") + limit)
    waited = opened.join(restored, in_time, "left_outer")
    overdue = waited.where("restored_ticket IS NULL")
    return overdue.select(KEY, "client", "site_client", "opened_at", (F.col("opened_at") + limit).alias("alert_at"))


# --- Bursts ----------------------------------------------------------------

LATEST_DAYS = 90
GAP_HOURS = 72


def incident_messages(messages: DataFrame) -> DataFrame:
    """Incidents of known sites, with ``in_time``: whether the message came within 90 days of the ticket's creation."""
    rows = clean_messages(messages, keep=("msg_offset", "msg_time")).where(is_incident(F.col("type_ticket")))
    rows = rows.select("msg_offset", "msg_time", KEY, "client", "site_client", "date_creation").dropna(subset=[KEY, "client", "site_client", "date_creation"])
    latest = F.col("date_creation") + F.make_dt_interval(F.lit(LATEST_DAYS))
    return rows.withColumn("in_time", F.col("msg_time").between(F.col("date_creation"), latest))


def incident_bursts(incidents: DataFrame, clock: str) -> DataFrame:
    """Runs of incidents at a site with at most 72 hours from one to the next, once no message can join them.

    Only messages that came in time count.  Since none comes later than 90 days
    after its ticket's creation, the watermark stays that far behind.
    """
    told = incidents.where("in_time").withColumn(AT, event_time(F.col("date_creation")))
    session = F.session_window(AT, f"{GAP_HOURS} hours")
    sessions = with_clock(told, clock, f"{LATEST_DAYS} days").groupBy("client", "site_client", session)
    counted = sessions.agg(F.min("date_creation").alias("first_creation"), F.max("date_creation").alias("last_creation"), F.size(F.collect_set(KEY)).cast("long").alias("tickets"))
    return counted.where("tickets >= 2").select("client", "site_client", "first_creation", "last_creation", "tickets")


# --- Confirmations ---------------------------------------------------------


def answers(edits: DataFrame, messages: DataFrame, delay: str = "1 day") -> DataFrame:
    """Each edit with every message about its ticket within the 90 days after it.

    Both are streams: the edit log and raw row messages.  The slower one sets
    the watermark, so it doesn't matter which comes first.
    """
    submitted = parse_edits(edits).select("edit_id", F.try_element_at("old", F.lit(KEY)).alias(KEY), event_time(F.col("submitted_at")).alias("submitted_time"))
    told = clean_messages(messages, keep=("msg_offset", "msg_time"))
    told = told.select(F.col(KEY).alias("answered"), "msg_offset", F.struct(*BUSINESS_NAMES).alias("answer"), event_time(F.col("msg_time")).alias("answer_time"))
    latest = F.col("submitted_time") + F.expr(f"INTERVAL '{LATEST_DAYS}' DAY")
    match = (F.col(KEY) == F.col("answered")) & (F.col("answer_time") > F.col("submitted_time")) & (F.col("answer_time") <= latest)
    return submitted.withWatermark("submitted_time", delay).join(told.withWatermark("answer_time", delay), match).select("edit_id", "msg_offset", "answer")


def confirmations(changes: DataFrame, answered: DataFrame) -> DataFrame:
    """Whether the first answer to each edit confirms or contradicts its changes.

    ``changes`` are those of :func:`ticketlake.operators.edits.edit_changes`,
    ``answered`` the stored rows of :func:`answers`.
    """
    first = answered.groupBy("edit_id").agg(F.min("msg_offset").alias("msg_offset"), F.min_by("answer", "msg_offset").alias("answer"))
    told = changes.where(F.col("field").isin(BUSINESS_NAMES)).join(first, "edit_id", "left")

    def agrees(name: str) -> Column:
        same = castable(F.lit(name), F.col("new_value")) & typed_value(name, F.col("new_value")).eqNullSafe(F.col("answer")[name])
        return (F.col("field") == name) & same

    confirmed = F.exists(F.array(*map(agrees, BUSINESS_NAMES)), lambda x: x)
    outcome = F.when(F.col("msg_offset").isNull(), "unanswered").when(confirmed, "confirmed").otherwise("contradicted")
    return told.select("edit_id", "field", KEY, "new_value", outcome.alias("outcome"), "msg_offset")
