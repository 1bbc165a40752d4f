"""Monitoring streams against SQL and row-by-row versions, in one batch and in several."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import assert_same_rows, data_root, duck, rows_of_spark
from ticketlake.operators.clean import clean_messages
from ticketlake.plans import monitoring as M
from ticketlake.schema import BUSINESS_NAMES, KEY, TICKET_SCHEMA
from ticketlake.sources.tables import read_table, work_path
from ticketlake.streaming import monitoring
from ticketlake.streaming.clock import run_to_the_end


def test_alerts_match_sql(spark, sf001):
    assert_same_rows(M.sla_timer_alerts_job(spark, sf001), duck(sf001), M.SLA_TIMER_ALERTS_SQL)


def test_alerts_do_not_depend_on_batches(spark, sf001):
    root = work_path(spark, "alert-batches")
    for third in range(3):
        read_table(spark, sf001, "tickets").where(f"pmod(hash({KEY}), 3) = {third}").coalesce(1).write.parquet(f"{root}/in{third}")
    alerts = monitoring.sla_alerts(monitoring.stream_ticket_events(spark, f"{root}/in*", 1), f"{root}/clock", delay="1500 days")
    run_to_the_end(spark, f"{root}/clock", lambda: monitoring.append_to(alerts, f"{root}/out", f"{root}/checkpoint"))
    assert_same_rows(spark.read.parquet(f"{root}/out"), duck(sf001), M.SLA_TIMER_ALERTS_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bursts_equal_a_walk_through_each_site(spark, which):
    data_dir = os.path.join(data_root(), which)
    sites = defaultdict(list)
    for row in clean_messages(read_table(spark, data_dir, "ticket_messages"), keep=("msg_offset", "msg_time")).collect():
        if None in (row.numero_ticket, row.client, row.site_client, row.date_creation) or (row.type_ticket or "").strip().upper() != "INCIDENT":
            continue
        if dt.timedelta(0) <= row.msg_time - row.date_creation <= dt.timedelta(days=90):
            sites[row.client, row.site_client].append((row.date_creation, row.numero_ticket))
    want = []
    for site, rows in sites.items():
        burst = []
        for created, ticket in [*sorted(rows), (dt.datetime.max, "")]:
            if burst and created - burst[-1][0] > dt.timedelta(hours=72):
                tickets = {number for _, number in burst}
                want += [(*site, burst[0][0], burst[-1][0], len(tickets))] if len(tickets) > 1 else []
                burst = []
            burst.append((created, ticket))
    assert rows_of_spark(M.incident_bursts_job(spark, data_dir)) == sorted(want) != []


def test_a_gap_of_exactly_three_days_joins(spark):
    start = dt.datetime(2024, 1, 1)
    gaps = {"exact": dt.timedelta(hours=72), "over": dt.timedelta(hours=72, microseconds=1)}
    rows = [(f"{site}{k}", "c", site, start + k * gap, True) for site, gap in gaps.items() for k in range(2)]
    root = work_path(spark, "gap")
    schema = f"{KEY} string, client string, site_client string, date_creation timestamp_ntz, in_time boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/in")
    bursts = monitoring.incident_bursts(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/clock")
    run_to_the_end(spark, f"{root}/clock", lambda: monitoring.append_to(bursts, f"{root}/out", f"{root}/checkpoint"))
    assert [(row.site_client, row.tickets) for row in spark.read.parquet(f"{root}/out").collect()] == [("exact", 2)]


def test_values_are_compared_by_type(spark):
    # Made-up edits: a number as text, a date in another notation, a value that is no number, and an edit without answer.
    changes = [(1, KEY, "T", "duree_gel_mn", " 12 "), (1, KEY, "T", "date_cloture", "2024-01-01T10:00:00"), (1, KEY, "T", "gtr_respectee", "n/a"), (1, KEY, "T", "rsp", None), (1, KEY, "T", "client", "B"), (2, KEY, "U", "client", "B")]
    changes = spark.createDataFrame(changes, f"edit_id long, x string, {KEY} string, field string, new_value string")
    answer = spark.createDataFrame([], TICKET_SCHEMA).select(F.struct(*BUSINESS_NAMES).alias("answer")).schema["answer"].dataType
    rows = [(1, offset, {"duree_gel_mn": 12, "date_cloture": dt.datetime(2024, 1, 1, 10), "client": client}) for offset, client in ((5, "B"), (9, "C"))]
    answered = spark.createDataFrame(rows, T.StructType().add("edit_id", "long").add("msg_offset", "long").add("answer", T.StructType([T.StructField(f.name, f.dataType) for f in answer])))
    got = {(row.edit_id, row.field): (row.outcome, row.msg_offset) for row in monitoring.confirmations(changes, answered).collect()}
    assert got == {(1, "duree_gel_mn"): ("confirmed", 5), (1, "date_cloture"): ("confirmed", 5), (1, "gtr_respectee"): ("contradicted", 5), (1, "rsp"): ("confirmed", 5), (1, "client"): ("confirmed", 5), (2, "client"): ("unanswered", None)}
