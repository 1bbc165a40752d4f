"""Edge cases of the cleaning, classification, merge and edit rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ticketlake.functions.policy import sla_status
from ticketlake.operators import clean, reports
from ticketlake.schema import TICKET_NAMES, TICKET_SCHEMA


def _ticket(**values):
    row = {n: None for n in TICKET_NAMES}
    row.update(values)
    return row


def test_closed_states(spark):
    df = spark.createDataFrame([(" Clos ",), ("clos",), (None,), ("Clos pour tableaux de bord",)], "etat string")
    assert [r[0] for r in clean.filter_closed(df).collect()] == [" Clos ", "Clos pour tableaux de bord"]


def test_measure_casts(spark):
    df = spark.createDataFrame([("12.0", "240.5"), ("Oui", "241.5"), ("n/a", "abc"), ("NaN", "240,5")], "w string, d string")
    got = df.select(clean.truncated_int(F.col("w")), clean.rounded_int(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(12, 240), (None, 242), (None, None), (None, None)]


def test_sla_flag_and_timestamps(spark):
    df = spark.createDataFrame([("Oui",), ("Non",), (None,), ("2",), ("peut-être",)], "f string")
    assert [r[0] for r in df.select(clean.encode_sla_flag(F.col("f"))).collect()] == [1, 0, 0, 2, None]
    ts = spark.createDataFrame([("2024-03-05T14:00:00",), ("2024-03-05 14:00:00.25",), ("05/03/2024 14:00",),
                                ("2024-02-30 10:00:00",)], "t string")
    got = [r[0] for r in ts.select(clean.parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 5, 14), dt.datetime(2024, 3, 5, 14, 0, 0, 250000), None, None]


def test_sla_status_rules(spark):
    rows = [("Bloquant", 240, None), ("Bloquant", 241, None), ("Bloquant", 241, "CLIENTS"),
            ("Bloquant", None, None), ("bloquant", 500, None), ("Bloquant", 241, "CLIENTS ")]
    df = spark.createDataFrame(rows, "s string, d int, f string")
    got = [r[0] for r in df.select(sla_status(F.col("s"), F.col("d"), F.col("f"))).collect()]
    assert got == ["OK", "NOK", "OK", "OK", "OK", "NOK"]


def test_grid_for_year_without_tickets(spark):
    t = spark.createDataFrame(
        [_ticket(numero_ticket="TK1", client="A", year_cloture=2024, date_cloture=dt.datetime(2024, 1, 5),
                 type_ticket=" incident ")],
        TICKET_SCHEMA,
    )
    rows = reports.monthly_incidents(t, None, [2024, 2030], ["T1"]).collect()
    assert len(rows) == 6
    assert {(r["year"], r["month"], r["n"]) for r in rows if r["n"]} == {(2024, 1, 1)}
    one = reports.monthly_incidents(t, "nobody", [2024], ["T1"]).collect()
    assert [(r["client"], r["n"]) for r in one] == [("nobody", 0)] * 3


def _edit(i, role, old, new, at):
    return (i, at, "u", role, json.dumps(old), json.dumps(new))
