"""Message cleaning, merges, the streaming upsert and reviewed edits against row-by-row Python."""

from __future__ import annotations

import os
import tempfile

import pytest

import brute
from helpers import data_root, rows_of_spark
from ticketlake.operators import clean
from ticketlake.plans import edits as PE
from ticketlake.schema import TICKET_NAMES
from ticketlake.sources.tables import read_table

SETS = ["sf0.01", "odd"]
NO_STAMP = [c for c in TICKET_NAMES if c != "ingestion_timestamp"]


def _dir(which):
    return os.path.join(data_root(), which)


def _rows(spark, d, name):
    return [r.asDict() for r in read_table(spark, d, name).collect()]


def _table_rows(table: dict, cols=NO_STAMP):
    from helpers import _key, _norm

    return sorted((tuple(_norm(r[c]) for c in cols) for r in table.values()), key=_key)


def _cleaned(spark, d):
    out = []
    for m in _rows(spark, d, "ticket_messages"):
        row = brute.clean(m["value"])
        if row is not None:
            out.append({"msg_offset": m["msg_offset"], "msg_time": m["msg_time"], "row": row})
    return out


def _upserted(spark, d):
    table = {r["numero_ticket"]: r for r in _rows(spark, d, "tickets")}
    latest = {}
    for m in _cleaned(spark, d):
        t = m["row"]["numero_ticket"]
        if t is not None and (t not in latest or m["msg_offset"] > latest[t]["msg_offset"]):
            latest[t] = m
    for t, m in latest.items():
        table[t] = m["row"]
    return table


@pytest.mark.parametrize("which", SETS)
def test_edit_field_changes(spark, which):
    d = _dir(which)
    want = []
    for e in _rows(spark, d, "ticket_edits"):
        for k, v in brute.changes(e).items():
            old, _ = brute.images(e)
            want.append((e["edit_id"], k, brute.json_text(old[k]), v, brute.target(e)))
    got = [(r["edit_id"], r["field"], r["old_value"], r["new_value"], r["numero_ticket"])
           for r in PE.edit_field_changes_job(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", SETS)
def test_edit_submission(spark, which):
    d = _dir(which)
    table = {r["numero_ticket"]: r for r in _rows(spark, d, "tickets")}
    for e in sorted(_rows(spark, d, "ticket_edits"), key=lambda e: e["edit_id"]):
        if e["role"] == "admin" and brute.changes(e):
            brute.apply_edit(table, e)
    got = rows_of_spark(PE.edit_submission_job(spark, d).select(*TICKET_NAMES))
    assert got == _table_rows(table, TICKET_NAMES)


@pytest.mark.parametrize("which", SETS)
def test_edit_review_and_statuses(spark, which):
    d = _dir(which)
    table, status = brute.replay(_rows(spark, d, "tickets"), _rows(spark, d, "ticket_edits"),
                                 _rows(spark, d, "edit_decisions"))
    got = rows_of_spark(PE.edit_review_job(spark, d).select(*TICKET_NAMES))
    assert got == _table_rows(table, TICKET_NAMES)
    got_status = dict((r["edit_id"], r["status"]) for r in PE.edit_statuses_job(spark, d).collect())
    assert got_status == status


@pytest.mark.parametrize("which", SETS)
def test_history_replay(spark, which):
    d = _dir(which)
    msgs = [m for m in _cleaned(spark, d) if m["row"]["numero_ticket"] is not None]
    table, _ = brute.replay(_rows(spark, d, "tickets"), _rows(spark, d, "ticket_edits"),
                            _rows(spark, d, "edit_decisions"), msgs)
    got = rows_of_spark(PE.ticket_history_replay_job(spark, d).select(*NO_STAMP))
    assert got == _table_rows(table)


def test_broken_payloads_give_no_fields(spark):
    # Made-up broken message bodies.
    bodies = ["{bad", "[1]", "", None, "null", '{"Etat": "Clos", "N° ticket": "TK1", "Notes ticket": "x"}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_offset long, value string")
    rows = clean.payload_fields(df).collect()
    assert {r["msg_offset"] for r in rows} == {5}
    assert {(r["field"], r["value"]) for r in rows} == {("etat", "Clos"), ("numero_ticket", "x")}
