"""Plain-Python versions of the message and edit rules, row by row, for tests.

They follow the documented behaviour literally (one message or one event at a
time), so the Spark operators can be compared with them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from ticketlake.schema import DURATION_COLUMNS, INT_COLUMNS, TICKET_NAMES, TIMESTAMP_COLUMNS, TRUNCATED_INT_COLUMNS

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$")


# Titles found in messages and sheets, and the ticket column or field that each one names.
TITLES = {
    "Acces Last Mile": "acces_last_mile",
    "Action de résolution": "action_resolution",
    "CRITICITÉ": "criticite",
    "Catég": "categ",
    "Cause Retard GTR": "cause_retard_gtr",
    "Client": "client",
    "Client_1": "client_1",
    "Commentaire": "commentaire",
    "Commentaire interne": "commentaire_interne",
    "Criticite": "criticite",
    "Criticité": "criticite",
    "DMS": "dms",
    "Date Cloture": "date_cloture",
    "Date clôture": "date_cloture",
    "Date création": "date_creation",
    "Date de clôture": "date_cloture",
    "Date début ticket": "date_debut_ticket",
    "Date rétablissement": "date_retablissement",
    "Description": "description",
    "Durée de rétablissement (mn)": "duree_retablissement_mn",
    "Durée de traitement (mn) GLOBAL": "duree_traitement_mn_global",
    "Durée de traitement (mn) OCEANE": "duree_traitement_mn_oceane",
    "Durée gel (mn)": "duree_gel_mn",
    "Détail Service": "detail_service",
    "Détail problème": "detail_probleme",
    "Engagement": "engagement",
    "Etat": "etat",
    "Etat ": "etat",
    "Famille de probleme": "famille_probleme",
    "Famille de problème": "famille_probleme",
    "Famille problème": "famille_probleme",
    "GTR respectee": "gtr_respectee",
    "GTR respectée": "gtr_respectee",
    "GTR respectée ?": "gtr_respectee",
    "ID": "id",
    "ID ticket": "numero_ticket",
    "Niveau Résolution": "niveau_resolution",
    "No ticket": "numero_ticket",
    "Notes ticket": "numero_ticket",
    "Numéro ticket": "numero_ticket",
    "N° Ticket": "numero_ticket",
    "N° ticket": "numero_ticket",
    "N°ticket": "numero_ticket",
    "RSP": "rsp",
    "Service": "service",
    "Site Client": "site_client",
    "Site client corresp. local 2": "site_client_corresp_local_2",
    "Technologie": "technumerologie",
    "Type Ticket": "type_ticket",
    "Type de ticket": "type_ticket",
    "Type produit": "type_produit",
    "Type ticket": "type_ticket",
    "Unnamed: 35": "unnamed_35",
    "Week Cloture": "week_cloture",
    "Week Creation": "week_creation",
    "Year Cloture": "year_cloture",
    "Year Creation": "year_creation",
    "ingestion_timestamp": "ingestion_timestamp",
    "minio_archive_path": "minio_archive_path",
    "source_file": "source_file",
    "État": "etat",
}


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def payload(value):
    """Canonical field -> text, or None when the value is not a JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        out[TITLES[k]] = text_of(v)
    return out


def ts(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def number(text):
    if text is None:
        return None
    return float(text) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII) else None


def clean(value):
    """Typed closed ticket record of one message, or None when it is dropped."""
    f = payload(value)
    if f is None:
        return None
    etat = f.get("etat")
    if etat is None or etat.strip(" ") not in ("Clos", "Clos pour tableaux de bord"):
        return None
    row = {}
    for c in TICKET_NAMES:
        v = f.get(c)
        if c in TIMESTAMP_COLUMNS and c != "ingestion_timestamp":
            v = ts(v)
        elif c in TRUNCATED_INT_COLUMNS:
            x = number(v)
            v = int(x) if x is not None and abs(x) < 2**31 else None
        elif c in DURATION_COLUMNS:
            x = number(v)
            v = int(round(x)) if x is not None and abs(x) < 2**31 else None
        row[c] = v
    row["ingestion_timestamp"] = None
    return row


# --- Edits ------------------------------------------------------------------


def images(edit):
    return json.loads(edit["old_row"]), json.loads(edit["new_row"])


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def changes(edit):
    old, new = images(edit)
    out = {}
    for k, v in new.items():
        if k.startswith("__") or k not in old:
            continue
        a, b = json_text(old[k]), json_text(v)
        if a != b:
            out[k] = b
    return out


def cast(col, text):
    if text is None:
        return True, None
    if col in INT_COLUMNS:
        if re.match(r"^\s*-?\d+\s*$", text) and abs(int(text)) < 2**31:
            return True, int(text)
        return False, None
    if col in TIMESTAMP_COLUMNS:
        v = ts(text)
        return (v is not None), v
    return True, text


def edit_fails(edit):
    ch = changes(edit)
    if "numero_ticket" in ch:
        return True
    return any(not cast(c, v)[0] for c, v in ch.items() if c in TICKET_NAMES)


def target(edit):
    old, _ = images(edit)
    t = old.get("numero_ticket")
    return json_text(t) if t is not None else None


def apply_edit(table, edit):
    """Patch ``table`` (dict ticket -> row) with one edit; returns False on failure."""
    if edit_fails(edit):
        return False
    t = target(edit)
    if t is None or t not in table:
        return True
    for c, v in changes(edit).items():
        if c in TICKET_NAMES:
            table[t][c] = cast(c, v)[1]
    return True


def approvable(edit):
    ch = changes(edit)
    t = target(edit)
    return bool(t) and any(c in TICKET_NAMES for c in ch) and not edit_fails(edit)


def replay(tickets, edits, decisions, messages=()):
    """Sequential replay; returns (table, statuses of queued edits)."""
    table = {r["numero_ticket"]: dict(r) for r in tickets}
    by_id = {e["edit_id"]: e for e in edits}
    queued = {e["edit_id"] for e in edits if changes(e) and e["role"] != "admin"}
    status = {i: "PENDING" for i in queued}
    events = []
    for m in messages:
        events.append(((m["msg_time"], 0, m["msg_offset"]), "msg", m))
    for e in edits:
        if e["role"] == "admin" and changes(e):
            events.append(((e["submitted_at"], 1, e["edit_id"]), "admin", e))
    seen = set()
    for d in decisions:
        k = (d["edit_id"], d["decision"], d["decided_at"], d["reviewer"])
        if k in seen:
            continue
        seen.add(k)
        events.append(((d["decided_at"], 2, d["edit_id"], d["reviewer"] or "", d["decision"]), "call", d))
    events.sort(key=lambda x: x[0])
    for _, kind, ev in events:
        if kind == "msg":
            row = ev["row"]
            table[row["numero_ticket"]] = dict(row)
        elif kind == "admin":
            apply_edit(table, ev)
        else:
            i = ev["edit_id"]
            if status.get(i) != "PENDING":
                continue
            if ev["decision"] == "reject":
                status[i] = "rejected"
            elif ev["decision"] == "approve" and approvable(by_id[i]):
                apply_edit(table, by_id[i])
                status[i] = "approved"
    return table, status


# --- Sheet grids ---------------------------------------------------------------


def grid_rows(rows):
    """file -> sorted [(row_idx, cells)] with repeated (file, row_idx) copies once."""
    files = {}
    for r in rows:
        files.setdefault(r["file"], {})[r["row_idx"]] = list(r["cells"])
    return {f: sorted(d.items()) for f, d in files.items()}


def non_empty(cells):
    return any(c is not None and c != "" for c in cells)


def is_zero(text):
    try:
        return float(text.replace("_", "#")) == 0
    except ValueError:
        return False


def grid_fields(rows):
    out = []
    for f, grid in grid_rows(rows).items():
        head = next(((i, c) for i, c in grid if any(x is not None and ("ticket" in x.lower() or "etat" in x.lower()) for x in c)), None)
        if head is None:
            continue
        hidx, hcells = head
        cols, seen = [], {}
        for pos, name in enumerate(hcells):
            if name is None or name.strip(" ") == "":
                continue
            name = name.strip(" ")
            n = seen.get(name, 0)
            seen[name] = n + 1
            cols.append((f"{name}_{n}" if n else name, pos))
        key = next((p for nm, p in cols if "ticket" in nm.lower()), None)
        for i, cells in grid:
            if i <= hidx or not non_empty(cells):
                continue
            if key is not None:
                v = cells[key] if key < len(cells) else None
                if v is None or v == "" or is_zero(v):
                    continue
            out.append((f, i, {nm: (cells[p] if p < len(cells) else None) for nm, p in cols}))
    return out


def legacy_value(col, text):
    if col == "gtr_respectee":
        if text is None:
            return 0
        if text == "Oui":
            return 1
        if text == "Non":
            return 0
        return int(text) if re.fullmatch(r"\s*[-+]?\d+\s*", text) and abs(int(text)) < 2**31 else None
    if text is None:
        return None
    if col in TIMESTAMP_COLUMNS:
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if col in TRUNCATED_INT_COLUMNS:
        x = number(text)
        return int(x) if x is not None and abs(x) < 2**31 else None
    if col in DURATION_COLUMNS:
        x = number(text)
        return int(round(x)) if x is not None and abs(x) < 2**31 else None
    return text


def legacy_rows(rows, titles):
    """(file, ticket) -> typed business row, as read from fixed-layout sheets."""
    from ticketlake.schema import BUSINESS_NAMES

    out = {}
    for f, grid in grid_rows(rows).items():
        head = dict(grid).get(3)
        if head is None:
            continue
        pos = {}
        for p, c in enumerate(head):
            if c in titles and titles[c] not in pos:
                pos[titles[c]] = p
        if "numero_ticket" not in pos:
            continue
        for i, cells in grid:
            if i <= 3 or not non_empty(cells):
                continue
            row = {c: (cells[pos[c]] if c in pos and pos[c] < len(cells) else None) for c in BUSINESS_NAMES}
            if "etat" in pos and (row["etat"] is None or row["etat"].strip() != "Clos"):
                continue
            t = row["numero_ticket"]
            if t is None or t.strip() == "":
                continue
            prev = out.get((f, t))
            if prev is None or i > prev[0]:
                out[(f, t)] = (i, row)
    return {k: {c: legacy_value(c, v) for c, v in r.items()} for k, (_, r) in out.items()}
