"""Cleaning, typing, classification and projection of ticket rows.

Row messages arrive as JSON objects keyed by sheet titles.  The chain
``normalize_keys -> decode_payload -> filter_closed -> parse_timestamps ->
cast_measures -> stamp_lineage`` turns them into ticket records with native
expressions only (no Python on the message path), so batch jobs and streaming
micro-batches share one Catalyst plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.functions.json_text import as_python_text, marked_fields
from ticketlake.functions.periods import extract_months, french_month_name
from ticketlake.functions.policy import DEFAULT_POLICY, Policy, responsibility, sla_status
from ticketlake.functions.text import canonical_key
from ticketlake.schema import (
    BUSINESS_NAMES,
    BUSINESS_TIMESTAMPS,
    DURATION_COLUMNS,
    KEY,
    SHEET_TITLES,
    TICKET_NAMES,
    TRUNCATED_INT_COLUMNS,
)

CLOSED_STATES = ("Clos", "Clos pour tableaux de bord")

# ISO date-time text: 'T' or a space between date and time, optional fraction.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


# --- Row messages ----------------------------------------------------------


def known_titles() -> Column:
    """Literal map of the usual sheet titles to their canonical keys.

    The keys come from the same rules as any other title's; the optimizer works
    them out once, when it plans the query.
    """
    return F.create_map(*(x for title, _ in SHEET_TITLES for x in (F.lit(title), canonical_key(F.lit(title)))))


def normalize_keys(messages: DataFrame, value_col: str = "value", out_col: str = "fields") -> DataFrame:
    """Add ``fields``: the payload's (canonical key, text value) entries.

    Keys are canonicalised; when several keys of one object collide, the one
    written last wins.  Anything but one JSON object gives NULL.  Strings stay
    as they are; numbers and booleans read as Python prints them.
    """
    return normalize_map(messages, marked_fields(F.col(value_col)), out_col)


def normalize_map(df: DataFrame, fields: Column, out_col: str = "fields") -> DataFrame:
    """Canonical (field, value) entries of a title -> text map; the last colliding key wins.

    Entries are sorted by (key, position) and each is kept when the next one
    has another key, which is linear in the number of keys.
    """
    titles = known_titles()
    keyed = F.transform(
        F.map_entries(fields),
        lambda e, i: F.struct(
            F.coalesce(F.try_element_at(titles, e["key"]), canonical_key(e["key"])).alias("field"),
            i.alias("pos"),
            as_python_text(e["value"]).alias("value"),
        ),
    )
    tmp = f"__{out_col}_sorted"
    df = df.withColumn(tmp, F.array_sort(keyed))
    pairs = F.zip_with(
        F.col(tmp),
        F.slice(F.col(tmp), 2, F.greatest(F.size(F.col(tmp)), F.lit(1))),
        lambda cur, nxt: F.when(
            nxt.isNull() | (nxt["field"] != cur["field"]),
            F.struct(cur["field"].alias("field"), cur["value"].alias("value")),
        ),
    )
    fields = F.filter(pairs, lambda e: e.isNotNull())
    return df.withColumn(out_col, fields).drop(tmp)


def payload_fields(messages: DataFrame, id_col: str = "msg_offset") -> DataFrame:
    """One row per message and canonical key: ``(id, field, value)``."""
    return normalize_keys(messages).select(id_col, F.inline("fields"))


def decode_payload(df: DataFrame, fields_col: str = "fields", keep: Sequence[str] = ()) -> DataFrame:
    """Project canonical fields onto the ticket record of 37 nullable strings.

    Unknown keys are dropped; missing keys become NULL.
    """
    m = F.map_from_entries(F.col(fields_col))
    tmp = "__payload_map"
    return df.withColumn(tmp, m).select(
        *keep, *[F.try_element_at(F.col(tmp), F.lit(n)).alias(n) for n in TICKET_NAMES]
    )


def decode_closed(
    df: DataFrame, fields_col: str = "fields", keep: Sequence[str] = (), states: Iterable[str] = CLOSED_STATES
) -> DataFrame:
    """:func:`decode_payload` and :func:`filter_closed` in one pass.

    The record is built once and kept or dropped by a generator instead of a
    ``Filter``: a filter would be pushed below the projection and evaluate the
    whole key canonicalisation a second time.
    """
    m = F.map_from_entries(F.col(fields_col))
    tmp = "__payload_map"
    rec = F.struct(*[F.col(k) for k in keep], *[F.try_element_at(F.col(tmp), F.lit(n)).alias(n) for n in TICKET_NAMES])
    closed = F.filter(F.array(rec), lambda r: F.btrim(r["etat"]).isin(list(states)))
    return df.withColumn(tmp, m).select(F.inline(closed))


def filter_closed(df: DataFrame, states: Iterable[str] = CLOSED_STATES) -> DataFrame:
    """Keep rows whose ``etat`` trimmed of spaces is a closed state (case-sensitive)."""
    return df.filter(F.btrim(F.col("etat")).isin(list(states)))


def parse_timestamp(text: Column) -> Column:
    """ISO date-time text to ``timestamp_ntz``; anything else is NULL."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_timestamps(df: DataFrame, cols: Sequence[str] = BUSINESS_TIMESTAMPS) -> DataFrame:
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in cols})


# A decimal number, with an optional exponent and white space around it.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def truncated_int(text: Column) -> Column:
    """Text read as a number and truncated toward zero; non-numbers are NULL."""
    return _number(text).try_cast("int")


def rounded_int(text: Column) -> Column:
    """Text read as a number and rounded half to even; non-numbers are NULL."""
    return F.bround(_number(text), 0).try_cast("int")


def cast_measures(df: DataFrame) -> DataFrame:
    """Weeks, years and the SLA flag truncate; durations round half to even."""
    out = {c: truncated_int(F.col(c)) for c in TRUNCATED_INT_COLUMNS}
    out.update({c: rounded_int(F.col(c)) for c in DURATION_COLUMNS})
    return df.withColumns(out)


def encode_sla_flag(flag: Column) -> Column:
    """Legacy flag: 'Oui' 1, 'Non' 0, NULL 0, integer text its value, other text NULL."""
    return (
        F.when(flag.isNull(), F.lit(0))
        .when(flag == F.lit("Oui"), F.lit(1))
        .when(flag == F.lit("Non"), F.lit(0))
        .otherwise(flag.try_cast("int"))
    )


def stamp_lineage(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Replace ``ingestion_timestamp`` with processing time (or ``at``)."""
    stamp = at if at is not None else F.localtimestamp()
    return df.withColumn("ingestion_timestamp", stamp.cast("timestamp_ntz"))


def clean_messages(
    messages: DataFrame,
    at: Column | None = None,
    states: Iterable[str] = CLOSED_STATES,
    keep: Sequence[str] = ("msg_offset",),
) -> DataFrame:
    """Row messages to typed, closed ticket records, one row per kept message.

    Keeps the ``keep`` columns (the log position by default); rows with a
    NULL ticket number are kept.
    """
    closed = decode_closed(normalize_keys(messages), keep=list(keep), states=states)
    typed = cast_measures(parse_timestamps(closed))
    return stamp_lineage(typed, at).select(*keep, *TICKET_NAMES)


def message_losses(messages: DataFrame, states: Iterable[str] = CLOSED_STATES) -> DataFrame:
    """What messages lose on the way into the ticket table: one row per loss with its reason.

    A message lost whole has one row with a NULL ``field``; of any other, each
    text that its date or number column can't hold is a loss.
    """
    fields = F.map_from_entries("fields")
    read = normalize_keys(messages).select("msg_offset", fields.alias("fields"))
    value = {name: F.try_element_at("fields", F.lit(name)) for name in [KEY, "etat", *BUSINESS_TIMESTAMPS, *TRUNCATED_INT_COLUMNS, *DURATION_COLUMNS]}

    def loss(field: Column, reason: str, text: Column) -> Column:
        return F.struct(field.cast("string").alias("field"), F.lit(reason).alias("reason"), text.cast("string").alias("value"))

    rules = [
        *((name, parse_timestamp, "not a date") for name in BUSINESS_TIMESTAMPS),
        *((name, truncated_int, "not a number") for name in TRUNCATED_INT_COLUMNS),
        *((name, rounded_int, "not a number") for name in DURATION_COLUMNS),
    ]
    values = F.array(*(F.when(value[name].isNotNull() & rule(value[name]).isNull(), loss(F.lit(name), reason, value[name])) for name, rule, reason in rules))
    none = F.lit(None)
    closed = F.coalesce(F.btrim(value["etat"]).isin(list(states)), F.lit(False))
    losses = (
        F.when(F.col("fields").isNull(), F.array(loss(none, "not an object", none)))
        .when(~closed, F.array(loss(none, "not closed", value["etat"])))
        .when(value[KEY].isNull(), F.array(loss(none, "no ticket", none)))
        .otherwise(F.array_compact(values))
    )
    return read.select("msg_offset", F.inline(losses))


def ticket_versions(messages: DataFrame) -> DataFrame:
    """Every version of each ticket in the message log, with its period of validity.

    ``messages`` are cleaned rows with ``msg_offset`` and ``msg_time``.  A row
    opens a version where a ticket column differs from the row before it;
    lineage columns don't count.
    """
    values = F.struct(*BUSINESS_NAMES[1:])
    in_order = Window.partitionBy(KEY).orderBy("msg_offset")
    rows = messages.filter(F.col(KEY).isNotNull()).withColumn("state", F.to_json(values))
    opened = rows.withColumn("opens", F.coalesce((F.lag("state").over(in_order) != F.col("state")).cast("int"), F.lit(1)))
    numbered = opened.withColumn("version", F.sum("opens").over(in_order).cast("int"))
    first = F.min_by(F.struct("msg_time", "msg_offset", *BUSINESS_NAMES[1:]), "msg_offset").alias("first")
    versions = numbered.groupBy(KEY, "version").agg(first, F.count("*").alias("messages"))
    valid_to = F.lead("first.msg_time").over(Window.partitionBy(KEY).orderBy("version"))
    return versions.select(
        KEY, "version", F.col("first.msg_time").alias("valid_from"), valid_to.alias("valid_to"), F.col("first.msg_offset").alias("first_offset"), "messages",
        *(f"first.{name}" for name in BUSINESS_NAMES[1:]),
    )


# --- Reports' helpers ------------------------------------------------------


def classify_tickets(tickets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``responsibility`` and ``sla_status`` under a policy."""
    return tickets.withColumns(
        {
            "responsibility": responsibility(F.col("famille_probleme"), policy),
            "sla_status": sla_status(
                F.col("criticite"), F.col("duree_traitement_mn_oceane"), F.col("famille_probleme"), policy
            ),
        }
    )


def raw_data(
    tickets: DataFrame,
    client: str | None = None,
    years: Sequence[int] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """All ticket columns for an optional client, years and exact period tokens.

    The year filter uses the stored ``year_cloture``; the result then carries
    the year of ``date_cloture`` instead and ``month_clos``, the French month
    name.  With periods given, rows outside the months (NULL dates included)
    drop out; unknown tokens select nothing.
    """
    df = tickets
    if client is not None:
        df = df.filter(F.col("client") == F.lit(client))
    if years is not None:
        df = df.filter(F.col("year_cloture").isin(list(years)))
    months = extract_months(periods)
    if months is not None:
        df = df.filter(F.month("date_cloture").isin(months)) if months else df.filter(F.lit(False))
    return df.withColumns(
        {
            "year_cloture": F.year("date_cloture").cast("int"),
            "month_clos": french_month_name(F.month("date_cloture")),
        }
    ).select(*TICKET_NAMES, "month_clos")


def column_search(df: DataFrame, terms: Mapping[str, str | None]) -> DataFrame:
    """AND of case-insensitive literal substring filters, one per column.

    NULL reads as ''; an empty term is ignored.
    """
    cond = F.lit(True)
    for column, term in terms.items():
        if term is None or term == "":
            continue
        text = F.lower(F.coalesce(F.col(column).cast("string"), F.lit("")))
        cond = cond & text.contains(F.lower(F.lit(term)))
    return df.filter(cond)


# --- Staging and generic projections --------------------------------------


def stg_tickets(tickets: DataFrame) -> DataFrame:
    """Warehouse staging of the ticket table.

    Drops NULL keys, renames ``id`` to ``ticket_id_source``, defaults missing
    client, site and service labels and lower-cases trimmed severity and state.
    """
    replace = {
        "id": F.col("id").alias("ticket_id_source"),
        "client": F.coalesce(F.col("client"), F.lit("Inconnu")).alias("client"),
        "site_client": F.coalesce(F.col("site_client"), F.lit("Inconnu")).alias("site_client"),
        "service": F.coalesce(F.col("service"), F.lit("Non renseigné")).alias("service"),
        "criticite": F.lower(F.btrim(F.col("criticite"))).alias("criticite"),
        "etat": F.lower(F.btrim(F.col("etat"))).alias("etat"),
    }
    return tickets.filter(F.col(KEY).isNotNull()).select(
        *[replace.get(n, F.col(n)) for n in TICKET_NAMES]
    )


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Every column but a case-insensitive exclusion list, optionally renamed."""
    drop = {c.lower() for c in exclude}
    return df.select(
        *[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop]
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL in every string column; nothing is trimmed."""
    return df.select(
        *[
            F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
