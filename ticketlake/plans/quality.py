"""Data-quality jobs over the platform tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.policy import is_incident
from ticketlake.operators import checks as Q
from ticketlake.operators.clean import stg_tickets
from ticketlake.sources.tables import read_table

# Fixed "now" of the recency check, so that runs are reproducible.
RECENCY_NOW = "2026-06-01 00:00:00"


def unique_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids that occur on more than one ticket."""
    return Q.check_unique(read_table(spark, data_dir, "tickets"), "id")


def not_null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets without a closing date."""
    return Q.check_not_null(read_table(spark, data_dir, "tickets"), "date_cloture").select("numero_ticket")


def relationship_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer calls whose edit does not exist."""
    return Q.check_relationships(
        read_table(spark, data_dir, "edit_decisions"), "edit_id", read_table(spark, data_dir, "ticket_edits"), "edit_id"
    ).select("edit_id", "decision", "decided_at", "reviewer")


def accepted_range_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing weeks outside 1..53."""
    return Q.check_accepted_range(read_table(spark, data_dir, "tickets"), "week_cloture", 1, 53).select(
        "numero_ticket", "week_cloture"
    )


def at_least_one_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients none of whose tickets names an RSP."""
    return Q.check_at_least_one(read_table(spark, data_dir, "tickets"), "rsp", by="client").select("client")


def cardinality_equality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit ids counted differently in the edit log and the decision log."""
    return Q.check_cardinality_equality(
        read_table(spark, data_dir, "ticket_edits"), "edit_id", read_table(spark, data_dir, "edit_decisions"), "edit_id"
    ).select("side", F.col("value").alias("edit_id"), "n")


def equal_rowcount_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_equal_rowcount(
        read_table(spark, data_dir, "ticket_edits"), read_table(spark, data_dir, "edit_decisions"), by="edit_id"
    ).select("edit_id", "n_a", "n_b", "score")


def fewer_rows_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_fewer_rows_than(
        read_table(spark, data_dir, "edit_decisions"), read_table(spark, data_dir, "ticket_edits"), by="edit_id"
    ).select("edit_id", "n_a", "n_b", "score")


def equality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows whose client or severity staging changes (set difference both ways)."""
    tickets = read_table(spark, data_dir, "tickets")
    cols = ["numero_ticket", "client", "criticite"]
    return Q.check_equality(tickets.select(*cols), stg_tickets(tickets).select(*cols), columns=cols)


def expression_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = read_table(spark, data_dir, "tickets")
    return Q.check_expression(
        tickets, F.col("duree_traitement_mn_global") >= F.col("duree_traitement_mn_oceane")
    ).select("numero_ticket")


def exclusive_ranges_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of a site whose [creation, closing) range is empty or overlaps the next one."""
    tickets = read_table(spark, data_dir, "tickets").select(
        "numero_ticket", "site_client", "date_creation", "date_cloture"
    )
    return Q.check_exclusive_ranges(
        tickets, "date_creation", "date_cloture", by="site_client", key=["numero_ticket"]
    ).select("numero_ticket", "reason")


def not_accepted_values_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_accepted_values(read_table(spark, data_dir, "tickets"), "etat", ["En cours", "Résolu"])


def not_constant_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_constant(read_table(spark, data_dir, "tickets"), "categ", by="client")


def not_empty_string_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_empty_string(read_table(spark, data_dir, "tickets"), "description").select("numero_ticket")


def not_null_proportion_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null_proportion(
        read_table(spark, data_dir, "tickets"), "site_client_corresp_local_2", 0.5, 1.0, by="client"
    ).select("client", "share")


def recency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_recency(read_table(spark, data_dir, "ticket_edits"), "submitted_at", RECENCY_NOW, 30, "day")


def relationship_where_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals of edits that never entered the review queue."""
    return Q.check_relationships_where(
        read_table(spark, data_dir, "edit_decisions"),
        "edit_id",
        read_table(spark, data_dir, "ticket_edits"),
        "edit_id",
        from_condition=F.col("decision") == "approve",
        to_condition=~F.coalesce(F.col("role") == "admin", F.lit(False)),
    ).select("edit_id", "decision", "decided_at", "reviewer")


def sequential_values_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and repeats in the message log positions."""
    return Q.check_sequential_values(read_table(spark, data_dir, "ticket_messages"), "msg_offset", 1).select(
        "msg_offset", F.col("previous_msg_offset").alias("previous_offset")
    )


def unique_combination_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique_combination(read_table(spark, data_dir, "edit_decisions"), ["edit_id", "decision"])


def ticket_check_suite(tickets: DataFrame) -> DataFrame:
    """Standard suite on incident tickets: one summary row per check."""
    incidents = tickets.filter(is_incident(F.col("type_ticket")))
    share = F.try_divide(F.count("site_client").cast("double"), F.count(F.lit(1)).cast("double"))
    suite = [
        Q.SetCheck("unique_numero_ticket", Q.check_unique(incidents, "numero_ticket")),
        Q.RowCheck("not_null_date_cloture", "incidents", F.count_if(F.col("date_cloture").isNull()), "warn"),
        Q.RowCheck(
            "range_week_cloture",
            "incidents",
            F.count_if((F.col("week_cloture") < 1) | (F.col("week_cloture") > 53)),
        ),
        Q.RowCheck("proportion_site_client", "incidents", F.when(share < 0.95, 1).otherwise(0)),
        Q.RowCheck(
            "expression_durations",
            "incidents",
            F.count_if(F.col("duree_traitement_mn_global") < F.col("duree_traitement_mn_oceane")),
        ),
    ]
    return Q.run_checks({"incidents": incidents}, suite)


def ticket_check_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_check_suite(read_table(spark, data_dir, "tickets"))


# --- Reference SQL --------------------------------------------------------

UNIQUE_CHECK_SQL = """
SELECT id, count(*) AS n FROM tickets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
NOT_NULL_CHECK_SQL = "SELECT numero_ticket FROM tickets WHERE date_cloture IS NULL"
RELATIONSHIP_CHECK_SQL = """
SELECT d.edit_id, d.decision, d.decided_at, d.reviewer FROM edit_decisions d
WHERE d.edit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticket_edits e WHERE e.edit_id = d.edit_id)
"""
ACCEPTED_RANGE_CHECK_SQL = """
SELECT numero_ticket, week_cloture FROM tickets WHERE week_cloture < 1 OR week_cloture > 53
"""
AT_LEAST_ONE_CHECK_SQL = "SELECT client FROM tickets GROUP BY client HAVING count(rsp) = 0"
CARDINALITY_EQUALITY_CHECK_SQL = """
WITH a AS (SELECT edit_id, count(*) AS n FROM ticket_edits GROUP BY edit_id),
     b AS (SELECT edit_id, count(*) AS n FROM edit_decisions GROUP BY edit_id)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
_COUNTS = """
WITH a AS (SELECT edit_id, count(*) AS n_a FROM {a} GROUP BY edit_id),
     b AS (SELECT edit_id, count(*) AS n_b FROM {b} GROUP BY edit_id),
     j AS (SELECT coalesce(a.edit_id, b.edit_id) AS edit_id, n_a, n_b
           FROM a FULL OUTER JOIN b ON a.edit_id = b.edit_id)
"""
EQUAL_ROWCOUNT_CHECK_SQL = _COUNTS.format(a="ticket_edits", b="edit_decisions") + """
SELECT edit_id, n_a, n_b, abs(n_a - n_b) AS score FROM j
WHERE n_a IS NOT NULL AND n_b IS NOT NULL AND n_a <> n_b
"""
FEWER_ROWS_CHECK_SQL = _COUNTS.format(a="edit_decisions", b="ticket_edits") + """
SELECT edit_id, n_a, n_b, CASE WHEN n_a > n_b THEN n_a - n_b ELSE 1 END AS score FROM j
WHERE n_a IS NOT NULL AND n_b IS NOT NULL AND n_a >= n_b
"""
_STG_CLIENT_SEV = """
SELECT numero_ticket, coalesce(client, 'Inconnu') AS client, lower(trim(criticite)) AS criticite
FROM tickets WHERE numero_ticket IS NOT NULL
"""
EQUALITY_CHECK_SQL = f"""
SELECT *, 'a_minus_b' AS side FROM (SELECT numero_ticket, client, criticite FROM tickets
                                    EXCEPT {_STG_CLIENT_SEV})
UNION ALL
SELECT *, 'b_minus_a' AS side FROM ({_STG_CLIENT_SEV} EXCEPT
                                    SELECT numero_ticket, client, criticite FROM tickets)
"""
EXPRESSION_CHECK_SQL = """
SELECT numero_ticket FROM tickets WHERE NOT (duree_traitement_mn_global >= duree_traitement_mn_oceane)
"""
EXCLUSIVE_RANGES_CHECK_SQL = """
WITH o AS (
  SELECT numero_ticket, date_creation AS lo, date_cloture AS hi,
         lead(date_creation) OVER (PARTITION BY site_client
             ORDER BY date_creation NULLS LAST, date_cloture NULLS LAST, numero_ticket) AS next_lo
  FROM tickets)
SELECT numero_ticket, 'null_bound' AS reason FROM o WHERE lo IS NULL OR hi IS NULL
UNION ALL SELECT numero_ticket, 'not_increasing' FROM o WHERE NOT (lo < hi)
UNION ALL SELECT numero_ticket, 'overlaps_next' FROM o WHERE hi > next_lo
"""
NOT_ACCEPTED_VALUES_CHECK_SQL = "SELECT DISTINCT etat FROM tickets WHERE etat IN ('En cours', 'Résolu')"
NOT_CONSTANT_CHECK_SQL = "SELECT client FROM tickets GROUP BY client HAVING count(DISTINCT categ) = 1"
NOT_EMPTY_STRING_CHECK_SQL = "SELECT numero_ticket FROM tickets WHERE trim(description) = ''"
NOT_NULL_PROPORTION_CHECK_SQL = """
SELECT client, count(site_client_corresp_local_2) / count(*) AS share FROM tickets GROUP BY client
HAVING count(site_client_corresp_local_2) / count(*) < 0.5
"""
RECENCY_CHECK_SQL = """
SELECT max(submitted_at) AS latest, TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 30 DAY AS threshold
FROM ticket_edits HAVING count(*) > 0
   AND (max(submitted_at) IS NULL OR max(submitted_at) < TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 30 DAY)
"""
RELATIONSHIP_WHERE_CHECK_SQL = """
SELECT d.edit_id, d.decision, d.decided_at, d.reviewer FROM edit_decisions d
WHERE d.decision = 'approve' AND d.edit_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ticket_edits e WHERE e.edit_id = d.edit_id AND (e.role IS NULL OR e.role <> 'admin'))
"""
SEQUENTIAL_VALUES_CHECK_SQL = """
SELECT msg_offset, previous_offset FROM (
  SELECT msg_offset, lag(msg_offset) OVER (ORDER BY msg_offset) AS previous_offset FROM ticket_messages)
WHERE previous_offset IS NOT NULL AND msg_offset <> previous_offset + 1
"""
UNIQUE_COMBINATION_CHECK_SQL = """
SELECT edit_id, decision, count(*) AS n FROM edit_decisions GROUP BY edit_id, decision HAVING count(*) > 1
"""
_INC = "upper(regexp_replace(type_ticket, '^\\s+|\\s+$', '', 'g')) = 'INCIDENT'"
TICKET_CHECK_SUITE_SQL = f"""
WITH i AS (SELECT * FROM tickets WHERE {_INC})
SELECT 'unique_numero_ticket' AS check_name, count(*) AS failures FROM
  (SELECT numero_ticket FROM i WHERE numero_ticket IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'not_null_date_cloture', count(*) FILTER (WHERE date_cloture IS NULL) FROM i
UNION ALL SELECT 'range_week_cloture', count(*) FILTER (WHERE week_cloture < 1 OR week_cloture > 53) FROM i
UNION ALL SELECT 'proportion_site_client',
  CASE WHEN count(site_client) / count(*) < 0.95 THEN 1 ELSE 0 END FROM i
UNION ALL SELECT 'expression_durations',
  count(*) FILTER (WHERE duree_traitement_mn_global < duree_traitement_mn_oceane) FROM i
"""
TICKET_CHECK_SUITE_SQL = f"""
SELECT check_name, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'not_null_date_cloture' THEN 'warn'
            ELSE 'fail' END AS status
FROM ({TICKET_CHECK_SUITE_SQL})
"""
