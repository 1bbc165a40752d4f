"""Reporting jobs over the ticket table with the standard dashboard scope.

Each job takes ``(spark, data_dir)``, reads ``tickets`` from the data set and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over a ``tickets`` view; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import clean, reports
from ticketlake.sources.tables import read_table, work_path

# Standard dashboard scope: every client, two closing years, first quarter and
# second half-year (tokens as a user types them).
YEARS = [2024, 2025]
PERIODS = ["t1", " S2 "]
# Single-client views.
FOCUS_CLIENT = "ISTANTIS LOGISTIQUE"


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def scan_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns of one client's tickets closed in 2024 or 2025."""
    return reports.scan_tickets(_tickets(spark, data_dir), FOCUS_CLIENT, YEARS)


def period_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One client's tickets of 2024 in the first quarter or second half-year."""
    return reports.period_scope(_tickets(spark, data_dir), FOCUS_CLIENT, [2024], ["t1", " S2 ", "x"])


def monthly_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_incidents(_tickets(spark, data_dir), None, YEARS, PERIODS)


def monthly_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_severity(_tickets(spark, data_dir), None, YEARS, PERIODS)


def severity_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_distribution(_tickets(spark, data_dir), None, YEARS, PERIODS)


def monthly_responsibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_responsibility(_tickets(spark, data_dir), None, YEARS, PERIODS)


def responsibility_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.responsibility_distribution(_tickets(spark, data_dir), None, YEARS, PERIODS)


def top_services_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_services(_tickets(spark, data_dir), None, YEARS, PERIODS)


def top_resolution_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_resolution_levels(_tickets(spark, data_dir), None, YEARS, PERIODS)


def top_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_sites(_tickets(spark, data_dir), None, YEARS, PERIODS)


def top_problems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_problems(_tickets(spark, data_dir), None, YEARS, PERIODS)


def sla_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sla_compliance(_tickets(spark, data_dir), None, YEARS, PERIODS)


def sla_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sla_breaches(_tickets(spark, data_dir), None, YEARS, PERIODS)


def closing_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_years(_tickets(spark, data_dir))


def client_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_clients(_tickets(spark, data_dir))


def report_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top services per client with each shown row's percentage share."""
    top = reports.top_services(_tickets(spark, data_dir), None, YEARS, PERIODS)
    return reports.with_share(top).select("client", "service", "n", "pct")


def year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_over_year(_tickets(spark, data_dir), None, YEARS, PERIODS)


def ticket_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responsible party and SLA status of every ticket under the default policy."""
    return clean.classify_tickets(_tickets(spark, data_dir)).select(
        "numero_ticket", "responsibility", "sla_status"
    )


def raw_data_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of one client's 2025 tickets of the second quarter."""
    return clean.raw_data(_tickets(spark, data_dir), FOCUS_CLIENT, [2025], ["T2", "t3"])


def column_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets matching the grid's per-column search terms."""
    terms = {"client": "istantis", "description": "ROUTEUR", "year_cloture": "202", "site_client": ""}
    return clean.column_search(_tickets(spark, data_dir), terms).select("numero_ticket")


# --- Reference SQL --------------------------------------------------------

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_INCIDENT = "upper(" + _STRIP.format(c="type_ticket") + ") = 'INCIDENT'"
_SCOPE = (
    "client IS NOT NULL AND year_cloture IN (2024, 2025) AND date_cloture IS NOT NULL "
    "AND month(date_cloture) IN (1, 2, 3, 7, 8, 9, 10, 11, 12)"
)
_GRID = """
clients AS (SELECT DISTINCT client FROM tickets WHERE client IS NOT NULL),
ym AS (SELECT y AS year, m AS month FROM (VALUES (2024), (2025)) a(y),
       (VALUES (1), (2), (3), (7), (8), (9), (10), (11), (12)) b(m))
"""
_CLIENT_FAMILIES = (
    "'Aucune anomalie côté Orange : Configuration client', "
    "'Aucune anomalie côté Orange : Environnement client', 'CLIENTS'"
)
_OTHER_FAMILIES = (
    "'Aucune anomalie côté Orange : Assistance', 'Aucune anomalie côté Orange : Autres', "
    "'Assistance', 'AUTRE', 'Hors Responsabilité Groupe Orange'"
)
_PARTY = (
    f"CASE WHEN famille_probleme IN ({_CLIENT_FAMILIES}) THEN 'Client' "
    f"WHEN famille_probleme IN ({_OTHER_FAMILIES}) THEN 'Autres' ELSE 'Orange' END"
)
_STATUS = (
    "CASE WHEN criticite = 'Bloquant' AND duree_traitement_mn_oceane > 240 "
    f"AND NOT coalesce(famille_probleme IN ({_CLIENT_FAMILIES}, {_OTHER_FAMILIES}), false) "
    "THEN 'NOK' ELSE 'OK' END"
)

SCAN_TICKETS_SQL = """
SELECT numero_ticket, etat, date_cloture, description, client, site_client, criticite, service,
       niveau_resolution, duree_traitement_mn_oceane, engagement, action_resolution,
       famille_probleme, type_ticket, year_cloture, CAST(month(date_cloture) AS INTEGER) AS month_clos
FROM tickets WHERE client = 'ISTANTIS LOGISTIQUE' AND year_cloture IN (2024, 2025)
"""

PERIOD_SCOPE_SQL = """
SELECT numero_ticket, year_cloture, CAST(month(date_cloture) AS INTEGER) AS month
FROM tickets WHERE client = 'ISTANTIS LOGISTIQUE' AND year_cloture = 2024
  AND month(date_cloture) IN (1, 2, 3, 7, 8, 9, 10, 11, 12)
"""

MONTHLY_INCIDENTS_SQL = f"""
WITH {_GRID},
counts AS (SELECT client, year_cloture AS year, month(date_cloture) AS month, count(*) AS n
           FROM tickets WHERE {_SCOPE} AND {_INCIDENT} GROUP BY ALL)
SELECT c.client, CAST(ym.year AS INTEGER) AS year, CAST(ym.month AS INTEGER) AS month,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM clients c CROSS JOIN ym
LEFT JOIN counts k ON k.client = c.client AND k.year = ym.year AND k.month = ym.month
"""

MONTHLY_SEVERITY_SQL = f"""
WITH {_GRID},
sev AS (SELECT * FROM (VALUES ('Mineur'), ('Majeur'), ('Bloquant')) s(severity)),
counts AS (SELECT client, year_cloture AS year, month(date_cloture) AS month, criticite AS severity,
                  count(*) AS n
           FROM tickets WHERE {_SCOPE} AND {_INCIDENT} GROUP BY ALL)
SELECT c.client, CAST(ym.year AS INTEGER) AS year, CAST(ym.month AS INTEGER) AS month, s.severity,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM clients c CROSS JOIN ym CROSS JOIN sev s
LEFT JOIN counts k ON k.client = c.client AND k.year = ym.year AND k.month = ym.month
                  AND k.severity = s.severity
"""

SEVERITY_DISTRIBUTION_SQL = f"""
SELECT client, criticite AS severity, count(*) AS n FROM tickets
WHERE {_SCOPE} AND criticite IS NOT NULL GROUP BY ALL
"""

MONTHLY_RESPONSIBILITY_SQL = f"""
WITH {_GRID},
parties AS (SELECT * FROM (VALUES ('Orange'), ('Client'), ('Autres')) p(party)),
counts AS (SELECT client, year_cloture AS year, month(date_cloture) AS month, {_PARTY} AS party,
                  count(*) AS n
           FROM tickets WHERE {_SCOPE} GROUP BY ALL)
SELECT c.client, CAST(ym.year AS INTEGER) AS year, CAST(ym.month AS INTEGER) AS month, p.party,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM clients c CROSS JOIN ym CROSS JOIN parties p
LEFT JOIN counts k ON k.client = c.client AND k.year = ym.year AND k.month = ym.month
                  AND k.party = p.party
"""

RESPONSIBILITY_DISTRIBUTION_SQL = f"""
SELECT client, {_PARTY} AS party, count(*) AS n FROM tickets WHERE {_SCOPE} GROUP BY ALL
"""


def _top_sql(column: str, k: int) -> str:
    return f"""
SELECT client, {column}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT client, {column}, count(*) AS n,
         row_number() OVER (PARTITION BY client ORDER BY count(*) DESC, {column} ASC) AS rank
  FROM tickets WHERE {_SCOPE} AND {column} IS NOT NULL GROUP BY client, {column})
WHERE rank <= {k}
"""


TOP_SERVICES_SQL = _top_sql("service", 5)
TOP_RESOLUTION_LEVELS_SQL = _top_sql("niveau_resolution", 5)
TOP_SITES_SQL = _top_sql("site_client", 10)
TOP_PROBLEMS_SQL = _top_sql("famille_probleme", 10)

SLA_COMPLIANCE_SQL = f"""
SELECT client, {_STATUS} AS status, count(*) AS n FROM tickets WHERE {_SCOPE} GROUP BY ALL
"""

SLA_BREACHES_SQL = f"""
SELECT client, numero_ticket, coalesce(description, 'Aucune description') AS description,
       site_client, duree_traitement_mn_oceane, '' AS remark
FROM tickets WHERE {_SCOPE} AND {_STATUS} = 'NOK'
"""

CLOSING_YEARS_SQL = "SELECT DISTINCT year_cloture AS year FROM tickets WHERE year_cloture IS NOT NULL"

CLIENT_LIST_SQL = "SELECT DISTINCT client FROM tickets WHERE client IS NOT NULL"

REPORT_SHARES_SQL = f"""
WITH top AS ({_top_sql("service", 5)})
SELECT client, service, n,
       CAST(CASE WHEN sum(n) OVER (PARTITION BY client) = 0 THEN 0
            ELSE round(CAST(n AS DECIMAL(38, 6)) * 100 / sum(n) OVER (PARTITION BY client), 1)
            END AS DECIMAL(4, 1)) AS pct
FROM top
"""

YEAR_OVER_YEAR_SQL = f"""
WITH ms AS ({MONTHLY_SEVERITY_SQL}),
names AS (SELECT ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août',
                  'Septembre', 'Octobre', 'Novembre', 'Décembre'] AS a)
SELECT client,
       CAST(2 * (list_position([1, 2, 3, 7, 8, 9, 10, 11, 12], month) - 1) + (year - 2024) + 1
            AS INTEGER) AS position,
       (SELECT a FROM names)[month] || ' (' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || ')' AS label,
       sum(n) FILTER (WHERE severity = 'Mineur') AS mineur,
       sum(n) FILTER (WHERE severity = 'Majeur') AS majeur,
       sum(n) FILTER (WHERE severity = 'Bloquant') AS bloquant
FROM ms GROUP BY client, year, month
"""

TICKET_CLASSIFICATION_SQL = f"""
SELECT numero_ticket, {_PARTY} AS responsibility, {_STATUS} AS sla_status FROM tickets
"""

_TICKET_COLS = (
    "numero_ticket, etat, date_debut_ticket, date_creation, date_retablissement, date_cloture, "
    "description, id, client, site_client, categ, criticite, week_creation, year_creation, "
    "week_cloture, {year} AS year_cloture, service, detail_service, niveau_resolution, "
    "duree_traitement_mn_oceane, duree_traitement_mn_global, duree_retablissement_mn, duree_gel_mn, "
    "gtr_respectee, cause_retard_gtr, action_resolution, famille_probleme, detail_probleme, "
    "acces_last_mile, rsp, site_client_corresp_local_2, dms, type_produit, type_ticket, engagement, "
    "source_file, ingestion_timestamp"
)
_MONTH_NAME = (
    "(['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', "
    "'Octobre', 'Novembre', 'Décembre'])[month(date_cloture)]"
)

RAW_DATA_EXTRACT_SQL = f"""
SELECT {_TICKET_COLS.format(year="CAST(year(date_cloture) AS INTEGER)")}, {_MONTH_NAME} AS month_clos
FROM tickets WHERE client = 'ISTANTIS LOGISTIQUE' AND year_cloture = 2025
  AND month(date_cloture) IN (4, 5, 6)
"""

COLUMN_SEARCH_SQL = """
SELECT numero_ticket FROM tickets
WHERE contains(lower(coalesce(client, '')), 'istantis')
  AND contains(lower(coalesce(description, '')), 'routeur')
  AND contains(lower(coalesce(CAST(year_cloture AS VARCHAR), '')), '202')
"""


def report_pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten aggregate reports of the standard scope in long form, stored with the list of SLA breaches."""
    pack, breaches = reports.report_pack(_tickets(spark, data_dir), None, YEARS, PERIODS)
    path = work_path(spark, "report-pack")
    breaches.write.parquet(f"{path}/breaches")
    pack.write.parquet(f"{path}/reports")
    return spark.read.parquet(f"{path}/reports")


def period_label_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort keys of the month labels found in edited rows and sheet preambles."""
    from ticketlake.functions.periods import period_key

    edits = read_table(spark, data_dir, "ticket_edits").select(
        F.get_json_object("new_row", "$.Month_clos").alias("label")
    )
    sheets = read_table(spark, data_dir, "sheet_rows").filter(F.col("row_idx") < 3).select(
        F.try_element_at("cells", F.lit(1)).alias("label")
    )
    labels = edits.unionByName(sheets).filter(F.col("label").isNotNull()).distinct()
    return labels.select("label", period_key(F.col("label")).alias("period_key"))


def filtered_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV extract per client and closing year; return the rows written."""
    from ticketlake.sources.export import export_filtered

    extract = clean.raw_data(_tickets(spark, data_dir), None, YEARS, None).filter(F.col("client").isNotNull())
    return export_filtered(extract, work_path(spark, "exports"))

FILTERED_EXPORT_SQL = f"""
SELECT {_TICKET_COLS.format(year="CAST(year(date_cloture) AS INTEGER)")}, {_MONTH_NAME} AS month_clos
FROM tickets WHERE client IS NOT NULL AND year_cloture IN (2024, 2025)
"""
