"""Summary jobs over tickets and extracts, with reference SQL."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.sql import register_policy_functions
from ticketlake.operators import sheets, summaries
from ticketlake.sources.tables import read_table, stored, work_path

log = logging.getLogger(__name__)


def distinct_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with closed tickets per period, from stored monthly sketches; the measured error is stored beside them."""
    path = work_path(spark, "site-sketches")
    tickets = read_table(spark, data_dir, "tickets")
    summaries.monthly_site_sketches(tickets).write.parquet(f"{path}/months")
    estimates = summaries.sites_per_period(spark.read.parquet(f"{path}/months"))
    summaries.site_count_errors(tickets, estimates).write.parquet(f"{path}/errors")
    worst = spark.read.parquet(f"{path}/errors").agg(F.max("error")).first()[0]
    log.info("site estimates are off by %.2f%% at most", 100 * (worst or 0))
    return estimates


def handling_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handling times by client and service with subtotals."""
    return summaries.handling_time_summary(read_table(spark, data_dir, "tickets"))


def client_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard name of every client spelling."""
    return summaries.client_spellings(read_table(spark, data_dir, "tickets"))


def shared_extract_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows that two exported sheets have in common."""
    return summaries.shared_rows(stored(sheets.grid_fields(read_table(spark, data_dir, "sheet_rows")), "extract-rows"))


POLICY_VERDICTS = """
SELECT client, responsibility, sla_status, gtr_respectee,
       CASE WHEN gtr_respectee IN (0, 1) THEN if((sla_status = 'OK') = (gtr_respectee = 1), 'agrees', 'differs') ELSE 'no flag' END AS verdict,
       count(*) AS tickets
FROM (SELECT client, gtr_respectee, ticket_responsibility(famille_probleme) AS responsibility,
             ticket_sla_status(criticite, duree_traitement_mn_oceane, famille_probleme) AS sla_status
      FROM {tickets})
GROUP BY client, responsibility, sla_status, gtr_respectee
"""


def policy_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the policy's verdict and the stored SLA flag agree, by SQL text that calls the policy's functions."""
    register_policy_functions(spark)
    return spark.sql(POLICY_VERDICTS, tickets=read_table(spark, data_dir, "tickets"))


# --- Reference SQL --------------------------------------------------------

HANDLING_TIME_SUMMARY_SQL = """
SELECT CASE GROUPING(client, service) WHEN 0 THEN 'client_service' WHEN 1 THEN 'client' WHEN 2 THEN 'service' ELSE 'all' END AS level,
       client, service, count(*) AS tickets, avg(duree_traitement_mn_oceane) AS mean_mn,
       quantile_disc(duree_traitement_mn_oceane, 0.5) AS median_mn, quantile_disc(duree_traitement_mn_oceane, 0.9) AS p90_mn
FROM tickets WHERE duree_traitement_mn_oceane IS NOT NULL
GROUP BY GROUPING SETS ((client, service), (client), (service), ())
HAVING count(*) > 0
"""

CLIENT_SPELLINGS_SQL = """
WITH c AS (SELECT client, count(*) AS tickets, lower(strip_accents(trim(regexp_replace(client, '\\s+', ' ', 'g')))) AS name
           FROM tickets WHERE client IS NOT NULL GROUP BY client)
SELECT client, first_value(client) OVER (PARTITION BY name ORDER BY tickets DESC, client) AS standard_client, tickets FROM c
"""
