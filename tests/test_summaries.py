"""Summaries against reference SQL and row-by-row versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_root, duck
from ticketlake.functions.policy import Policy
from ticketlake.functions.sql import register_policy_functions
from ticketlake.operators import clean, summaries
from ticketlake.plans import summaries as S

CASES = [(S.handling_time_summary_job, S.HANDLING_TIME_SUMMARY_SQL), (S.client_spellings_job, S.CLIENT_SPELLINGS_SQL)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(data_root(), which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_site_estimates_are_close_for_any_choice_of_months(spark, sf001):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    sketches = summaries.monthly_site_sketches(tickets)
    errors = summaries.site_count_errors(tickets, summaries.sites_per_period(sketches)).collect()
    assert {row.periode for row in errors} == {"T1", "T2", "T3", "T4", "S1", "S2", "Année"}
    assert all(row.error <= 0.05 for row in errors)
    chosen = "year_cloture * 12 + month BETWEEN 24299 AND 24305"
    got = summaries.sites_in_months(sketches.where(chosen), []).first().sites
    told = tickets.withColumn("month", F.month("date_cloture")).where(chosen).dropna(subset=["client", "site_client"])
    assert got == pytest.approx(told.select("client", "site_client").distinct().count(), rel=0.05)


def test_spellings_of_one_client(spark):
    rows = [("ARMAXUM",)] * 2 + [("ARMAXUM ",), ("Armaxum",), ("Société  Générale",), ("SOCIETE GENERALE",), ("ARMAXUM-",), (None,)]
    got = summaries.client_spellings(spark.createDataFrame(rows, "client string")).collect()
    assert {row.client: row.standard_client for row in got} == {
        "ARMAXUM": "ARMAXUM", "ARMAXUM ": "ARMAXUM", "Armaxum": "ARMAXUM", "ARMAXUM-": "ARMAXUM-",
        "Société  Générale": "SOCIETE GENERALE", "SOCIETE GENERALE": "SOCIETE GENERALE",
    }


def test_repeated_rows_are_shared_as_often_as_both_files_have_them(spark):
    rows = [("b", 4, {"x": "1", "y": None}), ("b", 2, {"x": "1"}), ("a", 7, {"x": "1"}), ("a", 8, {"x": "1"}), ("a", 9, {"x": "1"}), ("a", 1, {"x": ""}), ("c", 1, {"x": None})]
    got = summaries.shared_rows(spark.createDataFrame(rows, "file string, row_idx int, fields map<string,string>")).collect()
    assert [tuple(row) for row in got] == [("a", "b", 7, 2, 2, {"x": "1"})]


@pytest.mark.parametrize("policy", [Policy(), Policy(client_families=("l'un \\ l'autre",), other_families=(), sla_limit_minutes=60)])
def test_sql_functions_follow_the_policy(spark, odd, policy):
    tickets = spark.read.parquet(f"{odd}/tickets.parquet").limit(300).unionByName(spark.sql("SELECT 'x' AS numero_ticket, 'Bloquant' AS criticite, 100 AS duree_traitement_mn_oceane, \"l'un \\\\ l'autre\" AS famille_probleme"), allowMissingColumns=True)
    register_policy_functions(spark, policy)
    called = clean.classify_tickets(tickets, policy).withColumns(
        {"a": F.expr("ticket_responsibility(famille_probleme)"), "b": F.expr("ticket_sla_status(criticite, duree_traitement_mn_oceane, famille_probleme)")}
    )
    assert called.where("a != responsibility OR b != sla_status OR a IS NULL OR b IS NULL").count() == 0


def test_policy_verdicts_cover_all_tickets(spark, sf001):
    rows = S.policy_verdicts_job(spark, sf001).collect()
    assert sum(row.tickets for row in rows) == spark.read.parquet(f"{sf001}/tickets.parquet").count()
    assert {row.responsibility for row in rows if row.sla_status == "NOK"} == {Policy().provider_label}
    assert {row.verdict for row in rows} == {"agrees", "differs", "no flag"}
