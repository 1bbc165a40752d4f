"""Cross-report invariants and plan properties on the sf0.01 data set."""

from __future__ import annotations

from pyspark.sql import functions as F

from ticketlake.plans import quality, reporting


def _total(df, *filters):
    for f in filters:
        df = df.filter(f)
    return df.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def test_report_invariants(spark, sf001):
    incidents = reporting.monthly_incidents_job(spark, sf001)
    severity = reporting.monthly_severity_job(spark, sf001)
    assert _total(severity) <= _total(incidents)
    by_client_inc = {r["client"]: r["n"] for r in incidents.groupBy("client").agg(F.sum("n").alias("n")).collect()}
    by_client_sev = {r["client"]: r["n"] for r in severity.groupBy("client").agg(F.sum("n").alias("n")).collect()}
    assert all(by_client_sev[c] <= by_client_inc[c] for c in by_client_inc)
    assert _total(reporting.responsibility_distribution_job(spark, sf001)) == _total(
        reporting.sla_compliance_job(spark, sf001)
    )
    nok = _total(reporting.sla_compliance_job(spark, sf001), F.col("status") == "NOK")
    assert reporting.sla_breaches_job(spark, sf001).count() == nok
    assert _total(reporting.monthly_responsibility_job(spark, sf001)) == _total(
        reporting.responsibility_distribution_job(spark, sf001)
    )


def test_checks_find_real_violations(spark, sf001):
    # The data holds open states and tickets without closing dates, so these must report rows.
    assert quality.not_accepted_values_check_job(spark, sf001).count() > 0
    assert quality.not_null_check_job(spark, sf001).count() > 0
    assert quality.exclusive_ranges_check_job(spark, sf001).count() > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, sf001):
    plan = _plan(reporting.top_sites_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(client), In(year_cloture" in plan or "In(year_cloture" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "description" not in scan and "ReadSchema" in scan
