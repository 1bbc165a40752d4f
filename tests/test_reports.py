"""Reports against their reference SQL on the sf0.01 and odd data sets."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from ticketlake.plans import reporting as R

CASES = [
    (R.scan_tickets_job, R.SCAN_TICKETS_SQL),
    (R.period_scope_job, R.PERIOD_SCOPE_SQL),
    (R.monthly_incidents_job, R.MONTHLY_INCIDENTS_SQL),
    (R.monthly_severity_job, R.MONTHLY_SEVERITY_SQL),
    (R.severity_distribution_job, R.SEVERITY_DISTRIBUTION_SQL),
    (R.monthly_responsibility_job, R.MONTHLY_RESPONSIBILITY_SQL),
    (R.responsibility_distribution_job, R.RESPONSIBILITY_DISTRIBUTION_SQL),
    (R.top_services_job, R.TOP_SERVICES_SQL),
    (R.top_resolution_levels_job, R.TOP_RESOLUTION_LEVELS_SQL),
    (R.top_sites_job, R.TOP_SITES_SQL),
    (R.top_problems_job, R.TOP_PROBLEMS_SQL),
    (R.sla_compliance_job, R.SLA_COMPLIANCE_SQL),
    (R.sla_breaches_job, R.SLA_BREACHES_SQL),
    (R.closing_years_job, R.CLOSING_YEARS_SQL),
    (R.client_list_job, R.CLIENT_LIST_SQL),
    (R.report_shares_job, R.REPORT_SHARES_SQL),
    (R.year_over_year_job, R.YEAR_OVER_YEAR_SQL),
    (R.ticket_classification_job, R.TICKET_CLASSIFICATION_SQL),
    (R.raw_data_extract_job, R.RAW_DATA_EXTRACT_SQL),
    (R.column_search_job, R.COLUMN_SEARCH_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, which):
    import os

    from helpers import data_root

    data_dir = os.path.join(data_root(), which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_filtered_export_matches_sql(spark, sf001):
    assert_same_rows(R.filtered_export_job(spark, sf001), duck(sf001), R.FILTERED_EXPORT_SQL)


def test_report_pack_equals_single_reports(spark, sf001):
    from pyspark.sql import functions as F

    from ticketlake.operators import reports

    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    pack, breaches = reports.report_pack(t, None, R.YEARS, R.PERIODS)
    top = reports.top_sites(t, None, R.YEARS, R.PERIODS)
    got = pack.filter(F.col("report") == "top_sites").select("client", "category", "n", "rank")
    assert sorted(got.collect()) == sorted(top.select("client", "site_client", "n", "rank").collect())
    inc = reports.monthly_incidents(t, None, R.YEARS, R.PERIODS)
    got = pack.filter(F.col("report") == "monthly_incidents").select("client", "year", "month", "n")
    assert sorted(got.collect()) == sorted(inc.collect())
    assert breaches.count() == reports.sla_breaches(t, None, R.YEARS, R.PERIODS).count()
