"""Summaries of the ticket table that reports and dashboards start from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import strip_accents

# Binary logarithm of a sketch's size: at 13, two estimates in three are within 1% of the truth.
SKETCH_SIZE = 13

MONTHS = ["year_cloture", "month"]


def _site() -> Column:
    """Client and site as one text; the length keeps ('a', 'bc') and ('ab', 'c') apart."""
    return F.concat(F.length("client").cast("string"), F.lit(":"), "client", "site_client")


def _closed_sites(tickets: DataFrame) -> DataFrame:
    told = tickets.withColumn("month", F.month("date_cloture")).dropna(subset=["client", "site_client", *MONTHS])
    return told.select(*MONTHS, _site().alias("site"))


def monthly_site_sketches(tickets: DataFrame) -> DataFrame:
    """One small sketch per closing year and month of the sites that had a ticket closed.

    Sketches of any months can be merged: a site counts once, however often it occurs.
    """
    return _closed_sites(tickets).groupBy(*MONTHS).agg(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE)).alias("sketch"))


def _standard_periods() -> Column:
    """Quarter, half-year and year of a month."""
    month = F.col("month")
    quarter, half = F.ceil(month / 3).cast("string"), F.ceil(month / 6).cast("string")
    return F.array(F.concat(F.lit("T"), quarter), F.concat(F.lit("S"), half), F.lit("Année"))


def sites_in_months(sketches: DataFrame, by: Iterable[str | Column]) -> DataFrame:
    """Estimated number of different ``sites`` over the months of each group."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("sites"))


def sites_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated number of sites for every quarter, half-year and year."""
    return sites_in_months(sketches.withColumn("periode", F.explode(_standard_periods())), ["year_cloture", "periode"])


def site_count_errors(tickets: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates beside exact counts, with the relative ``error``."""
    periods = _closed_sites(tickets).distinct().withColumn("periode", F.explode(_standard_periods()))
    exact = periods.groupBy("year_cloture", "periode").agg(F.count_distinct("site").alias("exact"))
    return exact.join(estimates, ["year_cloture", "periode"]).withColumn("error", F.abs(F.col("sites") / F.col("exact") - 1))


def handling_time_summary(tickets: DataFrame) -> DataFrame:
    """Count, mean, median and ninth decile of handling minutes per client, service, both and overall.

    ``level`` tells subtotals from groups whose client or service is NULL.
    """
    minutes = F.col("duree_traitement_mn_oceane")
    told = tickets.where(minutes.isNotNull()).select("client", "service", minutes.alias("minutes"))
    sets = [["client", "service"], ["client"], ["service"], []]
    value = "percentile_disc({}) WITHIN GROUP (ORDER BY minutes)"
    summary = told.groupingSets([[F.col(name) for name in names] for names in sets], "client", "service").agg(
        F.grouping_id().alias("covers"),
        F.count("*").alias("tickets"),
        F.avg("minutes").alias("mean_mn"),
        *(F.expr(value.format(share)).cast("int").alias(name) for share, name in ((0.5, "median_mn"), (0.9, "p90_mn"))),
    )
    level = F.element_at(F.array(*map(F.lit, ("client_service", "client", "service", "all"))), F.col("covers").cast("int") + 1)
    return summary.select(level.alias("level"), "client", "service", "tickets", "mean_mn", "median_mn", "p90_mn")


def client_spellings(tickets: DataFrame) -> DataFrame:
    """Each spelling of a client's name with the client's most frequent one.

    Spellings differ in case, accents and white space only.  Of equally frequent
    ones, the first in binary order is the standard.
    """
    counted = tickets.where("client IS NOT NULL").groupBy("client").agg(F.count("*").alias("tickets"))
    plain = F.trim(F.regexp_replace(strip_accents(F.col("client")), r"(?U)\s+", " "))
    named = counted.withColumn("name", F.lower(F.upper(plain)))
    standard = named.groupBy("name").agg(F.min_by("client", F.struct(-F.col("tickets"), "client")).alias("standard_client"))
    return named.join(standard, "name").select("client", "standard_client", "tickets")


def shared_rows(rows: DataFrame) -> DataFrame:
    """Rows that two different files share, with the number of times that both hold them.

    ``rows`` has ``file``, ``row_idx`` and ``fields``.  Rows are equal if their
    non-NULL fields are, wherever the columns stand.
    """
    known = F.array_sort(F.map_entries(F.map_filter("fields", lambda _, text: text.isNotNull())))
    held = rows.select("file", "row_idx", known.alias("content")).groupBy("content", "file").agg(F.min("row_idx").alias("row"), F.count("*").alias("copies"))
    a, b = (held.select("content", *(F.col(name).alias(f"{name}_{side}") for name in ("file", "row", "copies"))) for side in "ab")
    both = a.join(b, "content").where("file_a < file_b")
    return both.select("file_a", "file_b", "row_a", "row_b", F.least("copies_a", "copies_b").alias("copies"), F.map_from_entries("content").alias("fields"))
