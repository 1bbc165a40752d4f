"""Ticket reports: monthly trends, distributions, top-k rankings and SLA compliance.

Every report takes the ticket table and a scope ``(client, years, periods)``.
``client=None`` computes the report for every non-NULL client value in one
pass; each exact client value is its own report.  The scope keeps tickets whose
stored ``year_cloture`` is requested and whose ``date_cloture`` month is among
the months of the period tokens.

Plans are shaped for large tables:

* zero-filled monthly grids are one aggregation per client with one
  conditional count per grid cell, so no grid join or cross join is needed and
  the hot client is pre-aggregated map-side;
* top-k reports aggregate first and rank the (small) per-client value counts
  with a window limited to k rows per client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.periods import FRENCH_MONTHS, report_months
from ticketlake.functions.policy import DEFAULT_POLICY, Policy, is_incident, responsibility, sla_status
from ticketlake.sources.tables import work_path

# Columns the reports read from the ticket table.
REPORT_COLUMNS = [
    "numero_ticket",
    "etat",
    "date_cloture",
    "description",
    "client",
    "site_client",
    "criticite",
    "service",
    "niveau_resolution",
    "duree_traitement_mn_oceane",
    "engagement",
    "action_resolution",
    "famille_probleme",
    "type_ticket",
    "year_cloture",
]


def scan_tickets(tickets: DataFrame, client: str | None = None, years: Sequence[int] | None = None) -> DataFrame:
    """Report columns of the tickets of one client and closing years, plus ``month_clos``.

    Both filters are optional and are plain column predicates, so they reach
    the Parquet scan.
    """
    df = tickets
    if client is not None:
        df = df.filter(F.col("client") == F.lit(client))
    if years is not None:
        df = df.filter(F.col("year_cloture").isin(list(years)))
    return df.select(*REPORT_COLUMNS, F.month("date_cloture").alias("month_clos"))


def scope_filter(years: Sequence[int], periods: Sequence[str] | None, client: str | None = None) -> Column:
    """Predicate of the report scope; NULL years, dates and clients never match."""
    months = report_months(periods)
    cond = (
        F.col("client").isNotNull()
        & F.col("year_cloture").isin(list(years))
        & F.col("date_cloture").isNotNull()
    )
    if len(months) < 12:
        cond = cond & F.month("date_cloture").isin(months)
    if client is not None:
        cond = cond & (F.col("client") == F.lit(client))
    return cond


def period_scope(
    tickets: DataFrame, client: str | None, years: Sequence[int], periods: Sequence[str] | None
) -> DataFrame:
    """Tickets in scope, with the stored closing year and the closing month."""
    return tickets.filter(scope_filter(years, periods, client)).select(
        "numero_ticket",
        F.col("year_cloture"),
        F.month("date_cloture").alias("month"),
    )


def _clients(tickets: DataFrame, client: str | None) -> DataFrame:
    base = tickets.filter(F.col("client").isNotNull())
    if client is not None:
        base = base.filter(F.col("client") == F.lit(client))
    return base


def monthly_wide(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    categories: Sequence[tuple[str, Column]],
    counted: Column | None = None,
) -> DataFrame:
    """Zero-filled grid: one row per client, year and month, one count per category.

    Count columns are named ``n0``, ``n1``, ... in the order of ``categories``.

    Every non-NULL client of the table gets every requested (year, month), even
    without rows in scope.  With a single ``client`` the grid is returned for
    that client even when it has no tickets at all.
    """
    months = report_months(periods)
    years = list(years)
    # Per-row cell code yyyymm, then one conditional count per (cell, category):
    # the aggregate list is built as SQL text to keep plan construction cheap.
    base = _clients(tickets, client).withColumn(
        "__cell",
        F.when(
            F.col("year_cloture").isin(years) & F.col("date_cloture").isNotNull() & (
                counted if counted is not None else F.lit(True)
            ),
            F.col("year_cloture") * 100 + F.month("date_cloture"),
        ),
    )
    cat_cols = []
    for idx, (_, cond) in enumerate(categories):
        base = base.withColumn(f"__cat{idx}", cond)
        cat_cols.append(f"__cat{idx}")
    agg_sql = []
    cells = []
    for y in years:
        for m in months:
            names = []
            for idx in range(len(categories)):
                name = f"c_{y}_{m}_{idx}"
                agg_sql.append(f"count_if(__cell = {y * 100 + m} AND __cat{idx}) AS {name}")
                names.append((f"n{idx}", name))
            cells.append((y, m, names))
    aggs = [F.expr(a) for a in agg_sql]
    agg_names = [a.rsplit(" AS ", 1)[1] for a in agg_sql]
    if client is None:
        counts = base.groupBy("client").agg(*aggs)
    else:
        counts = base.agg(*aggs).select(F.lit(client).alias("client"), *agg_names)
    grid = "inline(array(" + ", ".join(
        "named_struct('year', {y}, 'month', {m}, {fields})".format(
            y=y, m=m, fields=", ".join(f"'{label}', {name}" for label, name in names)
        )
        for y, m, names in cells
    ) + "))"
    return counts.select("client", F.expr(grid))


def monthly_incidents(
    tickets: DataFrame, client: str | None, years: Sequence[int], periods: Sequence[str] | None
) -> DataFrame:
    """Incidents closed per client, year and month, zero-filled."""
    wide = monthly_wide(tickets, client, years, periods, [("n", F.lit(True))], is_incident(F.col("type_ticket")))
    return wide.select("client", "year", "month", F.col("n0").alias("n"))


def monthly_severity_wide(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    cats = [(sev, F.col("criticite") == F.lit(sev)) for sev in policy.severities]
    return monthly_wide(tickets, client, years, periods, cats, is_incident(F.col("type_ticket")))


def _long(wide: DataFrame, labels: Sequence[str], name: str) -> DataFrame:
    stack = F.array(
        *[F.struct(F.lit(lab).alias(name), F.col(f"n{i}").alias("n")) for i, lab in enumerate(labels)]
    )
    return wide.select("client", "year", "month", F.inline(stack))


def monthly_severity(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incidents closed per client, year, month and severity (exact labels), zero-filled."""
    wide = monthly_severity_wide(tickets, client, years, periods, policy)
    return _long(wide, policy.severities, "severity")


def monthly_responsibility(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Tickets per client, year, month and responsible party, zero-filled."""
    party = responsibility(F.col("famille_probleme"), policy)
    cats = [(p, party == F.lit(p)) for p in policy.parties]
    wide = monthly_wide(tickets, client, years, periods, cats)
    return _long(wide, policy.parties, "party")


def _count_by(scope: DataFrame, value: Column, name: str) -> DataFrame:
    return (
        scope.select("client", value.alias(name))
        .filter(F.col(name).isNotNull())
        .groupBy("client", name)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _scope(tickets, client, years, periods) -> DataFrame:
    return tickets.filter(scope_filter(years, periods, client))


def severity_distribution(tickets, client, years, periods) -> DataFrame:
    """Tickets per client and observed non-NULL severity (as stored)."""
    return _count_by(_scope(tickets, client, years, periods), F.col("criticite"), "severity")


def responsibility_distribution(tickets, client, years, periods, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tickets per client and responsible party."""
    scope = _scope(tickets, client, years, periods)
    return _count_by(scope, responsibility(F.col("famille_probleme"), policy), "party")


def sla_compliance(tickets, client, years, periods, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tickets per client and SLA status ('OK' or 'NOK')."""
    scope = _scope(tickets, client, years, periods)
    status = sla_status(F.col("criticite"), F.col("duree_traitement_mn_oceane"), F.col("famille_probleme"), policy)
    return _count_by(scope, status, "status")


def top_values(counts: DataFrame, name: str, k: int) -> DataFrame:
    """Rank values per client by count descending, then value ascending; keep k."""
    w = Window.partitionBy("client").orderBy(F.col("n").desc(), F.col(name).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("client", name, "n", "rank")
    )


def top_k(tickets, client, years, periods, column: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values of ``column`` per client."""
    counts = _count_by(_scope(tickets, client, years, periods), F.col(column), column)
    return top_values(counts, column, k)


def top_services(tickets, client, years, periods, k: int = 5) -> DataFrame:
    return top_k(tickets, client, years, periods, "service", k)


def top_resolution_levels(tickets, client, years, periods, k: int = 5) -> DataFrame:
    return top_k(tickets, client, years, periods, "niveau_resolution", k)


def top_sites(tickets, client, years, periods, k: int = 10) -> DataFrame:
    return top_k(tickets, client, years, periods, "site_client", k)


def top_problems(tickets, client, years, periods, k: int = 10) -> DataFrame:
    return top_k(tickets, client, years, periods, "famille_probleme", k)


def sla_breaches(tickets, client, years, periods, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tickets in scope that breach the SLA, with a default description."""
    scope = _scope(tickets, client, years, periods)
    status = sla_status(F.col("criticite"), F.col("duree_traitement_mn_oceane"), F.col("famille_probleme"), policy)
    return scope.filter(status == F.lit("NOK")).select(
        "client",
        "numero_ticket",
        F.coalesce(F.col("description"), F.lit("Aucune description")).alias("description"),
        "site_client",
        "duree_traitement_mn_oceane",
        F.lit("").alias("remark"),
    )


def distinct_years(tickets: DataFrame) -> DataFrame:
    """Distinct non-NULL stored closing years."""
    return tickets.select(F.col("year_cloture").alias("year")).filter(F.col("year").isNotNull()).distinct()


def distinct_clients(tickets: DataFrame) -> DataFrame:
    """Distinct non-NULL client values, compared exactly."""
    return tickets.select("client").filter(F.col("client").isNotNull()).distinct()


def with_share(report: DataFrame, by: str = "client", value: str = "n") -> DataFrame:
    """Add ``pct``: the row's share of its group's shown total, one decimal, halves up.

    Integer arithmetic keeps the rounding exact; a zero total gives 0.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(by))
    tenths = F.when(total == 0, F.lit(0)).otherwise(
        F.floor((F.col(value) * 2000 + total) / (total * 2))
    )
    pct = (tenths.cast("decimal(6,0)") / F.lit(10)).cast("decimal(4,1)")
    return report.withColumn("pct", pct)


def year_over_year(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Monthly severity counts laid out month first, then year.

    ``position`` runs 1.. over (month, year); ``label`` reads like
    'Juillet (25)'; one column per severity.
    """
    years = sorted(years)
    months = report_months(periods)
    month_rank = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")) - 1
    year_rank = F.array_position(F.array(*[F.lit(y) for y in years]), F.col("year")) - 1
    names = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    wide = monthly_severity_wide(tickets, client, years, periods, policy)
    return wide.select(
        "client",
        (month_rank * len(years) + year_rank + 1).cast("int").alias("position"),
        F.format_string("%s (%02d)", F.element_at(names, F.col("month")), F.col("year") % 100).alias("label"),
        *[F.col(f"n{i}").cast("long").alias(sev.lower()) for i, sev in enumerate(policy.severities)],
    )


def report_pack(
    tickets: DataFrame,
    client: str | None,
    years: Sequence[int],
    periods: Sequence[str] | None,
    policy: Policy = DEFAULT_POLICY,
    top: dict[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The ten aggregate reports of one scope in long form, plus the breach list.

    One scan and one shuffle: a single aggregation over grouping sets.  The
    (client) set lists every client; (client, cell) sets count the monthly
    grid cells; (client, value) sets count the distributions and rankings.
    The aggregate is small (per client and value) and is checkpointed, then
    each report is read from it.  Rows are
    ``(report, client, year, month, category, rank, n)``.
    """
    top = top or {"service": 5, "niveau_resolution": 5, "site_client": 10, "famille_probleme": 10}
    names = {
        "service": "top_services",
        "niveau_resolution": "top_resolution_levels",
        "site_client": "top_sites",
        "famille_probleme": "top_problems",
    }
    months = report_months(periods)
    years = list(years)
    sevs = list(policy.severities)
    parties = list(policy.parties)
    in_scope = scope_filter(years, periods, client)
    ym = F.col("year_cloture") * 100 + F.month("date_cloture")
    incident = is_incident(F.col("type_ticket"))
    party = responsibility(F.col("famille_probleme"), policy)
    sev_idx = F.array_position(F.array(*[F.lit(x) for x in sevs]), F.col("criticite"))
    party_idx = F.array_position(F.array(*[F.lit(x) for x in parties]), party)
    base = _clients(tickets, client).select(
        "client",
        in_scope.alias("__in"),
        # One cell id per zero-filled grid cell: grid * 10^8 + (yyyymm * 10 + category).
        F.when(in_scope & incident, ym * 10).alias("mi_cell"),
        F.when(in_scope & incident & (sev_idx > 0), F.lit(100_000_000) + ym * 10 + sev_idx).alias("ms_cell"),
        F.when(in_scope, F.lit(200_000_000) + ym * 10 + party_idx).alias("mr_cell"),
        F.col("criticite"),
        party.alias("party"),
        sla_status(F.col("criticite"), F.col("duree_traitement_mn_oceane"), F.col("famille_probleme"), policy).alias(
            "status"
        ),
        "service",
        "niveau_resolution",
        "site_client",
        "famille_probleme",
    )
    cell_cols = ["mi_cell", "ms_cell", "mr_cell"]
    value_cols = ["criticite", "party", "status", *top]
    keys = cell_cols + value_cols
    sets = [["client"]] + [["client", c] for c in keys]
    gid = F.expr("grouping_id(" + ", ".join(["client", *keys]) + ")")
    grouped = base.groupingSets(sets, "client", *keys).agg(
        F.count_if(F.col("__in")).alias("n"), F.count(F.lit(1)).alias("n_rows"), gid.alias("__gid")
    )
    if client is not None:
        grouped = grouped.filter(F.col("client") == F.lit(client))
    # Materialise the small aggregate once as a table in the shared folder:
    # the tickets are scanned once, and a lost executor does not rescan them.
    spark = grouped.sparkSession
    path = work_path(spark, "report-pack")
    grouped.write.parquet(path)
    grouped = spark.read.parquet(path)

    # grouping_id bit of a column: 1 when the column is aggregated away.
    width = len(keys)
    all_set = (1 << width) - 1

    def only(c):
        bit = 1 << (width - 1 - keys.index(c))
        return grouped.filter((F.col("__gid") == F.lit(all_set ^ bit)) & F.col(c).isNotNull())

    # Zero-filled grids: every client, every (year, month[, category]) cell,
    # looked up in a per-client map of the observed cells.
    cells = None
    for c in cell_cols:
        part = only(c).select("client", F.col(c).cast("long").alias("cell"), F.col("n_rows").alias("n"))
        cells = part if cells is None else cells.unionByName(part)
    everyone = grouped.filter(F.col("__gid") == F.lit(all_set)).select(
        "client", F.lit(None).cast("long").alias("cell"), F.lit(None).cast("long").alias("n")
    )
    per_client = everyone.unionByName(cells).groupBy("client").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("cell").isNotNull(), F.struct("cell", "n")))).alias("m")
    )
    entries = []
    for y in years:
        for m in months:
            code = (y * 100 + m) * 10
            entries.append(("monthly_incidents", y, m, None, code))
            for i, sv in enumerate(sevs, start=1):
                entries.append(("monthly_severity", y, m, sv, 100_000_000 + code + i))
            for i, pt in enumerate(parties, start=1):
                entries.append(("monthly_responsibility", y, m, pt, 200_000_000 + code + i))

    def sql_text(v):
        return "CAST(NULL AS STRING)" if v is None else "'" + str(v).replace("'", "''") + "'"

    grid_sql = "inline(array(" + ", ".join(
        f"named_struct('report', '{r}', 'year', {y}, 'month', {m}, 'category', {sql_text(label)}, "
        f"'rank', CAST(NULL AS INT), 'n', coalesce(try_element_at(m, CAST({code} AS BIGINT)), CAST(0 AS BIGINT)))"
        for r, y, m, label, code in entries
    ) + "))"
    monthly = per_client.select("client", F.expr(grid_sql))

    def value_set(c):
        return only(c).filter(F.col("n") > 0).select("client", F.col(c).alias("category"), "n")

    parts = [monthly.select("report", "client", "year", "month", "category", "rank", "n")]
    for c, report in [("criticite", "severity_distribution"), ("party", "responsibility_distribution"),
                      ("status", "sla_compliance")]:
        parts.append(
            value_set(c).select(
                F.lit(report).alias("report"), "client", F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("int").alias("month"), "category", F.lit(None).cast("int").alias("rank"), "n",
            )
        )
    for c, k in top.items():
        ranked = top_values(value_set(c).withColumnRenamed("category", c), c, k)
        parts.append(
            ranked.select(
                F.lit(names[c]).alias("report"), "client", F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("int").alias("month"), F.col(c).alias("category"),
                F.col("rank").cast("int").alias("rank"), "n",
            )
        )
    pack = parts[0]
    for p in parts[1:]:
        pack = pack.unionByName(p)
    return pack, sla_breaches(tickets, client, years, periods, policy)
