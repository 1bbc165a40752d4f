"""Data-quality checks.

Each ``check_*`` returns the violating rows: no rows means the check passes.
``by`` is an optional list of grouping columns (NULL is a group of its own).
``run_checks`` turns a suite of checks into one summary row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.ordered import with_neighbour


def _cols(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count ``n``."""
    return (
        df.select(col)
        .filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row (repeats kept)."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


def check_relationships_where(
    child: DataFrame,
    col: str,
    parent: DataFrame,
    field: str,
    from_condition: Column | None = None,
    to_condition: Column | None = None,
) -> DataFrame:
    """As :func:`check_relationships`, after filtering each side."""
    if from_condition is not None:
        child = child.filter(from_condition)
    if to_condition is not None:
        parent = parent.filter(to_condition)
    return check_relationships(child, col, parent, field)


def check_accepted_range(
    df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Non-NULL values outside the bounds; either bound is optional."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    return df.filter(c.isNotNull() & bad)


def check_at_least_one(df: DataFrame, col: str, by=None) -> DataFrame:
    """Groups (or the whole table) in which the column is never set."""
    by = _cols(by)
    counted = F.count(F.col(col)).alias("n_values")
    agg = df.groupBy(*by).agg(counted) if by else df.agg(counted)
    return agg.filter(F.col("n_values") == 0).select(*by, "n_values")


def check_cardinality_equality(a: DataFrame, col: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged 'a' or 'b'."""
    ca = a.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return ca.subtract(cb).withColumn("side", F.lit("a")).unionByName(
        cb.subtract(ca).withColumn("side", F.lit("b"))
    ).select("side", "value", "n")


def _two_counts(a: DataFrame, b: DataFrame, by) -> DataFrame:
    by = _cols(by)
    if not by:
        ca = a.agg(F.count(F.lit(1)).alias("n_a")).withColumn("__k", F.lit(1))
        cb = b.agg(F.count(F.lit(1)).alias("n_b")).withColumn("__k", F.lit(1))
        return ca.join(cb, "__k", "full_outer").drop("__k")
    ca = a.groupBy(*by).agg(F.count(F.lit(1)).alias("n_a"))
    cb = b.groupBy(*by).agg(F.count(F.lit(1)).alias("n_b"))
    return ca.join(cb, by, "full_outer")


def check_equal_rowcount(a: DataFrame, b: DataFrame, by=None) -> DataFrame:
    """Groups whose row counts differ; one-sided or NULL-key groups score 0."""
    counts = _two_counts(a, b, by)
    score = F.when(F.col("n_a").isNull() | F.col("n_b").isNull(), F.lit(0)).otherwise(
        F.abs(F.col("n_a") - F.col("n_b"))
    )
    return counts.withColumn("score", score.cast("long")).filter(F.col("score") > 0)


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by=None) -> DataFrame:
    """Groups where ``a`` is not smaller: the excess, or 1 when equal."""
    counts = _two_counts(a, b, by)
    score = (
        F.when(F.col("n_a").isNull() | F.col("n_b").isNull(), F.lit(0))
        .when(F.col("n_a") > F.col("n_b"), F.col("n_a") - F.col("n_b"))
        .when(F.col("n_a") == F.col("n_b"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return counts.withColumn("score", score.cast("long")).filter(F.col("score") > 0)


def check_equality(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Rows of the symmetric set difference, tagged 'a_minus_b' or 'b_minus_a'.

    NULLs compare equal; numeric columns may be rounded to ``precision``.
    Differing column sets are an error unless ``columns`` is given.
    """
    if columns is None:
        drop = {c.lower() for c in exclude}
        ca = [c for c in a.columns if c.lower() not in drop]
        cb = [c for c in b.columns if c.lower() not in drop]
        if sorted(x.lower() for x in ca) != sorted(x.lower() for x in cb):
            raise ValueError("relations have different columns; name the columns to compare")
        columns = ca

    def project(df):
        out = []
        for c in columns:
            dtype = df.schema[c].dataType.typeName()
            if precision is not None and dtype in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    pa, pb = project(a), project(b)
    return pa.subtract(pb).withColumn("side", F.lit("a_minus_b")).unionByName(
        pb.subtract(pa).withColumn("side", F.lit("b_minus_a"))
    )


def check_expression(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows for which the expression is false; NULL passes."""
    expr = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(F.coalesce(~expr, F.lit(False)))


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    by=None,
    key: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Ranges that are empty or inconsistent with the next range of their group.

    Rows are ordered by lower bound, upper bound, then ``key``, ascending with
    NULL bounds last.  Reasons:
    'null_bound', 'not_increasing' (lower not below upper, or not at most
    when zero length is allowed) and, against the next row's lower bound,
    'overlaps_next' (gaps allowed: upper must be <= next lower),
    'not_contiguous' (gaps not allowed: equal) or 'no_gap' (gaps required: <).
    The last row of a group has no next row.
    """
    by = _cols(by)
    nxt = with_neighbour(df, by, [lower, upper, *key], [lower], "next", prefix="__next_", nulls_first=False)
    lo, hi, nlo = F.col(lower), F.col(upper), F.col(f"__next_{lower}")
    increasing = (lo <= hi) if zero_length_allowed else (lo < hi)
    if gaps == "allowed":
        ok_next, reason = hi <= nlo, "overlaps_next"
    elif gaps == "not_allowed":
        ok_next, reason = hi == nlo, "not_contiguous"
    elif gaps == "required":
        ok_next, reason = hi < nlo, "no_gap"
    else:
        raise ValueError("gaps is 'allowed', 'not_allowed' or 'required'")
    reasons = F.array(
        F.when(lo.isNull() | hi.isNull(), F.lit("null_bound")),
        F.when(lo.isNotNull() & hi.isNotNull() & ~increasing, F.lit("not_increasing")),
        F.when(hi.isNotNull() & nlo.isNotNull() & ~ok_next, F.lit(reason)),
    )
    return nxt.select("*", F.explode(F.array_compact(reasons)).alias("reason")).drop(f"__next_{lower}")


def check_not_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct values that are on the deny list."""
    return df.select(col).filter(F.col(col).isin(list(values))).distinct()


def check_not_constant(df: DataFrame, col: str, by=None) -> DataFrame:
    """Groups whose non-NULL values are all equal (exactly one distinct value)."""
    by = _cols(by)
    n = F.count_distinct(F.col(col)).alias("n_distinct")
    agg = df.groupBy(*by).agg(n) if by else df.agg(n)
    return agg.filter(F.col("n_distinct") == 1).select(*by)


def check_not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True) -> DataFrame:
    """Values equal to '' (after trimming spaces); NULL passes."""
    c = F.btrim(F.col(col)) if trim_whitespace else F.col(col)
    return df.filter(c == F.lit(""))


def check_not_null_proportion(
    df: DataFrame, col: str, at_least: float, at_most: float = 1.0, by=None
) -> DataFrame:
    """Groups whose share of non-NULL values is outside the inclusive bounds."""
    by = _cols(by)
    share = F.try_divide(F.count(F.col(col)).cast("double"), F.count(F.lit(1)).cast("double")).alias("share")
    agg = df.groupBy(*by).agg(share) if by else df.agg(share)
    return agg.filter((F.col("share") < F.lit(at_least)) | (F.col("share") > F.lit(at_most)))


def check_recency(
    df: DataFrame,
    col: str,
    now,
    interval: int,
    datepart: str = "day",
    by=None,
    ignore_time_component: bool = False,
) -> DataFrame:
    """The newest value (per group) when it is older than ``now`` minus the interval.

    ``now`` is a parameter so runs are reproducible.  An empty table passes; a
    table with rows but no value fails.
    """
    by = _cols(by)
    unit = datepart.upper()
    now_col = F.lit(now).cast("timestamp_ntz")
    threshold = F.timestamp_add(unit, F.lit(-interval), now_col)
    latest = F.max(F.col(col)).alias("latest")
    agg = (df.groupBy(*by).agg(latest, F.count(F.lit(1)).alias("__rows")) if by
           else df.agg(latest, F.count(F.lit(1)).alias("__rows")))
    agg = agg.filter(F.col("__rows") > 0).withColumn("threshold", threshold)
    if ignore_time_component:
        stale = F.to_date("latest") < F.to_date("threshold")
    else:
        stale = F.col("latest").cast("timestamp_ntz") < F.col("threshold")
    return agg.filter(F.col("latest").isNull() | stale).select(*by, "latest", "threshold")


def check_sequential_values(
    df: DataFrame, col: str, interval: int = 1, datepart: str | None = None, by=None
) -> DataFrame:
    """Values that are not their predecessor plus the step (duplicates fail).

    The first value of each group passes.  Returns the value and
    ``previous_<col>``.
    """
    by = _cols(by)
    prev = f"previous_{col}"
    ordered = with_neighbour(df.select(*by, col), by, [col], [col], "previous", prefix="previous_")
    if datepart:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col(prev))
    else:
        expected = F.col(prev) + F.lit(interval)
    return ordered.filter(F.col(prev).isNotNull() & (F.col(col) != expected))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations occurring more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


# --- Suites -----------------------------------------------------------------


@dataclass(frozen=True)
class RowCheck:
    """A check computed as one aggregate over a table.

    ``failures`` is an aggregate expression counting failures (for example
    ``count_if(col IS NULL)``); all row checks of one table share one scan.
    """

    name: str
    table: str
    failures: Column
    severity: str = "error"


@dataclass(frozen=True)
class SetCheck:
    """A check given by its violating rows; failures is their count."""

    name: str
    violations: DataFrame
    severity: str = "error"


def run_checks(tables: dict[str, DataFrame], checks: Sequence[RowCheck | SetCheck], warn_if: int = 1, error_if: int = 1) -> DataFrame:
    """One summary row per check: ``check_name``, ``failures``, ``status``.

    Row checks on the same table are evaluated together in one aggregation;
    set checks are counted separately and everything is unioned.  A check
    with ``failures >= error_if`` fails (severity 'error') or warns (severity
    'warn' and ``failures >= warn_if``); otherwise it passes.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck]] = {}
    for chk in checks:
        if isinstance(chk, RowCheck):
            by_table.setdefault(chk.table, []).append(chk)
    for table, group in by_table.items():
        agg = tables[table].agg(*[c.failures.cast("long").alias(f"c{i}") for i, c in enumerate(group)])
        stack = F.array(
            *[
                F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures"), F.lit(c.severity).alias("severity"))
                for i, c in enumerate(group)
            ]
        )
        parts.append(agg.select(F.inline(stack)))
    for chk in checks:
        if isinstance(chk, SetCheck):
            parts.append(
                chk.violations.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(chk.name).alias("check_name"), "failures", F.lit(chk.severity).alias("severity")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    status = (
        F.when((F.col("severity") == "error") & (failures >= error_if), F.lit("fail"))
        .when((F.col("severity") == "warn") & (failures >= warn_if), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("check_name", failures.alias("failures"), status.alias("status"))
