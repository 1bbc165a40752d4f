"""Business rules as functions that SQL text can call.

Each is a temporary SQL function of the session.  Its body is one expression,
which the optimizer puts in the place of the call.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ticketlake.functions.policy import DEFAULT_POLICY, Policy


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _any_of(values: tuple[str, ...]) -> str:
    return f"coalesce(family IN ({', '.join(map(_text, values))}), false)" if values else "false"


def register_policy_functions(spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> None:
    """Register ``ticket_responsibility(family)`` and ``ticket_sla_status(severity, minutes, family)``.

    They follow the rules of :mod:`ticketlake.functions.policy`, for NULLs too.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ticket_responsibility(family STRING) RETURNS STRING
        COMMENT 'Responsible party of a problem family'
        RETURN CASE WHEN {_any_of(policy.client_families)} THEN {_text(policy.client_label)}
                    WHEN {_any_of(policy.other_families)} THEN {_text(policy.other_label)}
                    ELSE {_text(policy.provider_label)} END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ticket_sla_status(severity STRING, minutes INT, family STRING) RETURNS STRING
        COMMENT 'NOK for a blocking ticket over the time limit that is not exempt, else OK'
        RETURN CASE WHEN severity = {_text(policy.blocking_severity)} AND minutes > {policy.sla_limit_minutes}
                         AND NOT {_any_of(policy.exempt_families)} THEN 'NOK' ELSE 'OK' END""")
