"""Business policy: who is responsible for a ticket and whether it breached the SLA.

All labels, lists and limits live in one :class:`Policy` value so a team can run
the same reports under another contract.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_FAULT = "Aucune anomalie côté Orange : "

# Problem families that put the ticket on the customer's side.
DEFAULT_CLIENT_FAMILIES = (
    _NO_FAULT + "Configuration client",
    _NO_FAULT + "Environnement client",
    "CLIENTS",
)
# Problem families that belong to neither the provider nor the customer.
DEFAULT_OTHER_FAMILIES = (
    _NO_FAULT + "Assistance",
    _NO_FAULT + "Autres",
    "Assistance",
    "AUTRE",
    "Hors Responsabilité Groupe Orange",
)

SEVERITIES = ("Mineur", "Majeur", "Bloquant")


@dataclass(frozen=True)
class Policy:
    client_families: tuple[str, ...] = DEFAULT_CLIENT_FAMILIES
    other_families: tuple[str, ...] = DEFAULT_OTHER_FAMILIES
    provider_label: str = "Orange"
    client_label: str = "Client"
    other_label: str = "Autres"
    blocking_severity: str = "Bloquant"
    sla_limit_minutes: int = 240
    severities: tuple[str, ...] = field(default=SEVERITIES)

    @property
    def parties(self) -> tuple[str, str, str]:
        return (self.provider_label, self.client_label, self.other_label)

    @property
    def exempt_families(self) -> tuple[str, ...]:
        return self.client_families + self.other_families


DEFAULT_POLICY = Policy()


def responsibility(family: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Responsible party of a problem family; exact, case-sensitive matches.

    Anything not listed, NULL included, is the provider's.
    """
    return (
        F.when(family.isin(*policy.client_families), F.lit(policy.client_label))
        .when(family.isin(*policy.other_families), F.lit(policy.other_label))
        .otherwise(F.lit(policy.provider_label))
    )


def sla_status(
    severity: Column, duration: Column, family: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """'NOK' for a blocking ticket over the limit that is not exempt, else 'OK'.

    A NULL family is not exempt (it can breach); a NULL duration cannot breach.
    """
    exempt = F.coalesce(family.isin(*policy.exempt_families), F.lit(False))
    breach = (severity == F.lit(policy.blocking_severity)) & (
        duration > F.lit(policy.sla_limit_minutes)
    ) & ~exempt
    return F.when(F.coalesce(breach, F.lit(False)), F.lit("NOK")).otherwise(F.lit("OK"))


def is_incident(ticket_type: Column) -> Column:
    """Ticket type equals INCIDENT after trimming white space and upper-casing."""
    return F.upper(strip_whitespace(ticket_type)) == F.lit("INCIDENT")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
