"""Canonical status and sector labels, deal-value imputation and buckets.

The vocabularies are arguments with defaults, so the same expressions serve
other boards; the defaults are the labels the reports are built around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import title_case

# Status labels and the lower-cased texts that map to each (whole-text match).
STATUS_LABELS = (
    ("Open", ("open", "active")),
    ("In Progress", ("in progress", "inprogress", "in-progress")),
    ("Closed", ("closed", "done", "complete")),
    ("Completed", ("completed",)),
    ("Won", ("won", "closed won")),
    ("Lost", ("lost", "closed lost", "dead")),
    ("On Hold", ("on hold", "hold", "paused", "m. projects on hold")),
    ("Pending", ("pending",)),
    ("New", ("new",)),
    ("Update Required", ("update required",)),
)

# Sector labels and their keywords; the first rule with a keyword contained
# in the lower-cased text wins, so the order matters ("fintech" is Technology).
SECTOR_RULES = (
    ("Energy", ("energy", "oil", "oil & gas", "gas")),
    ("Renewables", ("renewables", "solar")),
    ("Technology", ("tech", "technology", "it", "software", "saas")),
    ("Finance", ("finance", "financial", "banking", "fintech")),
    ("Healthcare", ("healthcare", "health", "pharma", "medical")),
    ("Manufacturing", ("manufacturing", "industrial")),
    ("Retail", ("retail", "ecommerce", "e-commerce")),
    ("Construction", ("construction",)),
    ("Real Estate", ("real estate",)),
    ("Telecom", ("telecom", "telecommunications")),
    ("Education", ("education", "edtech")),
    ("Logistics", ("logistics", "supply chain")),
    ("Mining", ("mining",)),
    ("Infrastructure", ("infra", "infrastructure")),
    ("Agriculture", ("agriculture", "agri")),
    ("Defence", ("defence", "defense")),
    ("Government", ("government", "govt")),
)

# Deal buckets by canonical status.
OPEN_STATUSES = ("Open", "In Progress", "Pending", "New")
WON_STATUS = "Won"
LOST_STATUS = "Lost"

# Values given to deals whose amount is missing or unreadable, by priority.
IMPUTED_VALUE_HIGH = 500_000.0
IMPUTED_VALUE_MEDIUM = 250_000.0
IMPUTED_VALUE_OTHER = 100_000.0

CANONICAL_STATUSES = tuple(label for label, _ in STATUS_LABELS) + ("Unknown",)


def normalize_status(picked: Column, labels=STATUS_LABELS) -> Column:
    """Canonical status of picked status text; unknown text is title-cased
    and missing text is ``Unknown`` (never NULL)."""
    low = F.lower(picked)
    mapped = None
    for label, keys in labels:
        mapped = (F.when(low.isin(*keys), F.lit(label)) if mapped is None
                  else mapped.when(low.isin(*keys), F.lit(label)))
    return F.when(picked.isNull(), F.lit("Unknown")).otherwise(F.coalesce(mapped, title_case(picked)))


def normalize_sector(picked: Column, rules=SECTOR_RULES) -> Column:
    """Sector label by the first keyword rule contained in the text;
    unmatched text is title-cased and missing text stays NULL."""
    low = F.lower(picked)
    mapped = None
    for label, keys in rules:
        hit = None
        for k in keys:
            c = low.contains(k)
            hit = c if hit is None else (hit | c)
        mapped = F.when(hit, F.lit(label)) if mapped is None else mapped.when(hit, F.lit(label))
    return F.when(picked.isNotNull(), F.coalesce(mapped, title_case(picked)))


def imputed_value(priority: Column) -> Column:
    """Stand-in deal value by priority (compared case-insensitively)."""
    low = F.lower(priority)
    return (
        F.when(low == "high", F.lit(IMPUTED_VALUE_HIGH))
        .when(low == "medium", F.lit(IMPUTED_VALUE_MEDIUM))
        .otherwise(F.lit(IMPUTED_VALUE_OTHER))
    )


def impute_by_priority(parsed: Column, priority: Column) -> Column:
    """Parsed value, or the priority's stand-in where it is NULL (0 stays 0)."""
    return F.coalesce(parsed, imputed_value(priority))


def status_bucket(status: Column) -> Column:
    """``open``, ``won`` or ``lost`` by exact canonical status, else NULL."""
    return (
        F.when(status.isin(*OPEN_STATUSES), F.lit("open"))
        .when(status == WON_STATUS, F.lit("won"))
        .when(status == LOST_STATUS, F.lit("lost"))
    )
