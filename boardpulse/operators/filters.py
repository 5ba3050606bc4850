"""Report filters: user patterns over the clean tables.

A filter set has up to five entries -- sector, status, quarter, owner and
customer.  Sector, status, owner and customer are case-insensitive,
unanchored regular expressions (``solar|wind``, ``^Open$``); quarter is an
exact label (``Q3 2025``).  A NULL or empty entry is not set; any other value,
even a blank, applies.  Deals honour sector, status, quarter and owner; work
orders honour sector, status, quarter and customer.  NULL values never match.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_KEYS = ("sector", "status", "quarter", "owner", "customer")
PATTERN_KEYS = ("sector", "status", "owner", "customer")
DEAL_FILTER_KEYS = ("sector", "status", "quarter", "owner")
WORK_ORDER_FILTER_KEYS = ("sector", "status", "quarter", "customer")

# Regex flags: case-insensitive with Unicode case folding.
_CASE_FOLD = "(?iu)"


def matches_pattern(value: Column, pattern: Column | str) -> Column:
    """True where ``value`` contains a match of the regex ``pattern``,
    ignoring case; NULL values never match."""
    if isinstance(pattern, str):
        return F.coalesce(value.rlike(_CASE_FOLD + pattern), F.lit(False))
    return F.coalesce(F.rlike(value, F.concat(F.lit(_CASE_FOLD), pattern)), F.lit(False))


def compiles(pattern: Column) -> Column:
    """Whether a text is a valid regular expression."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def rejected_patterns(filter_sets: DataFrame) -> DataFrame:
    """Saved filter entries that aren't valid regular expressions and so select nothing."""
    entries = F.inline(F.array(*(F.struct(F.lit(k).alias("filter"), F.col(k).alias("pattern")) for k in PATTERN_KEYS)))
    return filter_sets.select("filter_id", "created_by", entries).filter((F.col("pattern") != "") & ~compiles(F.col("pattern")))


def is_set(value) -> bool:
    return value is not None and value != ""


def set_filters(filters: Mapping | None, keys=FILTER_KEYS) -> dict:
    """The entries of ``filters`` that apply (non-empty), in key order."""
    filters = filters or {}
    return {k: filters[k] for k in keys if is_set(filters.get(k))}


def filter_condition(filters: Mapping | None, keys) -> Column:
    """Conjunction of the set filters among ``keys`` (True when none)."""
    cond = F.lit(True)
    for k, v in set_filters(filters, keys).items():
        c = (F.col("quarter") == F.lit(v)) if k == "quarter" else matches_pattern(F.col(k), v)
        cond = cond & F.coalesce(c, F.lit(False))
    return cond


def filter_deals(deals: DataFrame, filters: Mapping | None) -> DataFrame:
    return deals.filter(filter_condition(filters, DEAL_FILTER_KEYS))


def filter_work_orders(work_orders: DataFrame, filters: Mapping | None) -> DataFrame:
    return work_orders.filter(filter_condition(filters, WORK_ORDER_FILTER_KEYS))


def filter_contains(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` contains a case-insensitive match of ``pattern``."""
    return df.filter(matches_pattern(F.col(column), pattern))


def filter_quarter(df: DataFrame, quarter: str | None) -> DataFrame:
    """Rows whose quarter label equals ``quarter`` exactly; all rows when it
    is empty or NULL."""
    if not is_set(quarter):
        return df
    return df.filter(F.col("quarter") == F.lit(quarter))


def filters_applied(filters: Mapping | None) -> str:
    """``none``, or the set filters as key-sorted JSON."""
    applied = set_filters(filters)
    return json.dumps(dict(sorted(applied.items())), ensure_ascii=False, separators=(",", ":")) if applied else "none"
