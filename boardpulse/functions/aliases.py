"""Alias reconciliation over a title-to-text cell map.

Boards enforce no schema, so one logical field appears under several
titles (``Value``, ``Deal Value``, ``Amount`` ...).  For each row the first
alias whose cell holds a usable value wins.  Usability is judged on the text
before any conversion, so ``TBD`` under an early alias hides a good number
under a later one -- converted values are never coalesced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import PICK_NULL_TOKENS, strip_ws


def _usable(v: Column, tokens) -> Column:
    return v.isNotNull() & ~strip_ws(v).isin(*tokens)


def cell(cells: Column, title: str) -> Column:
    """Text under exactly ``title`` (case-sensitive), NULL when absent."""
    return F.try_element_at(cells, F.lit(title))


def pick_from(values: Sequence[Column], tokens=PICK_NULL_TOKENS) -> Column:
    """First usable value among ``values`` (in order), stripped; NULL when none."""
    if not values:
        return F.lit(None).cast("string")
    parts = [F.when(_usable(v, tokens), strip_ws(v)) for v in values]
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def pick(cells: Column, aliases: Sequence[str], tokens=PICK_NULL_TOKENS) -> Column:
    """First usable value among ``aliases``, stripped; NULL when none."""
    return pick_from([cell(cells, a) for a in aliases], tokens)


def picked_title(cells: Column, aliases: Sequence[str], tokens=PICK_NULL_TOKENS) -> Column:
    """The alias :func:`pick` chose, NULL when none was usable."""
    if not aliases:
        return F.lit(None).cast("string")
    parts = [F.when(_usable(cell(cells, a), tokens), F.lit(a)) for a in aliases]
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]
