"""Conform flattened board items to a typed clean table.

One row out per row in, no shuffle: alias choice happens in one projection
and conversion in the next, so each picked text is computed once and the
large date and amount expressions refer to it by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.aliases import cell, pick_from, picked_title
from ..functions.amounts import amount_from_prepared, parse_amount, prepare_amount_text
from ..functions.dates import format_date, parse_date, quarter_label, with_parsed_dates
from ..functions.labels import impute_by_priority, normalize_sector, normalize_status
from ..functions.text import clean_text
from .specs import TableSpec

_PICK = "__pick_"
_PRIORITY = "__pick_priority_for_value"


def _alias_titles(spec: TableSpec) -> list[str]:
    titles: list[str] = []
    for _, rule, aliases in spec.columns:
        titles.extend(a for a in aliases if a not in titles)
    titles.extend(a for a in spec.priority_aliases if a not in titles)
    return titles


def cell_columns(spec: TableSpec, cells: Column) -> list[Column]:
    """Each distinct alias title looked up once in the cell map."""
    return [cell(cells, t).alias(f"__cell_{i}") for i, t in enumerate(_alias_titles(spec))]


def picked_columns(spec: TableSpec, cells: Column | None = None) -> list[Column]:
    """The picked (stripped, usable) text of every aliased column.  With
    ``cells`` the lookups are inline; without, they read the columns of
    :func:`cell_columns`."""
    index = {t: i for i, t in enumerate(_alias_titles(spec))}

    def lookup(title: str) -> Column:
        return cell(cells, title) if cells is not None else F.col(f"__cell_{index[title]}")

    def first_usable(aliases) -> Column:
        return pick_from([lookup(a) for a in aliases])

    cols = []
    for name, rule, aliases in spec.columns:
        if rule == "name":
            continue
        cols.append(first_usable(aliases).alias(_PICK + name))
    if spec.priority_aliases:
        cols.append(first_usable(spec.priority_aliases).alias(_PRIORITY))
    return cols


def picked_title_columns(spec: TableSpec, cells: Column) -> list[Column]:
    """The alias title each aliased column took its value from."""
    return [
        picked_title(cells, aliases).alias(name)
        for name, rule, aliases in spec.columns
        if rule != "name"
    ]


def convert(rule: str, picked: Column, item_name: Column, priority: Column | None = None) -> Column:
    """Apply one conversion rule to a picked text."""
    if rule == "name":
        return clean_text(item_name)
    if rule == "text":
        return clean_text(picked)
    if rule == "status":
        return normalize_status(picked)
    if rule == "sector":
        return normalize_sector(picked)
    if rule == "amount":
        return parse_amount(picked)
    if rule == "deal_value":
        return impute_by_priority(parse_amount(picked), priority)
    if rule == "date":
        return parse_date(picked)
    if rule == "quarter":
        return quarter_label(parse_date(picked))
    raise ValueError(f"unknown rule {rule!r}")


def conform(items: DataFrame, spec: TableSpec, keep: Sequence[str] = ("page_id", "item_id"),
            with_picks: bool = False) -> DataFrame:
    """Typed clean table from rows holding ``cells`` (title -> text map) and
    ``item_name``; the ``keep`` columns are carried ahead of the data columns.

    The work is staged in projections -- map lookups, alias picks, prepared
    text, regex matches, conversions -- so every intermediate is computed once
    per row and the generated code stays within whole-stage code generation.
    """
    return convert_picked(picked_texts(items, spec, keep), spec, keep, with_picks)


def picked_texts(items: DataFrame, spec: TableSpec, keep: Sequence[str] = ("page_id", "item_id")) -> DataFrame:
    """The first half of :func:`conform`: the text that each column is read from."""
    looked_up = items.select(*keep, F.col("item_name"), *cell_columns(spec, F.col("cells")))
    return looked_up.select(*keep, F.col("item_name"), *picked_columns(spec))


def convert_picked(picked: DataFrame, spec: TableSpec, keep: Sequence[str] = ("page_id", "item_id"),
                   with_picks: bool = False) -> DataFrame:
    """The second half: the texts of :func:`picked_texts` read as typed columns."""
    amounts = [name for name, rule, _ in spec.columns if rule in ("amount", "deal_value")]
    prepared = picked.select(
        *picked.columns, *[prepare_amount_text(F.col(_PICK + n)).alias(f"__amount_text_{n}") for n in amounts]
    )
    dated = {f"__date_of_{name}": _PICK + name for name, rule, _ in spec.columns if rule in ("date", "quarter")}
    staged = with_parsed_dates(prepared, dated)
    out = []
    for name, rule, _ in spec.columns:
        if rule == "date":
            col = F.col(f"__date_of_{name}")
        elif rule == "quarter":
            col = quarter_label(F.col(f"__date_of_{name}"))
        elif rule == "amount":
            col = amount_from_prepared(F.col(f"__amount_text_{name}"))
        elif rule == "deal_value":
            col = impute_by_priority(amount_from_prepared(F.col(f"__amount_text_{name}")), F.col(_PRIORITY))
        else:
            col = convert(rule, F.col(_PICK + name) if rule != "name" else None, F.col("item_name"))
        out.append(col.alias(name))
    picks = [F.col(_PICK + n).alias("pick_" + n) for n, r, _ in spec.columns if r != "name"] if with_picks else []
    return staged.select(*keep, *out, *picks)


def report_view(clean: DataFrame, spec: TableSpec) -> DataFrame:
    """The data columns as reports see them: dates rendered as ISO text with
    ``Unknown`` for a missing date (so a missing date never counts as null)."""
    cols = []
    for name, rule, _ in spec.columns:
        c = F.col(name)
        cols.append((format_date(c) if rule == "date" else c).alias(name))
    return clean.select(*cols)
