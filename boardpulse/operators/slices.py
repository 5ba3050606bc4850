"""Scorecards for many slices at once (saved filter sets, tagged questions).

Filtering the clean table once per slice would scan it once per slice.
Instead the facts are pre-aggregated once into a cube of additive parts over
the filter dimensions, and every distinct slice reads the few cube cells it
selects:

1. ``cube(dims)`` of the scorecard parts; ``grouping_id`` gives each cell's
   level (which dimensions are rolled up).  A slice reads cells of the level
   whose rolled-up dimensions are exactly its unset filters.
2. Regex filters are resolved on *distinct* values: each distinct pattern of
   a dimension is tested against each distinct value of that dimension (a
   small theta join of two de-duplicated sets).  The quarter filter is an equality.
3. Each slice is joined to the cells matching its first regex filter (or
   only its level and quarter when it has none), and the other regex filters
   are checked by equi-joins on ``(pattern, value)``.
4. The matched cells' parts are summed per slice; duplicate slices share one
   evaluation and are joined back to every row that asked for them.

Top-10 lists of many slices work the same way.  The cube then keeps one more
dimension, the list and its key, so overlapping slices share their groups.

The work grows with the number of distinct slices and the cells each one
matches, never with slices x rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import staged
from . import metrics
from .filters import compiles, matches_pattern

SLICE_KEY = "_slice_key"

# Columns naming a list of groups and the group in it.
LIST_GROUP = ("_list", "_group")
LIST_PARTS = ("p_named", "p_value")


def _unset_if_empty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def slice_key(dims: Sequence[str]) -> Column:
    """A join key naming one distinct slice (empty filters count as unset)."""
    return F.to_json(F.struct(*[_unset_if_empty(d).alias(d) for d in dims]))


def pattern_matches(patterns: DataFrame, values: DataFrame, dim: str) -> DataFrame:
    """``(pattern, value)`` for every distinct pattern and distinct value of
    ``dim`` where the value contains a case-insensitive match.  A pattern that
    isn't a valid regular expression matches nothing."""
    p = patterns.select(F.col(dim).alias("pattern")).filter(F.col("pattern").isNotNull()).distinct().filter(compiles(F.col("pattern")))
    v = values.select(F.col(dim).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return v.join(p, matches_pattern(F.col("value"), F.col("pattern")))


def slice_parts(slices: DataFrame, facts: DataFrame, pattern_dims: Sequence[str], parts: list[Column],
                part_names: Sequence[str], exact_dims: Sequence[str] = ("quarter",), lists: Mapping[str, str] | None = None) -> DataFrame:
    """Summed scorecard parts for every distinct slice of ``slices``.

    ``slices`` holds the filter columns (``pattern_dims`` and ``exact_dims``;
    NULL or empty means unset).  Returns ``(_slice_key, parts...)`` for each
    distinct slice that matched at least one row.  With ``lists``, which maps
    names to fact columns, the parts are summed per list and non-null value of
    its column as well (``LIST_GROUP``).
    """
    pattern_dims, exact_dims = list(pattern_dims), list(exact_dims)
    dims = pattern_dims + exact_dims
    n = len(dims)
    bit = {d: 1 << (n - 1 - i) for i, d in enumerate(dims)}

    # One pass over the facts; the cube and the distinct values come from its small result.
    further = [c for c in (lists or {}).values() if c not in dims]
    base = staged(facts.groupBy(*dims, *further).agg(*parts), "slice-groups")
    group, rows = [], base
    if lists:
        group = list(LIST_GROUP)
        entry = [F.struct(F.lit(name).alias(group[0]), F.col(c).alias(group[1])) for name, c in lists.items()]
        rows = base.select(*dims, *part_names, F.inline(F.array(*entry))).filter(F.col(group[1]).isNotNull())
    levels = [[*kept, *group] for size in range(n + 1) for kept in combinations(dims, size)]
    cells = rows.groupingSets(levels, *dims, *group).agg(*metrics.resum_parts(part_names), F.grouping_id(*dims, *group).alias("_id"))
    cube = staged(cells.withColumn("_level", F.shiftright("_id", len(group)).cast("int")).drop("_id"), "slice-cube")

    distinct = slices.select(*[_unset_if_empty(d).alias(d) for d in dims]).distinct()
    level = sum((F.when(F.col(d).isNull(), F.lit(bit[d])).otherwise(F.lit(0)) for d in dims), F.lit(0))
    distinct = distinct.select(*dims, level.alias("_level"), slice_key(dims).alias(SLICE_KEY))
    distinct = staged(distinct, "slices")
    matches = {d: staged(pattern_matches(distinct, base, d), "pattern-matches") for d in pattern_dims}

    def cells_for(driver: str | None, rows: DataFrame) -> DataFrame:
        s = rows.alias("s")
        cond = (F.col("s._level") == F.col("c._level"))
        for d in exact_dims:
            cond = cond & F.col(f"s.{d}").eqNullSafe(F.col(f"c.{d}"))
        if driver is not None:
            m = matches[driver].select(F.col("pattern").alias("_dp"), F.col("value").alias("_dv"))
            s = s.join(m, F.col(f"s.{driver}") == F.col("_dp")).alias("s")
            cond = cond & (F.col("s._dv") == F.col(f"c.{driver}"))
        joined = s.join(cube.alias("c"), cond)
        for d in pattern_dims:
            if d == driver:
                continue
            m = matches[d].select(F.col("pattern").alias(f"_p_{d}"), F.col("value").alias(f"_v_{d}"))
            joined = joined.join(
                m, (F.col(f"s.{d}") == F.col(f"_p_{d}")) & (F.col(f"c.{d}") == F.col(f"_v_{d}")), "left"
            ).filter(F.col(f"s.{d}").isNull() | F.col(f"_v_{d}").isNotNull())
        return joined.select(F.col(f"s.{SLICE_KEY}").alias(SLICE_KEY), *[F.col(f"c.{p}").alias(p) for p in (*group, *part_names)])

    pieces = []
    remaining = F.lit(True)
    for d in pattern_dims:
        this = remaining & F.col(d).isNotNull()
        pieces.append(cells_for(d, distinct.filter(this)))
        remaining = remaining & F.col(d).isNull()
    pieces.append(cells_for(None, distinct.filter(remaining)))
    cells = pieces[0]
    for p in pieces[1:]:
        cells = cells.unionByName(p)
    return cells.groupBy(SLICE_KEY, *group).agg(*metrics.resum_parts(part_names))


def slice_lists(slices: DataFrame, facts: DataFrame, pattern_dims: Sequence[str], lists: Mapping[str, str]) -> DataFrame:
    """``(_slice_key, lists)``: for every distinct slice the ten groups with the
    largest total value of each list, in one array by list and rank."""
    parts = [F.count("name").alias(LIST_PARTS[0]), metrics.money_sum(F.col("value")).alias(LIST_PARTS[1])]
    groups = slice_parts(slices, facts, pattern_dims, parts, LIST_PARTS, lists=lists)
    name, key = LIST_GROUP
    totals = groups.select(SLICE_KEY, name, F.col(key).alias("key"), F.col("p_named").alias("count"), metrics.money_total(F.col("p_value")).alias("total_value"))
    top = metrics.top_groups_per_list(totals, [SLICE_KEY, name], "key")
    entry = F.struct(F.col(name).alias("breakdown"), "rank", "key", "count", "total_value")
    return top.groupBy(SLICE_KEY).agg(F.sort_array(F.collect_list(entry)).alias("lists"))


def attach(slices: DataFrame, parts: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Every slice row with its slice's parts (NULL parts for no match)."""
    return slices.withColumn(SLICE_KEY, slice_key(dims)).join(parts, SLICE_KEY, "left")
