"""Ranks over a whole table, without bringing its rows together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

# monotonically_increasing_id holds the partition above this bit and the row's place below.
_PLACE_BITS = 33


def ranked(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in ``order``.  The rows are sorted into ranges,
    each range is numbered in its own task, and the sizes of the ranges before
    it, one small row a task, give its first number."""
    local = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part, place = F.shiftright("_at", _PLACE_BITS), F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    sizes = local.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))
    numbered = local.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + place + 1)
    return numbered.drop("_part", "_start", "_at")
