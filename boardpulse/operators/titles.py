"""Clean columns that unknown cell titles may belong to, judged by their values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import PICK_NULL_TOKENS, strip_ws
from ..plans.specs import TableSpec


def title_suggestions(loaded: DataFrame, roles: DataFrame, columns: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Per board and title that feeds no clean column: the column of its role's
    table whose values look most alike.

    Values are compared by form, in lower case and with every number as ``0``.
    The overlap of a title and a column is the share of values whose forms they
    have in common.  ``loaded`` holds items with ``cells``, ``columns`` the
    boards' titles, and ``specs`` the clean table of each role.
    """
    known = [(role, title, name, place) for role, spec in specs.items() for place, (name, rule, titles) in enumerate(spec.columns) if rule != "quarter" for title in titles]
    aliases = F.broadcast(loaded.sparkSession.createDataFrame(known, "role string, title string, column_name string, place int"))  # the lists in the specs
    value = strip_ws(F.col("value"))
    cells = loaded.join(roles, "board_id").select("role", "board_id", F.explode_outer("cells").alias("title", "value")).filter(F.col("value").isNotNull() & ~value.isin(*PICK_NULL_TOKENS))
    forms = cells.groupBy("role", "board_id", "title", F.regexp_replace(F.lower(value), r"\p{Nd}+", "0").alias("form")).agg(F.count("*").alias("n"))

    fed = forms.join(aliases, ["role", "title"]).groupBy("role", "column_name", "place", "form").agg(F.sum("n").alias("n"))
    fed = fed.join(fed.groupBy("role", "column_name").agg(F.sum("n").alias("all")), ["role", "column_name"])
    listed = columns.select("board_id", "title").distinct()
    unknown = forms.join(aliases, ["role", "title"], "left_anti").join(listed, ["board_id", "title"], "left_semi")
    sizes = unknown.groupBy("role", "board_id", "title").agg(F.sum("n").alias("cells"))

    pairs = unknown.join(sizes, ["role", "board_id", "title"]).withColumn("share", F.col("n") / F.col("cells")).drop("n")
    pairs = pairs.join(fed.select("role", "form", "column_name", "place", (F.col("n") / F.col("all")).alias("column_share")), ["role", "form"])
    overlaps = pairs.groupBy("board_id", "title", "column_name", "place").agg(F.sum(F.least("share", "column_share")).alias("overlap"))
    best = overlaps.groupBy("board_id", "title").agg(F.max_by(F.struct("column_name", "overlap"), F.struct(F.round("overlap", 6), -F.col("place"))).alias("best"))
    return sizes.join(best, ["board_id", "title"], "left").select(
        "board_id", "title", "cells", "best.column_name", F.coalesce("best.overlap", F.lit(0.0)).alias("overlap")
    )
