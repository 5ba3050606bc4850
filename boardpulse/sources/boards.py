"""Board catalog: which boards hold work orders and which hold deals.

Roles follow from board names, tested as substrings of the lower-cased name.
Work-order keywords are tested first, so "Sales Projects" is a work-order
board.  Within a role the board listed last is the one a single-board
report would pick; the clean tables use every board of the role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name keywords of each role, tested in this order.
WORK_ORDER_KEYWORDS = ("work order", "workorder", "work_order", "projects", "project")
DEAL_KEYWORDS = ("deal", "funnel", "pipeline", "sales", "crm")

WORK_ORDERS_ROLE = "work_orders"
DEALS_ROLE = "deals"


def _any_contains(text: Column, keywords) -> Column:
    hit = None
    for k in keywords:
        c = text.contains(k)
        hit = c if hit is None else hit | c
    return hit


def board_role(name: Column) -> Column:
    """``work_orders``, ``deals`` or NULL from a board name."""
    low = F.lower(name)
    return (
        F.when(_any_contains(low, WORK_ORDER_KEYWORDS), F.lit(WORK_ORDERS_ROLE))
        .when(_any_contains(low, DEAL_KEYWORDS), F.lit(DEALS_ROLE))
    )


def discover_roles(boards: DataFrame) -> DataFrame:
    """Every catalog board with its role and whether it is the board its
    role would pick (the largest listing position among the role's boards)."""
    labelled = boards.select("board_id", "position", "name", board_role(F.col("name")).alias("role"))
    last = labelled.filter(F.col("role").isNotNull()).groupBy("role").agg(F.max("position").alias("last_position"))
    return labelled.join(F.broadcast(last), "role", "left").select(
        "board_id", "position", "name", "role",
        F.when(F.col("role").isNotNull(), F.col("position") == F.col("last_position")).alias("chosen"),
    )


# DuckDB SQL stating the role of every catalog board and the board each
# role picks (the largest listing position among the role's boards).
BOARD_ROLE_DISCOVERY_SQL = """
WITH labelled AS (
  SELECT board_id, position, name,
    CASE
      WHEN lower(name) LIKE '%work order%' OR lower(name) LIKE '%workorder%' OR lower(name) LIKE '%work\\_order%' ESCAPE '\\'
        OR lower(name) LIKE '%projects%' OR lower(name) LIKE '%project%' THEN 'work_orders'
      WHEN lower(name) LIKE '%deal%' OR lower(name) LIKE '%funnel%' OR lower(name) LIKE '%pipeline%'
        OR lower(name) LIKE '%sales%' OR lower(name) LIKE '%crm%' THEN 'deals'
    END AS role
  FROM boards
)
SELECT board_id, position, name, role,
  CASE WHEN role IS NOT NULL THEN position = max(position) OVER (PARTITION BY role) END AS chosen
FROM labelled
"""
