"""Stored tables made from the landed exports, kept up to date board by board.

A refresh or update of a table is a run.  It cleans the boards that it must and
points to earlier runs for the rows of all others.

Layout under the snapshot root (in the cluster's shared storage), in a folder for
the version of the cleaning rules::

    <table>/run=<run_id>/             rows that the run made
    board_rows/<table>/run=<run_id>/  per board: the state of its landed pages
                                      and the run that holds its rows
    runs/<table>/run=<run_id>/        one row, written last: the run is complete,
                                      and which landed files it was made from

Readers take the newest complete run for the landed files as they are now.  No
run touches the folders of another, so the previous tables stay readable until
the new ones are complete, and a run that stops half-way leaves nothing that a
reader would pick up.  Old runs are kept; pruning them is left to the storage
retention policy, which must spare the runs that newer ones point to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import compact_code, path_exists
from ..sources.boards import DEALS_ROLE, WORK_ORDERS_ROLE, discover_roles
from .specs import DEALS, WORK_ORDERS

ROLE_TABLES = {"work_orders": (WORK_ORDERS_ROLE, WORK_ORDERS), "deals": (DEALS_ROLE, DEALS)}

# To be raised with every change of a cleaning rule: tables cleaned by earlier
# rules are then left alone, and made anew.
RULES = 1

# Runs that a table's rows may lie in.  Beyond that, all boards are cleaned
# again, so that readers never open ever more folders.
MOST_RUNS = 20


def new_run_id() -> str:
    """Sortable, unique id of one run."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{rest:09d}-{uuid.uuid4().hex[:12]}"


def role_table(boards: DataFrame) -> DataFrame:
    """``(board_id, role)`` of every board with a role."""
    return discover_roles(boards).filter(F.col("role").isNotNull()).select("board_id", "role")


def role_items(loaded: DataFrame, roles: DataFrame, role: str) -> DataFrame:
    """Loaded items of the boards with ``role``."""
    return loaded.join(roles.filter(F.col("role") == role).select("board_id"), "board_id", "left_semi")


def board_states(boards: DataFrame, pages: DataFrame, items: DataFrame) -> DataFrame:
    """``(board_id, state)`` of every board with pages.  The state changes with
    the board's role, with its pages and with the items landed for them; cells
    needn't be read for it, since an item never changes on its page."""
    landed = items.groupBy("page_id").agg(F.count("*").alias("items"))
    seen = F.xxhash64("page_id", "export_id", "http_status", "errors", F.coalesce("items", F.lit(0)))
    states = pages.join(landed, "page_id", "left").groupBy("board_id").agg(F.sum(seen.cast("decimal(38,0)")).alias("pages"))
    return states.join(role_table(boards), "board_id", "left").select("board_id", F.xxhash64("role", "pages").alias("state"))


class SnapshotStore:
    """Reads and writes the runs of stored tables in a folder of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root}/rules-{RULES}"

    def newest_run(self, table: str, inputs: str | None = None) -> str | None:
        """The table's newest complete run, of these ``inputs`` or of any."""
        if not path_exists(self.spark, f"{self.root}/runs/{table}"):
            return None
        runs = self.spark.read.schema("run_id string, inputs string").parquet(f"{self.root}/runs/{table}")
        return (runs if inputs is None else runs.filter(F.col("inputs") == inputs)).agg(F.max("run_id")).first()[0]

    def write_rows(self, table: str, rows: DataFrame, run_id: str) -> None:
        with compact_code(self.spark):
            rows.write.parquet(f"{self.root}/{table}/run={run_id}")

    def write_board_rows(self, table: str, states: DataFrame, run_id: str) -> None:
        """Note the run that holds each board's rows: ``(board_id, state, source)``."""
        states.write.parquet(f"{self.root}/board_rows/{table}/run={run_id}")

    def complete(self, table: str, run_id: str, inputs: str) -> None:
        done = self.spark.createDataFrame([(run_id, inputs)], "run_id string, inputs string").withColumn("finished_at", F.current_timestamp())
        done.write.parquet(f"{self.root}/runs/{table}/run={run_id}")

    def board_rows(self, table: str, run_id: str) -> DataFrame:
        return self.spark.read.schema("board_id long, state long, source string").parquet(f"{self.root}/board_rows/{table}/run={run_id}")

    def sources(self, table: str, run_id: str) -> list[str]:
        """The runs that hold rows of this one, ``MOST_RUNS`` and itself at most."""
        if not path_exists(self.spark, f"{self.root}/board_rows/{table}/run={run_id}"):
            return [run_id]
        return sorted({r[0] for r in self.board_rows(table, run_id).select("source").distinct().collect()} | {run_id})

    def read(self, table: str, run_id: str) -> DataFrame:
        """The table as of a run."""
        sources = self.sources(table, run_id)
        if sources == [run_id]:
            return self.spark.read.parquet(f"{self.root}/{table}/run={run_id}")
        folder = f"{self.root}/{table}"
        rows = self.spark.read.option("basePath", folder).parquet(*[f"{folder}/run={s}" for s in sources])
        current = self.board_rows(table, run_id).select("board_id", F.col("source").alias("run"))
        return rows.join(current, ["board_id", "run"], "left_semi").drop("run")


def refresh_manifest(roles: DataFrame, status: DataFrame, rows: DataFrame) -> DataFrame:
    """Per board with a role: export loaded, whether it loaded, rows stored, and
    whether an earlier run's rows were ``carried`` over.  ``rows`` holds
    ``(board_id, role, rows, carried)``."""
    return (
        roles.join(status, "board_id", "left")
        .join(rows, ["board_id", "role"], "left")
        .select(
            "board_id", "role", "export_id",
            (F.col("export_id").isNotNull() & ~F.coalesce(F.col("refused"), F.lit(True))).alias("loaded"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce("carried", F.lit(False)).alias("carried"),
        )
    )
