"""One folder of landed tables and the clean tables derived from it.

A :class:`BoardWorkspace` reads the landed tables lazily.  Reports share the
snapshot run that was written from the landed files as they are now, also
across sessions, instead of re-cleaning every item for each report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import input_stamp, shared_dir, staged
from ..sources.boards import DEALS_ROLE, WORK_ORDERS_ROLE, discover_roles
from ..functions.dates import prepare_date_text, with_parsed_dates
from ..sources.landed import export_status, good_page_items, load_newest_exports, read_table, with_cell_map
from . import snapshots
from .conform import conform, convert_picked, picked_texts
from .specs import DEALS, SNAPSHOT_LINEAGE, WORK_ORDERS, TableSpec, all_date_titles

BOARD_TABLES = ("loaded_items", "work_orders", "deals")


class BoardWorkspace:
    """Landed tables under ``data_dir`` and their derived clean tables.

    Stored tables lie under ``snapshot_root`` (by default a folder of the
    session's shared working folder named after ``data_dir``).  They follow the
    landed files as they were when the workspace first looked at them, until
    :meth:`look_again`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, snapshot_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._snapshot_root = snapshot_root
        self.look_again()

    # -------------------------------------------------------------- inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def snapshot_root(self) -> str:
        if self._snapshot_root is None:
            tag = hashlib.sha1(self.data_dir.encode()).hexdigest()[:12]
            self._snapshot_root = f"{shared_dir(self.spark)}/boardpulse-snapshots/{tag}"
        return self._snapshot_root

    # -------------------------------------------------------------- boards
    def roles(self) -> DataFrame:
        """Every catalog board with its role and pick flag."""
        return discover_roles(self.table("boards"))

    def role_table(self) -> DataFrame:
        """``(board_id, role)`` for boards with a role."""
        return snapshots.role_table(self.table("boards"))

    def date_texts(self) -> DataFrame:
        """Every distinct text of a date cell (a date title of either clean
        table, from the flattened items) read once: ``primary`` by the eleven
        layouts, ``recovered`` by the recovery layouts, ``parsed`` the first
        of the two, and ``readable`` false for null tokens.

        The table is stored, so the jobs that read dates share it.  That also
        keeps filters on parsed dates from being pushed below the distinct,
        where they would run once per cell instead of once per text.
        """
        return self.stored("date_texts", lambda: dated_texts(self.table("board_items")))

    def deals_of_all_exports(self) -> DataFrame:
        """The clean deals of every good page of every export, with their
        board and export; stored, since all jobs on past states read them."""
        return self.stored("deals_of_all_exports", lambda: self.clean_all_exports(DEALS_ROLE, keep=SNAPSHOT_LINEAGE))

    def work_orders_of_all_exports(self) -> DataFrame:
        """The same for work orders."""
        return self.stored("work_orders_of_all_exports", lambda: self.clean_all_exports(WORK_ORDERS_ROLE, keep=SNAPSHOT_LINEAGE))

    def loaded_items(self, role: str) -> DataFrame:
        """The loaded items that the current snapshot of ``role`` was made from."""
        return snapshots.role_items(self.snapshot("loaded_items"), self.role_table(), role)

    # -------------------------------------------------------------- clean tables
    def clean_all_exports(self, role: str, spec: TableSpec | None = None, keep=("page_id", "item_id")) -> DataFrame:
        """Clean rows of every good page of every export of the role's boards.

        Reading dates and amounts takes longer than anything else.  It follows the
        shuffle that drops repeated items, so a large file's rows are spread evenly.
        """
        spec = spec or (WORK_ORDERS if role == WORK_ORDERS_ROLE else DEALS)
        items = snapshots.role_items(self.table("board_items"), self.role_table(), role)
        flat = good_page_items(self.table("board_pages"), items, strip=False, dedupe=False)
        texts = picked_texts(flat, spec, keep).dropDuplicates(["page_id", "item_id"])
        return convert_picked(texts, spec, keep)

    # -------------------------------------------------------------- stored tables
    @property
    def store(self) -> snapshots.SnapshotStore:
        return snapshots.SnapshotStore(self.spark, self.snapshot_root)

    def inputs(self) -> str:
        """Stamp of the landed files that stored tables are made from."""
        if self._inputs is None:
            self._inputs = input_stamp(self.spark, [f"{self.data_dir}/{t}.parquet" for t in ("boards", "board_pages", "board_items")])
        return self._inputs

    def look_again(self) -> None:
        """Follow the landed files as they are now."""
        self._inputs: str | None = None
        self._runs: dict[str, str] = {}
        self._states: DataFrame | None = None

    def run_id(self, table: str = "deals") -> str | None:
        """The newest complete run of a stored table for these landed files, from whichever session."""
        if self._runs.get(table) is None:
            self._runs[table] = self.store.newest_run(table, self.inputs())
        return self._runs[table]

    def stored(self, table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table that is made once for these landed files and then read."""
        if self.run_id(table) is None:
            run_id = snapshots.new_run_id()
            self.store.write_rows(table, make(), run_id)
            self._complete(table, run_id)
        return self.store.read(table, self.run_id(table))

    def refresh(self, tables: Sequence[str] = BOARD_TABLES) -> str:
        """Make these tables anew from all boards; returns the run's id."""
        self.look_again()
        return self._run(tables, whole=True)

    def update(self, tables: Sequence[str] = BOARD_TABLES) -> None:
        """Bring these tables up to date with the landed files.  Only boards
        whose pages or items changed since the last run are cleaned."""
        due = [t for t in tables if self.run_id(t) is None]
        if due:
            self._run(due, whole=False)

    def _run(self, tables: Sequence[str], whole: bool) -> str:
        run_id = snapshots.new_run_id()
        if self._states is None:
            self._states = staged(snapshots.board_states(self.table("boards"), self.table("board_pages"), self.table("board_items")), "board-states")
        clean = [t for t in tables if t != "loaded_items"]
        # The clean tables are made from the loaded items, and appear together.
        for group in ([t for t in tables if t == "loaded_items"], clean):
            for table in group:
                self._write(table, run_id, whole)
            for table in group:
                self._complete(table, run_id)
        return run_id

    def _write(self, table: str, run_id: str, whole: bool) -> None:
        last = None if whole else self.store.newest_run(table)
        if last is None or len(self.store.sources(table, last)) > snapshots.MOST_RUNS:
            changed, sources = None, self._states.withColumn("source", F.lit(run_id))
        else:
            known = self._states.join(self.store.board_rows(table, last), ["board_id", "state"], "left")
            sources = staged(known.withColumn("source", F.coalesce("source", F.lit(run_id))), "board-sources")
            changed = sources.filter(F.col("source") == run_id).select("board_id")

        def of_changed(rows: DataFrame) -> DataFrame:
            return rows if changed is None else rows.join(changed, "board_id", "left_semi")

        if table == "loaded_items":
            rows = load_newest_exports(of_changed(self.table("board_pages")), of_changed(self.table("board_items")))
        else:
            role, spec = snapshots.ROLE_TABLES[table]
            rows = conform(of_changed(self.loaded_items(role)), spec, keep=SNAPSHOT_LINEAGE, with_picks=True)
        self.store.write_rows(table, rows, run_id)
        self.store.write_board_rows(table, sources, run_id)

    def _complete(self, table: str, run_id: str) -> None:
        self.store.complete(table, run_id, self.inputs())
        self._runs[table] = run_id

    def snapshot(self, table: str) -> DataFrame:
        """A stored table as of the landed files, brought up to date first:
        ``loaded_items``, ``work_orders`` or ``deals``, the last two with the
        texts that their columns were read from (``pick_*``)."""
        self.update([table])
        return self.store.read(table, self.run_id(table))

    def manifest(self) -> DataFrame:
        """What the current clean tables hold of each board with a role."""
        rows = None
        for table, (role, _) in snapshots.ROLE_TABLES.items():
            counts = self.snapshot(table).groupBy("board_id").agg(F.count("*").alias("rows"))
            run_id = self.run_id(table)
            held = self.store.board_rows(table, run_id).select("board_id", (F.col("source") != run_id).alias("carried"))
            part = held.join(counts, "board_id", "left").withColumn("role", F.lit(role))
            rows = part if rows is None else rows.unionByName(part)
        return snapshots.refresh_manifest(self.role_table(), export_status(self.table("board_pages")), rows)

    def refused_boards(self) -> DataFrame:
        """Boards not loaded because their newest export has a bad page."""
        return export_status(self.table("board_pages")).filter("refused").select("board_id", "export_id")

    def work_orders(self) -> DataFrame:
        return self.snapshot("work_orders").select(*SNAPSHOT_LINEAGE, *WORK_ORDERS.data_columns)

    def deals(self) -> DataFrame:
        return self.snapshot("deals").select(*SNAPSHOT_LINEAGE, *DEALS.data_columns)


def dated_texts(items: DataFrame) -> DataFrame:
    """Distinct non-null texts of date cells with their readings (see
    :meth:`BoardWorkspace.date_texts`)."""
    titles = all_date_titles(WORK_ORDERS, DEALS)
    maps = with_cell_map(items.select("column_values"))
    # The outer form keeps Spark from inferring a non-empty-map filter and
    # pushing a second, unstaged copy of the map expression below the map.
    cells = maps.select(F.explode_outer("cells").alias("title", "raw"))
    texts = cells.filter(F.col("title").isin(*titles) & F.col("raw").isNotNull()).select("raw").distinct()
    primary = with_parsed_dates(texts, {"primary": "raw"}, shapes="primary")
    both = with_parsed_dates(primary, {"recovered": "raw"}, shapes="recovery")
    return both.select(
        "raw", "primary", "recovered",
        F.coalesce("primary", "recovered").alias("parsed"),
        prepare_date_text(F.col("raw")).isNotNull().alias("readable"),
    )


_WORKSPACES: dict = {}


def workspace(spark: SparkSession, data_dir: str) -> BoardWorkspace:
    """The session's workspace for ``data_dir`` (created on first use)."""
    key = (id(spark), data_dir.rstrip("/"))
    ws = _WORKSPACES.get(key)
    if ws is None or ws.spark is not spark:
        ws = _WORKSPACES[key] = BoardWorkspace(spark, data_dir)
    ws.look_again()
    return ws
