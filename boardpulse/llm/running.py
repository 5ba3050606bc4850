"""Places and running totals within groups of any size.

Rows are sorted over the whole cluster by group and order, so a large group
spreads over many tasks.  Each task counts from its own first row, and what
earlier tasks hold of its first group is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpulse.llm.hashing import U, powers
from boardpulse.llm.tables import staged

WRAP = 1 << 64


def running_totals(rows: DataFrame, group: str, order: Sequence[str | Column], sums: Mapping[str, int] | None = None) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 1, and running totals.

    ``sums`` maps a column of whole numbers to a base, an odd number.  The
    column becomes the total of ``value * base ** (place - 1)`` up to this row,
    modulo 2 to the 64th, and ``<column>_before`` the total without it.  Base 1
    gives plain sums; a random base tells sequences apart, whatever their order.

    ``group`` is a column of whole numbers; rows without it are left out.  Rows
    equal in group and order may come in either order.
    """
    sums = dict(sums or {})
    local = staged(counted(rows.where(F.col(group).isNotNull()), group, order, sums), "running-totals")
    added = [f"{name}{end}" for name in sums for end in ("", "_before")]
    earlier = rows.sparkSession.sparkContext.broadcast(carried(local, group, sums))

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tasks, groups = batch.column("task").to_numpy(), batch.column(group).to_numpy()
            new = {name: batch.column(name).to_numpy().copy() for name in ["place", *added]}
            for task in np.unique(tasks).tolist():
                if task in earlier.value:
                    same, count, totals = earlier.value[task]
                    here = (tasks == task) & (groups == same)
                    new["place"][here] += count
                    for name, base in sums.items():
                        for column in (name, f"{name}_before"):
                            values = new[column].view(U)
                            values[here] = values[here] * U(pow(base, count, WRAP)) + U(totals[name])
            yield pa.RecordBatch.from_arrays([pa.array(new[x]) if x in new else batch.column(x) for x in columns], columns)

    columns = [x for x in local.columns if x != "task"]
    return local.mapInArrow(carry, local.drop("task").schema)


def counted(rows: DataFrame, group: str, order: Sequence[str | Column], sums: Mapping[str, int]) -> DataFrame:
    """Places and totals within each task, and the task's number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        last, held, totals = None, 0, dict.fromkeys(sums, 0)
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            groups = batch.column(group).to_numpy()
            starts = np.flatnonzero(np.concatenate([[groups[0] != last], groups[1:] != groups[:-1]]))
            first = np.zeros(size, dtype=np.int64)
            first[starts] = starts
            first = np.maximum.accumulate(first)
            goes_on = int(starts[0]) if len(starts) else size
            place = np.arange(size) - first
            new = {"place": place + 1}
            new["place"][:goes_on] += held
            for name, base in sums.items():
                weighted = batch.column(name).to_numpy().view(U) * powers(base, size)[place]
                weighted[:goes_on] *= U(pow(base, held, WRAP))
                upto = np.concatenate([np.zeros(1, dtype=U), np.cumsum(weighted, dtype=U)])
                with_row = upto[1:] - upto[first]
                with_row[:goes_on] += U(totals[name])
                new[name], new[f"{name}_before"] = with_row, with_row - weighted
                totals[name] = int(with_row[-1])
            last, held = groups[-1], int(new["place"][-1])
            kept = [x for x in batch.schema.names if x not in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(x) for x in kept] + [pa.array(x.view(np.int64)) for x in new.values()] + [pa.array(np.full(size, task, dtype=np.int32))],
                [*kept, *new, "task"],
            )

    kept = [f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema if x.name not in sums]
    added = ["place long", *[f"{name}{end} long" for name in sums for end in ("", "_before")], "task int"]
    return rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).mapInArrow(count, ", ".join(kept + added))


def carried(local: DataFrame, group: str, sums: Mapping[str, int]) -> dict[int, tuple[int, int, dict[str, int]]]:
    """Per task whose first group began in earlier tasks: that group, its
    number of rows there and their totals.  One small row a task is read."""
    ends = local.groupBy("task").agg(F.min(group).alias("first"), F.max(F.struct(group, "place", *sums)).alias("last")).orderBy("task").collect()
    out, open_group, count, totals = {}, None, 0, {}
    for row in ends:
        last = row["last"]
        if row["first"] == open_group:
            out[row["task"]] = (open_group, count, totals)
        if last[group] == open_group:
            totals = {name: (totals[name] + pow(base, count, WRAP) * last[name]) % WRAP for name, base in sums.items()}
            count += last["place"]
        else:
            open_group, count = last[group], last["place"]
            totals = {name: last[name] % WRAP for name in sums}
    return out
