"""Reading corpus tables, staging intermediate tables, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardpulse.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it, as ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, change: Callable, schema: StructType) -> DataFrame:
    """``df.mapInArrow`` for columns of any name, those with dots included."""
    names = df.columns

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return change(pa.RecordBatch.from_arrays(batch.column(0).flatten(), names) for batch in batches)

    return df.select(F.struct(F.col("*")).alias("row")).mapInArrow(unpacked, schema)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage, so what follows neither repeats the work nor
    depends on executors that may be lost.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the component
    is the smallest node reachable.

    Alternates two steps until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then every node hangs itself
    and its smaller neighbours below the smallest one.  Rounds grow with the
    logarithm of the longest path; no component is ever gathered in one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = staged(edges, "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        top = edges_down(large)
        low = top.groupBy("a").agg(F.min("b").alias("low"))
        small = top.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(edges_down(small.union(low)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def edges_down(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()


# Slots of a lookup mask; fixes its size however many keys it holds.
MASK_SLOTS = 1 << 20


def key_mask(keys: DataFrame, column: str) -> np.ndarray:
    """A mask of fixed size that says for a number's remainder whether one of
    ``keys`` may have it.  It lets a scan skip nearly all rows that a join
    would drop; once it fills up it skips fewer, and the join still decides."""
    slots = keys.select(F.pmod(F.col(column), F.lit(MASK_SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    mask = np.zeros(MASK_SLOTS, dtype=bool)
    mask[slots.to_numpy(dtype=np.int64)] = True
    return mask
