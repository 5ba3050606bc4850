"""Whitened principal components of embeddings, with distributed matrices.

The centred vectors are indexed into a block matrix.  Its product with its own
transpose gives the scatter matrix, which has one row per dimension and is
small enough to be decomposed on the driver.  A second product with the
whitening matrix projects every vector.

Vectors that are null or empty, hold a null or non-finite entry, or have another
length than most (of two lengths as frequent, the shorter) are left out.
Directions without spread can't be scaled to spread 1, so they are no
components; a table whose vectors are all equal has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from boardpulse.llm.tables import staged

COMPONENTS = 8

# Rows of a block, at least; more when there would be over MOST_BLOCKS blocks,
# since the driver plans a product by their positions.
BLOCK_ROWS = 1024
MOST_BLOCKS = 50_000

# Pairs of blocks that one task multiplies and adds up.
PAIRS_PER_TASK = 16

# Share of the whole spread below which a direction counts as having none.
LEAST_SPREAD = 1e-12


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """The rows whose vector can be compared with the others."""
    entry_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(F.col(column).cast("array<double>"), entry_ok))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    return whole.where(F.size(column) == (lengths[0]["length"] if lengths else 0))


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension, exact for integers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = matrix_of(batch.column("vector")).sum(axis=0, dtype=np.int64 if whole else np.float64)
                count, total = count + batch.num_rows, part if total is None else total + part
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), count)), pa.array(np.arange(len(total))), pa.array(total)], ["n", "dimension", "total"])

    whole = isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
    parts = vectors.select("vector").mapInArrow(add, f"n long, dimension long, total {'long' if whole else 'double'}")
    total = F.sum(F.col("total").cast("decimal(38,0)")) if whole else F.sum("total")
    rows = parts.groupBy("dimension").agg(F.sum("n").alias("n"), total.alias("total")).orderBy("dimension").collect()
    totals = [int(r["total"]) if whole else r["total"] for r in rows]
    return (rows[0]["n"] if rows else 0), np.array(totals, dtype=object if whole else np.float64)


def matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def indexed(vectors: DataFrame) -> DataFrame:
    """``vectors`` written once, with a gapless ``index``."""
    held = staged(vectors.withColumn("index", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("index", 33)
    counts = held.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row a task
    starts, at = [], 0
    for row in counts:
        starts.append((row["part"], at - (row["part"] << 33)))
        at += row["count"]
    shifts = F.broadcast(held.sparkSession.createDataFrame(starts, "part long, shift long"))
    return held.join(shifts, part == shifts["part"]).withColumn("index", F.col("index") + F.col("shift")).drop("part", "shift")


def product(left: BlockMatrix, right: BlockMatrix, tasks: int) -> np.ndarray:
    """A small product of two large matrices.  ``tasks`` of them add up parts
    of the long middle dimension, which would otherwise meet in one."""
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per row of ``vectors(vec_id, vector)`` and component, numbered from 1 by
    falling spread: the ``whitened`` value, the ``explained`` share of the
    whole spread, the number ``n`` of vectors, and how far the covariance of
    all results is from the identity (``identity_error``)."""
    spark = vectors.sparkSession
    rows = indexed(usable(vectors).select("vec_id", "vector"))
    n, sums = column_sums(rows)
    if not n:
        return empty(vectors)
    mean, size = (sums / n).astype(np.float64), len(sums)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix_of(batch.column("vector")) - mean).ravel()
            ends = pa.array(np.arange(0, len(values) + 1, size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("index"), pa.ListArray.from_arrays(ends, pa.array(values))], ["index", "vector"])

    centred = rows.select("index", "vector").mapInArrow(centre, "index long, vector array<double>").select("index", array_to_vector("vector").alias("vector"))
    block_rows = max(BLOCK_ROWS, -(-n // MOST_BLOCKS))
    tasks = -(-n // (block_rows * PAIRS_PER_TASK))
    matrix = IndexedRowMatrix(old_vectors(centred), n, size).toBlockMatrix(block_rows, size)
    spread, directions = np.linalg.eigh(product(matrix.transpose(), matrix, tasks) / n)
    total = spread.sum()
    order = [i for i in np.argsort(-spread)[:components] if spread[i] > LEAST_SPREAD * total]
    if not order:
        return empty(vectors)
    spread, directions = spread[order], directions[:, order]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(len(order))])
    scale = Matrices.dense(size, len(order), (directions / np.sqrt(spread)).ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), scale)], 1), size, len(order)))
    error = float(np.abs(product(projected.transpose(), projected, tasks) / n - np.eye(len(order))).max())

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    parts = F.arrays_zip(vector_to_array("vector").alias("whitened"), F.array(*[F.lit(float(s / total)) for s in spread]).alias("explained"))
    return (
        found.select("index", F.posexplode(parts).alias("place", "part"))
        .join(rows.select("index", "vec_id"), "index")
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "part.whitened", "part.explained", F.lit(error).alias("identity_error"))
    )


def old_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` with the vector type that distributed matrices take."""
    from pyspark.mllib.util import MLUtils

    return MLUtils.convertVectorColumnsFromML(rows, "vector")


def empty(vectors: DataFrame) -> DataFrame:
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n long, whitened double, explained double, identity_error double")
