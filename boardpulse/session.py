"""Spark session settings and the shared working folder.

Jobs write snapshots and cut long lineages under the folder the cluster
names in ``spark.checkpoint.dir``.  It is read from the session; only a
local session without it gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing, skew splitting) and UTC wall-clock times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def build_session(app_name: str = "boardpulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def compact_code(spark: SparkSession) -> Iterator[None]:
    """Run wide projections as many small methods while a table is written.

    Java never compiles methods of more than 8,000 bytes to machine code, and
    cleaning rules for dozens of columns in one generated method are larger: each
    row then takes several times as long.
    """
    before = spark.conf.get(METHOD_LIMIT, None)
    spark.conf.set(METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(METHOD_LIMIT)
        else:
            spark.conf.set(METHOD_LIMIT, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``).

    A local session without the setting gets a new private folder, which is
    also registered as its checkpoint folder; a cluster session without it
    is a configuration error, since executors need a folder they all see.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    A table that several branches of a job read is computed once this way.
    Unlike a cached table, it can't be picked up by later jobs that read the
    same inputs after more data has landed.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staged/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to read a landed table from as a stream, and the name of its
    file there when the table is a single file."""
    path = f"{data_dir}/{name}.parquet"
    fs, where = _file_system(spark, path)
    return (path, None) if fs.getFileStatus(where).isDirectory() else (data_dir, f"{name}.parquet")


def landed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(path, length, modified)`` of every file under ``paths``.  Spark lists
    them on the cluster and reads none of their contents."""
    there = [path for path in paths if path_exists(spark, path)]
    if not there:
        return spark.createDataFrame([], "path string, length long, modified timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def input_stamp(spark: SparkSession, paths: Sequence[str]) -> str:
    """Changes whenever files under ``paths`` are added, removed or rewritten."""
    seen = F.xxhash64("path", "length", "modified").cast("decimal(38,0)")
    files = landed_files(spark, paths).agg(F.count("*"), F.sum(seen)).first()
    return hashlib.sha1(repr(tuple(files)).encode()).hexdigest()[:16]
