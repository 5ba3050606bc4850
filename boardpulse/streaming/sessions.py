"""Sessions of each user's questions, kept current as questions arrive.

Neighbouring questions of a session are at most ``GAP`` apart.  Each micro-batch
merges its questions into the stored sessions of the users it touches, so a question
may be as late as it likes and may join two sessions into one.  The merged sessions
become a new version of those users' rows; a replayed batch writes the same again.

Questions are counted by user and minute first, so what is merged for a very busy
user grows with time, not with the number of questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.questions import tagged_questions
from ..session import path_exists

GAP = "INTERVAL 30 MINUTES"

# Hash buckets of user_id that partition the stored sessions.
BUCKETS = 64

SESSION_SCHEMA = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, questions long, topics array<string>"


def minutes(questions: DataFrame) -> DataFrame:
    """Questions by user and minute, each as a session of its own."""
    at = F.col("asked_at")
    per_minute = tagged_questions(questions).groupBy("user_id", F.to_date(at).alias("day"), F.hour(at).alias("hour"), F.minute(at).alias("minute"))
    found = per_minute.agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count("*").alias("questions"), F.collect_set("topic").alias("topics"))
    return found.drop("day", "hour", "minute")


def merged(parts: DataFrame) -> DataFrame:
    """Sessions from parts of sessions that may overlap or lie close together."""
    order = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("starts", F.coalesce(F.col("started_at") > before + F.expr(GAP), F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("questions").alias("questions"),
        F.array_distinct(F.flatten(F.collect_list("topics"))).alias("topics"),
    ).drop("session")


def bucket(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


class SessionKeeper:
    """Streaming maintenance of the sessions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        parts = minutes(batch).persist()
        try:
            users = parts.select("user_id").distinct().withColumn("bucket", bucket(F.col("user_id")))
            touched = [r[0] for r in users.select("bucket").distinct().collect()]  # BUCKETS small numbers at most
            stored = self.current(batch_id, touched).join(users, "user_id", "left_semi")
            sessions = merged(stored.unionByName(parts)).withColumn("bucket", bucket(F.col("user_id")))
            sessions.write.partitionBy("bucket").mode("overwrite").parquet(f"{self.root}/sessions/version={batch_id}")
            users.write.mode("overwrite").parquet(f"{self.root}/users/version={batch_id}")
        finally:
            parts.unpersist()

    def current(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest sessions of every user, optionally as they were before a
        batch, and only in some buckets."""
        if not path_exists(self.spark, f"{self.root}/users"):
            return self.spark.createDataFrame([], SESSION_SCHEMA)
        users = self.spark.read.schema("user_id long, bucket int, version long").parquet(f"{self.root}/users")
        sessions = self.spark.read.schema(f"{SESSION_SCHEMA}, version long, bucket int").parquet(f"{self.root}/sessions")
        if before is not None:
            users, sessions = users.filter(F.col("version") < before), sessions.filter(F.col("version") < before)
        if buckets is not None:
            users, sessions = users.filter(F.col("bucket").isin(buckets)), sessions.filter(F.col("bucket").isin(buckets))
        latest = users.groupBy("user_id").agg(F.max("version").alias("version"))
        return sessions.join(latest, ["user_id", "version"], "left_semi").drop("version", "bucket")

    def run(self, source: str, schema: StructType, checkpoint: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> None:
        """Merge everything that has landed in ``source``, then stop; a rerun goes on from the checkpoint."""
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        stream = reader.parquet(source).writeStream.foreachBatch(self.on_batch)
        stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
