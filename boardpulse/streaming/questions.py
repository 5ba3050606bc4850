"""Tag questions as they arrive in the question log stream.

Tags and topic depend on the question's own text only, so the stream is a
stateless projection appended to a parquet table through the file sink,
whose checkpointed commit log makes each question's row final and written
exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.questions import QUESTION_TAGS_SQL, QUESTION_TOPICS_SQL, tagged_questions


def tag_stream(questions: DataFrame) -> DataFrame:
    """Streaming (or batch) questions with their tags and topic."""
    return tagged_questions(questions).select("question_id", "sector", "quarter", "status", "topic")


def run_question_tagging(spark: SparkSession, source_dir: str, schema: StructType, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, glob: str | None = None):
    """Tag everything that has landed in ``source_dir`` (optionally only
    files matching ``glob``) and stop; a rerun resumes from the checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    query = (
        tag_stream(reader.parquet(source_dir))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# DuckDB SQL stating the drained result: every logged question with its
# tags and topic (question ids are unique in the log).
QUESTION_STREAM_TAGS_SQL = f"""
WITH tags AS ({QUESTION_TAGS_SQL}),
topics AS ({QUESTION_TOPICS_SQL})
SELECT question_id, tags.sector, tags.quarter, tags.status, topics.topic
FROM tags JOIN topics USING (question_id)
"""
