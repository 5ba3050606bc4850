"""Report sinks: JSON documents for downstream readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keep NULL members in documents instead of dropping them.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_document(columns: Sequence[str | Column]) -> Column:
    """A JSON object with one member per column, in order, NULLs kept."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def report_json(df: DataFrame, key: str) -> DataFrame:
    """``(key, doc)``: each row rendered as a JSON document."""
    return df.select(key, json_document(df.columns).alias("doc"))


def write_json_lines(docs: DataFrame, path: str, doc_col: str = "doc") -> None:
    """Write one JSON document per line (text files) to a new folder."""
    docs.select(doc_col).write.mode("errorifexists").text(path)


def write_documents(docs: DataFrame, path: str, doc_col: str = "doc") -> DataFrame:
    """Write ``docs`` once as a parquet table under ``path/table`` and its
    documents as JSON lines under ``path/json`` (made from the written table,
    so the documents are computed once), and return the written table."""
    table = f"{path}/table"
    docs.write.mode("errorifexists").parquet(table)
    written = docs.sparkSession.read.parquet(table)
    write_json_lines(written, f"{path}/json", doc_col)
    return written
