"""Streaming jobs: the loaded-items table kept current as pages and items
land, and questions tagged as they are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stream_source
from ..plans.workspace import workspace
from .questions import run_question_tagging, tag_stream
from .sessions import SessionKeeper

__all__ = ["SessionKeeper", "run_question_tagging", "tag_stream"]
