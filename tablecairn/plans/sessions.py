"""Conversation jobs over the turn log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecairn.operators import sessions
from tablecairn.sources.tables import read_table


def _turns(spark, base_dir):
    return read_table(spark, base_dir, "chat_turns")


def session_history(spark: SparkSession, base_dir: str, max_turns: int | None = None) -> DataFrame:
    return sessions.session_history(_turns(spark, base_dir), max_turns)


def session_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.session_reset(_turns(spark, base_dir))


def session_clear(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.session_clear(_turns(spark, base_dir))


def late_turn_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.late_turn_flags(_turns(spark, base_dir))
