"""Conversation sessions: epochs between resets, per-turn history and delivery checks.

A session is ordered by ``seq``. Every running quantity (epoch, earlier
turns, later arrivals) is a bucketed running aggregate from
:mod:`tablecairn.operators.prefix`, so a session with millions of turns is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablecairn.operators.prefix import running
from tablecairn.operators.questions import HISTORY_ROLES, distinct_turns

# Turns per bucket of one session's running aggregates.
SEQ_BUCKET = 4096

MESSAGE_TYPE = "array<struct<role:string,content:string>>"


def with_epochs(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``epoch``: resets in the session with seq at most this one."""
    return running(distinct_turns(turns), ["session_id"], "seq",
                   {"epoch": ("total", F.when(F.col("role") == "reset", 1).otherwise(0))},
                   bucket_width=SEQ_BUCKET).withColumn("epoch", F.col("epoch").cast("long"))


def session_reset(turns: DataFrame) -> DataFrame:
    return with_epochs(turns).select("session_id", "seq", "role", "epoch",
                                     (F.col("role") == "reset").alias("is_reset"))


def session_clear(turns: DataFrame) -> DataFrame:
    """Non-reset turns with their epoch and the number of earlier user and
    assistant turns in the same epoch."""
    epochs = with_epochs(turns)
    counted = running(epochs, ["session_id", "epoch"], "seq",
                      {"n_history": ("total", F.when(F.col("role").isin(*HISTORY_ROLES), 1).otherwise(0), True)},
                      bucket_width=SEQ_BUCKET)
    return (counted.filter(F.col("role") != "reset")
            .select("session_id", "seq", "role", "epoch", F.col("n_history").cast("long")))


def session_history(turns: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Each user or assistant turn with the earlier user and assistant turns of its epoch.

    The history of a turn is inherently as long as its epoch so far, so the
    output grows with the square of an epoch's length. ``max_turns`` keeps
    only the latest entries through a sliding frame of that many rows, which
    makes the work linear in the number of turns.
    """
    spoken = with_epochs(turns).filter(F.col("role").isin(*HISTORY_ROLES))
    first = Window.unboundedPreceding if max_turns is None else -max_turns
    earlier = Window.partitionBy("session_id", "epoch").orderBy("seq").rowsBetween(first, -1)
    with_history = spoken.withColumn("history", F.collect_list(F.struct("role", "content")).over(earlier))
    return with_history.select("session_id", "seq", "role", F.size("history").alias("n_history"),
                               F.col("history").cast(MESSAGE_TYPE))


def late_turn_flags(turns: DataFrame) -> DataFrame:
    """Per turn: copies delivered, whether a later turn of the session arrived
    earlier, and the delay from event to arrival in whole seconds."""
    copies = turns.groupBy("session_id", "seq").agg(
        F.count("*").alias("copies"), F.first("arrived_at").alias("arrived_at"),
        F.first("event_at").alias("event_at"))
    # the earliest arrival among turns with a larger seq: a running minimum in descending seq order
    reversed_ = copies.withColumn("_neg_seq", -F.col("seq"))
    later = running(reversed_, ["session_id"], "_neg_seq",
                    {"_first_later": ("min", F.col("arrived_at"), True)}, bucket_width=SEQ_BUCKET)
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("event_at")) / F.lit(1_000_000))
    return later.select("session_id", "seq", "copies",
                        F.coalesce(F.col("_first_later") < F.col("arrived_at"), F.lit(False)).alias("is_late"),
                        delay.cast("long").alias("delay_seconds"))
