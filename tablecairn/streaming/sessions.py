"""Per-session history kept current as turns arrive.

Each micro-batch adds its new distinct turns to a turn store (partitioned by
a hash bucket of the session), then recomputes the affected sessions from the
store with the batch operators, so a turn arriving after later turns is
still placed by ``seq`` and earlier answers are corrected. The newest
recomputation of a turn wins when reading the result. Writes go to folders
named by batch id, so replaying a batch after a failure rewrites the same
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecairn.operators.sessions import late_turn_flags, session_clear
from tablecairn.streaming.runs import read_batches, run_available

TURN_SCHEMA = ("session_id string, seq bigint, role string, content string, event_at timestamp, "
               "arrived_at timestamp, bucket int")
STATE_SCHEMA = "session_id string, seq bigint, role string, history_len bigint, is_late boolean, bucket int"
BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(BUCKETS)).cast("int")


def session_states(turns: DataFrame) -> DataFrame:
    """The batch result: non-reset, non-system turns with history length and lateness."""
    cleared = session_clear(turns)
    late = late_turn_flags(turns).select("session_id", "seq", "is_late")
    return (cleared.filter(F.col("role").isin("user", "assistant"))
            .join(late, ["session_id", "seq"])
            .select("session_id", "seq", "role", F.col("n_history").alias("history_len"), "is_late"))


def session_stream(spark: SparkSession, turns: DataFrame, out_dir: str):
    store = f"{out_dir}/turns"

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["session_id", "seq"]).withColumn("bucket", _bucket())
        earlier = read_batches(spark, store, TURN_SCHEMA).filter(F.col("batch_id") < batch_id)
        new = fresh.join(earlier.select("session_id", "seq"), ["session_id", "seq"], "left_anti")
        (new.select(*[c.split(" ")[0] for c in TURN_SCHEMA.split(", ")])
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}"))
        touched = fresh.select("session_id", "bucket").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        everything = read_batches(spark, store, TURN_SCHEMA).filter(F.col("batch_id") <= batch_id)
        affected = (everything.filter(F.col("bucket").isin(buckets))
                    .join(touched, ["session_id", "bucket"], "left_semi"))
        states = session_states(affected).withColumn("bucket", _bucket())
        (states.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_dir}/states/batch_id={batch_id}"))

    return turns.writeStream.foreachBatch(update)


def current_states(spark: SparkSession, out_dir: str) -> DataFrame:
    states = read_batches(spark, f"{out_dir}/states", STATE_SCHEMA)
    newest = Window.partitionBy("session_id", "seq").orderBy(F.desc("batch_id"))
    return (states.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
            .select("session_id", "seq", "role", "history_len", "is_late"))


def run_session_stream(spark: SparkSession, turns: DataFrame, out_dir: str) -> DataFrame:
    run_available(session_stream(spark, turns, out_dir), f"{out_dir}/checkpoint")
    return current_states(spark, out_dir)
