"""Hourly request counts per source from a stream read in arrival order.

A row is too late when its ``received_at`` is more than 24 hours before the
largest ``received_at`` of all rows that arrived before it. That running
maximum is taken in exact arrival order (file, then row within the file)
with the skew-safe running aggregate, seeded by the maximum of earlier
micro-batches, so the result does not depend on how the stream is cut into
batches. Too-late rows go to a side table; counted request ids are kept so
that a repeated request is counted once across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.operators.prefix import running
from tablecairn.streaming.runs import read_batches, run_available

LATENESS_MICROS = 24 * 3600 * 1_000_000
ROW_BUCKET = 1 << 20
COUNTED_SCHEMA = "request_id bigint, source_id bigint, window_start timestamp, with_session boolean"
LATE_SCHEMA = "request_id bigint, source_id bigint, received_at timestamp"
MAX_SCHEMA = "max_received bigint"


def flag_too_late(rows: DataFrame, seed_max_micros: int | None) -> DataFrame:
    """Add ``too_late`` to rows carrying ``_file`` and ``_row``.

    Files are taken in name order; the seed is the largest ``received_at``
    (in microseconds) seen before these rows.
    """
    files = sorted(r._file for r in rows.select("_file").distinct().collect())
    rank = F.lit(0)
    for i, name in enumerate(files):
        rank = F.when(F.col("_file") == name, F.lit(i)).otherwise(rank)
    ordered = rows.withColumn("_pos", rank.cast("long") * F.lit(1 << 40) + F.col("_row"))
    scanned = running(ordered, [], "_pos", {"_prev_max": ("max", F.unix_micros("received_at"), True)},
                      bucket_width=ROW_BUCKET)
    seed = F.lit(seed_max_micros).cast("long")
    prev = F.greatest(F.col("_prev_max"), seed)
    return scanned.withColumn(
        "too_late", F.coalesce(F.unix_micros("received_at") < prev - F.lit(LATENESS_MICROS), F.lit(False)))


def count_batch(spark: SparkSession, rows: DataFrame, out_dir: str, batch_id: int) -> None:
    maxes = read_batches(spark, f"{out_dir}/maxes", MAX_SCHEMA).filter(F.col("batch_id") < batch_id)
    seed = maxes.agg(F.max("max_received")).first()[0]
    flagged = flag_too_late(rows, seed).cache()
    (flagged.filter("too_late").select("request_id", "source_id", "received_at")
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{out_dir}/too_late/batch_id={batch_id}"))
    counted_before = read_batches(spark, f"{out_dir}/counted", COUNTED_SCHEMA).filter(F.col("batch_id") < batch_id)
    accepted = (flagged.filter(~F.col("too_late")).dropDuplicates(["request_id"])
                .join(counted_before.select("request_id"), "request_id", "left_anti")
                .select("request_id", "source_id",
                        F.window("received_at", "1 hour").start.alias("window_start"),
                        F.coalesce(F.col("session_id") != "", F.lit(False)).alias("with_session")))
    accepted.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{out_dir}/counted/batch_id={batch_id}")
    (flagged.agg(F.max(F.unix_micros("received_at")).alias("max_received"))
     .select(F.greatest("max_received", F.lit(seed).cast("long")).alias("max_received"))
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{out_dir}/maxes/batch_id={batch_id}"))
    flagged.unpersist()


def rate_stream(spark: SparkSession, requests: DataFrame, out_dir: str):
    return requests.writeStream.foreachBatch(lambda batch, batch_id: count_batch(spark, batch, out_dir, batch_id))


def hourly_counts(counted: DataFrame) -> DataFrame:
    return counted.groupBy("source_id", "window_start").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count_if("with_session").alias("n_with_session"))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return hourly_counts(read_batches(spark, f"{out_dir}/counted", COUNTED_SCHEMA))


def too_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/too_late", LATE_SCHEMA)


def run_rate_stream(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    run_available(rate_stream(spark, requests, out_dir), f"{out_dir}/checkpoint")
    return current_counts(spark, out_dir)
