"""Exact duplicates by sorting content.

Texts are dealt to range partitions by splitters that Spark samples, sorted
outside memory, and compared in full with their neighbours. Everything stays in
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

#: A text held by more than this share of all rows is grouped before it is moved. At most 1 / share texts are.
COMMON_SHARE = 0.001
#: Characters of a text that a splitter holds. Texts alike that far are told apart by a hash beside them.
SPLITTER_CHARS = 32


def exact_duplicates(docs: DataFrame, keep: str = "smallest",
                     normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Group documents whose normalised texts are identical, byte for byte.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of
    ``docs``: ``keep_id`` is the smallest (or, with ``keep="largest"``, the
    largest) identifier of the group. A null text counts as empty. Rows that
    repeat an identifier and text are all counted, and all of them are marked
    kept. Rows with a null identifier are never kept unless their whole group
    has none. Other columns are ignored; an empty table gives an empty result.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    keyed = docs.select("doc_id", F.coalesce(normalise(F.col("text")), F.lit("")).alias("_text"))
    keyed = keyed.withColumn("_hash", F.xxhash64("_text"))
    common = (keyed.groupBy("_hash").agg(F.count("*").alias("_rows"))
              .filter(F.col("_rows") > COMMON_SHARE * docs.count()).select("_hash"))

    group = Window.partitionBy("_lead", "_hash", "_text")
    rare = (keyed.join(F.broadcast(common), "_hash", "left_anti")
            .withColumn("_lead", F.substring("_text", 1, SPLITTER_CHARS))
            .repartitionByRange("_lead", "_hash")
            .select("doc_id", chosen("doc_id").over(group).alias("keep_id"),
                    F.count("*").over(group).alias("group_size"), F.sha2("_text", 256).alias("text_sha256")))

    copies = (keyed.join(F.broadcast(common), "_hash", "left_semi")
              .select("doc_id", F.sha2("_text", 256).alias("text_sha256")))
    totals = copies.groupBy("text_sha256").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = copies.join(F.broadcast(totals), "text_sha256")

    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    return rare.select(columns).unionByName(copies.select(columns)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
