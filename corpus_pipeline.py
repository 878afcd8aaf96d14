"""From raw documents to training sequences.

Toxic documents go, then exact copies, then near copies; what stays is packed.
Each stage is a function of the session, the documents that the stage before
kept, and the folder of input tables. All but the last return documents with
their columns unchanged. The first adds ``row_id``, a key of every row's own, by
which the others choose rows: ``doc_id`` may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecairn.llm.exact_dedup import exact_duplicates
from tablecairn.llm.near_duplicates import near_duplicate_groups
from tablecairn.llm.packing import power_of_two_sequences
from tablecairn.llm.queries import tokenizer_file
from tablecairn.llm.toxicity import fit_grammar, toxicity
from tablecairn.session import run_folder
from tablecairn.sources.tables import read_table


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_id`` is in ``kept``. Only the ids of ``kept`` are put in memory, part by part."""
    return docs.join(kept.select("row_id").hint("shuffle_hash"), "row_id", "left_semi").select(docs.columns)


def _place() -> Column:
    """Orders rows by ``doc_id``, those without one last. No two rows are equal in it."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, and number the rows. The numbers hold once the result is written."""
    grammar = fit_grammar(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(toxicity(grammar)("text")["score"] < 0.5).withColumn("row_id", F.monotonically_increasing_id())


def remove_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each text, that with the smallest identifier."""
    return _keep(docs, exact_duplicates(docs.select(_place().alias("doc_id"), "text")).filter("kept").select("doc_id.row_id"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles, that with the smallest identifier."""
    groups = near_duplicate_groups(docs.select(F.col("row_id").alias("doc_id"), "text"))
    placed = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(docs.select("row_id", "doc_id"), "row_id")
    return _keep(docs, placed.groupBy("component_id").agg(F.min(_place()).alias("first")).select("first.row_id"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids that never cross documents."""
    return power_of_two_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2)


STAGES = [("toxicity", remove_toxic), ("exact_copies", remove_copies), ("near_copies", remove_near_copies), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is written and read again by the next."""
    docs, folder = read_table(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
