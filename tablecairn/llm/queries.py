"""The operators over whole tables, with production parameters.

Every function takes a session and a folder of ``<table>.parquet`` and returns
its full result. Digests stand for texts and ids, so results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.llm.chat_examples import prefix_target_examples, read_conversations
from tablecairn.llm.exact_dedup import exact_duplicates
from tablecairn.llm.fingerprint_trees import fingerprint_groups
from tablecairn.llm.language_model import score_documents
from tablecairn.llm.merge_replay import decode_documents, encode_documents
from tablecairn.llm.near_duplicates import near_duplicate_groups
from tablecairn.llm.packing import power_of_two_sequences
from tablecairn.llm.periodic_runs import collapse_periodic_runs
from tablecairn.llm.token_alignment import align_tokens, rate_links
from tablecairn.llm.token_counts import count_tokens
from tablecairn.llm.token_shards import read_token_shards, shard_starts, write_token_shards
from tablecairn.llm.toxicity import fit_grammar, score_toxicity
from tablecairn.llm.vector_search import nearest_vectors
from tablecairn.session import run_folder
from tablecairn.sources.tables import read_table

#: Matches that byte-level vocabularies encode separately.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by a checksum of their id, is held out of fitting."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    grammar = fit_grammar(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Write conversations as examples, read them back, and digest all turns and all that is trained on."""
    spark = conversations.sparkSession
    path = run_folder(spark, "chat_examples")
    prefix_target_examples(conversations).write.parquet(path)
    read = read_conversations(spark.read.parquet(path))
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          run_folder(spark, "token_counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by merge ranks, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, base_dir, "documents"), ranks, WORD_PATTERN)
    return decode_documents(encoded, ranks, WORD_PATTERN).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical texts; the row with the largest id stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of every document, each a sequence of a power of two of at most 4,096 tokens."""
    pieces = power_of_two_sequences(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "batch_id")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose three-word shingle sets are at least 90 % alike."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the other documents predict each one, as the mean log score per word."""
    return score_documents(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and give each document's place and checksum."""
    path = run_folder(spark, "token_shards")
    write_token_shards(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1, path)
    # Ids are reduced to a checksum before the join, so that they are not moved.
    rows = read_token_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return rows.join(shard_starts(spark, path), ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of each text, and digests of all its runs and of what is left without repeats."""
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return collapse_periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def fingerprint_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose fingerprints differ in at most three bits."""
    return fingerprint_groups(read_table(spark, base_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def aligned_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cut every document alike, and how common their links are."""
    path = run_folder(spark, "aligned_tokens")
    aligned = align_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"))
    aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).write.parquet(path)
    return rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
