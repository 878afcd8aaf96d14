"""Token counts that are kept by content, so that no text is encoded twice.

The cache is a Parquet table of ``content`` (SHA-256 of the normalised text),
``tokenizer`` (SHA-256 of the tokenizer file and library version) and
``n_tokens``. Counting joins documents to it, encodes each missing text once
and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from tablecairn.llm.tokenization import SLICE_BYTES, library_cache
from tablecairn.llm.word_hashes import column_slices

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    """Changes whenever the vocabulary or the library that reads it does."""
    digest = hashlib.sha256(version("tokenizers").encode())
    with open(path, "rb") as file:
        digest.update(file.read())
    return digest.hexdigest()


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeated contents within a task."""
    seen: set[str] = set()
    for batch in batches:
        fresh = []
        for content in batch.column("content").to_pylist():
            fresh.append(content not in seen)
            seen.add(content)
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _stored(docs: DataFrame, cache: str, digest: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at a time may both add a text; their counts are equal.
    return (rows.filter(F.col("tokenizer") == digest).groupBy("content")
            .agg(F.first("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer`` is a ``.json`` file that the tokenizers library reads,
    ``cache`` the folder of the cache table, created if missing. No begin, end
    or added ids are counted. A null text counts as empty, with whatever the
    tokenizer gives for it. Repeated rows each get their row, other columns are
    ignored, and an empty table gives an empty result.
    """
    digest = tokenizer_digest(tokenizer)
    text = F.coalesce(normalise(F.col("text")), F.lit(""))
    keyed = docs.select("doc_id", F.sha2(text, 256).alias("content"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = library_cache(tokenizer)
        for batch in _first_of_each(batches):
            counts = [len(ids) // 4 for _, texts in column_slices(batch.column("text"), SLICE_BYTES) for ids in known.ids(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([digest] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"])

    # Copies are dropped before the shuffle, so a text that fills a third of the table is sent once per task.
    texts = keyed.select("content", "text").mapInArrow(_first_of_each, "content string, text string")
    missing = (texts.repartition("content")
               .join(_stored(docs, cache, digest).hint("shuffle_hash"), "content", "left_anti"))
    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return (keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(_stored(docs, cache, digest), "content").select("doc_id", "n_bytes", "n_tokens"))
