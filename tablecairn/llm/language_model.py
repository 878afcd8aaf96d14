"""Language-model scores of documents by stupid backoff over word pairs.

A word after another scores how often the pair stands in *other* documents,
divided by how often the first word stands anywhere. If no other document has
the pair, the second word's own frequency counts, times a fixed penalty.

Counts live in tables that are partitioned by hash; documents are exploded into
their word pairs, joined to them there, and summed. Every word counts as itself,
however rare. Three things keep this small: tasks hold the counts of the most
common words, so that only scores which need a rarer word's count are joined to
the table of word counts; pairs of the very most common words, which are most of
all pairs and every hot key, are counted in one square table that each task
holds; and the others travel as blocks of integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tablecairn.llm.word_hashes import column_slices, mix, word_hashes
from tablecairn.session import run_folder

#: Tasks hold the counts of words that are at least one in this many, so there are never more. Scores do not depend on it.
VOCABULARY = 1 << 20
#: Pairs of this many of the most common words are counted without a shuffle.
COMMON = 1024
BACKOFF = 0.4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "bucket bigint, words binary, docs binary, n binary, log_scores binary"


class Vocabulary:
    """The most common words, with ids from 1 by falling frequency. Any other word is known by its hash alone."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.lexsort((words, -counts))
        by_hash = np.argsort(words[order])
        self.hashes, self.ids = words[order][by_hash], (by_hash + 1).astype(np.uint64)
        self.log_count, self.log_total = np.concatenate([[0.0], np.log(counts[order])]), math.log(max(total, 1))

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each word that is held here, and the hash of each other one."""
        others = np.maximum(hashes, np.uint64(len(self.log_count)))
        if not len(self.hashes):
            return others
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.ids[place], others)

    def lacks(self, codes: np.ndarray) -> np.ndarray:
        return codes >= len(self.log_count)

    def log_counts(self, codes: np.ndarray) -> np.ndarray:
        """The logarithm of each word's count, or 0 if it is not held here."""
        return self.log_count[np.where(self.lacks(codes), 0, codes).astype(np.int64)]


def fit_vocabulary(docs: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count the words of all documents. Returns the common ones, and ``word, n`` of the others that stand more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(word_hashes(texts)[0], return_counts=True) for _, texts in column_slices(batch.column("text"))]
            words, place = np.unique(np.concatenate([words for words, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts for _, counts in parts]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    path = run_folder(docs.sparkSession, "word_counts")
    (docs.select("text").filter("text <> ''").mapInArrow(count, "word bigint, n bigint")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path))
    counted = docs.sparkSession.read.schema("word bigint, n bigint").parquet(path)
    total = counted.agg(F.sum("n")).first()[0] or 0
    is_held = F.col("n") * VOCABULARY >= total
    table = counted.filter(is_held).toArrow()
    vocabulary = Vocabulary(table["word"].to_numpy().view(np.uint64), table["n"].to_numpy(), total)
    return vocabulary, counted.filter(~is_held & (F.col("n") > 1))


def _neighbours(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and where texts begin; then the first and second word of every pair, and its text."""
    hashes, bounds = word_hashes(texts)
    words = vocabulary.codes(hashes)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    follows = owner[1:] == owner[:-1]
    return words, bounds, words[:-1][follows], words[1:][follows], owner[1:][follows]


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of words."""
    return first * _BASE + second


def _is_common(first: np.ndarray, second: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    limit = min(COMMON, len(vocabulary.log_count))
    return (first < limit) & (second < limit)


def _cell(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint64(COMMON) + second).astype(np.int64)


def common_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each pair of common words stands in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COMMON * COMMON, np.int64)
        for batch in batches:
            for _, texts in column_slices(batch.column("text")):
                _, _, first, second, _ = _neighbours(texts, vocabulary)
                chosen = _is_common(first, second, vocabulary)
                cells += np.bincount(_cell(first[chosen], second[chosen]), minlength=len(cells))
        filled = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(cells[filled])], ["cell", "n"])

    table = (docs.select("text").mapInArrow(count, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COMMON * COMMON, np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def _gains(first: np.ndarray, second: np.ndarray, elsewhere: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """What a pair that other documents have adds to the score of backing off, without the counts that are not held."""
    backed_off = math.log(BACKOFF) + vocabulary.log_counts(second) - vocabulary.log_total
    found = np.log(np.maximum(elsewhere, 1)) - vocabulary.log_counts(first) - backed_off
    return np.where(elsewhere > 0, found, 0.0)


def _planes(values: np.ndarray) -> bytes:
    """Integers with their bytes grouped by place, which Spark's compression then shortens."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _sums(*parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up word counts and scores by document."""
    ids, n_words, scores = (np.concatenate(column) for column in zip(*parts))
    ids, place = np.unique(ids, return_inverse=True)
    return ids, np.bincount(place, n_words, len(ids)).astype(np.int64), np.bincount(place, scores, len(ids))


def _dealt(bucket: np.ndarray) -> list[np.ndarray]:
    """The rows of each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []


def _blocks(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the planes of its values."""
    chosen = _dealt(bucket)
    names = ["words", "docs", "n", "log_scores"]
    return pa.RecordBatch.from_arrays(
        [pa.array([int(bucket[rows[0]]) for rows in chosen], pa.int64()),
         *[pa.array([_planes(columns[name][rows]) if name in columns else None for rows in chosen], pa.binary())
           for name in names]], ["bucket", *names])


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score`` for every row, where ``log_score`` is the mean natural logarithm per word.

    The model is counted on ``docs`` itself; a document's own pairs do not count
    for it. Texts without words have a null score. Rows that repeat a ``doc_id``
    are scored as one text each and then averaged together; null ids are reported as -1. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    vocabulary, rarer = fit_vocabulary(docs)
    common = common_pairs(docs, vocabulary)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 16 * partitions

    def word_bucket(words: np.ndarray) -> np.ndarray:
        return (mix(words) % np.uint64(partitions)).astype(np.int64)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the score that needs no join, and blocks of pairs by the bucket of their hash."""
        for batch in batches:
            all_ids = batch.column("doc_id").fill_null(-1).to_numpy()
            for start, texts in column_slices(batch.column("text")):
                words, bounds, first, second, owner = _neighbours(texts, vocabulary)
                ids = all_ids[start:start + len(texts)]
                alone = np.concatenate([[0.0], np.cumsum(vocabulary.log_counts(words) - vocabulary.log_total)])
                n_words = np.diff(bounds)
                scores = alone[bounds[1:]] - alone[bounds[:-1]] + np.maximum(n_words - 1, 0) * math.log(BACKOFF)
                # Texts are in order, so a stable sort keeps equal pairs of one text together.
                keys = _keys(first, second)
                order = np.argsort(keys, kind="stable")
                keys, owner = keys[order], owner[order]
                begins = np.flatnonzero(np.concatenate(
                    [[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[:len(keys)])
                times = np.diff(np.append(begins, len(keys)))
                first, second, owner = first[order[begins]], second[order[begins]], owner[begins]
                known = _is_common(first, second, vocabulary)
                gains = times[known] * _gains(first[known], second[known], common[_cell(first[known], second[known])]
                                              - times[known], vocabulary)
                scores += np.bincount(owner[known], gains, len(texts))
                # A text's first word follows nothing, which is written as 0. It only matters here if its count is not held.
                opened = np.flatnonzero(n_words)
                opened = opened[vocabulary.lacks(words[bounds[opened]])]
                first = np.concatenate([np.zeros(len(opened), np.uint64), first[~known]])
                second = np.concatenate([words[bounds[opened]], second[~known]])
                owner = np.concatenate([opened, owner[~known]])
                times = np.concatenate([np.ones(len(opened), np.int64), times[~known]]).astype(np.uint32)
                rows = [(int(doc) % buckets, int(doc), int(n), float(score), None, None, None, None)
                        for doc, n, score in zip(ids, n_words, scores)]
                bucket = (mix(_keys(first, second)) % np.uint64(buckets)).astype(np.int64)
                for chosen in _dealt(bucket):
                    rows.append((int(bucket[chosen[0]]), None, None, None, _planes(first[chosen]), _planes(second[chosen]),
                                 _planes(ids[owner[chosen]]), _planes(times[chosen])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.float64(), *[pa.binary()] * 4))],
                    ["bucket", "doc_id", "n_words", "log_score", "first", "second", "docs", "times"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pairs of this partition's buckets and add up what they give each document.

        Where a score needs the count of a word that is not held, the word goes on with the times it is added.
        """
        blocks, scored = [], []
        for batch in batches:
            is_text = batch.column("docs").is_null()
            texts = batch.filter(is_text)
            scored.append([texts.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "n_words", "log_score")])
            for row in batch.filter(pc.invert(is_text)).select(["first", "second", "docs", "times"]).to_pylist():
                blocks.append((_values(row["first"], np.uint64), _values(row["second"], np.uint64),
                               _values(row["docs"], np.int64), _values(row["times"], np.uint32)))
        if blocks:
            first, second, owners, times = (np.concatenate(column) for column in zip(*blocks))
            blocks.clear()
            distinct, place = np.unique(_keys(first, second), return_inverse=True)
            elsewhere = np.bincount(place, times)[place] - times
            seen = (elsewhere > 0) & (first > 0)
            gains = times[seen] * _gains(first[seen], second[seen], elsewhere[seen], vocabulary)
            scored.append([owners[seen], np.zeros(len(gains)), gains])
            # A pair seen elsewhere is divided by its first word's count; else the second word's counts.
            words, added = np.where(seen, first, second), np.where(seen, -1, 1) * times.astype(np.int64)
            lacking = vocabulary.lacks(words)
            words, added, owners = words[lacking], added[lacking].astype(np.int32), owners[lacking]
            yield _blocks(word_bucket(words), words=words, docs=owners, n=added)
        if scored:
            ids, n_words, scores = _sums(*scored)
            yield _blocks(ids % partitions, docs=ids, n=n_words, log_scores=scores)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = vocabulary.codes(batch.column("word").to_numpy().view(np.uint64))
            yield _blocks(word_bucket(words), words=words, n=batch.column("n").to_numpy())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the counts of this partition's words to the scores that need them. Words without a count stand once."""
        counts, needed, scored = [], [], []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["docs"] is None:
                counts.append((_values(row["words"], np.uint64), _values(row["n"], np.int64)))
            elif row["words"] is None:
                scored.append([_values(row["docs"], np.int64), _values(row["n"], np.int64),
                               _values(row["log_scores"], np.float64)])
            else:
                needed.append((_values(row["words"], np.uint64), _values(row["docs"], np.int64), _values(row["n"], np.int32)))
        if counts and needed:
            known, n = (np.concatenate(column) for column in zip(*counts))
            order = np.argsort(known)
            known, logs = known[order], np.log(n[order])
            words, owners, added = (np.concatenate(column) for column in zip(*needed))
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            found = known[place] == words
            scored.append([owners[found], np.zeros(found.sum()), added[found] * logs[place[found]]])
        if scored:
            ids, n_words, scores = _sums(*scored)
            yield _blocks(ids % partitions, docs=ids, n=n_words, log_scores=scores)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document of this partition."""
        parts = [[_values(row["docs"], np.int64), _values(row["n"], np.int64), _values(row["log_scores"], np.float64)]
                 for batch in batches for row in batch.to_pylist()]
        if parts:
            ids, n_words, scores = _sums(*parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(n_words), pa.array(scores / np.maximum(n_words, 1), mask=n_words == 0)],
                ["doc_id", "n_words", "log_score"])

    exploded = docs.mapInArrow(explode, "bucket bigint, doc_id bigint, n_words bigint, log_score double, "
                                        "first binary, second binary, docs binary, times binary")
    parts = exploded.repartition("bucket").mapInArrow(join, _BLOCKS).unionByName(rarer.mapInArrow(count_blocks, _BLOCKS))
    return (parts.repartition("bucket").mapInArrow(look_up, _BLOCKS)
            .repartition("bucket").mapInArrow(total, "doc_id bigint, n_words bigint, log_score double"))
