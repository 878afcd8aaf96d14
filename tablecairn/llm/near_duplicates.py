"""Near duplicates by a set-similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. They can only do so if they share one of the first few shingles in a
common order, rare ones first, so only those prefixes are joined.

A passage or page with many near copies would still give a number of pairs that
grows with the square of the copies. Therefore each document is first compared
with one hub among those that share a prefix shingle, the most typical of them.
Documents that link to the hub are connected through it. Only the others are
compared with all that share the hub, and not text by text: what two documents
change against the hub tells how similar they are, so the changes are counted for
whole families in a product of matrices, of which only links between documents not
connected yet come out. Groups come out exactly as if all pairs had been compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablecairn.llm.word_hashes import column_slices, shingle_sets
from tablecairn.operators.graph import smallest_reachable
from tablecairn.session import run_folder

#: Cells of the frequency table, in powers of two. Shingles that share a cell share their rank.
_CELL_BITS = 20
_SLICES = 16
#: Documents compared at a time and what they may change in all. Larger families are dealt into parts, of which every two meet.
_PART_DOCS, _PART_CHANGES = 4096, 1 << 20
#: Size of the matrices that count shared changes.
_ROWS, _COLUMNS = 512, 1024


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many distinct shingles of all documents fall into each cell. Its size does not depend on the data."""
    size = (1 << _CELL_BITS) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, np.int64)
        for batch in batches:
            for _, texts in column_slices(batch.column("text")):
                cells += np.bincount(_cells(np.concatenate(shingle_sets(texts, words))), minlength=len(cells))
        parts = [part.tobytes() for part in cells.astype(np.uint32).reshape(_SLICES, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()],
                                                                                pa.binary())], ["slice", "counts"])

    kind = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition(_SLICES, "slice").mapInArrow(add, kind).collect()
    table = np.zeros((_SLICES, size), np.int64)
    for row in rows:
        table[row.slice] = np.frombuffer(row.counts, np.int64)
    return table.ravel()


def _least_shared(size):
    """How many prefix shingles two sets that link share at least, by the size of the smaller one.

    Every prefix is longer by as many. A document that merely quotes others shares far fewer.
    """
    return size // 20 + 1


def _shingled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (a digest of the set), ``prefix`` (its rarest shingles) and ``oddity`` of every row.

    The more of a document's shingles are rare, the greater its oddity. Among copies of a page it is least for those with the fewest edits.
    """
    frequencies = shingle_frequencies(docs, words).astype(np.int32)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, texts, doc_ids in ((first, texts, batch.column("doc_id")) for batch in batches
                                      for first, texts in column_slices(batch.column("text"))):
            sets = shingle_sets(texts, words)
            prefixes, oddities = [], []
            for found in sets:
                counts = frequencies[_cells(found)]
                size = len(found) - -(-percent * len(found) // 100) + _least_shared(len(found))
                prefixes.append(found[np.argsort(counts, kind="stable")[:size]].view(np.int64))
                oddities.append(float(np.mean(1 / counts)) if len(found) else 0.0)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.slice(first, len(sets)), pa.array([len(found) for found in sets], pa.int64()),
                 pa.array([hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets], pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(oddities, pa.float64())],
                ["doc_id", "n_shingles", "content", "prefix", "oddity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        shingle, "doc_id bigint, n_shingles bigint, content binary, prefix array<bigint>, oddity double")


def _compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """What each document of ``(hub, doc)`` changes against its hub: added shingles and, with all bits turned, removed ones.

    Where no other document has the hub, only their numbers are needed.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in column_slices(batch.column("text")):
                part = batch.slice(start, len(texts))
                sizes, added, removed, changes = [], [], [], []
                for hub, doc, is_only in zip(shingle_sets(part.column("hub_text"), words), shingle_sets(part.column("text"), words),
                                             part.column("is_only").to_pylist()):
                    new, gone = np.setdiff1d(doc, hub, True), np.setdiff1d(hub, doc, True)
                    sizes.append(len(hub)), added.append(len(new)), removed.append(len(gone))
                    changes.append(np.concatenate([new, ~gone]).view(np.int64)[:0 if is_only else None])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], *[pa.array(x, pa.int64()) for x in (sizes, added, removed)],
                     pa.array(changes, pa.list_(pa.int64()))], ["hub", "doc", "hub_size", "added", "removed", "changes"])

    only = pairs.groupBy("hub").agg((F.count("*") == 1).alias("is_only"))
    both = (pairs.join(only, "hub").join(texts.withColumnRenamed("doc_id", "doc"), "doc")
            .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    return both.select("hub", "doc", "hub_text", "text", "is_only").mapInArrow(
        compare, "hub bigint, doc bigint, hub_size bigint, added bigint, removed bigint, changes array<bigint>")


def _similar(common, union, percent: int):
    return 100 * common >= percent * union


def hub_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int,
              stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links ``(a, b)`` that connect all similar documents among those that share a hub in ``(hub, doc)``.

    ``stored`` writes a table under a name and reads it back.
    """
    compared = stored(_compared(pairs, texts, words), "compared").withColumn(
        "is_far", ~_similar(F.col("hub_size") - F.col("removed"), F.col("hub_size") + F.col("added"), percent))
    to_hub = compared.filter("NOT is_far").select(F.col("hub").alias("a"), F.col("doc").alias("b"))
    return stored(to_hub.unionByName(_links_beyond(compared, percent)), "links")


def _shared_changes(changes: pa.ListArray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How many changes each of some documents, given by their ``rows``, shares with every document, a few rows at a time."""
    holders = np.repeat(np.arange(len(changes)), changes.value_lengths().to_numpy())
    _, numbers, counts = np.unique(changes.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # What only one document changes is shared with none.
    common = counts[numbers] > 1
    holders, numbers = holders[common], np.unique(numbers[common], return_inverse=True)[1]
    order = np.argsort(numbers, kind="stable")
    holders, numbers = holders[order], numbers[order]
    for start in range(0, len(rows), _ROWS):
        some = rows[start:start + _ROWS]
        shared = np.zeros((len(some), len(changes)))
        for first in range(0, numbers[-1] + 1 if len(numbers) else 0, _COLUMNS):
            part = slice(*np.searchsorted(numbers, [first, first + _COLUMNS]))
            held = np.zeros((len(changes), _COLUMNS), np.float32)
            held[holders[part], numbers[part] - first] = 1
            shared += held[some] @ held.T
        yield some, shared


def _links_beyond(compared: DataFrame, percent: int) -> DataFrame:
    """Links of documents far from their hub with others that share it, as few as connect them all."""
    families = compared.groupBy("hub").agg(
        F.count("*").alias("n"), F.count_if("is_far").alias("n_far"), F.sum(F.size("changes")).alias("n_changes")).filter(
        "n > 1 AND n_far > 0").select("hub", F.ceil(F.greatest(
            F.col("n") / _PART_DOCS, F.col("n_changes") / _PART_CHANGES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc"), "parts").cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("part")))

    def connect(family: pa.Table) -> pa.Table:
        docs, size, added, removed, is_far = (family[name].to_numpy() for name in ("doc", "hub_size", "added", "removed", "is_far"))
        # Documents with one label are connected; those that link to the hub are from the start.
        labels, links = np.where(is_far, np.arange(1, len(docs) + 1), 0), []
        for rows, shared in _shared_changes(family["changes"].combine_chunks(), np.flatnonzero(is_far)):
            linked = _similar(size - removed[rows, None] - removed + shared, size + added[rows, None] + added - shared, percent)
            linked[np.arange(len(rows)), rows] = True
            for row, similar in zip(rows, map(np.flatnonzero, linked)):
                met, places = np.unique(labels[similar], return_index=True)
                links += [(docs[row], docs[similar[place]]) for label, place in zip(met, places) if label != labels[row]]
                if len(met) > 1:
                    labels[np.isin(labels, met)] = met[0]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # Dealt by parts, too, so that no task gets all parts of a large family.
    return (compared.join(families, "hub").withColumn("part", part).withColumn("other", F.explode(others))
            .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")}).repartition("hub", "one", "two")
            .groupBy("hub", "one", "two").applyInArrow(connect, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked, directly or through others, by similar shingle sets.

    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct ``words``-word shingles; see ``word_hashes`` for what a word is.
    Returns ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` of the
    group) for every row. A text with fewer words has all of them as its one
    shingle. Texts without words have none and stay alone. Rows that repeat a
    ``doc_id`` are expected to repeat its text. Rows with a null ``doc_id`` are
    returned with a null group. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near_duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(_shingled(docs, words, percent), "sets")
    some = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one from here on, however many copies there are.
    classes = some.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                                          F.first("oddity").alias("oddity"))
    firsts = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "oddity")
    # Most prefix shingles are in one document only, so what is known of the documents is added to the others.
    prefixes = some.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("prefix").alias("shingle"))
    repeated = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    shared = stored(prefixes.join(repeated.select("shingle"), "shingle"), "shared").join(firsts, "doc_id")
    smaller = F.ceil(F.col("n_shingles") * percent / 100)
    likely = shared.groupBy("doc_id", "n_shingles").count().filter(F.col("count") >= F.floor(smaller / 20) + 1)
    # Sets that link differ in size by less than one step, so they meet in the step of one of them or the next.
    step = F.floor(F.log("n_shingles") / (math.log(100 / min(percent, 99)) * 1.000001))
    sized = (shared.join(likely.select("doc_id"), "doc_id", "left_semi")
             .select("shingle", "doc_id", "oddity", F.explode(F.array(step, step + 1)).alias("size")))
    hubs = sized.groupBy("shingle", "size").agg(F.min(F.struct("oddity", "doc_id")).alias("least")).select(
        "shingle", "size", F.col("least.doc_id").alias("hub"))
    pairs = stored(sized.join(hubs, ["shingle", "size"]).filter("hub <> doc_id")
                   .select("hub", F.col("doc_id").alias("doc")).distinct(), "first_pairs")

    involved = pairs.select(F.explode(F.array("hub", "doc")).alias("doc_id")).distinct()
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .join(involved.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    links = hub_links(pairs, texts, words, percent, stored)
    groups = classes.join(smallest_reachable(links).withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "content", F.coalesce("label", "first_id").alias("group"))
    return sets.select("doc_id", "n_shingles", "content").join(groups, "content", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("group"))
        .otherwise(F.col("doc_id")).alias("component_id"))
