"""Near duplicates by 64-bit fingerprints of word shingles, found with distance trees.

A fingerprint holds in each bit what most of a text's hashed shingles have there,
so similar texts differ in few bits. Two fingerprints that differ in up to three
bits agree in at least one of their four quarters. Fingerprints with an equal
quarter form a shard, and each shard is a tree in which a child hangs on its
parent by the number of bits in which they differ. A search that has come to a
node at distance d only follows edges from d - 3 to d + 3: behind all others lies
nothing near. A crowded shard has several trees, and each is sent to all of the
shard's fingerprints, in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from tablecairn.llm.word_hashes import column_slices
from tablecairn.operators.graph import smallest_reachable
from tablecairn.session import run_folder

#: Bits in which linked fingerprints may differ. One more equal part than this is needed to find them all.
RADIUS = 3
_PART_BITS = 64 // (RADIUS + 1)
#: Fingerprints in one tree.
_TREE_SIZE = 2048
#: Searches made at a time.
_BLOCK = 1024
_SEED = 42


def fingerprints(texts: pa.Array, words: int = 3) -> np.ndarray:
    """The fingerprint of every text of a string column, as unsigned 64-bit numbers; zero without words.

    A-Z count as a-z. Shingles count as often as they occur, joined by single
    blanks. A text of fewer words has all of them as its one shingle.
    """
    hashes, sizes = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        found = (text or b"").lower().split()
        shingles = map(b" ".join, zip(*(found[n:] for n in range(words)))) if len(found) > words else [b" ".join(found)]
        sizes.append(max(len(found) - words + 1, min(len(found), 1)))
        if found:
            hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, sizes[-1]))
    sizes = np.array(sizes, np.int64)
    result, some = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    if len(some):
        line, starts = np.concatenate(hashes), np.cumsum(sizes[some]) - sizes[some]
        for bit in range(64):
            ones = np.add.reduceat(line >> np.uint64(bit) & np.uint64(1), starts).astype(np.int64)
            result[some] |= (2 * ones > sizes[some]).astype(np.uint64) << np.uint64(bit)
    return result


class DistanceTrees:
    """One tree for each distinct number in ``cells`` over the ``codes`` beside it, all built level by level."""

    def __init__(self, codes: np.ndarray, cells: np.ndarray):
        self.codes = codes
        edges = np.full(len(codes), -1)
        waiting, place = np.arange(len(codes)), np.unique(cells, return_inverse=True)[1] - len(codes)
        level = 0
        while len(waiting):
            # All that wait at one place of a tree: the first becomes its node, the others go on below it.
            _, first, group = np.unique(place, return_index=True, return_inverse=True)
            nodes = waiting[first]
            edges[nodes] = place[first]
            if level == 0:
                self.roots = nodes
            below = np.ones(len(waiting), bool)
            below[first] = False
            parents, waiting = nodes[group[below]], waiting[below]
            place = parents * 65 + np.bitwise_count(codes[waiting] ^ codes[parents])
            level += 1
        self.children = np.argsort(edges, kind="stable")
        self.edges = edges[self.children]

    def near(self, codes: np.ndarray, roots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a number in ``codes`` and a node within ``radius`` bits, searched from the given roots."""
        found, asking, nodes = [], np.arange(len(codes)), roots
        while len(asking):
            distance = np.bitwise_count(codes[asking] ^ self.codes[nodes]).astype(np.int64)
            hit = distance <= radius
            found.append((asking[hit], nodes[hit]))
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), "right") - low
            asking = np.repeat(asking, many)
            nodes = self.children[np.arange(len(asking)) + np.repeat(low - np.cumsum(many) + many, many)]
        return tuple(np.concatenate(part) for part in zip(*found))


def _follow(label: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Join the groups of linked places; a group is named by its smallest place."""
    while True:
        a, b = label[one], label[other]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that hold together whatever is near within each cell. Rows come sorted by cell."""
    for rows in _whole_cells(batches):
        cells, codes, in_tree, asks = (rows.column(name).to_numpy(zero_copy_only=False)
                                       for name in ("cell", "fingerprint", "in_tree", "asks"))
        codes = codes.view(np.uint64)
        members = np.flatnonzero(in_tree)
        trees = DistanceTrees(codes[members], cells[members])
        asking = np.flatnonzero(asks & np.isin(cells, cells[members]))
        roots = trees.roots[np.searchsorted(cells[members][trees.roots], cells[asking])]
        label = np.arange(len(codes))
        for start in range(0, len(asking), _BLOCK):
            part = asking[start:start + _BLOCK]
            one, other = trees.near(codes[part], roots[start:start + _BLOCK], RADIUS)
            label = _follow(label, part[one], members[other])
        linked = np.flatnonzero(codes[label] != codes)
        yield pa.RecordBatch.from_arrays([pa.array(codes[ends].view(np.int64)) for ends in (linked, label[linked])], ["a", "b"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches and cut them anew, so that no cell is in two."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        cells = held.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``RADIUS`` bits of each other, if not each pair."""
    parts = F.array(*[F.struct(F.lit(part).alias("part"), F.shiftrightunsigned(
        "fingerprint", part * _PART_BITS).bitwiseAND((1 << _PART_BITS) - 1).alias("value")) for part in range(RADIUS + 1)])
    sharded = prints.select("fingerprint", F.explode(parts).alias("shard"))
    crowded = (sharded.groupBy("shard").count().filter(F.col("count") > _TREE_SIZE)
               .select("shard", F.ceil(F.col("count") / _TREE_SIZE).alias("trees")))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1)))
    met = (sharded.join(crowded, "shard", "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("trees", F.lit(1)) - 1))))
    cells = met.select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fingerprint",
                       (F.col("own") <= F.col("other")).alias("in_tree"), (F.col("own") >= F.col("other")).alias("asks"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_linked, "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame, words: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (see ``fingerprints``) and
    ``component_id``, the smallest ``doc_id`` of the group, for every row. Texts
    without words have fingerprint zero and are linked like others. A row with a
    null ``doc_id`` links nothing and has a null group. Rows that repeat a
    ``doc_id`` count each with their own text. Other columns are ignored, and an
    empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "fingerprints")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(texts, words) for _, texts in column_slices(batch.column("text"))]
            codes = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        take, "doc_id bigint, fingerprint bigint").write.parquet(folder)
    prints = spark.read.parquet(folder)
    classes = prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = smallest_reachable(fingerprint_links(classes.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = classes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    groups = placed.join(placed.groupBy("label").agg(F.min("first_id").alias("component_id")), "label")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
