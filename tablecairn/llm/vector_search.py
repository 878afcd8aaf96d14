"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are rotated so that their signs keep as much as possible, and the signs
form a code. Codes are cut into bytes and each byte has an index of its own. Two
codes that differ in at most r bits agree, in at least one byte, up to r / bytes
bits; probing those neighbours of every byte therefore finds all codes within r.
What is found is ranked by the original vectors.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Vectors that the rotation and the radius are learned from, taken in the order of a hash of their ids.
FITTED_VECTORS = 8_000
CODE_BITS = 256
#: Share of the true neighbours within the sample that the radius must reach.
REACH = 0.98
#: Vectors in one shard of the index, and queries answered together.
SHARD_ROWS, QUERY_ROWS = 16_384, 8_192

_ONES = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)
_DISTANCE = _ONES[np.arange(256)[:, None] ^ np.arange(256)[None, :]]


class BinaryCodes:
    """Rotations learned by iterative quantization, and the Hamming radius to search."""

    def __init__(self, sample: np.ndarray, neighbours: int, seed: int = 0):
        random, width = np.random.default_rng(seed), sample.shape[1]
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        axes = np.linalg.svd(centred.T @ centred)[0][:, :CODE_BITS]
        rotations = []
        for _ in range(-(-CODE_BITS // axes.shape[1])):
            turn = np.linalg.qr(random.standard_normal((axes.shape[1], axes.shape[1])))[0]
            reduced = centred @ axes
            for _ in range(30):  # the rotation that brings the vectors closest to their own signs
                left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
                turn = (left @ right).T
            rotations.append(axes @ turn)
        self.rotation = np.hstack(rotations)[:, :CODE_BITS]
        self.radius = self._learn_radius(sample, neighbours)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)

    def _learn_radius(self, sample: np.ndarray, neighbours: int) -> int:
        """The sample's neighbours are further apart than those in the whole table, so this errs on the wide side."""
        codes, distances = self.encode(sample), []
        for number in range(0, len(sample), max(1, len(sample) // 200)):
            products = sample @ sample[number]
            products[number] = -np.inf
            nearest = np.argsort(-products)[:min(neighbours, len(sample) - 1)]
            distances.append(_ONES[codes[nearest] ^ codes[number]].sum(axis=1, dtype=np.int64))
        found = np.concatenate(distances)
        return int(np.quantile(found, REACH)) if len(found) else CODE_BITS


class MultiIndex:
    """One bitmap of rows for every value of every code byte, widened to the values within reach."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        reach = _DISTANCE <= radius // codes.shape[1]
        self.near = np.empty((codes.shape[1], 256, -(-len(codes) // 8)), np.uint8)
        for byte in range(codes.shape[1]):
            self.near[byte] = np.packbits(reach[:, codes[:, byte]], axis=1)

    def _bits(self, rows: np.ndarray | slice, code: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[rows].view(np.uint64) ^ code.view(np.uint64)).sum(axis=1)

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits, or the ``least`` closest if those are fewer."""
        probed = np.bitwise_or.reduce(self.near[np.arange(len(code)), code], axis=0)
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        rows = rows[self._bits(rows, code) <= self.radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        bits = self._bits(slice(None), code)
        return np.flatnonzero(bits <= np.sort(bits)[min(least, len(bits)) - 1])


def _best(products: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest products, ties to smaller ids."""
    if len(products) > count:
        least = np.partition(products, -count)[-count]
        places = np.flatnonzero(products >= least)
    else:
        places = np.arange(len(products))
    return places[np.lexsort((ids[places], -products[places]))][:count]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` largest inner products for each query, found approximately.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id, rank``
    (from 1), ``vec_id, score`` (in double precision), ties to the smaller
    ``vec_id``; a query's own id is no candidate. Vectors that are null, empty,
    zero or hold null or non-finite components take no part, nor do those of
    another length than most; a table without usable vectors gives no rows.
    Codes measure angles, so recall is learned for vectors of similar length.
    Queries meet the index in blocks of fixed size, and each block returns no
    more than its best rows. Other columns are ignored.
    """
    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))

    rows, asked = usable(vectors), usable(queries)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = (table.filter(F.size("vector") == widths.width) for table in (rows, asked))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_VECTORS).select("vector").toArrow()
    codes = BinaryCodes(np.array(sample["vector"].combine_chunks().flatten()).reshape(-1, widths.width), neighbours)

    shards, blocks = -(-widths["count"] // SHARD_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    placed = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = asked.select("vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if index.num_rows and block.num_rows:
            ids, query_ids = index["vec_id"].to_numpy(), block["vec_id"].to_numpy()
            stored, wanted = (np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)
                              for table in (index, block))
            lookup = MultiIndex(codes.encode(stored), codes.radius)
            for query_id, query, code in zip(query_ids, wanted, codes.encode(wanted)):
                near = lookup.within(code, neighbours + 1)
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors have equal scores.
                products = (stored[near] * query).sum(axis=1)
                best = _best(products, ids[near], neighbours)
                found.append((np.full(len(best), query_id), ids[near][best], products[best]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = placed.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id", "score"))), 1, neighbours).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
