"""Token files as wavelet matrices: compressed, yet open to lookups.

A shard holds the ids of consecutive documents as one bit-plane per binary
digit. Each plane is ordered by the digits above it, so that with counts of ones
along the way the planes tell the id at a place, how often an id stands in a
range, and where. The shards of a corpus are rows of one Parquet table, which
any storage that Spark writes to can hold.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablecairn.llm.tokenization import SLICE_BYTES, library_cache
from tablecairn.llm.word_hashes import column_slices

#: A shard is closed once it has this many ids. Documents are not cut, so one may be longer.
SHARD_TOKENS = 1 << 21
#: Bits between two stored counts of ones.
_STEP = 4096
_SHARDS = ("part bigint, shard bigint, first_doc bigint, n_tokens bigint, doc_ids binary, lengths binary, "
           "zeros array<bigint>, planes array<binary>")


class WaveletMatrix:
    """Bit-planes over a sequence of ids, most significant digit first."""

    def __init__(self, planes: list[np.ndarray], zeros: list[int], length: int):
        """``planes`` are packed bits; ``zeros`` counts the zero bits of each."""
        self.planes, self.zeros, self.length = planes, zeros, length
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, zeros = [], []
        ids = ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> digit & 1).astype(bool)
            below = ids[~ones]
            planes.append(np.packbits(ones))
            zeros.append(len(below))
            ids = np.concatenate([below, ids[ones]])
        return cls(planes, zeros, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane upwards."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        found = np.zeros(self.length, kind)
        for place, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(found)
            above[~ones] = found[:zeros]
            above[ones] = found[zeros:] | kind(1 << place)
            found = above
        return found.astype(np.uint32)

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place``."""
        if self._ones is None:
            self._ones = []
            for plane in self.planes:
                padded = np.zeros(-(-len(plane) // (_STEP // 8)) * (_STEP // 8), np.uint8)
                padded[:len(plane)] = plane
                counts = np.bitwise_count(padded.reshape(-1, _STEP // 8)).sum(axis=1, dtype=np.int64)
                self._ones.append(np.concatenate([[0], np.cumsum(counts)]))
        step, rest = divmod(place, _STEP)
        start = step * _STEP // 8
        bits = np.unpackbits(self.planes[level][start:start + _STEP // 8], count=rest) if rest else np.empty(0)
        return int(self._ones[level][step]) + int(bits.sum())

    def _select(self, level: int, bit: int, number: int) -> int:
        """The place of the ``number``-th (from 0) ``bit``."""
        low, high = 0, self.length
        while high - low > 1:
            middle = (low + high) // 2
            ones = self._rank(level, middle)
            low, high = (low, middle) if (ones if bit else middle - ones) > number else (middle, high)
        return low

    def access(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, place)
            bit = self._rank(level, place + 1) - ones
            found, place = found << 1 | bit, zeros + ones if bit else place - ones
        return found

    def _range(self, number: int, start: int, stop: int) -> tuple[int, int]:
        if number >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            low, high = self._rank(level, start), self._rank(level, stop)
            if number >> len(self.planes) - 1 - level & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, number: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id stands in ``[start, stop)``."""
        low, high = self._range(number, start, self.length if stop is None else stop)
        return high - low

    def occurrence(self, number: int, which: int) -> int:
        """The place of an id's ``which``-th occurrence, from 0."""
        low, high = self._range(number, 0, self.length)
        if not 0 <= which < high - low:
            raise IndexError(which)
        place = low + which
        for level in reversed(range(len(self.planes))):
            bit = number >> len(self.planes) - 1 - level & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place


def read_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard table."""
    size = -(-row["n_tokens"] // 8)
    planes = [np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8) for plane in row["planes"]]
    return WaveletMatrix(planes, row["zeros"], row["n_tokens"])


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode documents in ascending ``doc_id`` order and write their ids, each text followed by ``end_id``.

    ``path`` must not exist yet. Null and empty texts are written as ``end_id``
    alone, null ids come first, and rows that repeat an id are all written.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end, number = library_cache(tokenizer), struct.pack("<I", end_id), 0
        part = TaskContext.get().partitionId()  # parts are in the order of their documents
        doc_ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(parts), np.uint32))
            row = (part, number, doc_ids[0], matrix.length, np.array([-1 if x is None else x for x in doc_ids], np.int64).tobytes(),
                   np.array([len(part) // 4 for part in parts], np.int64).tobytes(), matrix.zeros,
                   [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in matrix.planes])
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, (
                *[pa.int64()] * 4, pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary())))],
                ["part", "shard", "first_doc", "n_tokens", "doc_ids", "lengths", "zeros", "planes"])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, texts in column_slices(batch.column("text"), SLICE_BYTES):
                for doc_id, encoded in zip(ids[first:], cache.ids(texts)):
                    doc_ids.append(doc_id)
                    parts.append(encoded + end)
                    held += len(parts[-1]) // 4
                    if held >= SHARD_TOKENS:
                        yield shard()
                        doc_ids, parts, held, number = [], [], 0, number + 1
        if parts:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _SHARDS).write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ``ids`` (little-endian unsigned 32-bit), their number and their ``place`` in the shard.

    ``part`` and ``shard`` name the shard; ``shard_starts`` tells where it lies in the whole corpus.
    Null document ids are reported as -1.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (row for number in range(batch.num_rows) for row in batch.slice(number, 1).to_pylist()):
                lengths = np.frombuffer(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                # The rows' ids are one buffer, cut by offsets.
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(
                    np.append(starts, row["n_tokens"]) * 4), pa.py_buffer(read_matrix(row).ids())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[name]] * len(lengths), pa.int64()) for name in ("part", "shard")]
                    + [pa.array(np.frombuffer(row["doc_ids"], np.int64)), pa.array(starts), pa.array(lengths), ids],
                    ["part", "shard", "doc_id", "place", "n_tokens", "ids"])

    return shards.mapInArrow(decode, "part bigint, shard bigint, doc_id bigint, place bigint, n_tokens bigint, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part, shard, before``: the ids written before each shard. One short row for every ``SHARD_TOKENS`` ids."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(_SHARDS).parquet(path).select(
        "part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
