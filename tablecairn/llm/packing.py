"""Training sequences that never cross documents, without padding.

A document of n tokens is cut by the binary digits of n: whole sequences of the
greatest length, then one piece for every power of two in the rest. Pieces of
equal length are then put together in batches of limited size, so none needs
padding. Each task fills batches of its own, so a frequent length is spread over all.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tablecairn.llm.tokenization import SLICE_BYTES, library_cache
from tablecairn.llm.word_hashes import column_slices

#: Tokens in a full batch.
BATCH_TOKENS = 65_536

_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
            "batch_id": pa.int64()}
_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, batch_id bigint"


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Lengths that sum to ``n_tokens``: as many of ``longest`` as fit, then falling powers of two."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class _Batches:
    """Numbers batches in one task; each holds pieces of one length."""

    def __init__(self, tokens: int):
        self.tokens, self.next = tokens, TaskContext.get().partitionId() << 33
        self.open: dict[int, tuple[int, int]] = {}

    def place(self, length: int) -> int:
        """The batch for one more piece."""
        number, room = self.open.get(length, (0, 0))
        if room < length:
            number, room = self.next, max(self.tokens, length)
            self.next += 1
        self.open[length] = number, room - length
        return number


def power_of_two_sequences(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Encode documents and cut each into sequences whose lengths are powers of two.

    ``longest`` must be a power of two. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``batch_id``, ``sequence_id`` and
    ``offset``. A piece is a sequence of its own, so ``offset`` is 0. A batch holds
    pieces of one length, ``BATCH_TOKENS`` at most, and they follow each other
    closely. Batch and sequence numbers hold once the result is written. Every document ends with ``end_id``; one whose text is null or
    empty is that id alone. Repeated rows are packed each for itself, other
    columns are ignored, and an empty table gives no sequences.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end, batches_of = library_cache(tokenizer), struct.pack("<I", end_id), _Batches(BATCH_TOKENS)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in column_slices(batch.column("text"), SLICE_BYTES):
                rows = []
                for doc_id, ids in zip(doc_ids[first:], cache.ids(texts)):
                    ids, start = ids + end, 0
                    total = len(ids) // 4
                    for length in binary_lengths(total, longest):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                        start += length
                rows.sort(key=itemgetter(2))
                rows = [(*row, batches_of.place(row[2])) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), _COLUMNS.values())], list(_COLUMNS))

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
