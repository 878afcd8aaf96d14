"""Byte-level BPE by replaying the merges over many words at once.

Instead of searching each word for its best pair again and again, all distinct
pieces of a block of text lie in one row of symbols. An inverted index leads
from a merge to the places where its pair stands. Merges are applied in rank
order; each one visits only its own places and updates their neighbours.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tablecairn.llm.tokenization import SLICE_BYTES, ChunkCache
from tablecairn.llm.word_hashes import column_slices


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class MergeReplay:
    """Encodes blocks of chunks by the merges that ``ranks`` implies.

    Two neighbouring tokens merge when their joined bytes are a token, lowest
    rank first and leftmost first, within each match of ``pattern``.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([byte])] for byte in range(256)]
        self.merged: dict[tuple[int, int], int] = {}

    def _rank(self, left: int, right: int) -> int:
        """The token that two neighbours make, or -1."""
        rank = self.merged.get((left, right))
        if rank is None:
            rank = self.merged[left, right] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def _alone(self, piece: bytes) -> list[int]:
        """One piece, searched for its best pair after every merge."""
        symbols = [self.bytes[byte] for byte in piece]
        while len(symbols) > 1:
            pairs = [self._rank(*pair) for pair in zip(symbols, symbols[1:])]
            best = min((rank for rank in pairs if rank >= 0), default=-1)
            if best < 0:
                break
            place = pairs.index(best)
            symbols[place:place + 2] = [best]
        return symbols

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece. All pieces are merged together."""
        symbols: list[int] = []
        starts = []
        for piece in pieces:
            starts.append(len(symbols))
            symbols += [self.bytes[byte] for byte in piece]
            symbols.append(-1)  # no pair reaches over the end of a piece
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        places: defaultdict[int, list[int]] = defaultdict(list)
        rank_of, merged = self._rank, self.merged
        for place in range(len(symbols) - 1):
            left, right = symbols[place], symbols[place + 1]
            if left >= 0 and right >= 0:
                rank = merged.get((left, right))
                if rank is None:
                    rank = rank_of(left, right)
                if rank >= 0:
                    places[rank].append(place)
        waiting = list(places)
        heapq.heapify(waiting)
        out_of_order = []
        while waiting:
            now = heapq.heappop(waiting)
            for place in sorted(places.pop(now, ())):
                left = symbols[place]
                if left < 0:
                    continue
                gone = after[place]
                right = symbols[gone]
                if right < 0 or rank_of(left, right) != now:
                    continue
                symbols[place], symbols[gone] = now, -2
                following, preceding = after[gone], before[place]
                after[place], before[following] = following, place
                for pair, one, other in ((preceding, symbols[preceding] if preceding >= 0 else -1, now),
                                         (place, now, symbols[following])):
                    if one >= 0 and other >= 0:
                        rank = merged.get((one, other))
                        if rank is None:
                            rank = rank_of(one, other)
                        if rank >= 0:
                            if rank <= now:
                                out_of_order.append(place)
                            elif rank not in places:
                                heapq.heappush(waiting, rank)
                            places[rank].append(pair)
        ends = [*starts[1:], len(symbols)]
        found = [[symbol for symbol in symbols[start:stop] if symbol >= 0] for start, stop in zip(starts, ends)]
        if out_of_order:  # a merge made an earlier one possible: those pieces are redone by themselves
            for place in out_of_order:
                number = bisect_right(ends, place)
                found[number] = self._alone(pieces[number])
        return found

    def __call__(self, chunks: list[str]) -> list[bytes]:
        matches = [self.pattern.findall(chunk) for chunk in chunks]
        distinct = list({match for part in matches for match in part})
        ids = {match: array("I", symbols).tobytes()
               for match, symbols in zip(distinct, self.replay([match.encode() for match in distinct]))}
        return [b"".join([ids[match] for match in part]) for part in matches]


_replays: dict[tuple[str, str], tuple[MergeReplay, ChunkCache]] = {}


def _replay(path: str, pattern: str) -> tuple[MergeReplay, ChunkCache]:
    if (path, pattern) not in _replays:
        replay = MergeReplay(read_ranks(path), pattern)
        _replays[path, pattern] = replay, ChunkCache(replay, keeps_blank=True)
    return _replays[path, pattern]


def encode_documents(docs: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    ``ranks`` is a file of base64 tokens and ranks, ``pattern`` the expression
    whose matches are encoded separately. It must, like those of the usual
    byte-level encoders, never match a blank after another character. A null or
    empty text has no ids. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _replay(ranks, pattern)[1]
        for batch in batches:
            for first, texts in column_slices(batch.column("text"), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(cache.ids(texts), pa.binary())],
                    ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: str, pattern: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; null ids decode to nothing."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _replay(ranks, pattern)[0].tokens.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [b"".join(map(token, array("I", ids or b""))) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")
