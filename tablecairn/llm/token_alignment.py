"""Which tokens of two vocabularies stand for the same stretches of text.

Both encoders end a token where a word's single blank follows, so each distinct
chunk between such places is encoded and aligned once for a block of texts. In it
every token points to the farthest-right token that it overlaps. The pointers are
followed by doubling their reach until they stand still: then all tokens of a group
point to its last one. Groups end where tokens of both vocabularies end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from tablecairn.llm.tokenization import LibraryEncoder
from tablecairn.llm.word_hashes import column_slices
from tablecairn.session import run_folder

#: Text aligned at a time, in bytes.
_BLOCK_BYTES = 4_000_000
#: Bytes after which a blank may belong to the token before, or before which it may.
_OPEN = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_ALIGNED = """row bigint, doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
    links array<struct<a: int, b: int, n: int>>"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class _ByteLevel:
    """Encodes chunks that start with their blank by a byte-level vocabulary; special strings are plain text."""

    def __init__(self, path: str):
        self.encoder = LibraryEncoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        byte_of, vocabulary = _byte_of(), self.encoder.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = bytes(byte_of.get(character, 0) for character in token)
        self.tokens = pa.array(tokens, pa.large_binary())

    def ids(self, chunks: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, np.uint32) for ids in self.encoder(chunks)]


class _Pieces:
    """Encodes such chunks by a sentencepiece model, which adds the first blank itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = pa.array([
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in ((n, self.model.id_to_piece(n)) for n in range(self.model.get_piece_size()))], pa.large_binary())

    def ids(self, chunks: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode([chunk[1:] for chunk in chunks], num_threads=1)]


_encoders: dict[tuple[type, str], _ByteLevel | _Pieces] = {}


def _encoder(kind: type, path: str):
    """This worker's encoder for a vocabulary file."""
    if (kind, path) not in _encoders:
        _encoders[kind, path] = kind(path)
    return _encoders[kind, path]


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, each with a blank before it, and the number of chunks before each text's end."""
    texts, blank, nothing = texts.cast(pa.large_string()).fill_null(""), *(pa.scalar(text, pa.large_string()) for text in (" ", ""))
    texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = (texts.buffers()[2] or pa.py_buffer(b""))[bounds[0]:bounds[-1]]
    bounds, line = bounds - bounds[0], np.frombuffer(content, np.uint8)
    starts = line == 0x20
    starts[:-1] &= ~_OPEN[line[1:]]
    starts[-1:] = False
    starts[1:] &= line[:-1] != 0x20
    starts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(starts)
    chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(line))), content)
    return chunks, np.searchsorted(starts, bounds)


def _joined(bounds: np.ndarray, texts: pa.Array, separator: str) -> pa.Array:
    """The texts between each two bounds as one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts), separator)


class _Tokens:
    """The tokens of one vocabulary over all chunks, end to end."""

    def __init__(self, encoder, chunks: pa.Array):
        found = encoder.ids(chunks.to_pylist())
        self.bounds = np.append(0, np.cumsum([len(ids) for ids in found], dtype=np.int64))
        self.ids = np.concatenate(found) if found else np.empty(0, np.uint32)
        spelled = encoder.tokens.take(pa.array(self.ids))
        self.edges = np.frombuffer(spelled.buffers()[1], np.int64)[:len(self.ids) + 1]
        content = spelled.buffers()[2] or pa.py_buffer(b"")
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunks), [
            None, pa.py_buffer(self.edges[self.bounds]), content])
        self.exact = pc.equal(joined, chunks.cast(pa.large_binary())).to_numpy(zero_copy_only=False)

    def listed(self, bounds: np.ndarray) -> pa.Array:
        """The ids between each two bounds, as text."""
        return _joined(bounds, pa.array(self.ids).cast(pa.string()), ",")


def last_of_groups(a_edges: np.ndarray, b_edges: np.ndarray) -> np.ndarray:
    """The last token of each token's group, for the tokens of ``a`` and then those of ``b``.

    Edges are the places where tokens start, and the common end.
    """
    n_a = len(a_edges) - 1
    farthest_b = n_a + np.searchsorted(b_edges[:-1], a_edges[1:]) - 1
    farthest_a = np.searchsorted(a_edges[:-1], b_edges[1:]) - 1
    own = n_a + np.arange(len(b_edges) - 1)
    pointer = np.concatenate([farthest_b, np.where(a_edges[farthest_a + 1] > b_edges[1:], farthest_a, own)])
    while True:
        further = pointer[pointer]
        if (further == pointer).all():
            return pointer
        pointer = further


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


def align_texts(texts: pa.Array, byte_level: str, pieces: str) -> tuple[list[pa.Array], pa.Array]:
    """Numbers of tokens, groups and links, the groups, and the linked ids of every text."""
    chunks, text_bounds = _chunks(texts)
    coded = chunks.dictionary_encode()
    order, distinct = coded.indices.to_numpy(), coded.dictionary
    a, b = _Tokens(_encoder(_ByteLevel, byte_level), distinct), _Tokens(_encoder(_Pieces, pieces), distinct)
    exact = a.exact & b.exact
    if not exact.all():  # texts that a vocabulary cannot spell have no tokens
        spelled = _sums(~exact[order], text_bounds) == 0
        order = order[np.repeat(spelled, np.diff(text_bounds))]
        text_bounds = np.append(0, np.cumsum(np.diff(text_bounds) * spelled))
        used = np.flatnonzero(exact)
        renumbered = np.zeros(len(exact), np.int64)
        renumbered[used] = np.arange(len(used))
        order, distinct = renumbered[order], distinct.take(pa.array(used))
        a, b = _Tokens(_encoder(_ByteLevel, byte_level), distinct), _Tokens(_encoder(_Pieces, pieces), distinct)

    last = last_of_groups(a.edges, b.edges) - len(a.ids)
    ends = np.unique(last)
    groups = pc.binary_join_element_wise(a.listed(np.append(0, np.searchsorted(last[:len(a.ids)], ends, "right"))),
                                         b.listed(np.append(0, ends + 1)), "|")
    group_bounds = np.searchsorted(ends, b.bounds)
    first = np.searchsorted(b.edges[1:], a.edges[:-1], "right")
    many = np.searchsorted(b.edges[:-1], a.edges[1:]) - first
    links = np.append(0, np.cumsum(many))
    linked = np.repeat(a.ids.astype(np.int64) << 32, many) | b.ids[np.arange(links[-1]) + np.repeat(first - links[:-1], many)]
    link_bounds = links[a.bounds]

    counts = [_sums(np.diff(bounds)[order], text_bounds) for bounds in (a.bounds, b.bounds, group_bounds, link_bounds)]
    by_text = _joined(text_bounds, _joined(group_bounds, groups, ";").take(pa.array(order)), ";")
    return [*map(pa.array, counts), by_text], _counted(linked, link_bounds, order, text_bounds)


def _counted(linked: np.ndarray, link_bounds: np.ndarray, order: np.ndarray, text_bounds: np.ndarray) -> pa.Array:
    """The distinct linked ids ``a, b`` of each text and how often it holds them."""
    sizes = np.diff(link_bounds)[order]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(link_bounds[:-1][order] - ends + sizes, sizes)
    kinds, kind = np.unique(linked, return_inverse=True)
    texts = np.repeat(np.arange(len(text_bounds) - 1), _sums(sizes, text_bounds))
    found, n = np.unique(texts * max(len(kinds), 1) + kind[places], return_counts=True)
    bounds = np.searchsorted(found, np.arange(len(text_bounds)) * max(len(kinds), 1))
    pairs = kinds[found % len(kinds)] if len(kinds) else found
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(column, pa.int32()) for column in (pairs >> 32, pairs & 0xFFFFFFFF, n)], ["a", "b", "n"]))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level ``.json`` vocabulary (a) and a sentencepiece ``.model`` (b) over every text.

    Texts are encoded with a blank before them and without special tokens.
    Returns ``doc_id``, the numbers ``n_a, n_b, n_groups, n_links``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order) and ``links``: the pairs of ids whose
    tokens overlap, with how often they do. ``row`` is a key of each row and
    ``block`` one of the rows aligned together; both hold once the result is
    written. Null and empty texts, and those that a vocabulary cannot spell, have
    no tokens. Other columns are ignored, and an empty table gives no rows.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in column_slices(batch.column("text"), _BLOCK_BYTES):
                part = batch.slice(first, len(texts))
                counts, links = align_texts(texts, byte_level, pieces)
                block = pa.array(np.full(len(texts), part.column("row")[0].as_py()))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), block, *counts, links], [
                    "row", "doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        align, _ALIGNED)


def _rated(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Add to each text of a block what its links count in all texts."""
    def codes(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
        return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()

    pairs = codes(known.column("a"), known.column("b"))
    order = np.argsort(pairs)
    links = texts.column("links").combine_chunks()
    a, b, n = links.flatten().flatten()
    place = order[np.searchsorted(pairs[order], codes(a, b))] if len(pairs) else np.empty(0, np.int64)
    count, is_best = (known.column(name).to_numpy()[place] for name in ("count", "is_best"))
    bounds = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
    times = n.to_numpy().astype(np.int64)
    return (texts.drop_columns(["links"]).append_column("n_best", pa.array(_sums(times * is_best, bounds)))
            .append_column("count_sum", pa.array(_sums(times * count, bounds))))


def rate_links(aligned: DataFrame) -> DataFrame:
    """How common the links of each text are in all texts.

    ``aligned`` is a written result of ``align_tokens``, whose other columns are
    kept. Adds ``count_sum``, the sum over a text's links of how many links of
    all texts hold the same ids, and ``n_best``, its links with the highest such
    count of their id in ``b``. Links are counted by block before they are
    shuffled, so an id that is in every text is one row for each block.
    """
    held = aligned.select(F.col("block").alias("held_by"), F.inline("links")).groupBy("held_by", "a", "b").agg(F.sum("n").alias("n"))
    counts = held.groupBy("a", "b").agg(F.sum("n").alias("count"))
    rated = counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select(
        "a", "b", "count", (F.col("count") == F.col("most")).alias("is_best"))
    known = held.select("held_by", "a", "b").join(rated, ["a", "b"])
    kept = [field for field in aligned.schema if field.name != "links"]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return aligned.groupBy("block").cogroup(known.groupBy("held_by")).applyInArrow(
        _rated, f"{schema}, n_best bigint, count_sum bigint")
