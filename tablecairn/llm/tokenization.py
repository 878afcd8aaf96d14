"""Encoding with a public tokenizer, one distinct chunk of text at a time.

Byte-pair encoders never merge across the places where their split pattern
cuts, and a blank between two words is always such a place. A text can thus be
cut at those blanks, each distinct chunk encoded once, and the ids put back
together. Words repeat so often that most chunks are found in a dictionary
that the Python worker keeps between tasks.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablecairn.llm.word_hashes import column_slices, text_hashes

#: Memory, in bytes, for the chunks that one Python worker remembers; beyond that it starts afresh.
REMEMBERED_BYTES = 64_000_000
#: Text encoded at a time, in bytes. The more, the fewer distinct chunks are looked up for each.
SLICE_BYTES = 4_000_000
#: Text held as Python strings at a time, in bytes.
_STRING_BYTES = 2_000_000

#: Bytes that may follow a blank where a text is cut. Those up to 0x20 are white space or control characters.
_STARTS = np.arange(256) > 0x20
#: Where blanks belong to tokens, a cut must not fall before more white space, which can also begin with these bytes.
_STARTS_AFTER_KEPT_BLANK = _STARTS & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

#: Marks that end a word. Encoders split them from a letter or digit before them.
_TAIL = ".,;:!?"


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which would walk through millions of strings and find none."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class ChunkCache:
    """Remembers the ids of chunks of text, found by a 64-bit hash of the chunk.

    All ids lie in one array, so a chunk takes about 40 bytes. ``encode`` turns a list of distinct chunks into the bytes of their ids (little-endian, unsigned 32-bit). With
    ``keeps_blank`` a chunk starts with the blank before it, as byte-level
    encoders need; otherwise white space carries no token and is dropped.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], keeps_blank: bool):
        self.encode, self.keeps_blank = encode, keeps_blank
        self._forget()

    def _forget(self) -> None:
        """Start with no chunks: sorted hashes, where their ids start and how many they are, and all ids."""
        self.keys, self.starts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.sizes, self.content = np.empty(0, np.int32), np.empty(0, np.uint32)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of all texts, each with the blank before it, and the number of chunks before each text's end."""
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = (texts.buffers()[2] or pa.py_buffer(b""))[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        content_bytes = np.frombuffer(content, np.uint8)
        is_start = content_bytes == 0x20
        if not self.keeps_blank:
            is_start |= content_bytes == 0x0A
        is_start[:-1] &= (_STARTS_AFTER_KEPT_BLANK if self.keeps_blank else _STARTS)[content_bytes[1:]]
        is_start[bounds[1:][bounds[1:] > 0] - 1] = False  # what follows belongs to the next text
        is_start[bounds[:-1][bounds[:-1] < len(content_bytes)]] = True
        starts = np.flatnonzero(is_start)
        chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(content_bytes))), content)
        return chunks, np.searchsorted(starts, bounds)

    def _add(self, keys: np.ndarray, sizes: np.ndarray, content: np.ndarray) -> None:
        """Remember new chunks, whose ids follow each other in ``content``."""
        keys, first = np.unique(keys, return_index=True)
        starts = len(self.content) + np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts = np.insert(self.keys, at, keys), np.insert(self.starts, at, starts[first])
        self.sizes, self.content = np.insert(self.sizes, at, sizes[first]), np.append(self.content, content)

    def _is_new(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return at == len(self.keys) if not len(self.keys) else self.keys[np.minimum(at, len(self.keys) - 1)] != keys

    def _joined(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known chunks end to end, and how many come before each chunk's end."""
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return self.content[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)], ends

    def _learn(self, keys: np.ndarray, unknown: list[str]) -> None:
        """Encode chunks. A word before closing marks is encoded, and found again, without them."""
        cut, whole = [], {}
        for place, chunk in enumerate(unknown):
            word = chunk.rstrip(_TAIL)
            if len(word) < len(chunk) and word[-1:].isalnum():
                cut.append(place)
                whole[word] = whole[chunk[len(word):]] = None
            else:
                whole[chunk] = None
        parts = pa.array(whole, pa.large_string())
        part_keys = text_hashes(parts)
        fresh = np.flatnonzero(self._is_new(part_keys))
        encoded = list(self.encode(parts.take(pa.array(fresh)).to_pylist()))
        self._add(part_keys[fresh], np.array([len(ids) // 4 for ids in encoded], np.int32), np.frombuffer(b"".join(encoded), np.uint32))
        if cut:
            halves = [half for place in cut for chunk in (unknown[place],)
                      for half in (chunk.rstrip(_TAIL), chunk[len(chunk.rstrip(_TAIL)):])]
            content, ends = self._joined(text_hashes(pa.array(halves, pa.large_string())))
            self._add(keys[cut], np.diff(ends[::2]).astype(np.int32), content)

    @_no_cycle_search()
    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a string column; a null or empty text has none."""
        if 20 * len(self.keys) + self.content.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunks, bounds = self._cut(texts)
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary if self.keeps_blank else pc.utf8_trim(coded.dictionary, " \n")
        keys = text_hashes(distinct)
        unknown = np.flatnonzero(self._is_new(keys))
        if len(unknown):
            self._learn(keys[unknown], distinct.take(pa.array(unknown)).to_pylist())
        content, ends = self._joined(keys[coded.indices.to_numpy()])
        content, bounds = content.tobytes(), (4 * ends[bounds]).tolist()
        return [content[start:stop] for start, stop in zip(bounds, bounds[1:])]


#: Words that the library encodes in one call; it spends much of its time on each call's text as such.
_WORDS_A_TEXT = 64


class LibraryEncoder:
    """Encodes distinct chunks with the tokenizers library.

    Chunks that are words of letters are encoded many to a text. The vocabulary tells where a word's ids begin or
    end: byte-level ones write the blank before a word into its first token,
    others mark a word's last token. Should the words found not be as many as
    were sent, they are encoded one by one.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_blank = self._each(["a b"]) != self._each(["a\nb"])
        self.word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.at_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.at_edge[number] = token.startswith("\u0120") if self.keeps_blank else (
                bool(self.word_end) and token.endswith(self.word_end))

    def _each(self, chunks: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters; with ``keeps_blank`` each starts with its blank."""
        found: list[bytes] = []
        groups = [words[n:n + _WORDS_A_TEXT] for n in range(0, len(words), _WORDS_A_TEXT)]
        texts = ["".join(group) if self.keeps_blank else " ".join(group) for group in groups]
        for group, ids in zip(groups, self._each(texts)):
            edges = np.flatnonzero(self.at_edge[np.frombuffer(ids, np.uint32)])
            if len(edges) == len(group):
                bounds = [*(4 * edges).tolist(), len(ids)] if self.keeps_blank else [0, *(4 * edges + 4).tolist()]
                found += [ids[start:stop] for start, stop in zip(bounds, bounds[1:])]
            else:
                found += self._each(group)
        return found

    def __call__(self, chunks: list[str]) -> Iterator[bytes]:
        if self.keeps_blank:
            plain = [chunk[:1] == " " and chunk[1:].isalpha() for chunk in chunks]
        else:
            plain = [chunk.isalpha() for chunk in chunks]
        words = iter(self._words(list(compress(chunks, plain))))
        rest = iter(self._each([chunk for chunk, is_word in zip(chunks, plain) if not is_word]))
        return (next(words if is_word else rest) for is_word in plain)


_caches: dict[str, ChunkCache] = {}


def library_cache(path: str) -> ChunkCache:
    """This worker's cache for a ``.json`` tokenizer file.

    No begin, end or padding ids are added. Special tokens written out in a
    text are treated as the library does by default.
    """
    if path not in _caches:
        encoder = LibraryEncoder(path)
        _caches[path] = ChunkCache(encoder, encoder.keeps_blank)
    return _caches[path]


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of an Arrow column (null as empty) with the row they start at, a few megabytes at a time."""
    for start, part in column_slices(column, _STRING_BYTES):
        yield start, [text or "" for text in part.to_pylist()]
