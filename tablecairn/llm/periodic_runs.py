"""Passages that repeat themselves at once, at least three times over.

A run of period p is a stretch in which words p apart are equal. Periods are
sought by octave. For the octave from P to 2P a document is cut into tiles, one
for every P words and six times as long, so they overlap. A run of the octave
covers the boundary of some tile with room to spare, so the words there come
again p words on. How far the two places agree, forwards and backwards (the
Z-function of the boundary), gives the part of the run in the tile. Tiles do not
need each other. Their parts are then shuffled by document and period and
stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablecairn.llm.word_hashes import column_slices, mix, powers, word_hashes
from tablecairn.session import run_folder

#: Words that a run has at least, besides three periods. The first octave holds all periods up to two thirds of it.
SHORTEST_RUN = 24
_FIRST_SPAN = SHORTEST_RUN // 3


class _Line:
    """Words in a row, with sums that compare any two stretches of them at once."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.up, self.down = powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(words * self.up[:-1], out=self.sums[1:])

    def grams(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each place on, padded with values of their own to whole rows of ``length``."""
        found = (self.sums[length:] - self.sums[:-length]) * self.down[:self.size - length + 1]
        return np.append(found, mix(np.arange(1, -(self.size + 1) % length + 1, dtype=np.uint64)))

    def agreement(self, places: np.ndarray, shifts: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from each place on (or before it) equal those ``shifts`` further, up to ``most``."""
        length = np.zeros(len(places), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            tried = np.where(longer <= most, longer, 0)
            low, high = (places - tried, places) if back else (places, places + tried)
            same = (self.sums[high] - self.sums[low]) * self.up[shifts] == self.sums[high + shifts] - self.sums[low + shifts]
            length = np.where(same & (tried > 0), longer, length)
        return length


def _solved_tiles(line: _Line, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, start and end of the periodic part of every tile that may belong to a run of this octave."""
    rows = line.grams(span).reshape(-1, span)
    near = rows == rows[:, :1]
    near[:, 0] = False
    tiles, periods = np.nonzero(rows[1:] == rows[:-1, :1])
    periods += span
    if span == _FIRST_SPAN:
        short = np.nonzero(near)
        tiles, periods = np.append(tiles, short[0]), np.append(periods, short[1])
    places = tiles * span
    # Where the words at the boundary come again sooner, for long enough, this period is a multiple of a smaller one.
    first = near.argmax(1)[tiles]
    smaller = np.flatnonzero((first > 0) & (first < periods))
    reach = line.agreement(places[smaller], first[smaller], np.minimum(4 * span, line.size - places[smaller] - first[smaller]))
    own = np.ones(len(tiles), bool)
    own[smaller] = first[smaller] + reach < 2 * periods[smaller]
    places, periods = places[own], periods[own]

    after = line.agreement(places, periods, np.minimum(6 * span, line.size - places) - periods)
    enough = after > np.maximum(SHORTEST_RUN, 3 * periods) - periods - span
    places, periods, after = places[enough], periods[enough], after[enough]
    before = line.agreement(places, periods, np.minimum(span, places), back=True)
    return periods, places - before, places + periods + after


def periodic_parts(texts: pa.Array) -> list[tuple[np.ndarray, ...]]:
    """``(text, period, start, stop)`` of the periodic parts of all tiles; places are numbers of words."""
    words, bounds = word_hashes(texts, any_case=False)
    lengths = np.diff(bounds)
    ends = bounds[1:] + np.arange(len(lengths))
    # A value of its own after each text keeps runs from crossing into the next.
    line = np.insert(words, bounds[1:], mix(np.arange(1, len(lengths) + 1, dtype=np.uint64) << np.uint64(32)))
    starts, numbers, span, parts = ends - lengths, np.arange(len(lengths)), _FIRST_SPAN, []
    while True:
        long = lengths >= 3 * span
        if not long.any():
            return parts
        if not long.all():
            line = line[np.repeat(long, lengths + 1)]
            lengths, numbers = lengths[long], numbers[long]
            starts = np.cumsum(lengths + 1) - lengths - 1
        periods, begin, end = _solved_tiles(_Line(line), span)
        text = np.searchsorted(starts, begin, "right") - 1
        parts.append((numbers[text], periods, begin - starts[text], end - starts[text]))
        span *= 2


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in column_slices(batch.column("text")):
            found = [np.concatenate(column) for column in zip(*periodic_parts(texts))] or [np.empty(0, np.int64)] * 4
            order = np.argsort(found[0], kind="stable")
            text, *fields = (column[order] for column in found)
            parts = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(field, pa.int64()) for field in fields], ["period", "start", "stop"]))
            plain = [b" ".join((text or b"").split()) for text in texts.cast(pa.binary()).to_pylist()]
            part = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(plain, pa.binary()).view(pa.string()), parts],
                ["row", "doc_id", "text", "parts"])


def _without_repeats(words: list[str], runs: list[dict]) -> list[str]:
    """The words that no run contains after its first period."""
    kept, done = [], 0
    for begin, end in sorted((run["start"] + run["period"], run["start"] + run["length"]) for run in runs):
        kept += words[done:begin]
        done = max(done, end)
    return kept + words[done:]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in column_slices(batch.column("text")):
            part = batch.slice(first, len(texts))
            kept = [" ".join(_without_repeats(text.split(" "), runs))
                    for text, runs in zip(texts.to_pylist(), part.column("runs").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("runs"), pa.array(kept, pa.string())],
                                             ["doc_id", "runs", "text"])


def stitched_runs(parts: DataFrame) -> DataFrame:
    """``row, runs``: whole runs from the parts ``(row, period, start, stop)`` that tiles found of them.

    Parts of one run overlap by a period or more. Of runs over the same words only that with the smallest period counts.
    """
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    return (parts.withColumn("starts_run", starts_run.cast("int")).withColumn("run", F.sum("starts_run").over(order))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .filter(F.col("stop") - F.col("start") >= F.greatest(F.lit(SHORTEST_RUN), 3 * F.col("period")))
            .groupBy("row", "start", "stop").agg(F.min("period").alias("period"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                "start", (F.col("stop") - F.col("start")).alias("length"), "period"))).alias("runs")))


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and reduce each to its first period.

    Words are separated by blanks, tabs and line ends, and letter case counts.
    A run has a smallest period p, at least ``SHORTEST_RUN`` words and three
    periods, and no neighbouring word continues it. Returns ``doc_id``, ``runs``
    (``start, length, period`` in words, by start and period) and ``text``, the
    words left, joined by single blanks. A null or empty text has no runs and
    becomes empty. Every row counts for itself, also where a ``doc_id`` repeats
    or is null. Other columns are ignored, and an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "periodic_runs")
    schema = "row bigint, doc_id bigint, text string, parts array<struct<period: bigint, start: bigint, stop: bigint>>"
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _tiled, schema).write.parquet(folder)
    tiled = spark.read.parquet(folder)
    runs = stitched_runs(tiled.select("row", F.inline("parts")))
    none = F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")
    repeating = tiled.filter(F.size("parts") > 0).join(runs, "row", "left").select(
        "doc_id", "text", F.coalesce("runs", none).alias("runs"))
    return tiled.filter(F.size("parts") == 0).select("doc_id", none.alias("runs"), "text").unionByName(
        repeating.mapInArrow(_collapsed, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"))
