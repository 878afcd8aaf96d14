"""Links between tables that need two columns, found in the data.

A pair of columns refers to a key of two columns when every pair of its values
is one of the key's. Comparing all pairs with all keys would read the tables
over and over, so the search goes level by level. First single columns: where a
value of one is missing in another, no pair can link the two. A part of the
different values shows that for most columns. Then the pairs that are left, first
by a few rows of their tables, which refute most chance matches, then by all rows.
Each level is one shuffle of distinct values, whatever the number of candidates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F, types as T

from tablecairn.operators.profile import PROBED_ROWS, PROBED_VALUES, composite_keys, present_values

#: Bits that tell in which rows a value occurs: bit 0 in any, the others by the columns that are not null there.
_BITS = 63
#: Pairs of columns that share a number with a bit for each.
_WORD = 63

ColumnPair = tuple[str, str, str]


def _kind(data_type: T.DataType) -> str:
    """Columns whose values can be equal: integers of any width, other types only with their own."""
    return "integer" if isinstance(data_type, T.IntegralType) else data_type.simpleString()


def _text(frame: DataFrame, name: str) -> Column:
    """One short text per distinct value. Long texts are told apart by their SHA-256."""
    c, data_type = frame[f"`{name}`"], frame.schema[name].dataType
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.sha2(c.cast("binary"), 256)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    return c.cast("string")


def _value(frame: DataFrame, name: str) -> Column:
    """The value itself for numbers and times, which take less room than their texts, else its text."""
    data_type = frame.schema[name].dataType
    if isinstance(data_type, T.IntegralType):
        return frame[f"`{name}`"].cast("long")
    return frame[f"`{name}`"] if isinstance(data_type, (T.NumericType, T.DatetimeType)) else _text(frame, name)


def _exploded(frame: DataFrame, entries: list[Column]) -> DataFrame:
    return frame.select(F.explode(F.array(*entries)).alias("entry")).filter("entry IS NOT NULL").select("entry.*")


def _is_probed(frame: DataFrame, name: str) -> Column:
    """Whether a value is among those looked for first. Equal values are or are not in all columns of a kind."""
    return F.pmod(F.xxhash64(_value(frame, name)), F.lit(PROBED_VALUES)) == 0


def _bits(present: dict[str, list[Row]]) -> dict[tuple[str, str], int]:
    """The bit of each column that holds nulls, and 0 for those without. Columns of very wide tables share bits."""
    bits = {}
    for table, columns in present.items():
        holed = [r.column_name for r in columns if r.n_present < r.n_rows]
        bits |= {(table, r.column_name): 0 for r in columns} | {(table, name): 1 + i % (_BITS - 1) for i, name in enumerate(holed)}
    return bits


def _missing_values(frames: dict[str, DataFrame], bits: dict[tuple[str, str], int],
                    key_columns: set[tuple[str, str]]) -> dict[tuple, int]:
    """For each column and key column of one kind, the bits of rows with a value that the key column lacks.

    One in ``PROBED_VALUES`` of the different values is looked for, in all rows.
    """
    columns = list(bits)
    kinds = [_kind(frames[table].schema[name].dataType) for table, name in columns]
    parts = []
    for table, frame in frames.items():
        groups = defaultdict(list)
        for (of, name), bit in bits.items():
            if of == table and bit:
                groups[bit].append(frame[f"`{name}`"].isNotNull())
        rows = reduce(Column.bitwiseOR, [F.when(reduce(Column.__and__, present), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                                         for bit, present in groups.items()], F.lit(1).cast("long"))
        own = [i for i, (of, _) in enumerate(columns) if of == table]
        parts.append(_exploded(frame.withColumn("_rows", rows), [
            F.when(frame[f"`{columns[i][1]}`"].isNotNull() & _is_probed(frame, columns[i][1]), F.struct(
                F.lit(kinds[i]).alias("kind"), _text(frame, columns[i][1]).alias("value"), F.lit(i).alias("holder"),
                F.col("_rows").alias("rows"))) for i in own]))
    values = reduce(DataFrame.unionByName, parts).groupBy("kind", "value", "holder").agg(F.bit_or("rows").alias("rows"))
    # Few different sets of columns hold a value together, so what follows is small.
    holders = values.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("holder", "rows"))).alias("holders")).select(
        "kind", "holders").distinct()
    keys = frames[next(iter(frames))].sparkSession.createDataFrame(
        [(kind, [i for i, column in enumerate(columns) if kinds[i] == kind and column in key_columns]) for kind in set(kinds)],
        "kind string, keys array<int>")
    lacking = (holders.join(F.broadcast(keys), "kind")
               .select("holders", F.explode(F.array_except("keys", F.col("holders.holder"))).alias("key"))
               .select("key", F.explode("holders").alias("of")).groupBy("of.holder", "key").agg(F.bit_or("of.rows").alias("rows")))
    return {(columns[r.holder], columns[r.key]): r.rows for r in lacking.collect()}


def _candidates(frames: dict[str, DataFrame], keys: list[ColumnPair],
                present: dict[str, list[Row]]) -> set[tuple[ColumnPair, ColumnPair]]:
    """Pairs of columns and keys that no single column rules out."""
    bits = _bits(present)
    missing = _missing_values(frames, bits, {(table, name) for table, *names in keys for name in names})
    kind = {(table, name): _kind(frames[table].schema[name].dataType) for table, name in bits}

    def may_hold(child: tuple[str, str], beside: tuple[str, str], key: tuple[str, str]) -> bool:
        return kind[child] == kind[key] and not missing.get((child, key), 0) >> bits[beside] & 1

    return {((table, one, two), (parent, first, second)) for parent, first, second in keys for table, one in bits
            if table != parent and kind[table, one] == kind[parent, first] for of, two in bits if of == table and two != one
            and may_hold((table, one), (table, two), (parent, first)) and may_hold((table, two), (table, one), (parent, second))}


def _common_values(frames: dict[str, DataFrame], pairs: list[tuple[bool, ColumnPair]], n_rows: int | None) -> dict[tuple, int]:
    """How many different values each two of ``pairs``, all of the same kinds, have in common.

    A value is shuffled once for all pairs that hold it, with a bit for each of them. A table is
    read once for all its pairs; only with ``n_rows`` its keys, looked up in all rows, are apart.
    """
    words = [f"held_{i}" for i in range(-(-len(pairs) // _WORD))]
    grouped = defaultdict(list)
    for number, (is_key, (table, one, two)) in enumerate(pairs):
        grouped[table, n_rows is None or is_key].append((number, one, two))
    parts = []
    for (table, is_whole), members in grouped.items():
        frame = frames[table]
        entries = [F.when(frame[f"`{one}`"].isNotNull() & frame[f"`{two}`"].isNotNull(), F.struct(
            _value(frame, one).alias("one"), _value(frame, two).alias("two"),
            *[F.lit(1 << number % _WORD if i == number // _WORD else 0).cast("long").alias(word) for i, word in enumerate(words)]))
            for number, one, two in members]
        parts.append(_exploded(frame if is_whole else frame.limit(n_rows), entries))
    # Few different sets of pairs hold a value together, so what follows is small.
    together = (reduce(DataFrame.unionByName, parts).groupBy("one", "two").agg(*[F.bit_or(word).alias(word) for word in words])
                .groupBy(*words).count())
    holders = F.array_compact(F.array(*[F.when(F.getbit(words[number // _WORD], F.lit(number % _WORD)) == 1, F.lit(number))
                                        for number in range(len(pairs))]))
    common = (together.select("count", holders.alias("holders")).select("count", "holders", F.explode("holders").alias("first"))
              .select("count", "first", F.explode("holders").alias("second")).groupBy("first", "second").agg(F.sum("count").alias("n")))
    return {(pairs[r.first], pairs[r.second]): r.n for r in common.collect()}


def _contained(frames: dict[str, DataFrame], candidates: set[tuple[ColumnPair, ColumnPair]],
               n_rows: int | None = None) -> dict[tuple[ColumnPair, ColumnPair], int]:
    """The candidates whose value pairs, of the first ``n_rows`` rows if given, all occur in the key, with their number."""
    pairs = sorted({(False, child) for child, _ in candidates} | {(True, key) for _, key in candidates})
    by_kinds = defaultdict(list)
    for is_key, (table, *names) in pairs:
        by_kinds[tuple(_kind(frames[table].schema[name].dataType) for name in names)].append((is_key, (table, *names)))
    counts = {}
    with ThreadPoolExecutor(8) as pool:  # values of different kinds never match
        for part in pool.map(lambda alike: _common_values(frames, alike, n_rows), by_kinds.values()):
            counts |= part
    sizes = {child: counts.get(((False, child), (False, child)), 0) for child, _ in candidates}
    return {(child, key): sizes[child] for child, key in candidates
            if counts.get(((False, child), (True, key)), 0) == sizes[child]}


def _stem(name: str) -> str:
    """A column's name without the one or two letters that stand for its table."""
    return re.sub(r"^[A-Za-z]{1,2}_", "", name)


def composite_links(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Column pairs whose values all occur in a key of two columns of another table; see ``composite_keys``.

    Rows with a null in either column don't count, but one row without must
    exist. ``n_pairs`` is the number of different value pairs. ``same_names``
    tells links whose columns are named alike from those that may hold by
    chance. Only names and counts of columns reach Spark's driver.
    """
    present = present_values(frames)
    keys = [(r.table_name, r.column_1, r.column_2) for r in composite_keys(spark, frames, present).collect()]
    found = {}
    if keys:
        found = _contained(frames, set(_contained(frames, _candidates(frames, keys, present), PROBED_ROWS)))
    rows = [(*child, *key, n_pairs, all(_stem(a) == _stem(b) for a, b in zip(child[1:], key[1:])))
            for (child, key), n_pairs in sorted(found.items()) if n_pairs]
    return spark.createDataFrame(rows, "child_table string, child_column_1 string, child_column_2 string, parent_table string, "
                                       "parent_column_1 string, parent_column_2 string, n_pairs bigint, same_names boolean")
