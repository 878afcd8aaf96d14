"""Profiling of tables: row counts, null shares, distinct counts and samples.

Each statistic is one aggregate per table computed in a single scan, with
one output row per column produced by exploding an array of structs. No
statistic collects a column's values into one group: samples are found by
``k`` scans that each take the smallest value above the previous one, which
needs no shuffle at all, however skewed the data.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F, types as T

SAMPLE_TEXT_LIMIT = 80


def is_scalar(data_type: T.DataType) -> bool:
    return not isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(spark: SparkSession, frames: dict[str, DataFrame | None]) -> DataFrame:
    """Exact row count per table; a table that could not be opened gets null."""
    parts = []
    for name, df in frames.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(df.select().agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    return _union(parts)


def _stats(name: str, df: DataFrame, columns: list[str], measures: dict[str, callable],
           per_column=None) -> DataFrame:
    """One row per column of ``columns`` with ``n_rows`` and one value per measure.

    ``per_column(column_name, column)``, when given, builds the aggregate
    itself instead of the measure functions.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        for m, fn in measures.items():
            expr = per_column(c, df[f"`{c}`"]) if per_column else fn(df[f"`{c}`"])
            aggs.append(expr.alias(f"_{m}_{i}"))
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"_{m}_{i}").alias(m) for m in measures])
        for i, c in enumerate(columns)])
    return (df.agg(*aggs)
            .select(F.lit(name).alias("table_name"), F.col("_n").alias("n_rows"), F.inline(per_column)))


def column_null_shares(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, null rows and null share per column (NaN, '' and [] are not null)."""
    parts = [_stats(name, df, df.columns, {"n_present": F.count}) for name, df in frames.items()
             if df is not None and df.columns]
    out = _union(parts)
    n_null = (F.col("n_rows") - F.col("n_present")).cast("long")
    return out.select("table_name", "column_name", "n_rows", n_null.alias("n_null"),
                      F.when(F.col("n_rows") == 0, F.lit(0.0))
                      .otherwise(n_null / F.col("n_rows")).alias("null_share"))


# log2 of the HyperLogLog sketch size: relative standard error about 0.4%.
HLL_LG_K = 16


def sketchable(c: Column, data_type: T.DataType) -> Column:
    """The column in a type HLL sketches accept (integers, strings, binary)."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return c
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.when(c.isNotNull(), F.xxhash64(c))  # sketches would ignore empty values
    if isinstance(data_type, (T.ByteType, T.ShortType, T.BooleanType)):
        return c.cast("int")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # one text per distinct value, with -0.0 and 0.0 counted together
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    return c.cast("string")


def hll_estimate(c: Column, data_type: T.DataType, lg_k: int = HLL_LG_K) -> Column:
    """Approximate distinct non-null values of ``c`` from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c, data_type), lg_k))


def approx_column_distinct(frames: dict[str, DataFrame], lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per scalar column.

    One sketch per column is built in the same scan; sketches merge across
    partitions, so no values are shuffled.
    """
    parts = []
    for name, df in frames.items():
        if df is None:
            continue
        fields = [f for f in df.schema.fields if is_scalar(f.dataType)]
        types = {f.name: f.dataType for f in fields}
        if fields:
            parts.append(_stats(name, df, [f.name for f in fields],
                                {"estimate": lambda c: c}, per_column=lambda c, col: hll_estimate(col, types[c], lg_k)))
    return _union(parts).select("table_name", "column_name", F.col("estimate").cast("double"), "n_rows")


#: Rows in which repeated values are looked for before the whole table is searched.
PROBED_ROWS = 10_000
#: Then they are looked for among one in so many different values, with all rows that hold them.
PROBED_VALUES = 64


def _with_repeats(df: DataFrame, column_sets: list[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The column sets in which two rows without nulls agree, from one aggregation."""
    def value(name: str) -> Column:
        c = df[f"`{name}`"]
        return F.sha2(c, 256) if isinstance(df.schema[name].dataType, (T.StringType, T.BinaryType)) else c

    counts = []
    for i, names in enumerate(column_sets):
        present = reduce(Column.__and__, [df[f"`{name}`"].isNotNull() for name in names])
        counts += [F.count_if(present).alias(f"n_{i}"), F.count_distinct(*map(value, names)).alias(f"d_{i}")]
    row = df.agg(*counts).first()
    return {names for i, names in enumerate(column_sets) if row[f"n_{i}"] > row[f"d_{i}"]}


def _with_repeats_of_some_values(df: DataFrame, column_sets: list[tuple[str, ...]], one_in: int = PROBED_VALUES) -> set[tuple[str, ...]]:
    """The column sets in which two rows agree, looked for among one in ``one_in`` of the different values of each set.

    Rows that agree have the same values, so a part of the values shows that part of the repeats. The
    part is taken of a set's values together, as one of its columns may have too few to take a part of.
    """
    names = sorted({name for names in column_sets for name in names})
    hashed = df.select(*[F.when(df[f"`{name}`"].isNotNull(), F.xxhash64(df[f"`{name}`"])).alias(f"a{i}") for i, name in enumerate(names)],
                       *[F.xxhash64(F.lit(1), df[f"`{name}`"]).alias(f"b{i}") for i, name in enumerate(names)])
    entries = []
    for number, columns in enumerate(column_sets):
        places = [names.index(name) for name in columns]
        present = reduce(Column.__and__, [F.col(f"a{i}").isNotNull() for i in places])
        together = F.xxhash64(*[f"a{i}" for i in places])
        entries.append(F.when((F.pmod(together, F.lit(one_in)) == 0) & present, F.struct(
            F.lit(number).alias("number"), together.alias("a"), F.xxhash64(*[f"b{i}" for i in places]).alias("b"))))
    found = (hashed.select(F.explode(F.array(*entries)).alias("entry")).filter("entry IS NOT NULL").select("entry.*")
             .groupBy("number", "a", "b").count().filter("count > 1").select("number").distinct())
    return {column_sets[r.number] for r in found.collect()}


def repeated_column_sets(df: DataFrame, column_sets: list[tuple[str, ...]], n_rows: int | None = None) -> set[tuple[str, ...]]:
    """The column sets that do not identify rows: two rows without nulls agree in all their columns.

    Equal values in any few rows prove that, so most sets are settled on
    ``PROBED_ROWS`` rows, and most others on the rows of a few values. Only
    those left are counted over the whole table. If the table is known to have
    no more than ``PROBED_ROWS`` rows, by ``n_rows``, the first look saw all.
    Texts are compared by their SHA-256, which keeps long ones out of the shuffle.
    """
    found = _with_repeats_of_some_values(df.limit(PROBED_ROWS), column_sets, one_in=1) if column_sets else set()
    if n_rows is not None and n_rows <= PROBED_ROWS:
        return found
    for search in (_with_repeats_of_some_values, _with_repeats):
        left = [names for names in column_sets if names not in found]
        found |= search(df, left) if left else set()
    return found


def column_uniqueness(spark: SparkSession, frames: dict[str, DataFrame],
                      columns: dict[str, list[str]] | None = None) -> DataFrame:
    """``(table_name, column_name, n_present, n_null, is_unique)`` per scalar column.

    A column is unique when it has a value and no value twice; see
    ``repeated_column_sets``. ``columns`` optionally limits the columns per table.
    """
    def of_table(item: tuple[str, DataFrame | None]) -> list[tuple]:
        name, df = item
        names = [] if df is None else [f.name for f in df.schema.fields if is_scalar(f.dataType)
                                       and (columns is None or f.name in set(columns.get(name, [])))]
        if not names:
            return []
        repeated = repeated_column_sets(df, [(column,) for column in names])
        return [(name, r.column_name, r.n_present, r.n_rows - r.n_present,
                 r.n_present > 0 and (r.column_name,) not in repeated)
                for r in _stats(name, df, names, {"n_present": F.count}).collect()]

    with ThreadPoolExecutor(8) as pool:  # Spark runs the jobs of several tables side by side
        rows = [row for part in pool.map(of_table, frames.items()) for row in part]
    return spark.createDataFrame(rows, "table_name string, column_name string, n_present bigint, "
                                       "n_null bigint, is_unique boolean")


def present_values(frames: dict[str, DataFrame]) -> dict[str, list[Row]]:
    """Per table, ``column_name, n_rows, n_present`` of each scalar column by name, from one scan of the table."""
    def of_table(df: DataFrame) -> list[Row]:
        names = sorted(f.name for f in df.schema.fields if is_scalar(f.dataType))
        return _stats("", df, names, {"n_present": F.count}).collect() if names else []

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(frames, pool.map(of_table, frames.values())))


def composite_keys(spark: SparkSession, frames: dict[str, DataFrame], present: dict[str, list[Row]] | None = None) -> DataFrame:
    """Pairs of columns without nulls that identify the rows of a table where neither column does alone.

    ``present`` holds the tables' ``present_values``, if they are known already.
    """
    present = present_values(frames) if present is None else present

    def of_table(item: tuple[str, DataFrame]) -> list[tuple]:
        name, df = item
        whole = [(r.column_name,) for r in present[name] if r.n_present == r.n_rows]
        n_rows = present[name][0].n_rows if whole else 0
        alone = sorted(column for column, in repeated_column_sets(df, whole, n_rows))
        pairs = list(combinations(alone, 2))
        repeated = repeated_column_sets(df, pairs, n_rows)
        return [(name, *pair, n_rows) for pair in pairs if pair not in repeated]

    with ThreadPoolExecutor(8) as pool:
        rows = [row for part in pool.map(of_table, frames.items()) for row in part]
    return spark.createDataFrame(rows, "table_name string, column_1 string, column_2 string, n_rows bigint")


def unique_column_candidates(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Scalar columns with at least one value and no non-null value twice."""
    return (column_uniqueness(spark, frames).filter("is_unique")
            .select("table_name", "column_name", F.col("n_present").alias("n_distinct"), "n_null"))


def render_sample(value) -> str:
    """Text for a sample value: strings verbatim, integers as digits, others unambiguous."""
    if isinstance(value, str):
        text = value
    elif isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, int):
        text = str(value)
    elif isinstance(value, float):
        text = "NaN" if math.isnan(value) else repr(value)
    elif isinstance(value, decimal.Decimal):
        text = format(value, "f")
    elif isinstance(value, (dt.datetime, dt.date)):
        text = value.isoformat()
    elif isinstance(value, (bytes, bytearray)):
        text = value.hex()
    elif isinstance(value, (list, tuple)):
        text = "[" + ", ".join("null" if v is None else render_sample(v) for v in value) + "]"
    else:
        text = json.dumps(value, default=str)
    return text[:SAMPLE_TEXT_LIMIT]


def _table_samples(name: str, df: DataFrame, k: int, leave_out: set) -> list[tuple]:
    """k passes over one table; pass j finds each column's smallest value above pass j-1's."""
    orderable = [f for f in df.schema.fields
                 if not isinstance(f.dataType, (T.MapType, T.VariantType)) and (name, f.name) not in leave_out
                 and f.name not in leave_out]
    previous: dict[str, object] = {}
    active = [f for f in orderable]
    rows = []
    for rank in range(1, k + 1):
        if not active:
            break
        aggs = []
        for i, f in enumerate(active):
            col = df[f"`{f.name}`"]
            if f.name in previous:
                bound = previous[f.name]
                if isinstance(f.dataType, T.TimestampNTZType):
                    bound = bound.isoformat(sep=" ")  # a datetime literal would pass through the process's time zone
                col = F.when(col > F.lit(bound).cast(f.dataType), col)
            aggs.append(F.min(col).alias(f"_{i}"))
        found = df.agg(*aggs).first()
        still = []
        for i, f in enumerate(active):
            value = found[f"_{i}"]
            if value is None:
                continue
            rows.append((name, f.name, rank, render_sample(value)))
            previous[f.name] = value
            still.append(f)
        active = still
    return rows


def column_samples(spark: SparkSession, frames: dict[str, DataFrame], k: int = 3,
                   leave_out=(), parallelism: int = 8) -> DataFrame:
    """Up to ``k`` smallest distinct non-null values of every column, as text.

    ``leave_out`` holds column names or ``(table, column)`` pairs that must not
    be sampled, such as columns with personal data.
    """
    leave = set(leave_out)
    tables = [(n, df) for n, df in frames.items() if df is not None]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda item: _table_samples(item[0], item[1], k, leave), tables))
    rows = [row for part in results for row in part]
    return spark.createDataFrame(rows, "table_name string, column_name string, sample_rank int, value string")


def scan_check(spark: SparkSession, frames: dict[str, DataFrame | None], catalog_columns: DataFrame) -> DataFrame:
    """Compare each catalog column (table_name, column_name, data_type) with the file schema."""
    actual = []
    for name, df in frames.items():
        if df is None:
            continue
        for f in df.schema.fields:
            actual.append((name, f.name, f.dataType.simpleString()))
    found = spark.createDataFrame(actual, "table_name string, column_name string, actual_type string")
    listed = catalog_columns.select("table_name", "column_name", "data_type").dropDuplicates(
        ["table_name", "column_name"])
    joined = listed.join(found, ["table_name", "column_name"], "left")
    present = F.col("actual_type").isNotNull()
    return joined.select("table_name", "column_name", "data_type", present.alias("found"),
                         (present & (F.lower("actual_type") == F.lower("data_type"))).alias("type_match"))
