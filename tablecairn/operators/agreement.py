"""Whether results of different statements hold the same rows.

Rows are compared by position and as often as they occur. Numbers of any type are
equal within a relative tolerance. Rows that are equal to the last digit cancel out
first. In what is left, numbers that lie within the tolerance of their neighbour are
taken as one, so it does not matter where a rounding border falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tablecairn.operators.prefix import running
from tablecairn.session import stored

TOLERANCE = 1e-6
CELLS = "array<struct<text: string, number: double>>"
_PAIR = ["first", "other"]


def _cell(column: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.NumericType):
        return F.struct(column.cast("string").alias("text"), F.lit(None).cast("double").alias("number"))
    number = column.cast("double")
    is_finite = F.abs(number) < float("inf")
    return F.struct(F.when(~is_finite, number.cast("string")).alias("text"), F.when(is_finite, number).alias("number"))


def comparable_rows(result: DataFrame) -> DataFrame:
    """``cells``: each row's values in order, numbers as doubles and all else as text."""
    names = [f"c{n}" for n in range(len(result.columns))]
    return result.toDF(*names).select(F.array(*[
        _cell(F.col(name), field.dataType) for name, field in zip(names, result.schema)]).cast(CELLS).alias("cells"))


def differing_results(pairs: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Those of the distinct ``pairs`` ``(first, other)`` of statement ids whose ``rows`` ``(statement_id, cells)`` differ.

    ``folder`` takes the rows that are left over when equal ones have cancelled out.
    """
    sides = pairs.select("first", "other", F.inline(F.array(
        F.struct(F.col("first").alias("statement_id"), F.lit(1).alias("side")),
        F.struct(F.col("other").alias("statement_id"), F.lit(-1).alias("side")))))
    left = stored(rows.join(sides, "statement_id").groupBy(*_PAIR, "cells").agg(F.sum("side").alias("surplus"))
                  .filter("surplus <> 0").withColumn("row", F.monotonically_increasing_id()), folder)

    cells = left.select(*_PAIR, "row", "surplus", F.posexplode("cells").alias("column", "cell")).select(
        *_PAIR, "row", "surplus", "column", "cell.*")
    numbers = cells.filter("number IS NOT NULL").select(*_PAIR, "column", "number").distinct().withColumn(
        "place", F.signum("number") * F.log1p(F.abs("number") * 1e12))
    column, width = [*_PAIR, "column"], 0.01
    follows = running(numbers, column, "place", {"before": ("max", F.col("number"), True)}, width, tiebreak=["number"])
    is_far = F.col("number") - F.col("before") > TOLERANCE * F.greatest(F.abs("number"), F.abs("before"))
    merged = running(follows.withColumn("is_new", F.coalesce(is_far, F.lit(True)).cast("int")), column, "place",
                     {"value": ("total", F.col("is_new"))}, width, tiebreak=["number"]).select(*column, "number", "value")
    matched = (cells.join(merged, [*column, "number"], "left").groupBy(*_PAIR, "row", "surplus")
               .agg(F.sort_array(F.collect_list(F.struct("column", "text", "value"))).alias("cells")))
    return (matched.groupBy(*_PAIR, "cells").agg(F.sum("surplus").alias("surplus")).filter("surplus <> 0")
            .select(*_PAIR).distinct())
