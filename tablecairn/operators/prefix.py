"""Running aggregates over ordered groups that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(pos)`` puts every row of one key in
one task, so a key holding a third of all rows stalls the job. Here the
ordering column is cut into fixed-width buckets: each bucket is scanned with
its own window, per-bucket totals are combined in a small second window, and
the two are joined back. No task holds more than one bucket of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

_AGG = {"sum": F.sum, "total": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "total":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(df: DataFrame, keys: list[str], position: str, specs: dict[str, tuple],
            bucket_width: float, exclusive: bool = False, tiebreak: list[str] | None = None) -> DataFrame:
    """Add one running aggregate column per entry of ``specs``.

    ``specs`` maps an output name to ``(kind, expression)`` or
    ``(kind, expression, exclusive)`` where kind is ``sum`` (null when no
    value was summed, as in SQL), ``total`` (a sum that starts at zero),
    ``max`` or ``min``. Rows are ordered by the numeric column ``position``
    (then ``tiebreak``), nulls last, within ``keys``; an exclusive aggregate
    leaves the current row out. Keys may be null. ``bucket_width`` is in
    units of ``position`` and bounds how much of one key a single task sees.
    """
    tiebreak = tiebreak or []
    specs = {name: (spec[0], spec[1], spec[2] if len(spec) > 2 else exclusive) for name, spec in specs.items()}
    bucket = F.floor(F.col(position) / F.lit(bucket_width)).cast("long")
    data = df.withColumn("_bucket", bucket)
    for name, (_, expr, _) in specs.items():
        data = data.withColumn(f"_in_{name}", expr)

    totals = data.groupBy(*keys, "_bucket").agg(
        *[_AGG[kind](F.col(f"_in_{name}")).alias(f"_tot_{name}") for name, (kind, _, _) in specs.items()])
    before = (Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, "_bucket", *[
        _AGG[kind](F.col(f"_tot_{name}")).over(before).alias(f"_carry_{name}")
        for name, (kind, _, _) in specs.items()])

    ordered = Window.partitionBy(*keys, "_bucket").orderBy(
        *[F.col(c).asc_nulls_last() for c in [position, *tiebreak]])
    local = data.select("*", *[
        _AGG[kind](F.col(f"_in_{name}")).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1 if excl else Window.currentRow))
        .alias(f"_local_{name}")
        for name, (kind, _, excl) in specs.items()])

    cond = reduce(lambda a, b: a & b,
                  [local[k].eqNullSafe(carry[k]) for k in keys] + [local["_bucket"].eqNullSafe(carry["_bucket"])])
    joined = local.join(carry, cond, "left")
    out = joined.select(local["*"], *[F.col(f"_carry_{name}") for name in specs])
    for name, (kind, _, _) in specs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_carry_{name}"), F.col(f"_local_{name}")))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in specs for p in ("in", "carry", "local")]
    return out.drop(*drop)
