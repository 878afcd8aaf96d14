"""JSON result rows: one object per row with portable value types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

_TS = "yyyy-MM-dd'T'HH:mm:ss"


def _portable(c: Column, data_type: T.DataType) -> Column:
    """Decimals become doubles, dates ISO dates and timestamps ISO date-times
    with six fraction digits only when the fraction is not zero. Arrays, maps
    and structs are converted element by element."""
    if isinstance(data_type, T.DecimalType):
        return c.cast("double")
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        whole = F.unix_micros(c.cast("timestamp")) % 1_000_000 == 0
        return F.when(whole, F.date_format(c, _TS)).otherwise(F.date_format(c, _TS + ".SSSSSS"))
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: _portable(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(c, lambda _, v: _portable(v, data_type.valueType))
    if isinstance(data_type, T.StructType):
        return F.struct(*[_portable(c[f.name], f.dataType).alias(f.name) for f in data_type.fields])
    return c


def json_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``row_json``: an object with every column in order.

    Null values keep their key; a repeated column name gets a ``_2``, ``_3``
    suffix so that no value is lost.
    """
    seen: dict[str, int] = {}
    fields = []
    for i, f in enumerate(df.schema.fields):
        seen[f.name] = seen.get(f.name, 0) + 1
        name = f.name if seen[f.name] == 1 else f"{f.name}_{seen[f.name]}"
        fields.append(_portable(F.col(f"_{i}"), f.dataType).alias(name))
    row = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    kept = [F.col(f"_{df.columns.index(name)}").alias(name) for name in keep or []]
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]).select(*kept, row.alias("row_json"))
