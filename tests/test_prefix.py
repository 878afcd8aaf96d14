"""The bucketed running aggregate equals a plain window, under skew and nulls."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from tablecairn.operators.prefix import running

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None, "hot"]), st.one_of(st.none(), st.integers(0, 40)),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_running_matches_window(spark, data):
    data = [(k, p, v, i) for i, (k, p, v) in enumerate(data)]
    df = spark.createDataFrame(data, "k string, p int, v int, i int")
    got = running(df, ["k"], "p", {"s": ("sum", F.col("v")), "t": ("total", F.col("v"), True),
                                   "m": ("max", F.col("v"), True)}, bucket_width=7, tiebreak=["i"])
    w = Window.partitionBy("k").orderBy(F.col("p").asc_nulls_last(), F.col("i").asc_nulls_last())
    expected = df.select("i", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                         F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("t"),
                         F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(got.select("i", "s", "t", "m").collect()) == sorted(expected.collect())
