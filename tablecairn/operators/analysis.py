"""Model analysis replies: extraction, checks against the catalog and the
annotated schema document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablecairn.functions.json_reply import analysis_reply

CATEGORIES = ["master_data", "transaction", "lookup", "junction"]
COLORS = ["blue", "green", "purple", "orange", "red", "gray"]


def extract_analysis(replies: DataFrame) -> DataFrame:
    """One row per (source_id, requested_at) with ``inferred``, ``classifications`` and ``parse_error``."""
    one = (replies.groupBy("source_id", "requested_at")
           .agg(F.max(F.struct(F.length("reply").alias("_len"), "reply")).alias("_r")))
    parsed = one.select("source_id", "requested_at", analysis_reply(F.col("_r.reply")).alias("a"))
    return parsed.select("source_id", "requested_at", "a.inferred", "a.classifications", "a.parse_error")


def latest_reply(replies: DataFrame, by_length: bool = False) -> DataFrame:
    """Each source's latest reply by ``requested_at``; ties go to the larger text,
    or with ``by_length`` to the longer, then larger, text."""
    order = [F.col("requested_at"), F.length("reply"), F.col("reply")] if by_length else \
        [F.col("requested_at"), F.col("reply")]
    best = replies.groupBy("source_id").agg(F.max(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)]))
                                            .alias("_best"))
    key = F.col(f"_best._{len(order) - 1}")
    return best.select("source_id", F.col("_best._0").alias("requested_at"), key.alias("reply"))


def catalog_table_sets(columns: DataFrame) -> DataFrame:
    """``(source_id, tables)``: each source's distinct table names."""
    return columns.groupBy("source_id").agg(F.collect_set("table_name").alias("tables"))


def analysis_consistency(replies: DataFrame, columns: DataFrame) -> DataFrame:
    """Checks of each source's latest analysis against its catalog."""
    latest = latest_reply(replies).select("source_id", analysis_reply("reply").alias("a"))
    joined = latest.join(catalog_table_sets(columns), "source_id", "left").withColumn(
        "tables", F.coalesce("tables", F.array().cast("array<string>")))
    known = lambda name: F.array_contains(F.col("tables"), name)
    classes, links = F.col("a.classifications"), F.col("a.inferred")
    classified = F.array_distinct(F.filter(F.transform(classes, lambda c: c["table"]), lambda t: t.isNotNull()))
    n = lambda arr, pred: F.size(F.filter(arr, pred))
    return joined.select(
        "source_id", F.col("a.parse_error").alias("parse_error"),
        F.size(classes).alias("n_classified"),
        (n(classes, lambda c: ~F.coalesce(known(c["table"]), F.lit(False)))
         + n(links, lambda l: ~(F.coalesce(known(l["from"]), F.lit(False)) & F.coalesce(known(l["to"]), F.lit(False)))))
        .alias("n_unknown_tables"),
        F.size(F.array_except("tables", classified)).alias("n_unclassified"),
        n(classes, lambda c: ~F.coalesce(c["category"].isin(*CATEGORIES), F.lit(False))).alias("n_bad_category"),
        n(classes, lambda c: ~F.coalesce(c["color"].isin(*COLORS), F.lit(False))).alias("n_bad_color"),
        F.size(links).alias("n_links"))


def annotations(replies: DataFrame, columns: DataFrame) -> DataFrame:
    """Per source: the latest analysis with entries naming unknown tables dropped."""
    latest = latest_reply(replies, by_length=True).select("source_id", analysis_reply("reply").alias("a"))
    joined = latest.join(catalog_table_sets(columns), "source_id", "left").withColumn(
        "tables", F.coalesce("tables", F.array().cast("array<string>")))
    known = lambda name: F.coalesce(F.array_contains(F.col("tables"), name), F.lit(False))
    return joined.select(
        "source_id", F.col("a.parse_error").alias("parse_error"),
        F.filter("a.inferred", lambda l: known(l["from"]) & known(l["to"])).alias("inferred_relationships"),
        F.filter("a.classifications", lambda c: known(c["table"])).alias("table_classifications"))
