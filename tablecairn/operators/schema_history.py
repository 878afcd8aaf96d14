"""What changed between captures of a source's catalog, and which cached SQL it breaks.

Names compare exactly. Types compare without regard to letter case and white
space, since dumps of one schema differ in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Quoted names are kept; literals and comments are not.
_QUOTED_OR_IGNORED = r'(?s)("[^"]*"|`[^`]*`)|\'[^\']*\'|--[^\n]*|/\*.*?\*/'
_WORD = r"[\p{L}\p{N}_]+"


def _same_type(one: Column, other: Column) -> Column:
    return F.lower(F.regexp_replace(one, r"\s+", "")) == F.lower(F.regexp_replace(other, r"\s+", ""))


def schema_changes(captures: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between consecutive captures of each source.

    Each column is counted for its own capture and for the one after it, so a
    single grouping sees both sides. If a table lists a name at several
    ordinals, the type at the lowest one counts.
    """
    in_order = Window.partitionBy("source_id").orderBy("captured_at")
    times = captures.select("source_id", "captured_at").distinct().select(
        "source_id", "captured_at", F.lag("captured_at").over(in_order).alias("earlier"),
        F.lead("captured_at").over(in_order).alias("later"))
    sides = captures.join(times, ["source_id", "captured_at"]).select(
        "source_id", "table_name", "column_name", "ordinal", "data_type", F.inline(F.array(
            F.struct(F.col("earlier").alias("previous_captured_at"), F.col("captured_at").alias("at"), F.lit(True).alias("is_new")),
            F.struct(F.col("captured_at").alias("previous_captured_at"), F.col("later").alias("at"), F.lit(False).alias("is_new")))))

    def type_of(side: Column) -> Column:
        return F.min_by("data_type", F.when(side, F.col("ordinal")))

    both = (sides.filter("previous_captured_at IS NOT NULL AND at IS NOT NULL")
            .groupBy("source_id", "previous_captured_at", F.col("at").alias("captured_at"), "table_name", "column_name")
            .agg(type_of(~F.col("is_new")).alias("old_type"), type_of(F.col("is_new")).alias("new_type")))
    change = (F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "dropped")
              .when(~_same_type(F.col("old_type"), F.col("new_type")), "retyped"))
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        "source_id", "previous_captured_at", "captured_at", "table_name", "column_name", "change", "old_type", "new_type")


def schema_versions(captures: DataFrame) -> DataFrame:
    """``source_id, captured_at, context_version``: each capture's version of its source's listing.

    The first capture is version 1, and each that lists anything else than the
    one before it starts a new version. Unknown nullability counts as nullable
    and an empty default as none; all else compares exactly.
    """
    column = F.struct("table_name", "ordinal", "column_name", "data_type", F.coalesce("nullable", F.lit(True)).alias("nullable"),
                      F.when(F.col("default_value") != "", F.col("default_value")).alias("default_value"))
    listings = captures.groupBy("source_id", "captured_at").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_set(column))), 256).alias("listing"))
    in_order = Window.partitionBy("source_id").orderBy("captured_at")
    is_new = F.coalesce(F.col("listing") != F.lag("listing").over(in_order), F.lit(True))
    return listings.withColumn("is_new", is_new.cast("int")).select(
        "source_id", "captured_at", F.sum("is_new").over(in_order).cast("int").alias("context_version"))


def versions_read(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """``request_id, source_id, context_version, built``: the version that holds when each request comes in.

    That is the source's latest one at or before ``received_at``, or its first.
    ``built`` marks the first request that reads a version.
    """
    times = versions.groupBy("source_id").agg(F.array_sort(F.collect_list(F.struct("captured_at", "context_version"))).alias("times"))
    known = F.filter("times", lambda capture: capture["captured_at"] <= F.col("received_at"))
    reads = requests.join(times, "source_id", "left").select(
        "request_id", "source_id", "received_at", F.coalesce(
            F.try_element_at(known, F.lit(-1)), F.try_element_at("times", F.lit(1)))["context_version"].alias("context_version"))
    first = (reads.filter("context_version IS NOT NULL").groupBy("source_id", "context_version")
             .agg(F.min_by("request_id", F.struct("received_at", "request_id")).alias("request_id")))
    return reads.join(first.select("request_id", F.lit(True).alias("built")), "request_id", "left").select(
        "request_id", "source_id", "context_version", F.coalesce("built", F.lit(False)).alias("built"))


def _names(text: Column, name: Column) -> Column:
    """Whether ``text`` holds ``name`` as a whole word; both in lower case."""
    return F.rlike(text, F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), name, F.lit(r"\E(?![\p{L}\p{N}_])")))


def stale_sql(cache: DataFrame, captures: DataFrame) -> DataFrame:
    """Cache entries whose SQL names tables or columns that have since vanished or changed type.

    An entry was written for the latest capture at or before ``stored_at`` (the
    first, if there is none), which is compared with the source's latest one.
    Returns ``source_id, question_key, version, lost_tables, changed_columns``.
    Entries meet the changed tables on the first word of a table's name, so an
    entry is only checked against tables that it may name.
    """
    key = ["source_id", "question_key", "version"]
    times = captures.groupBy("source_id").agg(F.array_sort(F.collect_set("captured_at")).alias("times"))
    known = F.filter("times", lambda at: at <= F.col("stored_at"))
    entries = cache.dropDuplicates(key).join(times, "source_id").select(
        *key, F.lower(F.regexp_replace("sql", _QUOTED_OR_IGNORED, "$1 ")).alias("text"),
        F.coalesce(F.try_element_at(known, F.lit(-1)), F.element_at("times", 1)).alias("captured_at"),
        F.element_at("times", -1).alias("latest")).filter("captured_at < latest")

    listed = captures.groupBy("source_id", "captured_at", "table_name", "column_name").agg(
        F.min_by("data_type", "ordinal").alias("data_type"))
    latest = listed.join(times.select("source_id", F.element_at("times", -1).alias("captured_at")),
                         ["source_id", "captured_at"], "left_semi").drop("captured_at")
    older = listed.join(entries.select("source_id", "captured_at").distinct(), ["source_id", "captured_at"])
    now = latest.withColumnRenamed("data_type", "type_now")
    tables_now = latest.select("source_id", "table_name", F.lit(True).alias("is_kept")).distinct()
    changed = F.col("type_now").isNull() | ~_same_type(F.col("data_type"), F.col("type_now"))
    changes = (older.join(now, ["source_id", "table_name", "column_name"], "left")
               .join(tables_now, ["source_id", "table_name"], "left").filter(changed)
               .groupBy("source_id", "captured_at", "table_name").agg(
                   F.first("is_kept").isNull().alias("is_lost"), F.collect_set("column_name").alias("columns"))
               .withColumn("word", F.regexp_extract(F.lower("table_name"), _WORD, 0)))

    # The empty word stands for tables whose names hold no word at all.
    words = F.array_distinct(F.array_append(F.regexp_extract_all("text", F.lit(f"({_WORD})")), F.lit("")))
    named = (entries.select(*key, "captured_at", F.explode(words).alias("word"))
             .join(changes, ["source_id", "captured_at", "word"]).drop("word", "captured_at")
             .join(entries.select(*key, "text"), key).filter(_names(F.col("text"), F.lower("table_name"))))
    columns = F.when(~F.col("is_lost"), F.transform(
        F.filter("columns", lambda column: _names(F.col("text"), F.lower(column))),
        lambda column: F.concat("table_name", F.lit("."), column)))
    return named.select(*key, F.when(F.col("is_lost"), F.col("table_name")).alias("lost"), columns.alias("changed")).groupBy(*key).agg(
        F.array_sort(F.collect_set("lost")).alias("lost_tables"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("changed")))).alias("changed_columns")).filter(
            (F.size("lost_tables") > 0) | (F.size("changed_columns") > 0))
