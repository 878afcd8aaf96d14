"""Question-answering jobs over the service logs: intake, cache routing,
prompts, cleaning, screening, the repair trace, outcomes and the SQL cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.operators import monitoring as mon
from tablecairn.operators import questions as q
from tablecairn.operators.context import schema_contexts
from tablecairn.operators.prompts import generation_prompts as build_prompts
from tablecairn.operators.schema_history import schema_changes
from tablecairn.session import run_folder, stored
from tablecairn.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.cache_routes(_t(spark, base_dir, "question_requests"), _t(spark, base_dir, "catalog_sources"),
                          _t(spark, base_dir, "sql_cache_entries"), _t(spark, base_dir, "chat_turns"))


def written_routes(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The routes as a written table, for jobs that read them more than once; with ``columns``, only those."""
    return stored(routes(spark, base_dir).select(*columns or "*"), run_folder(spark, "routes"))


def request_intake(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accept valid requests (defaults applied) and quarantine the rest with a reason."""
    accepted, rejected = q.request_intake(_t(spark, base_dir, "question_requests"),
                                          _t(spark, base_dir, "catalog_sources"))
    out_dir = out_dir or run_folder(spark, "requests")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{out_dir}/accepted")
    return spark.read.parquet(f"{out_dir}/accepted")


def cache_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes(spark, base_dir).select("request_id", "source_id", "question_key", "route", "cached_sql")


def distinct_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.distinct_misses(routes(spark, base_dir))


def generation_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prompts of uncached requests, with each source's catalog-only schema context."""
    contexts = schema_contexts(_t(spark, base_dir, "raw_catalog_columns"),
                               _t(spark, base_dir, "raw_catalog_constraints"))
    return build_prompts(written_routes(spark, base_dir), contexts, _t(spark, base_dir, "chat_turns"))


def clean_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.cleaned_statements(_t(spark, base_dir, "model_replies"))


def screen_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.screened(q.cleaned_statements(_t(spark, base_dir, "model_replies"))).select(
        "request_id", "attempt", "is_safe", "blocked_word")


def blocked_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.blocked_word_counts(q.screened(q.cleaned_statements(_t(spark, base_dir, "model_replies"))))


def repair_round(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.repair_trace(routes(spark, base_dir), _t(spark, base_dir, "model_replies"),
                          _t(spark, base_dir, "execution_log"))


def outcomes(spark: SparkSession, base_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Each request's outcome, by its route in ``r`` if given."""
    r = written_routes(spark, base_dir) if r is None else r
    trace = q.repair_trace(r, _t(spark, base_dir, "model_replies"), _t(spark, base_dir, "execution_log"))
    return q.request_outcomes(r, trace, _t(spark, base_dir, "execution_log"))


def request_outcomes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the answering run from the logs and write the answers table."""
    out_dir = out_dir or run_folder(spark, "answers")
    outcomes(spark, base_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def repair_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return (outcomes(spark, base_dir).groupBy("route", "status", "attempts")
            .agg(F.count("*").alias("n_requests")))  # outcomes hold one row per request


def cache_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.cache_hit_rates(routes(spark, base_dir))


def _write_cache(spark, frame: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    out_dir = out_dir or run_folder(spark, name)
    frame.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def cache_merge(spark: SparkSession, base_dir: str, clear: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write the merged cache as a new table version and return it."""
    r = written_routes(spark, base_dir)
    merged = q.cache_merge(_t(spark, base_dir, "sql_cache_entries"), r, outcomes(spark, base_dir, r), _t(spark, base_dir, "catalog_sources"),
                           clear=clear)
    return _write_cache(spark, merged, out_dir, "sql_cache")


def cache_compact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    compacted = q.cache_compact(_t(spark, base_dir, "sql_cache_entries"), _t(spark, base_dir, "catalog_sources"))
    return _write_cache(spark, compacted, out_dir, "sql_cache")


def cache_clear(spark: SparkSession, base_dir: str, clear: bool = True, out_dir: str | None = None) -> DataFrame:
    """A new cache version: empty when ``clear``, else the entries once each.

    The previous version's files are left in place and stay readable.
    """
    cache = _t(spark, base_dir, "sql_cache_entries").dropDuplicates(["source_id", "question_key", "version"])
    return _write_cache(spark, cache.limit(0) if clear else cache, out_dir, "sql_cache")


def model_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.model_failure_rates(_t(spark, base_dir, "model_replies"))


def top_questions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return mon.top_questions(_t(spark, base_dir, "question_requests"), k)


def approx_distinct_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.approx_distinct_questions(_t(spark, base_dir, "question_requests"))


def execution_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return mon.execution_latency_quantiles(_t(spark, base_dir, "execution_log"))


def statement_error_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Execution errors per source and error class, to find systematic mistakes of generated SQL."""
    return mon.statement_error_classes(_t(spark, base_dir, "execution_log"))


def answer_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from receipt to answer per route and day, to see the time a cache hit saves."""
    return mon.answer_latency(routes(spark, base_dir), _t(spark, base_dir, "execution_log"))


def sql_table_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many requests' SQL names each table, to see tables that the model invents and tables that no question needs."""
    return mon.table_usage(_t(spark, base_dir, "model_replies"), _t(spark, base_dir, "raw_catalog_columns"))


def answer_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions that used to be answered and now fail, and whether a schema change came in between."""
    r = written_routes(spark, base_dir, "request_id", "source_id", "question_key", "received_at", "route", "cached_sql")
    statuses = stored(outcomes(spark, base_dir, r).select("request_id", "status"), run_folder(spark, "statuses"))
    return mon.answer_regressions(r, statuses,
                                  schema_changes(_t(spark, base_dir, "raw_catalog_captures")))
