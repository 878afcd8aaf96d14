"""Running generated statements on the warehouse and writing result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecairn.functions.text import blocked_word, clean_sql, question_key
from tablecairn.operators.agreement import CELLS, comparable_rows, differing_results
from tablecairn.operators.query import FAILED, OK, REFUSED, QueryRunner
from tablecairn.operators.sinks import json_rows
from tablecairn.operators import questions as q
from tablecairn.operators.statements import StatementStore, run_attempts
from tablecairn.plans import questions
from tablecairn.plans.profiling import WAREHOUSE_SOURCE_ID
from tablecairn.session import run_folder, stored
from tablecairn.sources.tables import SHARED_TABLES, read_shared, read_table


#: Folders over which answers are spread by request, so that one request is found in one of them.
ANSWER_BUCKETS = 64


def proposed_statements(spark: SparkSession, base_dir: str, source_id: int = WAREHOUSE_SOURCE_ID) -> DataFrame:
    """Distinct statements proposed for a source: cleaned replies and cached SQL."""
    replies = (read_table(spark, base_dir, "model_replies")
               .filter((F.col("source_id") == source_id) & F.col("purpose").isin("generate", "repair")
                       & F.col("reply").isNotNull())
               .select(clean_sql("reply").alias("statement")))
    cached = (read_table(spark, base_dir, "sql_cache_entries").filter(F.col("source_id") == source_id)
              .select(F.col("sql").alias("statement")))
    return replies.unionByName(cached).distinct()


def run_query(spark: SparkSession, base_dir: str, parallelism: int = 8) -> DataFrame:
    """Status and row count of every distinct statement proposed for the warehouse.

    Results are read in full, so an error in any row counts, but not kept.
    """
    statements = proposed_statements(spark, base_dir)
    runner = QueryRunner(spark, read_shared(spark, base_dir, SHARED_TABLES))
    store = StatementStore(runner, run_folder(spark, "statements"), rows_of=None, parallelism=parallelism)
    ran = store.outcomes(statements.filter(blocked_word("statement").isNull()).select(F.col("statement").alias("sql")))
    return statements.join(ran.withColumnRenamed("sql", "statement"), "statement", "left").select(
        "statement", F.when(F.col("run_status").isin(OK, FAILED), F.col("run_status")).otherwise(REFUSED).alias("status"),
        "row_count")


def answer_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None, source_id: int = WAREHOUSE_SOURCE_ID) -> DataFrame:
    """Answer all questions about the warehouse anew, with the logged replies in the model's place.

    Cached statements and replies run for real, and each failure leads to the
    next logged repair. The answers and every result's rows stay in ``out_dir``,
    where ``answer_rows`` finds them by request.
    """
    out = out_dir or run_folder(spark, "replayed_answers")
    routes = stored(questions.routes(spark, base_dir).filter(F.col("source_id") == source_id), f"{out}/routes")
    replies = stored(q.call_results(read_table(spark, base_dir, "model_replies"))
                     .join(routes.select("request_id"), "request_id", "left_semi"), f"{out}/replies")
    is_hit = F.col("route") == "hit"
    first = routes.join(replies.filter("attempt = 1"), "request_id", "left").select(
        "request_id", F.when(is_hit, F.col("cached_sql")).otherwise(F.col("sql")).alias("sql"),
        F.when(~is_hit, F.col("model_error")).alias("model_error"))

    def repaired(failed: DataFrame, attempt: int) -> DataFrame:
        return failed.select("request_id").join(replies.filter(F.col("attempt") == attempt), "request_id", "left").select(
            "request_id", "sql", "model_error")

    runner = QueryRunner(spark, read_shared(spark, base_dir, SHARED_TABLES))
    answers = routes.select("request_id", "route").join(
        run_attempts(first, repaired, StatementStore(runner, out), q.MAX_ATTEMPTS), "request_id")
    bucket = F.pmod("request_id", F.lit(ANSWER_BUCKETS)).alias("bucket")
    (answers.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/answers"))
    return spark.read.parquet(f"{out}/answers").select(
        "request_id", "route", "status", "attempts", "sql", "row_count", "error")


def answer_rows(spark: SparkSession, out_dir: str, request_id: int) -> DataFrame | None:
    """The result rows ``(row_pos, row_json)`` of one request of an ``answer_replay``, or None if it has none.

    Only the folder of the request's answer and that of its result are read.
    """
    answer = (spark.read.parquet(f"{out_dir}/answers").filter(
        (F.col("bucket") == request_id % ANSWER_BUCKETS) & (F.col("request_id") == request_id)).first())
    if answer is None or answer.statement_id is None:
        return None
    return spark.read.parquet(f"{out_dir}/results/statement_id={answer.statement_id}").orderBy("row_pos")


def answer_agreement(spark: SparkSession, base_dir: str, out_dir: str | None = None, source_id: int = WAREHOUSE_SOURCE_ID) -> DataFrame:
    """Whether all SQL that was generated for a question, and runs, gives the same result.

    Where it does not, some of the answers are wrong, and no reference answer is
    needed to see it. Each distinct statement runs once and is compared with one
    other of its question.
    """
    out = out_dir or run_folder(spark, "agreement")
    asked = q.answerable(read_table(spark, base_dir, "question_requests").filter(F.col("source_id") == source_id)).select(
        "request_id", question_key("question").alias("question_key"))
    proposed = (q.cleaned_statements(read_table(spark, base_dir, "model_replies")).filter(blocked_word("sql").isNull())
                .join(asked, "request_id"))
    runner = QueryRunner(spark, read_shared(spark, base_dir, SHARED_TABLES))
    store = StatementStore(runner, out, rows_of=comparable_rows)
    ran = store.outcomes(proposed).filter(F.col("run_status") == OK)
    answers = stored(proposed.join(ran, "sql").select("question_key", "request_id", "sql", "statement_id", "row_count"), f"{out}/answers")
    by_question = answers.groupBy("question_key").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("sql").alias("n_statements"),
        F.count_distinct("row_count").alias("n_row_counts"), F.min("statement_id").alias("first"))
    compared = stored(answers.join(by_question.filter("n_row_counts = 1"), "question_key").filter("row_count > 0 AND statement_id <> first")
                      .select("question_key", "first", F.col("statement_id").alias("other")).distinct(), f"{out}/compared")
    if compared.isEmpty():
        differing = compared.select("question_key")
    else:
        rows = spark.read.schema(f"cells {CELLS}, statement_id string").parquet(f"{out}/results")
        differing = compared.join(differing_results(compared.select("first", "other").distinct(), rows, f"{out}/left_over"),
                                  ["first", "other"]).select("question_key").distinct()
    return by_question.join(differing.withColumn("differs", F.lit(True)), "question_key", "left").select(
        "question_key", "n_requests", "n_statements", "n_row_counts",
        (F.col("differs").isNull() & (F.col("n_row_counts") == 1)).alias("agree"))


def json_results(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order rows as JSON lines (price as an exact decimal), written and read back."""
    orders = read_table(spark, base_dir, "orders").withColumn(
        "o_totalprice", F.col("o_totalprice").cast("decimal(12,2)"))
    out_dir = out_dir or run_folder(spark, "results")
    json_rows(orders, keep=["o_orderkey"]).write.mode("overwrite").json(out_dir)
    return spark.read.schema("o_orderkey bigint, row_json string").json(out_dir)
