"""Running many generated statements, each distinct one once, and repairing those that fail.

Statements are grouped by what they say in Spark. Only the distinct ones come to
the driver, a bounded batch at a time, since each becomes a Spark job of its own.
Their outcomes and result rows are written, so a request finds its result by the
id of its statement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, functions as F

from tablecairn.functions.text import blocked_word
from tablecairn.operators.query import OK, REFUSED, QueryRunner, statement_key
from tablecairn.operators.sinks import json_rows

#: Distinct statements that the driver holds at a time.
BATCH = 1000
_OUTCOMES = "statement_id string, run_status string, run_error string, row_count bigint"


def _batches(rows: Iterator[Row]) -> Iterator[list[Row]]:
    while batch := list(islice(rows, BATCH)):
        yield batch


class StatementStore:
    """Outcomes and result rows of statements under ``folder``.

    ``rows_of`` turns a result into the rows that are kept, in
    ``results/statement_id=<id>``; without it results are read in full but not
    kept. A folder is replaced whole when its statement runs again, so repeated
    and concurrent runs neither mix nor double rows.
    """

    def __init__(self, runner: QueryRunner, folder: str, rows_of: Callable[[DataFrame], DataFrame] | None = json_rows,
                 parallelism: int = 8):
        self.runner, self.folder, self.rows_of, self.parallelism = runner, folder, rows_of, max(1, parallelism)
        self._calls, self._written = 0, []

    def _outcome(self, row: Row) -> tuple:
        status, error = self.runner.check(row.statement)
        count = None
        if status == OK:
            path = f"{self.folder}/results/statement_id={row.statement_id}" if self.rows_of else None
            status, count, error = self.runner.run(row.statement, self.rows_of, path)
        return row.statement_id, status, error, count

    def _known(self, like: DataFrame) -> DataFrame:
        spark = like.sparkSession
        return spark.read.schema(_OUTCOMES).parquet(*self._written) if self._written else spark.createDataFrame([], _OUTCOMES)

    def outcomes(self, statements: DataFrame) -> DataFrame:
        """``sql, statement_id, run_status, run_error, row_count`` of every distinct ``sql``.

        The status is ``ok``, ``failed``, ``invalid`` (not SQL) or ``refused``.
        What an earlier call has run is not run again.
        """
        spark, texts = statements.sparkSession, f"{self.folder}/statements/{self._calls}"
        self._calls += 1
        key = F.udf(statement_key, "string", useArrow=True)
        (statements.filter("sql IS NOT NULL").select("sql").distinct().withColumn("statement", key("sql"))
         .withColumn("statement_id", F.md5("statement")).write.mode("overwrite").parquet(texts))
        keyed = spark.read.parquet(texts)
        fresh = keyed.groupBy("statement_id").agg(F.first("statement").alias("statement")).join(
            self._known(keyed), "statement_id", "left_anti")
        with ThreadPoolExecutor(self.parallelism) as pool:
            for batch in _batches(fresh.toLocalIterator()):
                path = f"{self.folder}/outcomes/{len(self._written)}"
                spark.createDataFrame(list(pool.map(self._outcome, batch)), _OUTCOMES).write.mode("overwrite").parquet(path)
                self._written.append(path)
        return keyed.drop("statement").join(self._known(keyed), "statement_id")


def run_attempts(first: DataFrame, repaired: Callable[[DataFrame, int], DataFrame], store: StatementStore,
                 max_attempts: int) -> DataFrame:
    """Run each request's statement, and while it fails the next one that ``repaired`` gives.

    ``first`` and what ``repaired(failed, attempt)`` returns hold ``request_id, sql, model_error``; a request without a
    statement ends there. So does one whose statement holds a forbidden word or is
    anything but one read-only query: it is never run. Returns a row per request:
    ``status`` (``ok``, ``blocked`` or ``failed``), ``attempts`` made, the last
    ``sql``, its ``statement_id`` and ``row_count``, and the whole ``error``. The
    single attempts stay under ``attempts`` in the store's folder.
    """
    spark, attempts, current = first.sparkSession, [], first
    for attempt in range(1, max_attempts + 1):
        screened = current.withColumn("blocked_word", blocked_word("sql"))
        ran = store.outcomes(screened.filter("blocked_word IS NULL"))
        path = f"{store.folder}/attempts/attempt={attempt}"
        (screened.join(ran, "sql", "left").select(
            "request_id", "sql", "statement_id", "row_count", _attempt_status().alias("outcome"), _attempt_error().alias("error"))
         .write.mode("overwrite").parquet(path))
        attempts.append(spark.read.parquet(path).withColumn("attempt", F.lit(attempt)))
        failed = attempts[-1].filter("outcome = 'error'")
        if attempt == max_attempts or failed.isEmpty():
            break
        current = repaired(failed, attempt + 1)
    last = F.max_by(F.struct("outcome", "statement_id", "row_count", "error"), "attempt")
    return (reduce(DataFrame.unionByName, attempts).groupBy("request_id").agg(
        F.max("attempt").alias("attempts"), last.alias("last"),
        F.max_by("sql", F.when(F.col("sql").isNotNull(), F.col("attempt"))).alias("sql"))
        .select("request_id", F.when(F.col("last.outcome").isin("ok", "blocked"), F.col("last.outcome"))
                .otherwise("failed").alias("status"), "attempts", "sql",
                F.when(F.col("last.outcome") == "ok", F.col("last.statement_id")).alias("statement_id"),
                "last.row_count", "last.error"))


def _attempt_status() -> Column:
    return (F.when(F.col("sql").isNull(), "model_failed")
            .when(F.col("blocked_word").isNotNull() | (F.col("run_status") == REFUSED), "blocked")
            .when(F.col("run_status") == OK, "ok").otherwise("error"))


def _attempt_error() -> Column:
    return (F.when(F.col("sql").isNull(), F.coalesce("model_error", F.lit("no reply")))
            .when(F.col("blocked_word").isNotNull(), F.concat(F.lit("forbidden word "), F.col("blocked_word")))
            .otherwise(F.col("run_error")))
