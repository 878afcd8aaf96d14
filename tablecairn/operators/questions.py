"""Tables of questions: intake, cache routing, prompts, replies, screening,
the repair trace, final outcomes and cache maintenance.

A request is one row; every step is a join or aggregate keyed by
``request_id`` or ``(source_id, question_key)``, so the run scales with the
number of requests and no request needs the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablecairn.functions.text import blocked_word, clean_sql, is_blank, question_key
from tablecairn.operators.prefix import running

# Width of a session's time bucket when finding each request's latest earlier turn (one hour).
_HOUR_MICROS = 3600 * 1_000_000
MAX_ATTEMPTS = 3
HISTORY_ROLES = ["user", "assistant"]


def _session(c: str = "session_id") -> Column:
    """The session id, with an empty string meaning no session."""
    return F.when(F.col(c) != "", F.col(c))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated rows are client retries with equal content)."""
    return requests.dropDuplicates(["request_id"])


def answerable(requests: DataFrame) -> DataFrame:
    """Distinct requests whose question holds a non-white-space character."""
    return distinct_requests(requests).filter(~is_blank("question"))


def request_intake(requests: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests with defaults applied, and rejected ones with a reason."""
    registered = sources.filter(~is_blank("url")).select(
        "source_id", F.lit(True).alias("_registered"))
    rows = distinct_requests(requests).join(registered, "source_id", "left")
    reason = (F.when(is_blank("question"), F.lit("blank question"))
              .when(F.col("_registered").isNull(), F.lit("unknown source")))
    tagged = rows.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "request_id", "source_id", _session().alias("session_id"), "seq", "question",
        F.coalesce("explain", F.lit(False)).alias("explain"),
        F.coalesce("use_cache", F.lit(True)).alias("use_cache"), "received_at")
    rejected = tagged.filter(F.col("reason").isNotNull()).select("request_id", "source_id", "reason")
    return accepted, rejected


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (session_id, seq); repeated deliveries are identical copies."""
    return turns.dropDuplicates(["session_id", "seq"])


def history_flags(requests: DataFrame, turns: DataFrame) -> DataFrame:
    """``(request_id, has_history)`` of each request with a session: whether the
    session has a user or assistant turn before the request and after its latest
    earlier reset.

    Turns and requests are merged into one timeline per session; a request
    has history exactly when the latest user, assistant or reset turn before
    it is not a reset. The latest-event search is a skew-safe running
    maximum, so a session with millions of turns is split across tasks.
    At equal times a reset counts as after a turn, and a request as before both.
    """
    events = (distinct_turns(turns).filter(F.col("role").isin(*HISTORY_ROLES, "reset"))
              .select(_session().alias("session_id"), F.unix_micros("event_at").alias("_t"),
                      F.when(F.col("role") == "reset", 1).otherwise(0).alias("_order"),
                      F.lit(None).cast("long").alias("request_id"))
              .filter(F.col("session_id").isNotNull()))
    probes = distinct_requests(requests.filter(_session().isNotNull())).select(
        "session_id", F.unix_micros("received_at").alias("_t"), F.lit(-1).alias("_order"), "request_id")
    timeline = events.unionByName(probes)
    latest = F.when(F.col("request_id").isNull(), F.struct("_t", "_order"))
    scanned = running(timeline, ["session_id"], "_t", {"_last": ("max", latest)},
                      bucket_width=_HOUR_MICROS, tiebreak=["_order"])
    return (scanned.filter(F.col("request_id").isNotNull())
            .select("request_id", F.coalesce(F.col("_last._order") == 0, F.lit(False)).alias("has_history")))


def current_hashes(sources: DataFrame) -> DataFrame:
    return sources.filter(F.col("schema_hash").isNotNull()).select(
        "source_id", F.col("schema_hash").alias("current_hash"))


def cache_routes(requests: DataFrame, sources: DataFrame, cache: DataFrame, turns: DataFrame) -> DataFrame:
    """Route each answerable request to ``hit``, ``miss`` or ``bypass``.

    Bypass: ``use_cache`` is false or the request has history. Hit: the cache
    holds an entry for the source and question key under the source's current
    schema hash; the key's highest-version SQL is served.
    """
    reqs = answerable(requests).withColumn("question_key", question_key("question"))
    # a key is usable when any of its entries carries the source's current hash
    usable = (cache.join(current_hashes(sources), "source_id")
              .groupBy("source_id", "question_key")
              .agg(F.max_by("sql", "version").alias("latest_sql"),
                   F.max(F.col("schema_hash") == F.col("current_hash")).alias("_current"))
              .filter("_current").select("source_id", "question_key", "latest_sql"))
    routed = (reqs.join(history_flags(requests, turns), "request_id", "left")
              .join(usable, ["source_id", "question_key"], "left"))
    bypass = (F.coalesce("use_cache", F.lit(True)) == F.lit(False)) | F.coalesce("has_history", F.lit(False))
    route = F.when(bypass, "bypass").when(F.col("latest_sql").isNotNull(), "hit").otherwise("miss")
    return routed.select("request_id", "source_id", _session().alias("session_id"), "question", "received_at",
                         F.coalesce("explain", F.lit(False)).alias("explain"),
                         "question_key", route.alias("route"),
                         F.when(route == "hit", F.col("latest_sql")).alias("cached_sql"))


def distinct_misses(routes: DataFrame) -> DataFrame:
    """One generation task per (source_id, question_key) among misses."""
    misses = routes.filter(F.col("route") == "miss")
    return misses.groupBy("source_id", "question_key").agg(
        F.min("request_id").alias("first_request_id"),
        F.min_by("question", "request_id").alias("question"),
        F.count("*").alias("n_requests"))  # routes hold one row per request


def cleaned_statements(replies: DataFrame, *also: str) -> DataFrame:
    """One cleaned statement per generation or repair call that returned a reply.

    Among several replies to one call the latest ``replied_at`` wins, then the
    larger text. ``also`` names further columns to take from it.
    """
    calls = replies.filter(F.col("purpose").isin("generate", "repair") & F.col("reply").isNotNull())
    latest = calls.groupBy("request_id", "attempt").agg(F.max(F.struct("replied_at", "reply", *also)).alias("_r"))
    return latest.select("request_id", "attempt", clean_sql(F.col("_r.reply")).alias("sql"), *[f"_r.{name}" for name in also])


def screened(statements: DataFrame) -> DataFrame:
    word = blocked_word("sql")
    return statements.withColumn("blocked_word", word).withColumn("is_safe", word.isNull())


def call_results(replies: DataFrame) -> DataFrame:
    """Per generation or repair call, in one pass over the replies: the cleaned
    statement of its latest reply (as :func:`cleaned_statements`), and for a
    call that got no reply at all its latest error text."""
    calls = replies.filter(F.col("purpose").isin("generate", "repair"))
    per_call = calls.groupBy("request_id", "attempt").agg(
        F.max(F.when(F.col("reply").isNotNull(), F.struct("replied_at", "reply"))).alias("_r"),
        F.max_by("error", "replied_at").alias("_e"))
    return per_call.select("request_id", "attempt", clean_sql(F.col("_r.reply")).alias("sql"),
                           F.when(F.col("_r").isNull(), F.col("_e")).alias("model_error"))


def executions(execution_log: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); repeated log rows are copies."""
    return execution_log.dropDuplicates(["request_id", "attempt"]).select(
        "request_id", "attempt", F.col("error").alias("exec_error"), F.lit(True).alias("_ran"))


def repair_trace(routes: DataFrame, replies: DataFrame, execution_log: DataFrame) -> DataFrame:
    """Every attempt reached by each miss or bypass request.

    Attempt 1 uses the generation reply, attempts 2 and 3 the repair replies.
    An attempt is ``model_failed`` without a reply, ``blocked`` when screening
    names a word, ``ok`` when its execution logged no error and ``error``
    otherwise, including a statement with no execution logged ("not run");
    only an ``error`` leads to the next attempt.
    """
    uncached = routes.filter(F.col("route").isin("miss", "bypass")).select("request_id")
    attempts = uncached.select("request_id", F.explode(F.sequence(F.lit(1), F.lit(MAX_ATTEMPTS))).alias("attempt"))
    joined = (attempts.join(screened(call_results(replies)), ["request_id", "attempt"], "left")
              .join(executions(execution_log), ["request_id", "attempt"], "left"))
    outcome = (F.when(F.col("sql").isNull(), "model_failed")
               .when(F.col("blocked_word").isNotNull(), "blocked")
               .when(F.col("_ran").isNotNull() & F.col("exec_error").isNull(), "ok")
               .otherwise("error"))
    error = (F.when(F.col("sql").isNull(), F.coalesce("model_error", F.lit("no reply")))
             .when(F.col("blocked_word").isNotNull(), F.concat(F.lit("forbidden word "), F.col("blocked_word")))
             .when(F.col("_ran").isNull(), F.lit("not run"))
             .when(F.col("exec_error").isNotNull(), F.col("exec_error")))
    traced = joined.select("request_id", "attempt", "sql", outcome.alias("outcome"), error.alias("error"))
    # an attempt is reached when every earlier attempt ended in 'error'
    earlier = Window.partitionBy("request_id").orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    not_error = F.when(F.col("outcome") != "error", 1).otherwise(0)
    reached = traced.withColumn("_stops_before", F.coalesce(F.sum(not_error).over(earlier), F.lit(0)))
    return reached.filter(F.col("_stops_before") == 0).drop("_stops_before")


def request_outcomes(routes: DataFrame, trace: DataFrame, execution_log: DataFrame) -> DataFrame:
    """Each request's route, final status (ok, blocked or failed), attempts, final SQL and error."""
    hits = (routes.filter(F.col("route") == "hit").select("request_id", "route", "cached_sql")
            .join(executions(execution_log).filter(F.col("attempt") == 1).drop("attempt"), "request_id", "left")
            .select("request_id", "route",
                    F.when(F.col("_ran").isNull(), "failed").when(F.col("exec_error").isNull(), "ok")
                    .otherwise("failed").alias("status"),
                    F.lit(1).alias("attempts"), F.col("cached_sql").alias("sql"),
                    F.when(F.col("_ran").isNull(), F.lit("not run")).otherwise(F.col("exec_error")).alias("error")))
    last = trace.groupBy("request_id").agg(
        F.max("attempt").alias("attempts"),
        F.max_by("outcome", "attempt").alias("outcome"),
        F.max_by("error", "attempt").alias("error"),
        F.max_by("sql", F.when(F.col("sql").isNotNull(), F.col("attempt"))).alias("sql"))
    status = F.when(F.col("outcome") == "ok", "ok").when(F.col("outcome") == "blocked", "blocked").otherwise("failed")
    others = (routes.filter(F.col("route").isin("miss", "bypass")).select("request_id", "route")
              .join(last, "request_id")
              .select("request_id", "route", status.alias("status"), F.col("attempts").cast("int"), "sql",
                      F.when(status == "ok", F.lit(None).cast("string")).otherwise(F.col("error")).alias("error")))
    return hits.unionByName(others)


def cache_compact(cache: DataFrame, sources: DataFrame) -> DataFrame:
    """One entry per (source_id, question_key): the latest version under the current hash.

    Rows of one key and version are copies, so the row with the largest
    version is taken by one aggregation per key.
    """
    kept = cache.join(current_hashes(sources), "source_id").filter(F.col("schema_hash") == F.col("current_hash"))
    latest = kept.groupBy("source_id", "question_key").agg(
        F.max(F.struct("version", "schema_hash", "sql", "stored_at")).alias("_e"))
    return latest.select("source_id", "_e.schema_hash", "question_key", "_e.sql", "_e.version", "_e.stored_at")


def cache_merge(cache: DataFrame, routes: DataFrame, outcomes: DataFrame, sources: DataFrame,
                stored_at: Column | None = None, clear: bool = False) -> DataFrame:
    """The whole new cache: existing entries plus one per newly answered question.

    A new entry takes the final SQL of the smallest successful ``miss``
    request of its (source, key), the source's current hash and the next
    version number. Keys already cached under the current hash get nothing,
    so merging the same answers twice changes nothing.
    """
    existing = cache.dropDuplicates(["source_id", "question_key", "version"]).select(
        "source_id", "schema_hash", "question_key", "sql", "version", "stored_at")
    if clear:
        return existing.limit(0)
    answered = (routes.filter(F.col("route") == "miss").select("request_id", "source_id", "question_key")
                .join(outcomes.filter(F.col("status") == "ok").select("request_id", "sql"), "request_id"))
    candidates = (answered.groupBy("source_id", "question_key")
                  .agg(F.min_by("sql", "request_id").alias("sql"))
                  .join(current_hashes(sources), "source_id"))
    # per cached key, in one aggregation: its highest version and whether it is
    # already cached under the source's current hash
    cached = (cache.join(current_hashes(sources), "source_id", "left")
              .groupBy("source_id", "question_key")
              .agg(F.max("version").alias("_v"),
                   F.max(F.coalesce(F.col("schema_hash") == F.col("current_hash"), F.lit(False))).alias("_current")))
    fresh = (candidates.join(cached, ["source_id", "question_key"], "left")
             .filter(~F.coalesce(F.col("_current"), F.lit(False)))
             .select("source_id", F.col("current_hash").alias("schema_hash"), "question_key", "sql",
                     (F.coalesce("_v", F.lit(0)) + 1).cast("long").alias("version"),
                     (stored_at if stored_at is not None else F.current_timestamp()).alias("stored_at")))
    return existing.unionByName(fresh)
