"""Running generated SQL: refuse anything but one read-only query, then run it.

Statements are refused before anything runs. Spark's own parser decides
whether a text is a single query, something else (commands such as SET, CACHE or
INSERT, SELECT ... INTO, several statements) or no SQL at all; a lexical pass over
the text without literals and comments refuses script transforms and reflective calls. Accepted statements run in a separate session that sees only
the source's tables, with file paths and variable substitution switched off.
These checks reduce risk; read-only credentials on the data remain the real
boundary.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

# Raw literals, literals in which a backslash escapes the next character, quoted names, and comments.
_LITERALS_AND_COMMENTS = re.compile(
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`(?:[^`]|``)*`|--[^\n]*|/\*.*?\*/""", re.S)
_UNSAFE_CALL = re.compile(r"\b(reflect|try_reflect|java_method|identifier)\s*\(", re.I)
_STATEMENT = re.compile(rf"(?:{_LITERALS_AND_COMMENTS.pattern}|[^;])+", re.S)
_INTO = re.compile(r"\binto\b", re.I)
_TARGET = re.compile(r"\binto\s+[^\s;]+", re.I)
#: Only a script stands as a literal after USING; a join has column names in brackets there.
_SCRIPT = re.compile(r"\busing\s*''", re.I)

REFUSED, INVALID, OK, FAILED = "refused", "invalid", "ok", "failed"


def statement_key(sql: str) -> str:
    """The statement that a text stands for: without comments and one closing
    semicolon, and with white space collapsed outside literals and quoted names."""
    parts, start = [], 0
    for match in _LITERALS_AND_COMMENTS.finditer(sql):
        parts += [re.sub(r"\s+", " ", sql[start:match.start()]),
                  " " if match[0].startswith(("--", "/*")) else match[0]]
        start = match.end()
    text = "".join([*parts, re.sub(r"\s+", " ", sql[start:])]).strip()
    return text[:-1].rstrip() if text.endswith(";") else text


def lexical_refusal(sql: str) -> str | None:
    """Why the statement text alone is refused, or None."""
    code = _LITERALS_AND_COMMENTS.sub(lambda found: " " if found[0][0] in "-/`" else "''", statement_key(sql))
    if ";" in code:
        return "several statements"
    if _INTO.search(code):
        return "SELECT ... INTO writes a table"
    if _SCRIPT.search(code):
        return "script transform"
    if _UNSAFE_CALL.search(code):
        return "reflective call"
    return None


class QueryRunner:
    """Checks and runs statements against a fixed set of tables.

    The parser handle is internal to classic Spark sessions; without it the
    runner refuses every statement rather than run one unchecked.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        session = spark.newSession()
        session.conf.set("spark.sql.runSQLOnFiles", "false")
        session.conf.set("spark.sql.variable.substitute", "false")
        for name, df in tables.items():
            if df is not None:
                session.read.schema(df.schema).parquet(*df.inputFiles()).createOrReplaceTempView(name)
        self.session = session
        try:
            self._parser = session._jsparkSession.sessionState().sqlParser()
        except Exception:
            self._parser = None

    def _problem(self, statement: str, only_query: bool) -> str | None:
        """Why Spark cannot parse a text, or None."""
        try:
            self._parser.parseQuery(statement) if only_query else self._parser.parsePlan(statement)
            return None
        except Exception as error:
            return str(error).strip()

    def check(self, statement: str) -> tuple[str, str | None]:
        """``ok``, or why a statement is not run: ``refused`` if it is anything but
        one read-only query, ``invalid`` if it is not SQL that Spark can parse."""
        if self._parser is None:
            return REFUSED, "no parser available to check statements"
        problem, refusal = self._problem(statement, only_query=True), lexical_refusal(statement)
        if problem is None:
            return (REFUSED, refusal) if refusal else (OK, None)
        if self._problem(statement, only_query=False) is None:
            return REFUSED, "a command, not a query"
        parts = [part for part in _STATEMENT.findall(statement) if statement_key(part)]
        if len(parts) > 1 and all(self._problem(_TARGET.sub(" ", part), only_query=False) is None for part in parts):
            return REFUSED, "several statements"
        if _TARGET.search(statement) and self._problem(_TARGET.sub(" ", statement), only_query=True) is None:
            return REFUSED, "SELECT ... INTO writes a table"
        return INVALID, problem

    def run(self, sql: str, rows_of: Callable[[DataFrame], DataFrame] | None = None,
            path: str | None = None) -> tuple[str, int | None, str | None]:
        """``(status, row_count, error)`` of one statement already checked.

        Every value of its result is computed. With ``path``, the rows that ``rows_of`` makes of it are written there,
        numbered by ``row_pos``.
        """
        counted = Observation()
        try:
            result = self.session.sql(sql)
            rows = rows_of(result) if rows_of else result
            rows = rows.observe(counted, F.count(F.lit(1)).alias("rows"))
            if path:
                rows.select(F.monotonically_increasing_id().alias("row_pos"), "*").write.mode("overwrite").parquet(path)
            else:
                rows.write.format("noop").mode("overwrite").save()
            return OK, counted.get["rows"], None
        except Exception as error:
            return FAILED, None, str(error)
