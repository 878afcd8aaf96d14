"""Question normalisation, reply cleaning and the keyword screen."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space plus the four ASCII separator controls, so that outer
# stripping agrees with Python's str.strip().
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Words whose presence refuses a statement, in the order they are reported.
FORBIDDEN_WORDS = [
    "DROP", "DELETE", "UPDATE", "ALTER", "TRUNCATE", "INSERT", "CREATE",
    "REPLACE", "EXEC", "EXECUTE", "GRANT", "REVOKE", "COPY", "VACUUM",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize_question(question: Column | str) -> Column:
    """Full Unicode lower-case, outer white space removed, inner text kept."""
    return strip_outer(F.lower(_col(question)))


def question_key(question: Column | str) -> Column:
    """Lower-case hex MD5 of the normalised question's UTF-8 bytes."""
    return F.md5(normalize_question(question))


def is_blank(text: Column | str) -> Column:
    """True when the text is null or holds no non-white-space character."""
    text = _col(text)
    return text.isNull() | (strip_outer(text) == "")


def clean_sql(reply: Column | str) -> Column:
    """Delete every ```sql (any case), then every ```, then outer white space.

    Other language tags and prose around the statement are kept.
    """
    no_tagged = F.regexp_replace(_col(reply), r"(?iu)```sql", "")
    return strip_outer(F.regexp_replace(no_tagged, "```", ""))


def blocked_word(statement: Column | str) -> Column:
    """The first forbidden word, in list order, found outside '...' literals.

    The text is upper-cased and every span from a single quote to the next is
    deleted before whole-word matching. Comments are not removed; this is an
    audit label, not a security check.
    """
    stripped = F.regexp_replace(F.upper(_col(statement)), "'[^']*'", "")
    result = F.lit(None).cast("string")
    for word in reversed(FORBIDDEN_WORDS):
        result = F.when(stripped.rlike(_whole_word("(?:" + word + ")")), F.lit(word)).otherwise(result)
    # one combined match first, so that statements without any word take a single regex pass
    return F.when(stripped.rlike(_whole_word("(?:" + "|".join(FORBIDDEN_WORDS) + ")")), result)


def _whole_word(alternatives: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}_]){alternatives}(?![\p{{L}}\p{{N}}_])"


def error_class(error: Column | str) -> Column:
    """The shape of an execution error: quoted names, string literals and
    numbers masked, runs of white space made one space, outer space removed.

    ``relation "orders" does not exist`` and ``relation "users" does not
    exist`` share the class ``relation "?" does not exist``.
    """
    masked = F.regexp_replace(_col(error), r'"[^"]*"', '"?"')
    masked = F.regexp_replace(masked, r"'[^']*'", "'?'")
    masked = F.regexp_replace(masked, r"[0-9]+", "N")
    return F.trim(F.regexp_replace(masked, r"\s+", " "))
