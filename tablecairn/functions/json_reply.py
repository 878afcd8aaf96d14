"""Pulling one strict JSON object out of free-text model replies."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LINK_TYPE = "struct<`from`:string,`to`:string,type:string,confidence:string,reason:string>"
CLASS_TYPE = "struct<`table`:string,category:string,color:string,reason:string>"
ANALYSIS_TYPE = (f"struct<inferred_relationships:array<{LINK_TYPE}>,"
                 f"table_classifications:array<{CLASS_TYPE}>>")

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "allowUnquotedFieldNames": "false", "allowComments": "false",
           "allowNumericLeadingZeros": "false", "mode": "PERMISSIVE"}


def json_span(reply: Column | str) -> Column:
    """Text from the first '{' to the last '}', or null when there is none."""
    reply = F.col(reply) if isinstance(reply, str) else reply
    span = F.regexp_extract(reply, r"(?s)\{.*\}", 0)
    return F.when(span != "", span)


def parse_strict_object(span: Column, schema: str) -> Column:
    """Parse ``span`` as exactly one strict JSON object of ``schema``.

    Wrapping the span in a one-element array makes trailing text (such as a
    second object) a parse error instead of being ignored.
    """
    parsed = F.from_json(F.concat(F.lit("["), span, F.lit("]")), f"array<{schema}>", _STRICT)
    return F.when(F.size(parsed) == 1, parsed.getItem(0))


def analysis_reply(reply: Column | str) -> Column:
    """A struct of ``inferred``, ``classifications`` and ``parse_error``.

    Any failure gives two empty lists and ``parse_error`` true; a missing list
    is empty.
    """
    obj = parse_strict_object(json_span(reply), ANALYSIS_TYPE)
    empty_links = F.array().cast(f"array<{LINK_TYPE}>")
    empty_classes = F.array().cast(f"array<{CLASS_TYPE}>")
    ok = obj.isNotNull()
    return F.struct(
        F.when(ok, F.coalesce(obj["inferred_relationships"], empty_links)).otherwise(empty_links).alias("inferred"),
        F.when(ok, F.coalesce(obj["table_classifications"], empty_classes)).otherwise(empty_classes)
        .alias("classifications"),
        (~ok).alias("parse_error"),
    )
