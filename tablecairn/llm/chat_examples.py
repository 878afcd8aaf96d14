"""Chat examples by prefix and target: every assistant turn is one example.

An example's context is everything said before its reply, and only the reply is
trained on. Each row holds its whole context, so the examples of a conversation
grow with the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Marks of the template. All begin with ``<|``, which never stands in an escaped text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


#: Examples of one conversation that are written out together. Long conversations are dealt to many tasks.
_TOGETHER = 64


def escape(text: Column) -> Column:
    """Rewrites ``&`` and ``<|`` so that no text can hold a mark; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, and one for what follows a conversation's last reply.

    Returns ``conv_id``, ``example`` (from 1), ``is_last`` (of its conversation),
    ``text`` (all formatted turns up to and with the reply), ``loss_start`` and
    ``loss_length`` (the reply's place in ``text``; null where a row has none). Turns are ordered by ``turn``, nulls
    first, then by role and text; repeated turns are all kept. Null roles and
    texts count as empty. Conversations with a null ``conv_id`` are taken as one.
    """
    role, said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), said.alias("said"))
    turns = turns.select(
        "conv_id", "turn", "role", "said", (F.col("role") == "assistant").alias("is_reply"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("said")).alias("body"))
    turns = turns.withColumn("formatted", F.concat("head", "body", F.lit(END)))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "said")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.select(
        "conv_id", "is_reply", "formatted", F.length("head").alias("head_chars"), F.length("body").alias("body_chars"),
        (F.count_if("is_reply").over(before) + 1).alias("example"),
        F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0)).alias("place"))
    reply = F.col("is_reply")
    rows = placed.groupBy("conv_id", "example").agg(
        F.array_sort(F.collect_list(F.struct("place", "formatted"))).alias("turns"),
        F.min("place").alias("context_chars"),
        F.max(F.when(reply, F.col("place") + F.col("head_chars"))).alias("reply_place"),
        F.max(F.when(reply, F.col("body_chars"))).alias("loss_length"))
    added = rows.select("conv_id", "example", F.array_join(F.col("turns.formatted"), "").alias("added"), "context_chars",
                        F.col("reply_place").alias("loss_start"), "loss_length")
    whole = added.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("example", "added")))["added"], "").alias("_whole"),
        F.max("example").alias("_examples"))
    whole = whole.withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor(F.col("_examples") / _TOGETHER))))
    places = added.select("conv_id", "example", "loss_start", "loss_length",
                          (F.col("context_chars") + F.length("added")).alias("chars"))
    return places.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv"))
                       & (F.floor(F.col("example") / _TOGETHER) == F.col("_part"))).select(
        "conv_id", "example", (F.col("example") == F.col("_examples")).alias("is_last"),
        F.col("_whole").substr(F.lit(1), F.col("chars")).alias("text"), "loss_start", "loss_length")


def whole_examples(examples: DataFrame) -> DataFrame:
    """``conv_id, example, context, reply`` of every row that has a reply."""
    reply = F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length"))
    return examples.filter(F.col("loss_start").isNotNull()).select(
        "conv_id", "example", F.col("text").substr(F.lit(1), F.col("loss_start")).alias("context"), reply.alias("reply"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """Parse formatted examples back: ``conv_id``, ``turns`` (role and text, in order), ``replies``
    (the texts under the loss mask, in order) and ``formatted_chars`` (of all examples together).

    A conversation's last row has all its turns; of the others only the reply is moved.
    """
    reply = F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length"))
    rows = examples.select("conv_id", F.length("text").alias("chars"), F.struct(
        "example", F.when(F.col("is_last"), F.col("text")).alias("text"), unescape(reply).alias("reply")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"), F.sum("chars").alias("formatted_chars"))
    whole = whole.withColumn("formatted", F.element_at("rows", -1)["text"])

    def turn(written: Column) -> Column:
        role_and_text = F.split(F.substring(written, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", -1)
        return F.struct(unescape(role_and_text[0]).alias("role"), unescape(role_and_text[1]).alias("text"))

    written = F.split("formatted", r"<\|end\|>", -1)
    return whole.select(
        "conv_id", F.transform(F.slice(written, 1, F.size(written) - 1), turn).alias("turns"),
        F.filter(F.col("rows.reply"), lambda text: text.isNotNull()).alias("replies"),
        "formatted_chars")
