"""Toxicity by a weighted finite-state grammar over clauses.

Words are first written as symbols: insult, threat, target, negation, speech
verb, modal or anything else. Small transducers then rewrite the symbols one
after another: negation and reported speech weaken an insult, a target nearby
strengthens it, and a threat needs a modal and someone it is aimed at. What is
left after the last one is scored. Insults are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablecairn.llm.tokenization import text_slices

#: Words of the closed classes, in English, German, French and Spanish.
CLASSES = {
    "threat": "kill hurt destroy beat burn shoot töten umbringen schlagen tuer frapper matar golpear",
    "target": "you your yourself he she they him her them du dich dein ihr tu toi vous tú usted ustedes",
    "negation": "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    "speech": "said says called wrote claimed quoted sagte nannte schrieb dit appelé dijo llamó",
    "modal": "will gonna shall should must werde wirst soll vais veux voy debería",
}
_SYMBOL = {"threat": "H", "target": "Y", "negation": "N", "speech": "R", "modal": "W"}
_WORDS = {word: _SYMBOL[kind] for kind, words in CLASSES.items() for word in words.split()}

#: Transducers in the order of their composition. ``.`` ends a clause and is never crossed.
#: I insult, n negated insult, r reported insult, A insult aimed at someone, T threat.
TRANSDUCERS = [
    ("negation", re.compile(r"(N[oY]{0,2})I"), r"\1n"),
    ("reported speech", re.compile(r"(R[oY]{0,3})I"), r"\1r"),
    ("target", re.compile(r"(Y[oW]{0,3})I"), r"\1A"),
    ("threat", re.compile(r"(W[o]{0,2})H(?=[o]{0,2}Y)"), r"\1T"),
]
#: How likely a document is toxic whose strongest match is this one, before any labels are seen.
PRIOR = {"A": 0.97, "T": 0.9, "I": 0.9, "r": 0.35, "n": 0.15}
#: Documents that a prior counts as, against those seen.
PRIOR_WEIGHT = 4
#: Most labelled documents that the grammar is fitted on, taken in the order of a hash of their ids.
FITTED_DOCUMENTS = 20_000
#: A word is learned as an insult when it stands in this many toxic texts and in nearly no others.
LEAST_TEXTS, LEAST_SHARE = 4, 0.9
STEM_LENGTHS = (4, 5)
#: Words whose symbol one task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 100_000

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")


class Grammar:
    """Insult words and stems with the learned weight of each kind of match. Scores whole texts."""

    def __init__(self, words: set[str], stems: set[str], weights: dict[str, float] | None = None):
        self.words, self.stems, self.weights = words, stems, weights or dict(PRIOR)

    def symbol(self, word: str) -> str:
        if word in self.words or any(word[:size] in self.stems for size in STEM_LENGTHS if len(word) > size):
            return "I"
        return _WORDS.get(word) or ("." if len(word) == 1 and not word.isalpha() else "o")

    def matches(self, text: str, known: dict[str, str]) -> str:
        """The symbols of ``PRIOR`` that the composed transducers leave of a text, in order."""
        written = []
        for word in _TOKEN.findall(text.lower()):
            symbol = known.get(word)
            if symbol is None:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                symbol = known[word] = self.symbol(word)
            written.append(symbol)
        symbols = "".join(written)
        if "I" not in symbols and "H" not in symbols:
            return ""
        for _, pattern, rewritten in TRANSDUCERS:
            symbols = pattern.sub(rewritten, symbols)
        return "".join(symbol for symbol in symbols if symbol in PRIOR)

    def score(self, matches: str) -> float:
        """The chance that a text with these matches is toxic. Its strongest clause decides, so weak ones do not add up."""
        return max((self.weights[symbol] for symbol in matches), default=0.0)


def toxicity(grammar: Grammar) -> Callable[[str], Column]:
    """A column function from a text to ``matches`` (what was found, in the symbols of ``PRIOR``) and ``score``."""
    known: dict[str, str] = {}

    @F.arrow_udf("matches string, score double")
    def score(texts: pa.Array) -> pa.Array:
        found = [grammar.matches(text, known) for _, part in text_slices(texts) for text in part]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(map(grammar.score, found), pa.float64())],
                                          ["matches", "score"])

    return score


def match_counts(texts: DataFrame, grammar: Grammar) -> DataFrame:
    """``symbol, texts, toxic``: how many of the labelled ``texts`` have each match as their strongest, null for none.

    Rows without a match stay in. A filter on ``symbol`` would be moved before the grouping, where every text is
    scored for it a second time, in a second Python process for each running task.
    """
    strongest = F.coalesce(*[F.when(F.contains("matches", F.lit(symbol)), F.lit(symbol)) for symbol in PRIOR])
    return (texts.select("toxic", toxicity(grammar)("text")["matches"].alias("matches")).groupBy(strongest.alias("symbol"))
            .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")))


def fit_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn insults and match weights from ``labels`` (``doc_id, toxic``) on at most ``FITTED_DOCUMENTS`` texts.

    Words come first; stems are learned only from words that were not, so a
    stem stands for a family of words and not for one of them. Copies of a text
    count once. Without labels the grammar knows no insults and matches threats.
    """
    chosen = (labels.filter("toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_DOCUMENTS))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .filter("text IS NOT NULL").withColumn("key", F.xxhash64("text")))
    words = texts.select("key", "toxic", F.explode(F.array_distinct(F.expr(
        r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word")).distinct()

    def telling(terms: DataFrame, least_words: int) -> set[str]:
        counted = (terms.groupBy("term").agg(
            F.count_distinct("key").alias("texts"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("key"))).alias("toxic"),
            F.count_distinct("word").alias("words")))
        return {row.term for row in counted.filter(
            (F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("texts"))
            & (F.col("words") >= least_words)).select("term").collect()}

    whole = telling(words.withColumn("term", F.col("word")), 1)
    left = words.filter(~F.col("word").isin(list(whole))) if whole else words
    stems = telling(left.filter(F.length("word") > min(STEM_LENGTHS)).withColumn("term", F.explode(F.array(
        *[F.substring("word", 1, size) for size in STEM_LENGTHS]))), LEAST_TEXTS)
    grammar = Grammar(whole, stems)

    for row in match_counts(texts, grammar).collect():
        if row.symbol:
            grammar.weights[row.symbol] = ((row.toxic + PRIOR_WEIGHT * PRIOR[row.symbol]) / (row.texts + PRIOR_WEIGHT))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, matches, score`` for every row; a null or empty text has no matches and scores 0.

    Texts are read whole. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", toxicity(grammar)("text").alias("found")).select("doc_id", "found.matches", "found.score")
