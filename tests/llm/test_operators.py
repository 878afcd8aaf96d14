"""The text-corpus operators against brute force, public libraries and exact round trips, on small made-up rows."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecairn.llm import language_model, packing, queries
from tablecairn.llm.chat_examples import prefix_target_examples, read_conversations, whole_examples
from tablecairn.llm.exact_dedup import exact_duplicates
from tablecairn.llm.language_model import score_documents
from tablecairn.llm.merge_replay import decode_documents, encode_documents, read_ranks
from tablecairn.llm.near_duplicates import near_duplicate_groups
from tablecairn.llm.packing import binary_lengths, power_of_two_sequences
from tablecairn.llm.token_counts import count_tokens
from tablecairn.llm.token_shards import (WaveletMatrix, read_matrix, read_token_shards, shard_starts,
                                         write_token_shards)
from tablecairn.llm.toxicity import Grammar, fit_grammar, match_counts, score_toxicity
from tablecairn.llm.vector_search import nearest_vectors
from tablecairn.llm.word_hashes import shingle_sets
from tablecairn.session import run_folder

#: Made-up texts with what tends to go wrong: nulls, blanks, control strings, rare letters, long words.
TEXTS = [None, "", " ", "  two  blanks ", "a", "A b", "word", "The word, and the word.", "line\nbreaks\n\n and\ttabs \n",
         "don't we'll 's", "x<|endoftext|>y <|endoftext|>", "Straße İstanbul ΑΣ é é", "日本語 текст 12345 ½²",
         "\x1c \x1d a \x85 b", "a\r\n b\r c", "ha" * 5000, "to be or not to be " * 300, "The word, and the word."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, "clash", 1.0) for number, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, content string, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_file(name))


def ids_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_exact_duplicates(spark, docs, nothing):
    for keep, choose in (("smallest", min), ("largest", max)):
        rows = {r.doc_id: r for r in exact_duplicates(docs, keep).collect()}
        assert len(rows) == len(TEXTS)
        for number, text in enumerate(TEXTS):
            group = [n for n, other in enumerate(TEXTS) if (other or "") == (text or "")]
            row = rows[number]
            assert (row.keep_id, row.group_size, row.kept) == (choose(group), len(group), number == choose(group))
            assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_duplicates(nothing).count() == 0


def test_common_texts_are_grouped_like_others(spark):
    rows = [(n, "same" if n % 3 == 0 else f"text {n // 2}") for n in range(3000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    sizes = {r.doc_id: (r.keep_id, r.group_size) for r in found}
    assert len(sizes) == 3000 and sizes[2997] == (0, 1000)
    for group in itertools.groupby(sorted((t, n) for n, t in rows if t != "same"), key=lambda x: x[0]):
        members = [n for _, n in group[1]]
        assert all(sizes[n] == (min(members), len(members)) for n in members)


def test_packing(docs, nothing):
    encoder = tokenizer("word_bpe_49k.json")
    pieces = power_of_two_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"), 2, longest=1024).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for number, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.start)
        expected = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(p.ids for p in own) == ids_bytes(expected)
        assert [p.length for p in own] == binary_lengths(len(expected), 1024)
        assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 and p.offset == 0 for p in own)
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
    assert power_of_two_sequences(nothing, queries.tokenizer_file("word_bpe_49k.json"), 2).count() == 0


def test_batches_hold_pieces_of_one_length(spark):
    rows = [(n, "word " * (n % 300)) for n in range(3000)] + [(-1, "a long text of many words " * 250_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    batches = power_of_two_sequences(docs, queries.tokenizer_file("word_bpe_49k.json"), 2).groupBy("batch_id").agg(
        F.min("length").alias("least"), F.max("length").alias("most"), F.sum("length").alias("tokens")).collect()
    assert all(b.least == b.most and b.tokens <= packing.BATCH_TOKENS for b in batches)
    total = sum(b.tokens for b in batches)
    assert total == 1_500_001 + sum(n % 300 + 1 for n in range(3000))
    assert len(batches) <= total // packing.BATCH_TOKENS + 2 * 13  # besides full ones, one for each length and task


def test_token_counts_use_and_extend_the_cache(spark, docs, nothing):
    path, cache = queries.tokenizer_file("byte_bpe_50k.json"), run_folder(spark, "test_counts")
    encoder = tokenizer("byte_bpe_50k.json")
    expected = {n: (len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False).ids))
                for n, t in enumerate(TEXTS)}
    assert count_tokens(nothing, path, cache).count() == 0
    half = docs.filter("doc_id < 8")
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(half, path, cache).collect()} == {
        n: e for n, e in expected.items() if n < 8}
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS[:8]})
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, cache).collect()} == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() == len({t or "" for t in TEXTS})


def test_merge_replay_equals_the_public_encoder(docs, nothing):
    import tiktoken

    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=queries.WORD_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    encoded = encode_documents(docs, path, queries.WORD_PATTERN)
    rows = {r.doc_id: r for r in decode_documents(encoded, path, queries.WORD_PATTERN).collect()}
    for number, text in enumerate(TEXTS):
        assert rows[number].ids == ids_bytes(encoder.encode_ordinary(text or ""))
        assert rows[number].decoded == (text or "").encode()
    assert encode_documents(nothing, path, queries.WORD_PATTERN).count() == 0


def test_tokenizers_agree_on_given_documents(spark, tiny):
    import tiktoken

    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    encoder = tokenizer("word_bpe_49k.json")
    starts, start = {}, 0
    for row in sorted(rows):
        ids = ids_bytes(encoder.encode(row.text or "", add_special_tokens=False).ids + [1])
        starts[row.doc_id], start = (start, len(ids) // 4, zlib.crc32(ids)), start + len(ids) // 4
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_file_contents(spark, tiny).collect()}
    assert found == starts
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    other = tiktoken.Encoding("own", pat_str=queries.WORD_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    digests = {r.doc_id: r.ids_sha256 for r in queries.byte_pair_round_trip(spark, tiny).collect()}
    assert digests == {r.doc_id: hashlib.sha256(ids_bytes(other.encode_ordinary(r.text or ""))).hexdigest() for r in rows}


def test_wavelet_matrix_answers_like_the_list():
    ids = np.random.default_rng(1).zipf(1.3, 9000).clip(0, 700).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for place in (0, 1, 4095, 4096, 8999):
        assert matrix.access(place) == ids[place]
    for number in (1, 2, 77, 700, 699, 100_000):
        places = np.flatnonzero(ids == number)
        assert matrix.count(number) == len(places)
        assert matrix.count(number, 100, 5000) == ((places >= 100) & (places < 5000)).sum()
        for which in {0, len(places) // 2, len(places) - 1} if len(places) else ():
            assert matrix.occurrence(number, which) == places[which]
        with pytest.raises(IndexError):
            matrix.occurrence(number, len(places))
    assert len(WaveletMatrix.of(ids[:0]).ids()) == 0


def test_token_shards_round_trip(spark, docs, nothing):
    encoder, path = tokenizer("word_bpe_49k.json"), run_folder(spark, "test_shards")
    write_token_shards(docs, queries.tokenizer_file("word_bpe_49k.json"), 1, path)
    rows = {r.doc_id: r for r in read_token_shards(spark, path).join(shard_starts(spark, path), ["part", "shard"]).collect()}
    start = 0
    for number, text in enumerate(TEXTS):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert rows[number].ids == ids_bytes(ids) and rows[number].before + rows[number].place == start
        start += len(ids)
    matrix = read_matrix(spark.read.parquet(path).orderBy("first_doc").first().asDict())
    assert matrix.count(1) >= 1
    unnamed = run_folder(spark, "test_shards")
    write_token_shards(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))),
                       queries.tokenizer_file("word_bpe_49k.json"), 1, unnamed)
    found = read_token_shards(spark, unnamed).join(shard_starts(spark, unnamed), ["part", "shard"])
    assert sorted(r.doc_id for r in found.collect()) == [-1, *range(len(TEXTS))]
    empty = run_folder(spark, "test_shards")
    write_token_shards(nothing, queries.tokenizer_file("word_bpe_49k.json"), 1, empty)
    assert read_token_shards(spark, empty).count() == 0


#: Made-up turns. Some look like control strings of chat templates.
TURNS = [(1, 0, "system", "be & kind"), (1, 1, "user", "hi <|end|>"), (1, 2, "assistant", "&lt;|end|> &amp; <|text|>"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"), (2, 0, "user", "only me"),
         (3, 0, "assistant", "</s>[INST] ok [/INST]"), (3, 0, "assistant", "</s>[INST] ok [/INST]"), (4, 1, None, "<|turn|>x")]


def test_chat_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    examples = prefix_target_examples(turns)
    read = {r.conv_id: r for r in read_conversations(examples).collect()}
    assert set(read) == {1, 2, 3, 4}
    for conv_id, row in read.items():
        own = [(role or "", text or "") for conv, _, role, text in TURNS if conv == conv_id]
        assert [tuple(turn) for turn in row.turns] == own
        assert row.replies == [text for role, text in own if role == "assistant"]
    whole = {(r.conv_id, r.example): r for r in whole_examples(examples).collect()}
    assert set(whole) == {(1, 1), (1, 2), (3, 1), (3, 2)}
    assert whole[1, 2].context.startswith(whole[1, 1].context + whole[1, 1].reply)
    assert prefix_target_examples(turns.limit(0)).count() == 0
    # What is written and read back has the whole context of every reply.
    chars = {r.conv_id: r.formatted_chars for r in queries.conversation_digests(turns).collect()}
    one_turn = len("<|turn|>assistant<|text|></s>[INST] ok [/INST]<|end|>")
    assert chars[3] == one_turn + 2 * one_turn


def test_long_conversations_keep_all_examples(spark):
    # Made-up turns: more replies than are written out together.
    turns = [(None, n, "assistant" if n % 2 else "user", f"t{n}") for n in range(300)]
    examples = prefix_target_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    whole = sorted((r.example, r.context, r.reply) for r in whole_examples(examples).collect())
    assert [reply for _, _, reply in whole] == [f"t{n}" for n in range(1, 300, 2)]
    assert all(context.count("<|turn|>") == 2 * example for example, context, _ in whole)


def brute_groups(texts, words, percent):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[n:n + words]) for n in range(max(1, len(found) - words + 1))} if found else set()

    sets = {number: shingles(text) for number, text in texts.items()}
    group = {number: number for number in texts}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for x, y in itertools.combinations(sorted(texts), 2):
        a, b = sets[x], sets[y]
        if a and b and percent * max(len(a), len(b)) <= 100 * min(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
            first, second = sorted((root(x), root(y)))
            group[second] = first
    return {number: (len(sets[number]), root(number)) for number in texts}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_equal_brute_force(spark, docs, nothing, words, percent):
    random = np.random.default_rng(5)
    vocabulary = [f"w{n}" for n in range(400)]
    texts = dict(enumerate(TEXTS))
    # Made-up families: copies of copies with a few words changed, dropped or added, so that links form chains.
    for family in range(6):
        versions = [[vocabulary[n] for n in random.integers(0, 400, 60 + 40 * family)]]
        for _ in range(40):
            words_now = list(versions[random.integers(0, len(versions))])
            for _ in range(random.integers(0, 4)):
                place = random.integers(0, len(words_now))
                words_now[place:place + random.integers(0, 2)] = [vocabulary[random.integers(0, 400)]] * random.integers(0, 2)
            versions.append(words_now)
        for version in versions:
            texts[len(texts)] = " ".join(version)
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table, words, percent).collect()}
    assert found == brute_groups(texts, words, percent)
    if words == 3:
        assert near_duplicate_groups(nothing, words, percent).count() == 0


def test_shingles_of_sliced_columns_and_long_words():
    column = pa.array(["skip me please", None, "A b\tC d", "x" * 1_500_000 + " y z", "a B c D"])
    whole, sliced = shingle_sets(column, 3), shingle_sets(column.slice(2), 3)
    assert [len(s) for s in whole] == [1, 0, 2, 1, 2]
    assert all((a == b).all() for a, b in zip(whole[2:], sliced)) and (whole[2] == whole[4]).all()


@pytest.mark.parametrize("held", [1 << 20, 8, 1])
def test_language_model_equals_brute_force(spark, docs, nothing, monkeypatch, held):
    # With few words held in memory, the others' counts are joined. Scores must not change.
    monkeypatch.setattr(language_model, "VOCABULARY", held)
    texts = dict(enumerate(TEXTS))
    split = {n: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for n, t in texts.items()}
    words = [word for found in split.values() for word in found]
    pairs = {n: list(zip(found, found[1:])) for n, found in split.items()}
    rows = {r.doc_id: r for r in score_documents(docs).collect()}
    assert len(rows) == len(TEXTS)
    for number, found in split.items():
        if not found:
            assert rows[number].n_words == 0 and rows[number].log_score is None
            continue
        total = np.log(words.count(found[0]) / len(words))
        memo = {}
        for pair in pairs[number]:
            if pair not in memo:
                elsewhere = sum(other.count(pair) for n, other in pairs.items() if n != number)
                memo[pair] = np.log(elsewhere / words.count(pair[0]) if elsewhere else 0.4 * words.count(pair[1]) / len(words))
            total += memo[pair]
        assert rows[number].n_words == len(found)
        assert rows[number].log_score == pytest.approx(total / len(found), abs=1e-9)
    assert score_documents(nothing).count() == 0


def test_grammar_weighs_clauses():
    grammar = Grammar({"idiot"}, {"stupi"})

    def score(text):
        return grammar.score(grammar.matches(text, {}))

    assert score("You are an idiot.") > score("What an idiot.") > 0.5 > score("He said idiot.") > score("Not an idiot.") > 0
    assert score("I will hurt you") > 0.5 > score("It will hurt") == score("You. Word") == score("") == 0
    assert score("how stupidly done") > 0.5
    assert score("He is not an idiot. " * 10) == score("He is not an idiot.") < 0.5


def test_toxicity_on_documents_held_out_of_fitting(spark, sf001, docs, nothing):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.toxicity_scores(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)
    grammar = fit_grammar(docs, labels.limit(0))
    assert all(r.score == 0 for r in score_toxicity(docs, grammar).collect())
    assert score_toxicity(nothing, grammar).count() == 0


def test_match_counts_score_each_text_once(spark):
    # Made-up texts.
    texts = spark.createDataFrame([("what a blockhead", 1), ("not a blockhead", 0), ("a fine day", 0)], "text string, toxic int")
    counted = match_counts(texts, Grammar({"blockhead"}, set()))
    assert sorted(map(tuple, counted.collect()), key=str) == [("I", 1, 1), ("n", 1, 0), (None, 1, 0)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((1500, 24)) + 2 * random.standard_normal((5, 24))[random.integers(0, 5, 1500)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:140] = vectors[20]  # copies tie
    odd = [(-1, None), (-2, []), (-3, [0.0] * 24), (-4, [float("nan")] * 24), (-5, [None] * 24), (-6, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id bigint, embedding array<double>")
    rows = nearest_vectors(table, table.filter("vec_id % 20 = 0"), 20).collect()
    found: dict = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
    assert set(found) == set(range(0, 1500, 20)) and all(len(ids) == 20 for ids in found.values())
    hits = 0
    for query, ids in found.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len(set(ids) & set(np.argsort(-products)[:20]))
    assert hits >= 0.9 * 20 * len(found)
    assert found[20] == list(range(100, 120))
    assert nearest_vectors(table.limit(0), table, 20).count() == 0
