"""Periodic runs, fingerprint groups and aligned vocabularies against direct searches, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tablecairn.llm import fingerprint_trees
from tablecairn.llm.fingerprint_trees import fingerprint_groups, fingerprint_links
from tablecairn.llm.periodic_runs import collapse_periodic_runs
from tablecairn.llm.queries import aligned_vocabularies, periodic_run_digests, tokenizer_file
from tablecairn.session import run_folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts with what tends to go wrong, besides copies and texts that repeat themselves.
ODD = [None, "", " \n", "a", "a  b", "▁ x", "x<|endoftext|>y </s>", "Straße 日本語 \x00 é\r\n b", "  x　 y",
       "tail \t", "ha " * 400, "ha ha " * 3, "Same text here", "same TEXT here", "one two " * 5000]


def periodic_texts(seed):
    source = random.Random(seed)
    for _ in range(60):
        words = []
        for _ in range(source.randint(0, 5)):
            unit = [f"w{source.randrange(source.choice([1, 2, 4, 90]))}" for _ in range(source.randint(1, source.choice([3, 12, 60])))]
            words += (unit * source.randint(1, 8))[:source.randint(1, 300)]
        yield " ".join(words)


def all_runs(words):
    """Every run ``(start, length, period)``, found by comparing all words of every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for place in range(len(words) - period + 1):
            if place + period < len(words) and words[place] == words[place + period]:
                start = place if start is None else start
            elif start is not None:
                if place + period - start >= max(24, 3 * period):
                    found.setdefault((start, place + period), period)
                start = None
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


@pytest.fixture(scope="module")
def texts():
    return [text for text in ODD if len(text or "") < 9000] + [*periodic_texts(1)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(number if number % 20 else None, text, "clash", 1, 2) for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, runs string, row int, block int").repartition(3)


def test_runs_are_those_that_comparing_all_words_finds(docs, texts):
    found = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in collapse_periodic_runs(docs).collect())
    expected = Counter()
    for number, text in enumerate(texts):
        words = WORDS.findall(text or "")
        runs = all_runs(words)
        repeats = {place for start, length, period in runs for place in range(start + period, start + length)}
        kept = " ".join(word for place, word in enumerate(words) if place not in repeats)
        expected[number if number % 20 else None, tuple(runs), kept] += 1
    assert found == expected and sum(len(runs) for _, runs, _ in found) > 50
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_longest_repetition_of_a_long_text(spark):
    rows = [(1, "start " + "one two " * 150_000 + "end"), (2, "x " * 24 + "y z " * 12), (3, None)]
    found = {r.doc_id: r for r in periodic_run_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1][1:6] == (1, 1, 300_000, 2, 150_000_000)
    assert found[1].collapsed_sha256 == hashlib.sha256(b"start one two end").hexdigest()
    assert found[2][1:6] == (2, 0, 24, 1, 24_000) and found[2].runs_sha256 == hashlib.sha256(b"0,24,1\n24,24,2\n").hexdigest()
    assert found[3][1:6] == (0, None, None, None, None) and found[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [words[n:n + 3] for n in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def groups(codes, radius=3):
    """The smallest place that each code reaches over pairs within the radius, comparing all pairs."""
    label = list(range(len(codes)))
    for one in range(len(codes)):
        for other in range(one):
            if (codes[one] ^ codes[other]).bit_count() <= radius and label[one] != label[other]:
                low, high = sorted((label[one], label[other]))
                label = [low if value == high else value for value in label]
    return label


def test_fingerprints_group_by_distance(spark, docs, texts):
    near = ["the quick brown fox jumps over the lazy dog while a grey cat sleeps " * 4 + end for end in ("", "now", "then", "x y")]
    texts = [*texts, *near]
    found = {r.doc_id: r for r in fingerprint_groups(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()}
    codes = [fingerprint(text) for text in texts]
    assert [found[n].fingerprint % 2 ** 64 for n in range(len(texts))] == codes
    assert [found[n].component_id for n in range(len(texts))] == groups(codes)
    unnamed = fingerprint_groups(docs).filter("doc_id IS NULL").collect()
    assert unnamed and all(row.component_id is None for row in unnamed)
    assert fingerprint_groups(docs.limit(0)).count() == 0


def test_crowded_shards_are_searched_by_several_trees(spark, monkeypatch):
    monkeypatch.setattr(fingerprint_trees, "_TREE_SIZE", 5)
    source = random.Random(3)
    centres = [source.getrandbits(64) for _ in range(12)]
    codes = list({source.choice(centres) ^ sum(1 << source.randrange(64) for _ in range(source.randint(0, 5))) & 2 ** 64 - 1
                  for _ in range(300)})
    frame = spark.createDataFrame([(int(np.uint64(code).view(np.int64)),) for code in codes], "fingerprint bigint")
    place = {code: number for number, code in enumerate(codes)}
    label = list(range(len(codes)))
    for link in fingerprint_links(frame).collect():
        low, high = sorted((label[place[link.a % 2 ** 64]], label[place[link.b % 2 ** 64]]))
        label = [low if value == high else value for value in label]
    assert label == groups(codes) and len(set(label)) > 12


def test_aligned_tokens_follow_from_their_bytes(spark, texts):
    folder = run_folder(spark, "test_alignment")
    rows = [(n, text, "clash", 1) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, links string, block int").repartition(2).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in aligned_vocabularies(spark, folder).collect()}

    byte_level = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    linked, cut = {}, {}
    for number, text in enumerate(texts):
        line = (" " + (text or "")).encode()
        a = byte_level.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
        if not text or b"".join(spelled) != line:
            continue
        # A byte-level token has one character for each of its bytes.
        edges = [np.append(0, np.cumsum([len(token) for token in tokens])) for tokens in (a.tokens, spelled)]
        owner = [np.repeat(np.arange(len(e) - 1), np.diff(e)) for e in edges]
        linked[number] = [(a.ids[i], b[j]) for i, j in sorted(set(zip(*(o.tolist() for o in owner))))]
        shared = sorted(set(edges[0].tolist()) & set(edges[1].tolist()))
        cut[number] = [tuple(ids[np.searchsorted(e, low):np.searchsorted(e, high)] for ids, e in zip((a.ids, b), edges))
                       for low, high in zip(shared, shared[1:])]
    counts = Counter(link for links in linked.values() for link in links)
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    for number in range(len(texts)):
        links, parts = linked.get(number, []), cut.get(number, [])
        groups = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        assert found[number] == (
            sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(links),
            sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else ""), texts[number]
    assert len(linked) == len([text for text in texts if text]) - 1  # one text holds the character that stands for blanks
    spark.createDataFrame([], "doc_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/none/documents.parquet")
    assert aligned_vocabularies(spark, f"{folder}/none").count() == 0
