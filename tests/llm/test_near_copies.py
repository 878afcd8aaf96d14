"""Many near copies of one page: links stay in proportion to the copies."""

import random

from tablecairn.llm import near_duplicates
from tablecairn.llm.near_duplicates import hub_links, near_duplicate_groups
from tablecairn.session import run_folder, stored


def test_copies_of_a_newer_version_do_not_all_meet(spark):
    #: Made-up page in an old version, 85 % alike to the newer one, of which every copy changes one word.
    page = [f"w{n}" for n in range(500)]
    newer = page[:462] + [f"new{n}" for n in range(38)]
    copies = [" ".join(newer[:n % 400] + [f"own{n}"] + newer[n % 400:]) for n in range(800)]
    docs = spark.createDataFrame([(0, " ".join(page)), *enumerate(copies, 1)], "doc_id bigint, text string").repartition(4)
    folder = run_folder(spark, "test_copies")
    pairs = docs.filter("doc_id > 0").selectExpr("0L AS hub", "doc_id AS doc")
    links = hub_links(pairs, docs, 3, 90, lambda frame, name: stored(frame, f"{folder}/{name}")).collect()
    assert 799 <= len(links) < 8000 and all(0 not in link for link in links)
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, words=3, percent=90).collect()}
    assert groups == {0: 0} | dict.fromkeys(range(1, 801), 1)


def test_copies_with_edits_of_their_own_are_compared_once(spark):
    #: Made-up page of which every copy, the one that all are compared with too, changes eight words in places of its own.
    def copy(n: int) -> str:
        words = [f"w{at}" for at in range(150)]
        for edit in range(8):
            words[(17 * edit + 7 * n) % 150] = f"own{n}x{edit}"
        return " ".join(words)

    docs = spark.createDataFrame([(n, copy(n)) for n in range(300)], "doc_id bigint, text string").repartition(4)
    folder, rows = run_folder(spark, "test_copies"), {}

    def count(frame, name):
        written = stored(frame, f"{folder}/{name}")
        rows[name] = written.count()
        return written

    pairs = docs.filter("doc_id > 0").selectExpr("0L AS hub", "doc_id AS doc")
    assert hub_links(pairs, docs, 5, 80, count).isEmpty()
    assert sum(n for name, n in rows.items() if name.startswith("compared")) == 299


def test_copies_that_are_hardly_similar_meet_one_hub_only(spark):
    #: Made-up page of which every copy changes words in places that many others change too. Every tenth copy has a twin with one more edit.
    draw = random.Random(3)

    def copy() -> list[str]:
        words = [f"w{at}" for at in range(400)]
        for at in draw.sample(range(390), 22):
            words[at] = draw.choice(["red", "green", "blue"])
        return words

    copies = [copy() for _ in range(400)]
    copies += [[*words[:395], "twin", *words[396:]] for words in copies[::10]]
    docs = spark.createDataFrame([(0, " ".join(f"w{at}" for at in range(400))), *[(n, " ".join(words)) for n, words in enumerate(copies, 1)]],
                                 "doc_id bigint, text string").repartition(4)
    folder, rows = run_folder(spark, "test_copies"), {}

    def count(frame, name):
        written = stored(frame, f"{folder}/{name}")
        rows[name] = written.count()
        return written

    pairs = docs.filter("doc_id > 0").selectExpr("0L AS hub", "doc_id AS doc")
    links = {tuple(sorted(link)) for link in hub_links(pairs, docs, 5, 80, count).collect()}
    assert links == {(1 + 10 * n, 401 + n) for n in range(40)}
    assert sum(n for name, n in rows.items() if name.startswith(("compared", "pairs"))) == 440


def test_parts_of_a_large_family_all_meet(spark, monkeypatch):
    #: Made-up copies in a chain: each is similar to the next one only, and all are far from the page that they are compared with.
    monkeypatch.setattr(near_duplicates, "_PART_DOCS", 7)
    monkeypatch.setattr(near_duplicates, "_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "_COLUMNS", 5)
    docs = spark.createDataFrame([(n, " ".join(f"w{at}" for at in range(10 * n, 10 * n + 100))) for n in range(60)],
                                 "doc_id bigint, text string")
    folder = run_folder(spark, "test_copies")
    pairs = docs.filter("doc_id < 59").selectExpr("59L AS hub", "doc_id AS doc")
    links = hub_links(pairs, docs, 3, 80, lambda frame, name: stored(frame, f"{folder}/{name}")).collect()
    assert {tuple(sorted(link)) for link in links} == {(n, n + 1) for n in range(59)}
