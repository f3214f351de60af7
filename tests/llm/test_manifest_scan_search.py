"""The Merkle manifest, the licence scan and the ranked search against plain versions in Python.

All texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, licenses, merkle, search
from tests.llm.rows import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


@pytest.fixture(scope="module")
def odd(spark):
    texts = odd_texts()
    return documents(spark, [*texts, (None, "an orphan text"), (None, None), (3, texts[3]), (8, texts[8]), (9, "another text under a used id")]).cache()


# --- Merkle manifest ---

def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and per leaf the siblings and the place among them, level by level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            paths[leaf].append((run[:place % 3], run[place % 3 + 1:]))
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [1, 1], [4], [27, 1, 28], [100, 3, 9, 10, 2]])
def test_manifest_equals_plain_tree(spark, sizes):
    names = [None, "", "a", "é", "z"]
    rows = [(names[g], k if k else None, digest(f"{g} {k}"), digest(f"{g} {k}" + "!" * (k % 2))) for g, n in enumerate(sizes) for k in range(n)]
    table = spark.createDataFrame(rows[::-1], "group string, key bigint, leaf string, candidate string").withColumn("pos", F.lit("own"))
    groups = defaultdict(list)
    for group, _, leaf, candidate in rows:
        groups[group].append((leaf, candidate))
    trees = {g: plain_tree([leaf for leaf, _ in leaves]) for g, leaves in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = plain_tree([trees[g][0] for g in order])
    want = set()
    for group, leaves in groups.items():
        for (leaf, candidate), path in zip(leaves, trees[group][1]):
            whole, folded = path + upper[order.index(group)], candidate
            for left, right in whole:
                folded = digest(*left, folded, *right)
            want.add((group, leaf, candidate, trees[group][0], root, "".join(s for a, b in whole for s in a + b), folded))
    for levels in (2, 8):
        got = merkle.prove(table, levels).select("group", "leaf", "candidate", "subroot", "root", F.array_join("proof", ""), "folded_root").collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    schema = "group string, key bigint, leaf string, candidate string"
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
    twin = ("a", 1, digest("x"), digest("x"))
    got = merkle.prove(spark.createDataFrame([twin, twin], schema)).collect()
    assert [r["root"] for r in got] == [digest(twin[2], twin[2])] * 2 and all(r["folded_root"] == r["root"] for r in got)


def test_row_digest_tells_null_from_text(spark):
    got = spark.createDataFrame([(None, "é"), ("-", None)], "a string, b string").select(merkle.row_digest("a", "b")).collect()
    assert [r[0] for r in got] == [digest("-", "2:é"), digest("1:-", "-")]


# --- licences ---

STATED = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def stated(text):
    w = words(text)
    return sorted((i, label) for phrase, label in STATED.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split())


LICENSED = [
    "Released under the MIT License. MIT license, mit\nLICENSE!", "GNU General Public License, version 3.", "cc by-nc 4.0",
    "the gnu general general public license", "Apache license" + " word" * 5000 + " apache", "license mit", "cc  BY cc by cc", "cc", "a mit_license",
]


def test_license_statements(spark, odd):
    docs = documents(spark, LICENSED, 1000).unionByName(odd)
    got = licenses.scan(docs)
    assert got.columns == [*docs.columns, "n_words", "licenses"]
    names = {t.name for t in licenses.STATEMENTS}
    for row in got.collect():
        assert row["n_words"] == len(words(row["text"]))
        assert sorted((f["start"], f["label"]) for f in row["licenses"] if f["template"] in names) == stated(row["text"])
    assert licenses.scan(docs.where("false")).count() == 0


def test_license_wordings_may_differ_but_for_the_key_phrase(spark):
    text = next(t.text for t in licenses.WORDINGS if t.name == "mit text")
    edited = text.replace("free of charge", "at no charge").upper()
    no_key = text.replace("without restriction", "with restriction")
    got = licenses.scan(documents(spark, ["intro " + text, edited, no_key, text[-160:], "cc by-nc"]))
    labels = {r["doc_id"]: {f["label"] for f in r["licenses"]} for r in got.collect()}
    assert labels == {0: {"mit"}, 1: {"mit"}, 2: set(), 3: set(), 4: {"cc-by", "cc-by-nc"}}


# --- search ---

def plain_ranking(docs, items, k=20):
    terms = [(i, Counter(words(t))) for i, t in docs]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    n, length = len(terms), sum(x[2] for x in terms)
    df = Counter(t for _, c, _ in terms for t in c)
    ranked = {}
    for item, text in items:
        scores = []
        for i, c, size in terms:
            m = 75 + 25 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in words(text) if t in c)
            if score > 0:
                scores.append((-score, i is not None, i, score))
        for rank, (_, _, i, score) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            ranked[item, rank] = (i, score)
    return ranked


def test_search_equals_plain_ranking(spark, odd, small_dir, monkeypatch):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    extra = [(1000, "the the river"), (1001, None), (1002, "!!"), (1003, " ".join(f"w{i}" for i in range(90)) + " the of stone"), (None, "état 12")]
    docs = odd.select("doc_id", "text").unionByName(stored)
    items = items.unionByName(spark.createDataFrame(extra, items.schema))
    want = plain_ranking([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    monkeypatch.setattr(search, "BLOCK_BYTES", 4000)
    for step in (1, 64):
        monkeypatch.setattr(search, "FIRST_STEP", step)
        got = search.rank_documents(docs.repartition(3), items.unionByName(items.limit(3)))
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        rows = got.collect()
        assert len(rows) == len(want) and {(r[0], r[1]): (r[2], r[3]) for r in rows} == want


def test_search_without_documents_or_queries(spark, odd):
    items = spark.createDataFrame([(1, "the river")], "item_id bigint, text string")
    assert search.rank_documents(odd.where("false"), items).count() == 0
    assert search.rank_documents(odd, items.where("false")).count() == 0


def test_jobs_over_stored_tables(spark, odd_dir):
    scanned = {r["doc_id"]: r for r in jobs.license_scan(spark, odd_dir).collect()}
    for doc_id, text in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        places, row = stated(text), scanned[doc_id]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(places), places[0][0] if places else None, places[-1][0] if places else None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places})) and 0 <= row["score"] <= 1
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
