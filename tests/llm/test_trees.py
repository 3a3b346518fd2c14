"""Merkle manifest, prefix trie and suffix tree against plain versions. All rows here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlens.llm import merkle, prefix_trie, suffix_tree

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="corpus-", dir="/tmp") + "/out"


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of ``leaves`` and the siblings of each on its way there."""
    proofs = [[] for _ in leaves]
    nodes = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), merkle.FANOUT):
            run = nodes[first : first + merkle.FANOUT]
            digests = [digest for digest, _ in run]
            for at, (_, members) in enumerate(run):
                for k in members:
                    proofs[k].append(("".join(digests[:at]), "".join(digests[at + 1 :])))
            above.append((_h("".join(digests)), [k for _, members in run for k in members]))
        nodes = above
    return nodes[0][0], proofs


def test_manifest_equals_a_plain_tree(spark):
    """Groups of one row, of just over one and two levels, and without a name; repeated rows; clashing column names."""
    sizes = {"one": 1, "nine": 9, "Ünicode": 65, None: 20}
    rows = [(k, group, f"text {k}", k % 3) for group, n in sizes.items() for k in range(n)] + [(3, "nine", "text 3", 0), (None, "nine", None, None)]
    table = spark.createDataFrame(rows, "id long, part string, rank string, row int").repartition(5)
    leaves = table.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("part"), F.col("rank")))
    got = merkle.manifest(leaves, "part", "id", _folder()).withColumn("back", merkle.folded(F.col("leaf"), F.col("proof")))
    got = got.withColumn("spoiled", merkle.folded(F.lit("0" * 64), F.col("proof"))).withColumn("digest", merkle.proof_digest(F.col("proof"))).collect()

    def leaf(row):
        return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = _tree([leaf(r) for r in groups[name]])
    root, upper = _tree([trees[name][0] for name in names])
    want = Counter()
    for name, above in zip(names, upper):
        for row, proof in zip(groups[name], trees[name][1]):
            want[(*row, leaf(row), trees[name][0], root, _h("".join(a + b for a, b in proof + above)))] += 1
    assert Counter((r.id, r.part, r["rank"], r.row, r.leaf, r.subroot, r.root, r.digest) for r in got) == want
    assert all(r.back == r.root != r.spoiled for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(1, "a", _h("x"))], "id long, part string, leaf string")
    (row,) = merkle.manifest(leaves, "part", "id", _folder()).collect()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.manifest(leaves.where("id = 2"), "part", "id", _folder()).collect() == []


def _trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members.setdefault(tuple(convs[conv][:depth]), []).append(conv)
    found = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        found.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children, sum(n not in inner for n in below), saved, _h(ends)))
    return found


@pytest.mark.parametrize("longest", [1, 2, 5, 40])
def test_trie_equals_a_plain_one(spark, longest, monkeypatch):
    """Copies, shared beginnings, one long conversation, one without turns, nulls, repeated rows."""
    monkeypatch.setattr(prefix_trie, "STRETCH_BITS", 2)
    monkeypatch.setattr(prefix_trie, "IDS_IN_TEXT", 3)
    some = random.Random(longest)
    convs = {c: [("u", some.choice(["a", "bé", ""])) for _ in range(some.randint(1, min(longest, 5)))] for c in range(-2, 28)}
    convs |= {c: [("u", "a")] for c in range(40, 52)} | {30: [("u", "a")] * longest, 31: []}
    rows = [(c, k, *turn, "x") for c, turns in convs.items() for k, turn in enumerate(turns)]
    rows = [(c, None if k == 0 else k, None if c == 3 else role, None if text == "" else text, x) for c, k, role, text, x in rows]
    rows += [(None, 1, "u", "left out", "x"), (12, 99, "u", "twice", "x"), (12, 99, "u", "twice", "x")]
    convs[12] += [("u", "twice")] * 2
    convs[3] = [("", text) for _, text in convs[3]]
    some.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at string")
    ids = spark.createDataFrame([(31,), (30,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, _folder(), ids).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _trie(convs)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(none, _folder()).collect() == []
    (root,) = prefix_trie.prefix_trie(none, _folder(), spark.range(7, 9).withColumnRenamed("id", "conv_id")).collect()
    assert tuple(root) == (7, 0, None, 2, 0, 1, 0, _h("7,8"))


def _prose(n: int, some: random.Random) -> str:
    """Words that depend on the two before them."""
    text = ["the"]
    while len(text) < n:
        text.append(some.choice({"the": ["cat", "dog"], "cat": ["sat", "ran"], "dog": ["ran"], "sat": ["on"], "on": ["the"]}.get(text[-1], ["home", "the"])))
        if some.random() < 0.02:
            text[-1] = f"rare{some.randint(0, 400)}"
    return " ".join(text)


def test_suffix_tree_scores(spark):
    """Base scores equal a count by hand; the model explains unseen text better, shuffled text worse."""
    some = random.Random(5)
    train = [_prose(200, some) for _ in range(200)]
    fresh = [_prose(200, some) for _ in range(20)]
    mixed = [" ".join(some.sample(t.split(" "), 200)) for t in fresh]
    model = suffix_tree.fit(spark.createDataFrame([(t,) for t in [*train, None]], "text string").repartition(3), _folder())
    odd = [None, "", " \t\r\n", "The CAT\x0bsat", "ünseen \x00 words", "the " * 30_000]
    rows = [(k, t, "x") for k, t in enumerate([*fresh, *mixed, *odd])] + [(0, fresh[0], "x"), (None, "the cat", None)]
    got = suffix_tree.score(spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(4), model).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]

    seen = Counter(w for t in [*train, None] for w in tokens(t))
    total, texts = sum(seen.values()), {r[0]: r[1] for r in rows}
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert r.score < 0
    by_id = {r.doc_id: r for r in got}
    assert sum(by_id[k].score - by_id[k].base_score for k in range(20)) > 20 * 200 * 0.2
    assert all(by_id[k].score > by_id[k + 20].score for k in range(20))


def test_suffix_tree_keeps_rare_followers(spark, monkeypatch):
    """Scores are the same whether every task holds the whole tree, a part of it or nothing."""
    some = random.Random(6)
    texts = spark.createDataFrame([(k, _prose(100, some)) for k in range(200)] + [(7, "the cat"), (None, None)], "doc_id long, text string").repartition(3)

    def scores():
        found = suffix_tree.score(texts, suffix_tree.fit(texts, _folder())).collect()
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)

    whole = scores()
    for share, bits in ((100, 27), (1, 27), (1, 10)):
        monkeypatch.setattr(suffix_tree, "GRAM_SHARE", share)
        monkeypatch.setattr(suffix_tree, "FILTER_BITS", bits)
        assert [pytest.approx(row) for row in scores()] == whole


def test_suffix_tree_without_text(spark):
    with pytest.raises(ValueError, match="no text"):
        suffix_tree.fit(spark.createDataFrame([], "text string"), _folder())
