"""Fingerprints, the conversation trie and spelling variants against plain Python.

All texts, words and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cityflow.llm import fingerprints, prefix_trie, spelling


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(n))


# ---------------------------------------------------------------- fingerprints


@pytest.fixture(scope="module")
def printed(spark):
    texts = {i: sentence(i, 150) for i in range(300)}
    texts |= {300: None, 301: "", 302: " .,! ", 303: "word", 304: "WORD!", 305: "x" * 300_000, 306: sentence(7, 60_000)}
    texts[310] = texts[5] + " " + texts[9][:80]
    texts[311] = texts[5].upper() + "!"
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, fingerprint string, term long")
    return {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}


def test_equal_terms_give_equal_fingerprints(printed):
    assert printed[300] == printed[301] == printed[302] == ""
    assert printed[303] == printed[304] != ""
    assert printed[5] == printed[311]
    assert len({printed[i] for i in range(300)}) == 300
    assert max(len(p.split(".")) for p in printed.values()) <= 129


def test_likeness_sees_small_edits(spark, printed):
    pairs = {"same": (5, 5), "edited": (5, 310), "other": (5, 6), "empty": (300, 301), "one empty": (300, 5)}
    rows = spark.createDataFrame([(k, printed[a], printed[b]) for k, (a, b) in pairs.items()], "k string, a string, b string")
    near = {r.k: r.near for r in rows.select("k", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near["same"] == near["empty"] == 1 and near["one empty"] == 0
    assert near["edited"] > 0.5 > 0.3 > near["other"]


def test_lexicon_leaves_out_common_and_rare_terms(spark):
    rows = [(i, f"always some{i % 20} rare{i}") for i in range(1000)]
    lexicon = fingerprints.lexicon(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = spark.createDataFrame([("always",), ("some3",), ("rare5",)], "t string").withColumn("h", F.xxhash64("t"))
    inside = {r.t: r.inside for r in terms.select("t", fingerprints._in_lexicon(F.col("h"), lexicon).alias("inside")).collect()}
    assert inside == {"always": False, "some3": True, "rare5": False}


# ---------------------------------------------------------------- conversation trie

TURNS = "conv_id long, turn long, role string, text string, node string, words long"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """depth, conv_id, parent's conv_id, members, children, leaves and saved words of every node."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(m) - 1) * words
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n]) for n, m in members.items())


def found_nodes(trie) -> list[tuple]:
    columns = ["depth", "conv_id", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sorted(tuple(r) for r in trie.nodes.select(*columns).collect())


@pytest.mark.parametrize("paths_per_range", [3, 2000])
def test_trie_equals_a_direct_count(spark, monkeypatch, paths_per_range):
    monkeypatch.setattr(prefix_trie, "PATHS_PER_RANGE", paths_per_range)
    draw = random.Random(3)
    conversations = {c: [("user", draw.choice(["hi", "hello there you", "", "a b"])) for _ in range(draw.randrange(6))] for c in range(250)}
    conversations |= {c: [("user", "same first turn"), ("assistant", "same answer")] for c in range(300, 420)}
    conversations[999] = [("user", "deep"), ("assistant", "long " * 50_000)] * 150
    conversations[-4] = [("us", "er hi")]
    rows = [(c, t, r, x, "clash", 7) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS)
    trie = prefix_trie.build(turns, ids)
    assert found_nodes(trie) == expected_nodes(conversations)
    digests = {r.ends_sha256 for r in prefix_trie.member_digests(trie.ends).collect()}
    ends = defaultdict(list)
    for c, t in conversations.items():
        ends[tuple(t)].append(c)
    assert digests == {hashlib.sha256(",".join(map(str, sorted(m))).encode()).hexdigest() for m in ends.values()}


def test_trie_orders_turns_and_reads_null_as_empty(spark):
    rows = [(1, 2, "user", "b", "", 0), (1, None, None, None, "", 0), (1, 1, "user", "a", "", 0), (2, 0, "", "", "", 0), (2, 5, "user", "a", "", 0)]
    trie = prefix_trie.build(spark.createDataFrame(rows, TURNS))
    assert found_nodes(trie) == expected_nodes({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a")]})


def test_trie_of_nothing(spark):
    trie = prefix_trie.build(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == prefix_trie.member_digests(trie.ends).count() == 0


# ---------------------------------------------------------------- spelling variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("lookups", [4, 5000])
def test_near_words_equal_all_pairs(spark, monkeypatch, lookups):
    monkeypatch.setattr(spelling, "LOOKUPS", lookups)
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 9))) for _ in range(500)} | {"z" * 40, "z" * 41, "z" * 42, "y" + "z" * 40}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = sorted(tuple(r) for r in spelling.near_words(table).collect())
    assert found == sorted((a, b, len(b)) for a in words for b in words if one_edit_apart(a, b))


def test_variants_follow_the_commoner_spelling(spark):
    counts = {"harbour": 40, "harbor": 12, "harbo": 3, "harbr": 2, "bridge": 9, "bridgé": 5, "tower": 3, "power": 6, "mower": 6}
    text = " ".join(f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, "x", 0), (2, None, "x", 0), (3, "", "x", 0), (3, "12 ab", "x", 0)], "doc_id long, text string, word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(docs).collect()}
    assert got == {
        "harbour": (None, "harbour", 40, 1, None),
        "harbor": ("harbour", "harbour", 12, 2, 40),
        "harbo": ("harbor", "harbour", 3, 1, 12),
        "bridge": (None, "bridge", 9, 1, None),
        "bridgé": (None, "bridgé", 5, 1, None),
        "tower": ("mower", "mower", 3, 2, 6),
        "power": (None, "power", 6, 2, None),
        "mower": (None, "mower", 6, 2, None),
    }


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
