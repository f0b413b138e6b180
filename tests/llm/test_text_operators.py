"""Token, secret, passage, similarity and toxicity operators against brute force or held-out rows."""

from __future__ import annotations

import base64
import gzip
import os
import pathlib
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from urllib.parse import quote

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cityflow.llm import bloom, pieces, repeated_passages, secret_scan, shingles, similar_sets, token_counts, toxicity
from cityflow.session import shared_root

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
SCHEMA = "doc_id long, text string, node string, label string"


def made_up_words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


@needs_tokenizers
def test_piece_ids_equal_the_library_and_decode_back(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, library = pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  two  spaces ", "Line one.\nLine two\t\ttabs", "naïve café ☃ 日本語 \U0001f600", "a" * 3000, "<s> <0x0A> </s>", "def f(x):\n    return x ** 2\n", "\r\n\0x"]
    rows = pieces.encode_rows(frame(spark, texts).withColumn("ids", F.lit("clash")), model).withColumn("back", pieces.decode(F.col("ids"), model)).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "")


@needs_tokenizers
@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_counts_add_up_to_the_whole_text(spark, rule):
    ranks = token_counts.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    texts = [None, "", "one line", "two\nlines here", "\n\n\n", "café ☃\n\nnaïve\n", "  x\n   y  \n"]
    import tiktoken

    whole = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in frame(spark, texts).withColumn("lines", token_counts.count_by_line(F.col("text"), ranks, rule)).collect():
        text = r.text or ""
        assert sum(x.n_tokens for x in r.lines) == len(whole.encode_ordinary(text))
        assert [text[x.start : x.end] for x in r.lines] == re.findall(r"[^\n]*\n|[^\n]+$", text)


@needs_tokenizers
def test_very_long_runs_of_blanks_keep_their_tokens(spark):
    ranks = token_counts.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    import tiktoken

    whole, unit = (tiktoken.Encoding(p, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_counts.PATTERN, r"[\s\S]+"))
    for text in ("a" + " " * 20_000 + "b", " " * 15_000, "x\n" + "\n " * 9_000 + "\n1 " + "\t" * 12_000 + "!", "\u3000" * 11_000 + "c  d"):
        assert token_counts._encode(text, whole, unit) == whole.encode_ordinary(text)
    row = frame(spark, [" " * 1_000_000 + "a"]).select(token_counts.count_by_line(F.col("text"), ranks).alias("lines")).first()
    assert [(x.start, x.end) for x in row.lines] == [(0, 1_000_001)] and row.lines[0].n_tokens > 1


def test_tokens_over_a_border_follow_the_rule():
    ends, borders = np.array([2, 7, 9]), np.array([3, 9])  # the second token has one byte left of the border
    assert token_counts.attribute(ends, borders, "first").tolist() == [2, 1]
    assert token_counts.attribute(ends, borders, "last").tolist() == [1, 2]
    assert token_counts.attribute(ends, borders, "largest").tolist() == [1, 2]


def test_secrets_are_found_in_nested_encodings():
    # Every credential here is made up for the test.
    plain = 'password = "hunter2hunter2"'
    inner = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(zlib.compress(plain.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in plain)
    for hidden in (inner, packed, quote(plain, safe=""), escaped, quote(inner, safe=""), base64.b64encode(quote(inner, safe="").encode()).decode()):
        text = f"before {hidden} after"
        found = secret_scan.find_secrets(text)
        assert [f[0] for f in found] == ["assign"], hidden
        kind, start, end, layer = found[0]
        assert 7 <= start < end <= 7 + len(hidden) and layer >= 1
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == secret_scan.find_secrets("%25%2525 %zz \\u12") == []


def test_secrets_are_found_where_only_a_part_is_escaped():
    # Every credential here is made up for the test.
    value = "".join(f"\\u{ord(c):04x}" for c in "hunter2")
    for text in (f'"password": "{value}"', "api_key = %22abcdef123%22", '"\\u0070assword" : "hunter2"', "bad %FF byte, \\x00 and token: %61bcdef1"):
        assert [(f[0], f[3] > 0) for f in secret_scan.find_secrets(text)] == [("assign", True)], text
    text = f'"password": "{value}", "caf%C3%A9": 1'
    assert {text[f[1] : f[2]] for f in secret_scan.find_secrets(text)} == {f'password": "{value}'}


def test_secrets_are_found_behind_prefixes_and_among_other_bytes():
    # Every credential here is made up for the test.
    secret = b"password = hunter2hunter2"
    encode = lambda data: base64.b64encode(data).decode()
    hidden = [before + encode(secret) for before in ("https://host/", "id_", "ab/", "a-b_")]
    hidden += [encode(x + secret) for x in (b"\0", b"\xe9 ", b"\x1b[31m")] + [encode(secret.decode().encode(code)) for code in ("utf-16", "utf-16-be")]
    hidden += [encode(zlib.compress(b"\x1b[31m" + secret)), "path/" + encode(gzip.compress(secret)), quote(zlib.compress(secret)), quote(gzip.compress(secret))]
    for text in hidden:
        assert [(f[0], f[3]) for f in secret_scan.find_secrets(f"see {text} there")] == [("assign", 1)], text


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("end", ["\n", "\r\n  "])
def test_secrets_are_found_in_wrapped_base64(width, end):
    # Every credential here is made up for the test.
    wrap = lambda data: end.join(re.findall(f".{{1,{width}}}", base64.b64encode(data).decode()))
    secret = b"password = hunter2hunter2"
    for before in range(30, 60):  # the secret lies over a line end in most of them
        text = f"-----BEGIN CERTIFICATE-----{end}{wrap(b'.' * before + secret + b' ' * 70)}{end}-----END CERTIFICATE-----"
        start, last = (text.index(wrap(b"." * before)[:30]) + k + k // width * len(end) for k in (before * 4 // 3, (before + len(secret)) * 4 // 3))
        assert any(f[0] == "assign" and abs(f[1] - start) <= 2 and abs(f[2] - last) <= 2 + len(end) for f in secret_scan.find_secrets(text)), before
    noise = " ".join(made_up_words(8, 60)).encode()
    for prefix in ("", "data: "):
        text = prefix + wrap(zlib.compress(noise + b" " + secret)) + "\nThe end"
        assert [f[0] for f in secret_scan.find_secrets(text)] == ["assign"]


def test_secrets_are_found_anywhere_in_large_compressed_data():
    # Every credential here is made up for the test.
    secret = "password = hunter2hunter2"
    log = "a line of a log é\n" * 1_000_000
    for text in (secret + "\nxx" + log, "x" * 9 + log + secret):
        assert text.encode()[(1 << 24) - 1 : (1 << 24) + 1] == "é".encode()  # a round size ends within a character
        packed = base64.b64encode(zlib.compress(text.encode())).decode()
        assert secret_scan.find_secrets(packed) == [("assign", 0, len(packed), 1)]
    parts = [b"one line\n" * 9 + b"token: abc", b"def\n" + b"QUJD" * 16 + b"\n", b"QUJD" * 16 + b"\n", b"QUJD\nend"]
    assert list(secret_scan._whole_lines(iter(parts))) == [b"one line\n" * 9, b"".join(parts)[81:]]


def test_plain_secrets_follow_the_patterns(spark):
    # Every credential here is made up for the test.
    text = "x Token:abcdef, secret=token:abcdefg AKIA" + "Z" * 16 + " AKIAZZ " + "0a" * 12 + " api_key='abc' passwd = 'longer_value'"
    row = frame(spark, [text, None]).select("doc_id", secret_scan.secrets(F.col("text")).alias("s")).orderBy("doc_id").collect()
    got = [(s.kind, text[s.start : s.end]) for s in row[0].s if s.layer == 0]
    assert got == [("assign", "Token:abcdef"), ("access", "AKIA" + "Z" * 16), ("hex", "0a" * 12), ("assign", "passwd = 'longer_value")]
    assert row[1].s == []


def test_repeated_passages_are_found_whole(spark):
    passage = made_up_words(1, 60)
    fill = lambda seed, n: made_up_words(100 + seed, n)
    texts = [" ".join(fill(i, 80) + passage + fill(50 + i, 70)) for i in range(40)]
    texts += [" ".join(fill(200 + i, 300)) for i in range(10)] + [None, "", "short text"]
    texts += [" ".join(passage[:30] + fill(300, 100))]  # too short a part of it
    got = {r.doc_id: r for r in repeated_passages.find_passages(frame(spark, texts)).collect()}
    assert set(got) == set(range(40))
    assert all([tuple(p) for p in r.passages] == [(80, 140)] for r in got.values())
    assert repeated_passages.find_passages(frame(spark, texts).limit(0)).count() == 0


def test_passages_are_found_among_many_shorter_quotes(spark):
    r = random.Random(11)
    texts = []
    for p in range(8):  # two documents share 50 words, a hundred others quote fewer of them
        passage = made_up_words(3000 + p, 50)
        quotes = [passage, passage]
        for n in [r.randrange(40, 50) for _ in range(100)]:
            start = r.randrange(51 - n)
            quotes.append(passage[start : start + n])
        texts += [made_up_words(r.random(), 40) + q + made_up_words(r.random(), 40) for q in quotes]
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for k in range(len(t) - 49):
            holders[tuple(t[k : k + 50])].add(i)
    expected = {i for held in holders.values() if len(held) > 1 for i in held}
    got = {x.doc_id: [tuple(p) for p in x.passages] for x in repeated_passages.find_passages(frame(spark, [" ".join(t) for t in texts])).collect()}
    assert set(got) == expected and len(expected) >= 16
    assert all(got[102 * p + k] == [(40, 90)] for p in range(8) for k in (0, 1))


def brute_components(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def test_similar_documents_equal_all_pairs(spark):
    r = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "one two", "One two", "one two three four five", "one two three four"]
    for family in range(12):  # copies with a few words changed, around the threshold
        base = made_up_words(family, r.choice([7, 12, 40, 120]))
        for _ in range(r.choice([2, 5, 12])):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 16)):
                copy[r.randrange(len(copy))] = "changed" + str(r.randrange(9))
            texts.append(" ".join(copy))
    common = made_up_words(99, 40)
    texts += [" ".join(common + made_up_words(500 + i, 6 + i)) for i in range(12)]  # near the threshold through a shared passage
    docs = frame(spark, texts)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_sets.find_similar(docs).collect()}
    expected = brute_components(texts)
    assert [got[i] for i in range(len(texts))] == expected
    kept = similar_sets.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {c for _, c in expected}
    assert similar_sets.find_similar(docs.limit(0)).count() == 0


def test_links_into_groups_of_mixed_sizes_are_found(spark):
    texts = []
    for family in range(60):  # the first links with the second at exactly 75%, and not with the third
        core, more = made_up_words(1000 + family, 13), made_up_words(2000 + family, 4)
        texts += [" ".join(core + more[:1]), " ".join(more[1:3] + core), " ".join(more[3:] + more[1:3] + core)]
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_sets.find_similar(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts)


def test_least_overlap_holds_for_every_member_size(spark):
    rare = similar_sets._prefix
    sizes = [(x, least, most) for x in range(1, 60) for least in range(1, 80) for most in range(least, 80) if 4 * x >= 3 * least and 4 * most >= 3 * x]
    bound = similar_sets._least_overlap(F.col("x"), F.col("least"), F.col("most"))
    for r in spark.createDataFrame(sizes, "x long, least long, most long").withColumn("bound", bound).collect():
        linked = [(y, -(-3 * (r.x + y) // 7)) for y in range(r.least, r.most + 1) if 4 * r.x >= 3 * y and 4 * y >= 3 * r.x]
        assert r.bound == max(1, min(min(rare(r.x) - r.x, rare(y) - y) + both for y, both in linked)), r


def test_bloom_filter_never_misses(spark):
    numbers = spark.range(5000).select(F.xxhash64("id").alias("h"))
    twice = numbers.unionByName(numbers.limit(300))
    repeated = bloom.lookup(bloom.fill(twice, repeated=True), np.array([r.h for r in numbers.limit(300).collect()]))
    assert repeated.all()
    others = bloom.lookup(bloom.fill(numbers), np.arange(5000))
    assert others.mean() < 0.05


def test_toxicity_generalises_to_held_out_texts():
    # Texts and insults made up for the test.
    r = random.Random(3)
    words = made_up_words(7, 400)
    texts, labels = [], []
    for i in range(500):
        text = [r.choice(words) for _ in range(r.randrange(5, 150))]
        if i % 3 == 0:
            for _ in range(2):
                text.insert(r.randrange(len(text) + 1), r.choice(["blockhead", "nitwit", "numbskull"]))
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts[:400], labels[:400])
    scores = model.document_scores(texts[400:] + [None, ""])
    assert ((scores[:100] >= 0.5) == np.array(labels[400:])).mean() > 0.95
    assert (scores[100:] < 0.5).all()


def test_toxicity_without_labels_gives_a_constant(spark):
    docs = frame(spark, ["a", None])
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.score(F.col("text"), model)).collect()] == [0.0, 0.0]


def test_components_of_a_chain_and_a_star(spark):
    from cityflow.llm.links import components

    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(300, 300)]
    got = defaultdict(set)
    for r in components(spark.createDataFrame(edges, "u long, v long")).collect():
        got[r.label].add(r.node)
    assert dict(got) == {0: set(range(21)), 100: set(range(100, 109))}


def test_components_write_few_files_whatever_the_partitions(spark):
    from cityflow.llm.links import components

    root = pathlib.Path(shared_root(spark).removeprefix("file:"))
    written = lambda: set(root.glob("*/part-*"))
    before, partitions = written(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        star = spark.range(1, 2000).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
        assert components(star).where("label = 0").count() == 2000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(written() - before) <= 2 * spark.sparkContext.defaultParallelism


def test_hashing_takes_little_memory():
    texts = [" ".join(f"w{(i * k) % 9973}" for k in range(2000)) for i in range(300)]
    tracemalloc.start()
    n = sum(len(x) > 0 for x in shingles.word_hashes(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 300 and peak < 16 << 20  # 3 MB of text; every Python worker keeps about this much
