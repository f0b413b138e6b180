"""Quality rules, exact deduplication, mixing and preference formatting against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cityflow.llm import exact_dedup, mixing, preferences, quality_rules

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, kept string, h string"

# Texts made up for the tests, with the odd cases of real ones.
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c d e f g h i j k",
    "a b c d e f g h i j k",
    "say it again now please " * 6,
    "one two three four five six one two three four five seven eight nine ten eleven twelve",
    "# * $ % & | < > " * 4,
    "line one here\nline one here\n\nline one here\n \nother words follow in this last line of the text",
    "Ünïcode wörds ärë fïne ünd döne ïn thïs tëxt \U0001f600 too",
    "x " * 3000,
    "w" * 200_000 + " end",
    "a b c d e f g h i j k",
    "abcdefghijk",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_measures_equal_a_direct_count(docs):
    for r in quality_rules.judge(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        if len(words) < 10 or 100 * len(inside) > 20 * len(words):
            assert not r.kept


def test_rule_order_does_not_change_what_is_kept(docs):
    forward, backward = list(quality_rules.RULES), list(quality_rules.RULES)[::-1]
    kept = lambda order: {r.doc_id for r in docs.where(quality_rules.first_rejection(F.col("text"), order).isNull()).collect()}
    assert kept(forward) == kept(backward) == {r.doc_id for r in quality_rules.keep_good(docs).collect()}


def test_cheapest_first_names_every_rule(docs):
    assert sorted(quality_rules.cheapest_first(docs)) == sorted(quality_rules.RULES)


def test_exact_copies_equal_a_direct_grouping(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    found = {r.doc_id: r for r in exact_dedup.find_copies(docs).collect()}
    assert len(found) == len(TEXTS)
    for text, members in groups.items():
        stays = min(members)[1]
        for _, i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (stays, len(members), i == stays)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(m)[1] for m in groups.values()}


def test_targets_stop_at_twice_the_source():
    got = mixing.targets({"a": 10, "b": 1000, None: 100, "c": 0})
    assert got["a"] == 20 and got["c"] == 0
    assert sum(got.values()) == pytest.approx(1.5 * 1110)
    assert all(got[s] <= 2 * n for s, n in {"a": 10, "b": 1000, None: 100, "c": 0}.items())


def test_mix_takes_about_the_target_of_each_source(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), None if i % 9 == 0 else f"s{i % 4}", "x", "y") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == 600
    source, taken, target = {r[0]: r[2] for r in rows}, Counter(), {}
    for r in plan:
        assert r.size == 1 + r.doc_id * 7 % 90 and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for s, words in target.items():
        assert abs(taken[s] - words) <= 90
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in plan if r.copies})
    assert sorted(plan) == sorted(mixing.plan_mix(docs).collect())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge(empty).count() == 0
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert mixing.plan_mix(empty).count() == mixing.mix(empty).count() == 0


def test_preference_pairs_share_the_prompt(spark):
    # Conversations made up for the test.
    schema = "pair_id long, turn long, role string, text string, prompt string"
    chosen = [(1, 0, "user", "Hi?", ""), (1, 1, "assistant", "Hello!", ""), (1, 2, "user", "More", ""), (1, 3, "assistant", "Yes", ""), (2, 0, "user", None, ""), (3, 0, "user", "Q", ""), (3, 0, "user", "Q", ""), (None, 0, "user", "x", "")]
    rejected = [(1, 0, "user", "Hi?", ""), (1, 1, "assistant", "Hello!", ""), (1, 2, "user", "Less", ""), (1, 3, "assistant", "No", ""), (3, 0, "user", "Q", ""), (3, 1, "assistant", "A", "")]
    got = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|user|>\nHi?<|end|>\n<|assistant|>\nHello!<|end|>\n" and got[1].n_prompt_turns == 2
    learned = lambda text, mask: [text[s.start : s.end] for s in mask]
    assert learned(got[1].chosen, got[1].chosen_mask) == ["Yes<|end|>"]
    assert learned(got[1].rejected, got[1].rejected_mask) == ["No<|end|>"]
    assert got[3].chosen == "" and learned(got[3].rejected, got[3].rejected_mask) == ["A<|end|>"]
    assert got[2].n_prompt_turns == 0 and got[2].chosen == "<|user|>\n<|end|>\n" and got[2].rejected == ""


def test_long_words_are_odd_only_in_scripts_with_blanks(spark):
    chinese, thai = "今天的天气很好我们一起去公园散步吧，" * 2, "วันนี้อากาศดีมากเราไปเดินเล่นกันเถอะ"
    texts = [" ".join([chinese] * 12), " ".join([thai] * 12), " ".join(["x" * 30] * 12), " ".join(["x" * 30 + "今天"] * 12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", quality_rules.odd_word_length(F.col("text")).alias("odd")).orderBy("doc_id").collect()
    assert [r.odd for r in found] == [False, False, True, True]
