"""The text operators against plain Python versions of what they promise, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trendfold.llm import decontamination, language_model, mixing, near_duplicates, quality_rules, repeated_passages

DOCS = "doc_id long, text string, source string"


def made_up_texts(seed=1, n=60):
    """Random words with shared passages, exact and near copies, and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "und", "Été", "x1"] + ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randrange(5, 90))
        if i % 3 == 0:
            words[3:3] = passage[: rng.randrange(11, 30)]
        texts.append(" ".join(words) + ("\n" if i % 2 else ""))
    changed = texts[1].split() * 3
    texts += [" ".join(changed), " ".join(changed[:50] + ["new"] + changed[50:]), texts[0], texts[0], None, "", " \t\n", "a " * 40, "word", "x" * 70_000]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, rows):
    judged = {r["row"]["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    for doc_id, text, _ in rows:
        w, r = words(text), judged[doc_id]
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        twice = {i + k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(twice))


def test_quality_keeps_columns_and_takes_empty_tables(docs):
    clashing = docs.withColumnRenamed("source", "n_words")
    assert quality_rules.keep_good(clashing).columns == ["doc_id", "text", "n_words"]
    assert quality_rules.keep_good(docs.limit(0)).isEmpty()


def test_one_repeated_line_is_no_fault(spark):
    body = "Every morning she walked along the river and counted boats until noon."
    rows = [(1, f"the end\nthe end\n{body}", None), (2, f"the end\nthe end\nthe end\n{body}", None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["row"]["doc_id"]: r.failed_rules for r in judged} == {1: [], 2: ["repeated_lines"]}


def test_repeats_match_brute_force(docs, rows):
    first = {}
    for doc_id, text, _ in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), doc_id)
    found = {r.doc_id: r for r in repeated_passages.cut_repeats(docs).collect()}
    for doc_id, text, _ in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc_id for k in range(13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[doc_id].n_removed, found[doc_id].kept_sha256) == (len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_leaks_match_brute_force(spark, docs, rows):
    leak_words = lambda t: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("a", " ".join(words(rows[0][1])[4:16])), ("b", "x1 OF"), ("c", None), ("d", "..."), ("a", "word")]
    found = {r.doc_id: r for r in decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for doc_id, text, _ in rows:
        w, hit, ids = leak_words(text), set(), set()
        for item_id, item in items:
            x = leak_words(item)
            n = min(10, len(x))
            for at in range(len(w) - n + 1) if n else ():
                if any(w[at : at + n] == x[j : j + n] for j in range(len(x) - n + 1)):
                    hit |= set(range(at, at + n))
                    ids.add(item_id)
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id].item_ids) == (len(w), len(hit), sorted(ids))


def test_near_duplicates_match_brute_force(docs, rows):
    def bag(text):
        w = words(text)
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    bags = {doc_id: bag(text) for doc_id, text, _ in rows}
    group = {doc_id: doc_id for doc_id in bags}
    for a in bags:
        for b in bags:
            if a < b and (bags[a] == bags[b] or (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert {r.doc_id: r["group"] for r in near_duplicates.duplicate_groups(docs).collect()} == group


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base = [f"w{i}" for i in range(100)]
    near, other = " ".join([*base, "end"]), " ".join(f"v{i}" for i in range(50))
    texts = [(None, " ".join(base)), (None, near), (None, near), (4, other), (4, other), (4, "a third text"), (5, other), (6, "alone")]
    left = near_duplicates.first_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in left) == [(0, "w0"), (4, "a "), (4, "v0"), (6, "al")]


def test_large_buckets_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    base = [f"w{i}" for i in range(200)]
    # Each text replaces a sliding stretch, so neighbours are alike and distant ones are not.
    texts = [" ".join(base[:i * 4] + [f"n{j}" for j in range(i * 4, i * 4 + 8)] + base[i * 4 + 8 :]) for i in range(40)]
    found = near_duplicates.duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["group"] for r in found.collect()} == {0}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sized = [(i, ["a", "b", "c", None][min(3, i % 9)], rng.randrange(0, 900)) for i in range(4000)]
    mixed, targets = mixing.mix(spark.createDataFrame(sized, "doc_id long, source string, size long"))
    taken = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect()}
    goals = {r.source: r for r in targets.collect()}
    assert sum(g.target for g in goals.values()) == pytest.approx(sum(s for _, _, s in sized))
    for source, goal in goals.items():
        own = [(i, s) for i, x, s in sized if x == source]
        assert goal.target <= 3 * goal.source_size * (1 + 1e-12)
        assert sum(taken.get(i, 0) for i, _ in own) == round(goal.target)
        assert all(taken.get(i, 0) <= 3 * s for i, s in own)


def test_mixed_documents_come_in_the_order_of_the_mix(spark):
    texts = [(i, "word " * 300, "a" if i < 300 else "b") for i in range(800)]
    docs = spark.createDataFrame(texts, DOCS)
    taken = {r.doc_id: r.taken / r.size for r in mixing.taken_words(docs).collect()}
    mixed = [(r.doc_id, r.source) for r in mixing.mixed_documents(docs).collect()]
    assert Counter(i for i, _ in mixed) == {i: math.floor(n + 0.5) for i, n in taken.items() if n >= 0.5}
    share = sum(source == "a" for _, source in mixed) / len(mixed)
    for at in range(0, len(mixed) - 200, 200):
        assert sum(source == "a" for _, source in mixed[at : at + 200]) / 200 == pytest.approx(share, abs=0.1)


def test_mix_of_nothing(docs):
    assert mixing.mixed_documents(docs.limit(0)).isEmpty()


def test_language_model_beats_word_shares(spark):
    rng = random.Random(5)
    languages = ["the of and to in".split() + [f"en{i}ing" for i in range(80)], "le la de et un".split() + [f"fr{i}eau" for i in range(80)]]
    texts = [(i, " ".join(rng.choices(languages[i % 2], k=60))) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    training = docs.where(~language_model.held_out())
    model = language_model.fit(training)
    counts = Counter(w for r in training.collect() for w in [*words(r.text), None])
    total = math.log10(counts.total() + len(counts) + 1)
    scores = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    new = [i for i, _ in texts if zlib.crc32(str(i).encode()) % 7 == 2]
    for doc_id, text in texts:
        assert scores[doc_id].base_score == pytest.approx(sum(math.log10(counts[w] + 1) - total for w in [*words(text), None]))
    assert sum(scores[i].score for i in new) > sum(scores[i].base_score for i in new)
    assert (10 ** model.log_class.astype(float)).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_frequent_words_depend_on_the_word_before(spark):
    """Made-up texts in which each noun follows a verb of its own; all words share two endings."""
    rng = random.Random(9)
    texts = [(i, " ".join(f"v{k}es n{k}on" for k in rng.choices(range(90), k=60))) for i in range(700)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.fit(docs)
    assert len(model.entries.own) == 180 - language_model.COMMON
    places = np.arange(len(model.entries.classes))
    for c in set(model.entries.classes[language_model.CLASSES :].tolist()):
        members = places[model.entries.classes == c]
        for before in (0, int(members[-1])):
            inside = language_model.log_in_class(model, members, members * 0 + c, members * 0 + before)
            assert (10**inside).sum() == pytest.approx(1, abs=1e-4)

    def hashed(word):
        return language_model.tokens(pa.array([word]))[0][0]

    known = [k for k in range(90) if {hashed(f"v{k}es"), hashed(f"n{k}on")} <= set(model.entries.own)]
    a, b = known[:2]
    orders = [(0, f"v{a}es n{a}on v{b}es n{b}on"), (1, f"v{a}es n{b}on v{b}es n{a}on")]
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(orders, "doc_id long, text string"), model).collect()}
    assert found[0].base_score == pytest.approx(found[1].base_score)
    assert found[0].score > found[1].score + 1
