"""The corpus pipeline and its stages on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from trendfold.llm import decontamination, mixing, near_duplicates, repeated_passages

CLASHING = ("suspect_id", "anchors", "starts", "later_id", "leaking_id", "taken_id", "copies", "row")


def prose(seed, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghik", k=rng.randrange(2, 9))) for _ in range(n)]
    stops = {3: "the", 6: "of", 9: "and"}
    return " ".join(w + "." if i % 11 == 10 else stops.get(i % 11, w) for i, w in enumerate(words)) + " the end of it."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i) for i in range(12)]
    texts += [texts[3], texts[4].replace(" the end", " an end"), texts[5] + " " + prose(99, 40), "# $ # $", None, ""]
    rows = [(i, t, "own" if i % 2 else None, *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == set(range(15))
    assert kept["near duplicates"] == set(range(12)) | {14}
    assert kept["benchmark decontamination"] == set(range(12))


def test_columns_may_have_any_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert repeated_passages.cut_repeats(docs).count() == near_duplicates.duplicate_groups(docs).count() == docs.count()
    assert decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").count() == 1
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_the_whole_run_stores_tokens(spark, folder):
    stored = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in stored} <= set(range(12)) and all(r.n_tokens > 1 for r in stored)
    assert sorted(r.start for r in stored)[1:] == [r.start + r.n_tokens for r in sorted(stored, key=lambda r: r.start)][:-1]


def test_links_only_join_groups(spark):
    # Forty made-up texts that differ in one word each are one group of few links.
    base = prose(7, 200).split()
    rows = [(i, " ".join([*base[: i * 4], f"w{i}", *base[i * 4 + 1 :]])) for i in range(40)]
    found = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.group for r in found} == {0}
    # Each text is linked to the first of each of its buckets at most.
    assert 39 <= sum(r.n_links for r in found) / 2 < 40 * near_duplicates.BANDS
