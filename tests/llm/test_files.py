"""Exact round trips of token files and web archives, and url verdicts, on small made-up rows."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendfold.llm import token_files, url_filter, web_archive, zip_directory
from trendfold.llm.elias_fano import EliasFano
from trendfold.llm.stores import RangeReader


@pytest.mark.parametrize("n", [1, 2, 255, 256, 257, 5000])
def test_elias_fano_selects_every_value(n):
    values = np.cumsum(np.random.default_rng(n).integers(0, 5000, n))
    coded = EliasFano.encode(values)
    assert [coded.select(i) for i in range(n)] == values.tolist()
    assert coded.between(n // 3, n).tolist() == values[n // 3 :].tolist()


def test_token_files_hold_the_tokenizers_ids(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 40)
    texts = ["It's OK, fine.", None, "", "É. <|endoftext|> <|ENDOFTEXT|> A1!", "the The THE the, the.", " \n", "z" * 3000, "of the\tof"]
    docs = spark.createDataFrame([(i * 3 % 8, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, (_, text) in zip(token_files.stored_tokens(docs).orderBy("doc_id").collect(), sorted(map(tuple, docs.collect())), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_files_of_nothing(spark):
    assert token_files.stored_tokens(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_archives_return_every_payload(spark, tmp_path):
    page = "<p>é</p>\r\n\r\n" * 20
    rows = [(1, "http://a/ b\r\nX: y", page), (0, None, page), (2, "u", None), (3, "v", "short"), (4, "w", "short"), (5, "x", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    pages = pages.fillna({"html": ""})
    written = web_archive.write_archives(web_archive.mark_revisits(pages), str(tmp_path))
    written.write.parquet(str(tmp_path / "list"))
    found = {r.page_id: r for r in web_archive.read_archives(spark.read.parquet(str(tmp_path / "list"))).collect()}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = page_id in (1, 5)
        assert (r.record_type, r.refers_to) == (("revisit", 0) if again else ("response", None))
        assert r.payload is None if again else bytes(r.payload) == payload


def test_zip_directory_reads_zip64_members(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name in ("a", "dir/b"):
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 9)
        archive.comment = b"made up for the test"
    (tmp_path / "x.zip").write_bytes(out.getvalue())
    with RangeReader(str(tmp_path / "x.zip")) as reader:
        for name, member in zip_directory.members(reader).items():
            assert reader.read(zip_directory.data_offset(reader, member), member.size) == name.encode() * 9


def test_url_rules_and_learned_templates(spark):
    urls = {
        "http://Sub.Example.ORG/es/1": ("example.org/es/", "block"), "http://x.org/": ("org/", "allow"), "http://x.org": (None, "allow"),
        "https://notexample.org/es/1": ("org/", "allow"), "https://a.com/de/9?x#y": ("com/de/", "block"), None: (None, "allow"), "no host": (None, "allow"),
    }
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(urls))] == list(urls.values())
    rules = (("a.net", "/bad/1", "block"), ("a.net", "/good/1", "allow"))
    pages = [(i, f"http://a.net/{kind}/{i}") for i, kind in enumerate(["bad", "good"] * 200)]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert all((r.verdict == "block") == r.path.startswith("/bad/") for r in judged)


def test_templates_learn_from_labelled_pages(spark):
    labels = [(f"http://b.net/{kind}/{i}", kind == "spam") for i in range(60) for kind in ("spam", "news")] + [(None, True), ("http://b.net/news/1", None)]
    pages = [(i, f"http://b.net/{kind}/page{i}") for i, kind in enumerate(["spam", "news"] * 30)]
    table, labelled = spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "url string, blocked boolean")
    assert {r.verdict for r in url_filter.judge_urls(table).collect()} == {"allow"}
    judged = url_filter.judge_urls(table, labelled=labelled).collect()
    assert len(judged) == 60 and all((r.verdict == "block") == r.path.startswith("/spam/") for r in judged)


def test_token_files_keep_the_stored_order(spark, tmp_path):
    ids = [(i * 7) % 40 for i in range(40)] + [3, 3]
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in ids], "doc_id long, text string, _metadata string")
    docs.repartition(1).write.option("maxRecordsPerFile", 9).parquet(str(tmp_path / "docs"))
    written = [r.doc_id for file in sorted((tmp_path / "docs").glob("*.parquet")) for r in spark.read.parquet(str(file)).collect()]
    stored = token_files.stored_tokens(spark.read.parquet(str(tmp_path / "docs")), as_stored=True)
    assert [r.doc_id for r in stored.orderBy("start").collect()] == written
