"""Quality ranking, language model, decontamination and archives."""

from __future__ import annotations

import hashlib
import math
import re
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
from odd_rows import documents, texts
from pyspark.sql import functions as F

from slarisk.llm import jobs
from slarisk.llm.decontamination import find_passages
from slarisk.llm.language_model import CLASSES, score_texts, train
from slarisk.llm.quality import KEEP_SCORE, score_quality, value_at
from slarisk.llm.storage import new_folder
from slarisk.llm.warc import archive_pages, index_archives, read_records, write_archives


def tokens(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("block_passages", [100_000, 20])
def test_benchmark_windows_match_brute_force(spark, block_passages):
    docs = texts()
    items = {"7": docs[0][:300], "12": docs[3][10:400] + " new ending", "3": "x", "4": None, "5": "", "6": "word word word word", "8": docs[0][:300], "9": "not in there at all"}
    want = {}
    for i, text in enumerate(docs):
        words, hit, found = tokens(text), set(), set()
        for item, passage in items.items():
            own = tokens(passage)
            n = min(10, len(own))
            for window in {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit.update(range(at, at + n))
                        found.add(item)
        want[i] = (len(words), len(hit), sorted(found))
    table = spark.createDataFrame([(int(k), v) for k, v in items.items()] + [(None, docs[0])], "item_id long, text string")
    rows = find_passages(documents(spark), table, 10, 3, 1.0, block_passages=block_passages).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in rows} == want


def test_changed_benchmark_items_are_found_by_containment(spark):
    item = " ".join(f"w{i}" for i in range(60))
    rows = [item, "before " * 30 + item.replace("w30", "other") + " after" * 30, item.replace("w10", "a").replace("w30", "b").replace("w50", "c"), "w1 w2 w3 w4 w5 w6", None]
    found = {r.doc_id: r for r in find_passages(documents(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert [found[i].n_hit for i in range(5)] == [60, 60, 0, 0, 0]


def test_quality_of_held_out_labels(spark, data_folder):
    found = jobs.document_quality(spark, data_folder).join(spark.read.parquet(f"{data_folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(found) > 50
    assert (found.predicted == found.quality).mean() > 0.9
    assert ((found.score >= KEEP_SCORE) == (found.predicted == 1)).all()


def test_as_many_labelled_texts_are_kept_as_are_good(spark):
    rows = texts(seed=4, count=600)[:600]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int")
    found = score_quality(documents(spark, rows), labels, F.lit(True), fit_rows=60).collect()
    assert sum(r.predicted for r in found) == 200


@pytest.mark.parametrize("place", [0, 1, 299, 300, 301, 998, 999])
def test_value_at_a_place_is_exact(spark, place):
    values = [0.5] * 300 + [1e9, -1e9] + np.random.default_rng(2).normal(size=698).tolist()
    assert value_at(spark.createDataFrame([(v,) for v in values], "v double"), "v", place) == sorted(values)[place]


def test_quality_without_labels_keeps_everything(spark):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    found = score_quality(documents(spark), labels, F.lit(True)).collect()
    assert len(found) == len(texts()) and {r.predicted for r in found} == {1}


def test_base_scores_match_plain_counts_and_the_model_predicts_better(spark):
    rows = [(t or "").encode().lower().split() + [None] for t in texts()]
    counts = Counter(w for i, r in enumerate(rows) if i % 3 for w in r)
    total = sum(counts.values())
    found = {r.doc_id: r for r in score_texts(documents(spark), F.col("doc_id") % 3 != 0).collect()}
    for i, words in enumerate(rows):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    assert score_texts(documents(spark), F.lit(False)).count() == len(rows)


def test_class_probabilities_are_normalised():
    triples = np.random.default_rng(1).poisson(0.01, (CLASSES * CLASSES, CLASSES)).astype(np.float32)
    model = 10.0 ** train(triples, steps=5).reshape(-1, CLASSES)
    assert np.allclose(model.sum(axis=1), 1, atol=1e-4)


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>é\r\n\r\nWARC/1.1\r\n\r\n漢</p>", "<p>a</p>", None, "", "<p>a</p>", "x" * 3_000_000, "y"]
    rows = [(i, f"http://example.org/{i} \r\nx%20é" if i else None, h) for i, h in enumerate(html)] + [(None, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in archive_pages(pages).collect()}
    for i, url, text in rows[:-1]:
        data = (text or "").encode()
        last = max(j for j, h in enumerate(html) if (h or "") == (text or ""))
        row = found[i]
        assert (row.url, row.payload_bytes, row.digest) == (url, len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert row.payload is None if i != last else bytes(row.payload) == data
    assert found[None].record_type == "response"


def test_chosen_records_are_read_alone(spark):
    pages = spark.createDataFrame([(i, f"u{i}", f"page {i}" * 50) for i in range(300)], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    write_archives(pages, folder, records_per_file=40)
    index = index_archives(spark, folder)
    assert index.count() == 300
    chosen = read_records(index.where("page_id % 50 = 7"))
    assert {r.page_id: bytes(r.payload).decode() for r in chosen.collect()} == {i: f"page {i}" * 50 for i in range(7, 300, 50)}


def test_every_record_has_a_date_and_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (2, None, "x"), (None, None, None)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"))
    heads = [part.split("\r\n") for file in (tmp_path / "archives").glob("part-*") for part in file.read_text(newline="").split("WARC/1.1\r\n")[1:]]
    assert len(heads) == 3 and all(sum(line.startswith(name) for line in head) == 1 for head in heads for name in ("WARC-Date: 2", "WARC-Record-ID: <urn:"))
    assert {r.page_id for r in index_archives(spark, str(tmp_path / "archives")).collect()} == {1, 2, None}
