"""Duplicate removal against brute force over small made-up texts and vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from odd_rows import documents, texts
from pyspark.sql import functions as F

from slarisk.llm import minhash_dedup
from slarisk.llm.embedding_dedup import choose_pivots, near_duplicate_vectors
from slarisk.llm.graph import components
from slarisk.llm.line_dedup import delete_repeated_lines
from slarisk.llm.minhash_dedup import near_duplicates
from slarisk.llm.repeated_passages import remove_repeated_passages


def joined(nodes: list, links: list[tuple]) -> dict:
    """The least node that links lead to, for each node."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (250, 300)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == joined(sorted({n for a, b in links for n in (a, b)}), links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("length", [100, 24])
def test_repeated_passages_match_brute_force(spark, length):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = remove_repeated_passages(documents(spark), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


@pytest.mark.parametrize("min_words", [1, 10, 50])
def test_repeated_lines_match_brute_force(spark, min_words):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone: set[int] = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[k] for k in full[a : b + 1])
                if sum(line.strip(" ").count(" ") + 1 for line in run) >= min_words:
                    if run in seen:
                        gone.update(full[a : b + 1])
                    seen.add(run)
        want[i] = (None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    docs = documents(spark).withColumn("n_lines_deleted", F.lit("clash"))
    found = delete_repeated_lines(docs, min_words)
    assert {r.doc_id: (r.text, r.n_lines_deleted) for r in found.collect()} == want
    assert found.columns == docs.columns


def test_short_repeated_lines_go_by_default(spark):
    docs = documents(spark, ["Read more\nfirst text", "second text\nRead more\n", "Read more"])
    found = {r.doc_id: (r.text, r.n_lines_deleted) for r in delete_repeated_lines(docs).collect()}
    assert found == {0: ("Read more\nfirst text", 0), 1: ("second text\n", 1), 2: ("", 1)}


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_brute_force(spark, size, threshold):
    sets = {}
    for i, text in enumerate(texts()):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * threshold) * len(sets[a] | sets[b])]
    label = joined(list(sets), links)
    found = near_duplicates(documents(spark), size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert len(links) > 20


def test_texts_under_a_crowded_key_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("slarisk.llm.minhash_dedup.TILE", 4)
    none, bits = [0] * 12, [1] + [0] * 11
    rows = [(7, i, i % 9, (500, none if i % 2 else bits)) for i in range(40)] + [(8, i, i, (500, none)) for i in range(3)]
    apart = spark.createDataFrame(rows, "band long, id long, part long, odd struct<n long, bits array<long>>")
    found = [tuple(r) for r in minhash_dedup._across(apart, 0.8).collect()]
    want = {(a, b) for a in range(40) for b in range(a + 1, 40) if a % 9 != b % 9} | {(0, 1), (0, 2), (1, 2)}
    assert len(found) == len(set(found)) and set(found) == want


def test_near_duplicates_of_tables_without_ids_or_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True)] * 2 + [(1, 1, True)] * 2 + [(2, 1, False)]
    empty = documents(spark, [])
    for operator in (near_duplicates, delete_repeated_lines, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_near_duplicate_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(40, 16))
    vectors = [(centres[i % 40] + random_.normal(size=16) * 0.3 * (i % 5) / 4).astype(np.float32) for i in range(300)]
    rows: list = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 5 + [(3 * vectors[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    unit = np.array(rows, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    links = list(zip(*(x.tolist() for x in np.nonzero(close))))
    label = joined(list(range(len(rows) + len(odd))), links)
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")).collect()
    assert len(found) == len(rows) + len(odd)
    count = close.sum(axis=0) + close.sum(axis=1)
    got = {r.vec_id: r for r in found}
    assert sum(r.n_links for r in found) >= 0.95 * count.sum()  # the index may miss links, but makes up none
    assert all(got[i].n_links <= n for i, n in enumerate(count))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(label)))
    assert np.mean([got[i].component_id == label[i] for i in label]) > 0.95

    none = near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert none.count() == 0


def test_close_vectors_meet_among_the_pivots_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr("slarisk.llm.embedding_dedup.choose_pivots", lambda sample, count: choose_pivots(sample[:0], 5000))
    one, aside = np.random.default_rng(8).normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.901 * one + np.sqrt(1 - 0.901**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([one, other]).tolist()))
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9)
    assert found.where("not kept").count() >= 0.97 * 1000


def test_long_lists_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("slarisk.llm.embedding_dedup.TILE", 8)
    pick = random.Random(6)
    rows = [(i, [1.0, 0.01 * pick.random(), 0.01 * pick.random()]) for i in range(60)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}
