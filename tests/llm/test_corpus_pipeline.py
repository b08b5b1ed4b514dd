"""The stages of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from odd_rows import SCHEMA

WORDS = [a + b for a in ("stone", "river", "garden", "winter", "paper", "silver", "morning") for b in ("", "s", "side", "way", "light")]


def prose(seed: int, words: int = 60) -> str:
    """Invented sentences, each text with words in an order of its own."""
    pick = random.Random(seed)
    return " ".join(" ".join(pick.choices(WORDS, k=10)).capitalize() + "." for _ in range(words // 10))


def junk(seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choices("$#@!{}<>|0123456789 ", k=400))


def rows(spark, found: list[tuple]):
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in found], SCHEMA)


def left(docs) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [("long", prose(-1, 30)), ("short", "Stone river"), ("none", None), (None, prose(-2, 30))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_judges_each_row_by_its_text(spark, folder):
    known = [(i, prose(i) if i % 2 else junk(i)) for i in range(200)]
    good, bad = [(None, prose(900)), (7, prose(901)), (300, prose(902))], [(None, junk(900)), (7, junk(901)), (300, junk(902))]
    kept = left(corpus_pipeline.keep_good_quality(spark, rows(spark, known + good + bad), folder))
    assert set(good) <= set(kept) and not set(bad) & set(kept)
    assert len(set(kept) & {k for k in known if k[0] % 2}) >= 95


def test_one_row_of_each_group_stays(spark, folder):
    one, two = prose(1, 200), prose(2, 200)
    near = one.replace(".", " changed.", 1)
    docs = [(5, one), (3, near), (3, two), (None, two), (8, prose(8)), (8, prose(8)), (None, None), (9, ""), (10, "")]
    kept = left(corpus_pipeline.keep_one_of_near_duplicates(spark, rows(spark, docs), folder))
    assert kept == sorted([(3, near), (3, two), (8, prose(8)), (None, None), (9, ""), (10, "")], key=str)


def test_only_rows_with_benchmark_passages_go(spark, folder):
    copy = f"{prose(3)} {prose(-1, 30)} {prose(4)}"
    docs = [(1, copy), (None, copy), (2, copy), (2, prose(5)), (3, "Stone river and more"), (4, None), (5, f"{prose(6)} {prose(-2, 30)}")]
    kept = left(corpus_pipeline.drop_benchmark_copies(spark, rows(spark, docs), folder))
    assert kept == sorted([d for d in docs if d[1] != copy], key=str)


def test_repeated_lines_go_with_documents_that_hold_nothing_else(spark, folder):
    docs = [(1, "Read on\nfirst"), (2, "Read on"), (3, "second\nRead on"), (None, "Read on"), (4, None), (5, "")]
    found = corpus_pipeline.delete_repeated_lines(spark, rows(spark, docs), folder)
    assert left(found) == sorted([(1, "Read on\nfirst"), (3, "second"), (None, "Read on"), (4, None), (5, "")], key=str)
    assert {r.doc_id: r.n_chars for r in found.collect()}[3] == 6


def test_stages_keep_the_columns_and_take_empty_tables(spark, folder):
    empty = rows(spark, [])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, empty, folder)
        assert found.schema.simpleString() == empty.schema.simpleString() and found.count() == 0, name
    assert corpus_pipeline.encode(spark, empty, folder).count() == 0
