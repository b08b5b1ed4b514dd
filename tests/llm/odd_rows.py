"""Small made-up documents with the odd cases that operators must take: see ``documents``."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(seed: int = 1, count: int = 120) -> list[str | None]:
    """Invented prose with copies, near copies and shared passages; null, empty and unbroken texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgéß", k=pick.randint(1, 9))) for _ in range(400)]
    passages = [" ".join(pick.choices(words, k=pick.randint(12, 60))) for _ in range(20)]
    found: list[str | None] = []
    for _ in range(count):
        lines = [" ".join(pick.choices(words, k=pick.randint(1, 30))).capitalize() + "." for _ in range(pick.randint(1, 8))]
        if pick.random() < 0.3:
            lines.insert(pick.randint(0, len(lines)), pick.choice(passages))
        found.append("\n".join(lines))
    for i in range(0, count, 6):
        near = found[i].split(" ")
        near[len(near) // 2] = "changed"
        found += [found[i], " ".join(near)]
    return [*found, None, "", " \n\t ", "x", "word " * 3000, "ab" * 5000, "!?" * 300 + "'s", "A\x00b\x85c d́ İ ﬁ 漢字かな 👩‍👩‍👧"]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """The texts as documents in several partitions, with nulls in the other columns."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, None, f"s{i % 3}", None) for i, t in enumerate(rows)], SCHEMA).repartition(3)
