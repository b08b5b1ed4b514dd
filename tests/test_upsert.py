"""The persistent current-ticket table is independent of batch order, boundaries and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from slarisk.plans import upsert
from slarisk.sources.history import current_tickets


def test_batches_in_any_order_and_replayed(spark, tmp_path):
    tickets = spark.read.parquet(f"{data_dir('odd')}/tickets.parquet")
    expected = [tuple(r) for r in current_tickets(tickets).select(*upsert.UPSERT_COLUMNS).collect()]
    batch = F.pmod(F.xxhash64("ticket_id", "updated_at"), F.lit(4))
    parts = [tickets.where(batch == i) for i in range(4)]
    forward = str(tmp_path / "forward")
    for p in parts:
        upsert.apply_batch(spark, forward, p)
    backward = str(tmp_path / "backward")
    for p in [parts[3], parts[1], parts[1], parts[0], parts[2], parts[3]]:
        upsert.apply_batch(spark, backward, p, compact_every=3)
    for table in (forward, backward):
        got = upsert.read_current_table(spark, table).select(*upsert.UPSERT_COLUMNS)
        assert_same_rows([tuple(r) for r in got.collect()], expected, table)
    assert upsert.committed_deltas(spark, backward) == [1, 2, 3, 4, 5, 6]
    assert upsert.committed_bases(spark, backward) == [3, 6]
    assert upsert.committed_bases(spark, forward) == []


def test_an_uncommitted_write_is_ignored(spark, tmp_path):
    tickets = spark.read.parquet(f"{data_dir('sf0.001')}/tickets.parquet")
    table = str(tmp_path / "t")
    upsert.apply_batch(spark, table, tickets.where(F.col("ticket_id") % 2 == 0))
    # A half-written batch: files without the commit marker.
    tickets.limit(5).select(*upsert.UPSERT_COLUMNS).write.parquet(f"{table}/deltas/seq=2")
    (tmp_path / "t" / "deltas" / "seq=2" / "_SUCCESS").unlink()
    got = upsert.read_current_table(spark, table)
    expected = current_tickets(tickets.where(F.col("ticket_id") % 2 == 0)).select(*upsert.UPSERT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "uncommitted")


def test_a_second_run_on_the_same_months_writes_nothing(spark, tmp_path):
    tickets = spark.read.parquet(f"{data_dir('odd')}/tickets.parquet")
    table = str(tmp_path / "t")
    expected = [tuple(r) for r in current_tickets(tickets).select(*upsert.UPSERT_COLUMNS).collect()]
    part = tickets.where(F.col("ticket_id") % 2 == 0)
    upsert.upsert_by_month(spark, part, table)
    upsert.upsert_by_month(spark, tickets, table)
    files = sorted(tmp_path.rglob("*"))
    got = upsert.upsert_by_month(spark, tickets, table).select(*upsert.UPSERT_COLUMNS)
    assert sorted(tmp_path.rglob("*")) == files
    assert_same_rows([tuple(r) for r in got.collect()], expected, "months")
