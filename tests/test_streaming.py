"""Streaming jobs resume from their checkpoints and end equal to the batch results."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from data_folders import data_dir
from slarisk.plans import portfolio
from slarisk.plans.upsert import UPSERT_COLUMNS
from slarisk.sources.history import current_tickets
from slarisk.streaming import jobs as streams

PARTS = 3


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory):
    """The odd tickets split into three files in scrambled order, so later versions of a
    ticket often arrive before earlier ones; returns (data folder, staged part files)."""
    root = tmp_path_factory.mktemp("feed")
    tickets = spark.read.parquet(f"{data_dir('odd')}/tickets.parquet")
    staged = []
    for part in range(PARTS):
        out = str(root / f"stage{part}")
        tickets.where(F.pmod(F.xxhash64("ticket_id", "updated_at"), F.lit(PARTS)) == part).coalesce(1).write.parquet(out)
        staged.append(glob.glob(f"{out}/part-*.parquet")[0])
    folder = root / "data"
    (folder / "tickets.parquet").mkdir(parents=True)
    return str(folder), staged, tickets


def _arrive(folder: str, staged: list[str], upto: int) -> None:
    for i, f in enumerate(staged[:upto]):
        target = os.path.join(folder, "tickets.parquet", f"part-{i}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_current_tickets_survive_restarts(spark, split_feed, tmp_path):
    folder, staged, tickets = split_feed
    area = str(tmp_path / "area")
    _arrive(folder, staged, 1)
    streams.stream_current_tickets(spark, folder, area, max_files_per_trigger=1)
    _arrive(folder, staged, PARTS)
    streams.stream_current_tickets(spark, folder, area, max_files_per_trigger=1)
    got = streams.stream_current_tickets(spark, folder, area, max_files_per_trigger=1)
    cols = list(UPSERT_COLUMNS)
    expected = current_tickets(tickets).select(*cols)
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in expected.collect()], "current")


def test_daily_breach_rate_counts_current_versions_once(spark, split_feed, tmp_path):
    folder, staged, tickets = split_feed
    area = str(tmp_path / "area")
    _arrive(folder, staged, 2)
    streams.stream_daily_breach_rate(spark, folder, area, max_files_per_trigger=1)
    _arrive(folder, staged, PARTS)
    got = streams.stream_daily_breach_rate(spark, folder, area, max_files_per_trigger=1)
    cur = current_tickets(tickets).where(F.col("urgency_level").isNotNull())
    expected = cur.groupBy(portfolio.utc_date("opened_at").alias("opening_date"), "urgency_level").agg(
        F.count("is_delayed").alias("tickets"),
        F.count(F.when(F.col("is_delayed") == 1, 1)).alias("breached"),
    ).select(
        "opening_date", "urgency_level", "tickets", "breached",
        F.when(F.col("tickets") > 0, 100.0 * F.col("breached") / F.col("tickets")).alias("breach_rate"),
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "daily")


def test_alerts_and_backlog_match_batch(spark, split_feed, tmp_path):
    folder, staged, tickets = split_feed
    _arrive(folder, staged, PARTS)
    cur = current_tickets(tickets)
    alerts = streams.stream_building_breach_alerts(spark, folder, str(tmp_path / "a"), threshold=3, max_files_per_trigger=1)
    day = F.floor(F.unix_micros("opened_at") / F.lit(86_400_000_000)).cast("int")
    expected = (
        cur.where(F.col("building_id").isNotNull() & (F.col("is_delayed") == 1))
        .groupBy("building_id", F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7))).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("breached"))
        .where(F.col("breached") >= 3)
    )
    assert_same_rows([tuple(r) for r in alerts.collect()], [tuple(r) for r in expected.collect()], "alerts")
    log = spark.read.parquet(str(tmp_path / "a" / "alert_log"))
    assert log.count() == log.select("building_id", "week_start").distinct().count() >= alerts.count() > 0
    backlog = streams.stream_open_backlog(spark, folder, str(tmp_path / "b"), max_files_per_trigger=1)
    expected_backlog = (
        cur.where(F.col("closed_at").isNull() & F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(F.count(F.lit(1)).alias("open_tickets"), F.min("opened_at").alias("oldest_opened_at"))
    )
    assert_same_rows([tuple(r) for r in backlog.collect()], [tuple(r) for r in expected_backlog.collect()], "backlog")


def test_a_hot_ticket_streams(spark, tmp_path):
    """One made-up ticket with 20,000 versions next to ordinary ones, in scrambled order."""
    folder = tmp_path / "hot"
    base = spark.range(0, 20_000).select(
        F.when(F.col("id") < 19_990, F.lit(1)).otherwise(F.col("id")).cast("bigint").alias("ticket_id"),
        F.lit(7).cast("bigint").alias("building_id"),
        F.lit("Urgency").alias("urgency"),
        F.lit(1).alias("urgency_level"),
        F.lit("el").alias("macro_category"),
        F.lit("FM01").alias("management"),
        F.lit(12.0).alias("sla_hours"),
        F.timestamp_seconds(F.lit(1_672_531_200)).alias("opened_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
        (F.col("id") % 97).cast("double").alias("delay_hours"),
        (F.col("id") % 2).cast("int").alias("is_delayed"),
        F.timestamp_seconds(F.lit(1_672_531_200) + F.pmod(F.col("id") * 7919, F.lit(20_000))).alias("updated_at"),
    )
    base.repartition(3).write.parquet(str(folder / "tickets.parquet"))
    got = streams.stream_current_tickets(spark, str(folder), str(tmp_path / "area"))
    cols = list(UPSERT_COLUMNS)
    expected = current_tickets(spark.read.parquet(str(folder / "tickets.parquet"))).select(*cols)
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in expected.collect()], "hot")


def test_a_replaced_file_is_read_again_and_large_ids_stay_exact(spark, tmp_path):
    """Made-up building ids above 2^53 next to nulls, first in one file, then in its replacement."""
    tickets = spark.read.parquet(f"{data_dir('odd')}/tickets.parquet")
    large = F.when(F.col("ticket_id") % 3 != 0, F.col("ticket_id") + F.lit(2**60 + 1))
    tickets = tickets.withColumn("building_id", large)
    folder = tmp_path / "data"
    folder.mkdir()
    for i, rows in enumerate([tickets.where("ticket_id % 2 = 0"), tickets]):
        out = str(tmp_path / f"export{i}")
        rows.coalesce(1).write.parquet(out)
        shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], str(folder / "tickets.parquet"))
        got = streams.stream_current_tickets(spark, str(folder), str(tmp_path / "area"))
        expected = current_tickets(rows).select(*UPSERT_COLUMNS)
        assert_same_rows([tuple(r) for r in got.select(*UPSERT_COLUMNS).collect()], [tuple(r) for r in expected.collect()], f"export {i}")


def test_requests_are_scored_exactly_once_across_restarts(spark, tmp_path):
    from slarisk.operators.features import fit_feature_spec
    from slarisk.operators.scoring import load_risk_models
    from slarisk.plans import requests as request_plans

    folder = data_dir("sf0.001")
    tickets = spark.read.parquet(f"{folder}/tickets.parquet")
    models = load_risk_models(spark.read.parquet(f"{folder}/model_documents.parquet"), fit_feature_spec(current_tickets(tickets)))
    reqs = spark.read.parquet(f"{folder}/requests.parquet")
    feed = tmp_path / "feed"
    (feed / "requests.parquet").mkdir(parents=True)
    staged = []
    for part in range(2):
        out = str(tmp_path / f"stage{part}")
        reqs.where(F.pmod("request_id", F.lit(2)) == part).coalesce(1).write.parquet(out)
        staged.append(glob.glob(f"{out}/part-*.parquet")[0])
    columns = ("request_id", "pred_proba", "pred_delay_hours", "rps", "risk_band", "rps_band", "action")

    def score(stream):
        return request_plans.score_requests(stream, models).select(*columns)

    area = str(tmp_path / "area")
    shutil.copy(staged[0], str(feed / "requests.parquet" / "part-0.parquet"))
    streams.stream_score_requests(spark, str(feed), area, score)
    shutil.copy(staged[1], str(feed / "requests.parquet" / "part-1.parquet"))
    streams.stream_score_requests(spark, str(feed), area, score)
    got = streams.stream_score_requests(spark, str(feed), area, score)
    assert got.count() == got.select("request_id").distinct().count() == reqs.count()
    expected = request_plans.score_requests(reqs, models).select(*columns)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], "requests")
