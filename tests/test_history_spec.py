"""The feature spec follows the ticket history: see ``slarisk.plans.history_spec``."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from slarisk import jobs
from slarisk.operators import features
from slarisk.plans import history_spec
from slarisk.sources.history import current_tickets


def _folder(spark, source: str, target) -> str:
    """A data folder of its own whose ticket table can grow."""
    (target / "tickets.parquet").mkdir(parents=True)
    shutil.copyfile(f"{source}/tickets.parquet", target / "tickets.parquet" / "part-0.parquet")
    shutil.copyfile(f"{source}/model_documents.parquet", target / "model_documents.parquet")
    return str(target)


def _changed(spark, data_dir: str):
    """Made-up later versions of two tickets: a new building and contractor, and a delay below all others."""
    rows = spark.read.parquet(f"{data_dir}/tickets.parquet").where("closed_at is not null")
    last = rows.orderBy(F.desc("updated_at"), "ticket_id").limit(2).withColumn("updated_at", F.expr("updated_at + interval 400 days"))
    first = F.col("ticket_id") == last.agg(F.min("ticket_id")).first()[0]
    return last.withColumns({
        "building_id": F.when(first, F.lit(1)).otherwise(F.col("building_id")),
        "management": F.when(first, F.lit("AA00")).otherwise(F.col("management")),
        "macro_category": F.when(first, F.lit("aa")).otherwise(F.col("macro_category")),
        "delay_hours": F.when(first, F.lit(-9000.0)).otherwise(F.col("delay_hours")),
    })


@pytest.fixture(scope="module")
def grown(spark, small_dir, tmp_path_factory):
    """A folder whose tickets arrived after its spec was saved, and one that had them from the start."""
    base = tmp_path_factory.mktemp("history")
    old, fresh = _folder(spark, small_dir, base / "old"), _folder(spark, small_dir, base / "fresh")
    before = jobs.saved_spec(spark, old)
    for folder in (old, fresh):
        _changed(spark, small_dir).coalesce(1).write.mode("append").parquet(f"{folder}/tickets.parquet")
    spark.catalog.clearCache()
    return before, old, fresh


@pytest.mark.parametrize("job", ["feature_matrix", "contractor_indicators", "category_indicators", "score_ticket_history", "fit_feature_spec"])
def test_results_follow_new_tickets(spark, grown, job):
    _, old, fresh = grown
    got, expected = ([tuple(r) for r in getattr(jobs, job)(spark, folder).collect()] for folder in (old, fresh))
    assert_same_rows(got, expected, job)


def test_codes_and_indicators_cover_new_values(spark, grown):
    before, old, _ = grown
    spec = jobs.saved_spec(spark, old)
    assert 1 in spec.buildings and 1 not in before.buildings and "AA00" in spec.contractors and spec.shift == 9001.0
    assert {r[0] for r in jobs.contractor_indicators(spark, old).select(F.aggregate("indicators", F.lit(0), lambda a, x: a + x)).distinct().collect()} == {1}
    codes = dict(jobs.building_dictionary(spark, old).collect())
    assert codes == {b: i for i, b in enumerate(spec.buildings)}


def test_refit_reads_new_files_only(spark, small_dir, tmp_path, monkeypatch):
    folder = _folder(spark, small_dir, tmp_path / "data")
    tickets, area = f"{folder}/tickets.parquet", str(tmp_path / "area")
    history_spec.history_spec(spark, tickets, area)
    _changed(spark, small_dir).coalesce(1).write.mode("append").parquet(tickets)
    read = []
    write = history_spec.write_table
    monkeypatch.setattr(history_spec, "write_table", lambda df, path: (read.extend(df.inputFiles()), write(df, path))[1])
    spec = history_spec.history_spec(spark, tickets, area)
    assert not any("part-0.parquet" in f for f in read)
    assert spec == features.fit_feature_spec(current_tickets(spark.read.parquet(tickets)))
    read.clear()
    assert history_spec.history_spec(spark, tickets, area) == spec and not read


def test_a_replaced_file_means_a_full_refit(spark, small_dir, odd_dir, tmp_path):
    folder = _folder(spark, small_dir, tmp_path / "data")
    tickets, area = f"{folder}/tickets.parquet", str(tmp_path / "area")
    history_spec.history_spec(spark, tickets, area)
    shutil.copyfile(f"{odd_dir}/tickets.parquet", f"{tickets}/part-0.parquet")
    spec = history_spec.history_spec(spark, tickets, area)
    assert spec == features.fit_feature_spec(current_tickets(spark.read.parquet(f"{odd_dir}/tickets.parquet")))
