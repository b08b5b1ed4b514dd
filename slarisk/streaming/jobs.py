"""Streaming jobs over a data folder: run to the end of the available input, then report.

Each job keeps its checkpoint, its table of current tickets and its reports in an ``area``
folder of the shared folder (see :mod:`slarisk.sinks`) that belongs to it alone.  A run uses
``Trigger.availableNow``: it processes everything not yet processed, in micro-batches, and
stops.  Running the job again, or restarting it after a crash, resumes from the checkpoint.

The ticket feed delivers versions in any order and may repeat them.  Each micro-batch is
merged into a current-ticket table (see :mod:`slarisk.plans.upsert`) as the batch of its own
number, so a replayed micro-batch replaces its own files and nothing else, and a later
version replaces a ticket's contribution however late it comes.  Reports are aggregations of
that table; each is written once per state of the table, to a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.plans import upsert
from slarisk.plans.portfolio import utc_date
from slarisk.sinks import committed
from slarisk.sources.tables import table_path
from slarisk.streaming.sources import feed_version, read_table_stream

BREACH_ALERT_THRESHOLD = 25


def _run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def track_current_tickets(
    spark: SparkSession, data_dir: str, area: str, max_files_per_trigger: int | None = None,
    after_batch: Callable[[DataFrame, str], None] | None = None,
) -> tuple[DataFrame, int]:
    """Bring the current-ticket table in ``area`` up to date; return it with its state's number.

    ``after_batch`` gets the table as it stands after a micro-batch, and the batch's name.
    """
    version = feed_version(spark, data_dir, "tickets")
    table = f"{area}/{version}/tickets"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        upsert.apply_batch(session, table, batch, seq=batch_id + 1)
        if after_batch:
            after_batch(upsert.read_current_table(session, table), f"{version}-{batch_id}")

    query = (
        read_table_stream(spark, data_dir, "tickets", max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{area}/{version}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_until_caught_up(query)
    state = upsert.compact(spark, table)
    current = upsert.read_current_table(spark, table)
    if current is None:  # no file has arrived yet
        current = upsert.merge_versions(None, spark.read.parquet(table_path(data_dir, "tickets")))
    return current, state


def _report(spark: SparkSession, data_dir: str, area: str, name: str, state: int, rows: DataFrame) -> DataFrame:
    """Write ``rows``, made from state number ``state`` of the table, unless an earlier run did."""
    folder = f"{area}/{feed_version(spark, data_dir, 'tickets')}/{name}"
    path = f"{folder}/upto={state}"
    if state in committed(spark, folder, "upto="):
        return spark.read.parquet(path)
    rows.write.mode("overwrite").parquet(path)  # at most a run that broke off has written there
    return spark.read.parquet(path)


def stream_current_tickets(spark: SparkSession, data_dir: str, area: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current version of every ticket from the ticket stream, as a table; return it."""
    return track_current_tickets(spark, data_dir, area, max_files_per_trigger)[0]


def stream_daily_breach_rate(spark: SparkSession, data_dir: str, area: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily breach counts by urgency level over current ticket versions, kept up to date."""
    current, state = track_current_tickets(spark, data_dir, area, max_files_per_trigger)
    breached = F.count(F.when(F.col("is_delayed") == 1, 1))
    daily = (
        current.where(F.col("urgency_level").isNotNull())
        .groupBy(utc_date("opened_at").alias("opening_date"), "urgency_level")
        .agg(F.count("is_delayed").alias("tickets"), breached.alias("breached"))
    )
    rate = F.when(F.col("tickets") > 0, F.lit(100.0) * F.col("breached") / F.col("tickets"))
    return _report(spark, data_dir, area, "daily_breach_rate", state, daily.withColumn("breach_rate", rate))


def week_start(ts: str) -> Column:
    """The Monday, in UTC, of a timestamp's ISO week."""
    return F.date_sub(F.next_day(utc_date(ts), "Mon"), 7)


def building_week_breaches(current: DataFrame, threshold: int) -> DataFrame:
    """Building-weeks with at least ``threshold`` breaches among current tickets."""
    return (
        current.where(F.col("building_id").isNotNull() & (F.col("is_delayed") == 1))
        .groupBy("building_id", week_start("opened_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("breached"))
        .where(F.col("breached") >= threshold)
    )


def stream_building_breach_alerts(
    spark: SparkSession, data_dir: str, area: str, threshold: int = BREACH_ALERT_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Building-weeks whose current tickets hold at least ``threshold`` breaches.

    Each micro-batch also appends building-weeks that newly stand at the threshold to an
    alert log, at most once each: one already in the log is never appended again, and a
    replayed batch rewrites only its own partition of the log.
    """
    log_path = f"{area}/alert_log"

    def alert(current: DataFrame, batch: str) -> None:
        crossing = building_week_breaches(current, threshold).select("building_id", "week_start")
        try:
            log = current.sparkSession.read.schema("building_id long, week_start date, batch string").parquet(log_path)
            crossing = crossing.join(log.where(F.col("batch") != batch), ["building_id", "week_start"], "left_anti")
        except AnalysisException:
            pass  # no alert so far
        (
            crossing.withColumn("batch", F.lit(batch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(log_path)
        )

    current, state = track_current_tickets(spark, data_dir, area, max_files_per_trigger, alert)
    return _report(spark, data_dir, area, f"breaches_from_{threshold}", state, building_week_breaches(current, threshold))


def stream_open_backlog(spark: SparkSession, data_dir: str, area: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open tickets per building from the current ticket versions, written as a table."""
    current, state = track_current_tickets(spark, data_dir, area, max_files_per_trigger)
    backlog = (
        current.where(F.col("closed_at").isNull() & F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(F.count(F.lit(1)).alias("open_tickets"), F.min("opened_at").alias("oldest_opened_at"))
    )
    return _report(spark, data_dir, area, "open_backlog", state, backlog)


def stream_score_requests(
    spark: SparkSession, data_dir: str, area: str, score: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score requests as they arrive into an exactly-once file sink; return the sink's rows.

    ``score`` is a per-row (stateless) scoring function with spec and models fixed for
    the run.
    """
    area = f"{area}/{feed_version(spark, data_dir, 'requests')}"
    requests = read_table_stream(spark, data_dir, "requests", max_files_per_trigger)
    out = f"{area}/scored_requests"
    query = (
        score(requests)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{area}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_until_caught_up(query)
    return spark.read.parquet(out)
