"""A persistent current-ticket table updated batch by batch.

The table is a committed base plus the batches merged since, all immutable:

* applying a batch writes only that batch, reduced to its latest version per ticket,
  as ``<table>/deltas/seq=<n>`` (work proportional to the batch, not the table);
* every ``compact_every`` deltas, the current state is written as a new base
  ``<table>/base/upto=<n>``, covering the deltas up to ``n``;
* the current table is the latest committed base plus the later deltas, reduced to the
  version with the greatest ``updated_at`` per ticket.

A write counts once Spark's job commit has written its ``_SUCCESS`` marker, so a crash
mid-write leaves the earlier state intact and a rerun simply writes again.  The merge
(later ``updated_at`` wins; an older or equal version never replaces a stored one) is
associative, commutative and idempotent, so batch boundaries, batch order and
reapplying a batch after a stop all give the same table.  Nothing is deleted; earlier
bases and deltas stay readable until an operator removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.sinks import committed
from slarisk.sources.history import latest_per_key

UPSERT_COLUMNS = (
    "ticket_id", "building_id", "urgency", "urgency_level", "macro_category", "management", "sla_hours",
    "opened_at", "closed_at", "delay_hours", "is_delayed", "updated_at",
)
COMPACT_EVERY = 8


def committed_deltas(spark: SparkSession, table: str) -> list[int]:
    """Sequence numbers of the committed batches of ``table``."""
    return committed(spark, f"{table}/deltas", "seq=")


def committed_bases(spark: SparkSession, table: str) -> list[int]:
    """The delta sequence numbers covered by each committed base of ``table``."""
    return committed(spark, f"{table}/base", "upto=")


def merge_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored rows and batch rows reduced to the latest version per ticket."""
    rows = batch.select(*UPSERT_COLUMNS)
    if stored is not None:
        rows = stored.select(*UPSERT_COLUMNS).unionByName(rows)
    return latest_per_key(rows, "ticket_id", "updated_at")


def read_current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The current table: latest committed base plus later deltas; ``None`` before any batch."""
    bases = committed_bases(spark, table)
    upto = bases[-1] if bases else 0
    pending = [n for n in committed_deltas(spark, table) if n > upto]
    parts = [f"{table}/base/upto={upto}"] if bases else []
    parts += [f"{table}/deltas/seq={n}" for n in pending]
    if not parts:
        return None
    if bases and not pending:
        return spark.read.parquet(parts[0])
    return merge_versions(None, spark.read.parquet(*parts))


def compact(spark: SparkSession, table: str) -> int:
    """Write the current table as a new base covering every committed delta; return its number."""
    deltas = committed_deltas(spark, table)
    bases = committed_bases(spark, table)
    if not deltas or (bases and bases[-1] >= deltas[-1]):
        return bases[-1] if bases else 0
    current = read_current_table(spark, table)
    current.write.mode("overwrite").parquet(f"{table}/base/upto={deltas[-1]}")
    return deltas[-1]


def apply_batch(spark: SparkSession, table: str, batch: DataFrame, compact_every: int = COMPACT_EVERY, seq: int | None = None) -> int:
    """Merge one batch of ticket versions into ``table``; return the batch's sequence number.

    Callers that number their batches give ``seq``; a batch applied again then replaces itself.
    """
    if seq is None:
        seq = max(committed_deltas(spark, table), default=0) + 1
    merge_versions(None, batch).write.mode("overwrite").parquet(f"{table}/deltas/seq={seq}")
    bases = committed_bases(spark, table)
    if seq - (bases[-1] if bases else 0) >= compact_every:
        compact(spark, table)
    return seq


def upsert_by_month(spark: SparkSession, tickets: DataFrame, table: str) -> DataFrame:
    """Apply ``tickets`` to ``table``, one batch per month of ``updated_at``; return the table.

    A month's row count and checksum are recorded once it is applied, and a month that still has
    both is skipped: a run on unchanged input writes nothing.  Each batch is read by its range
    of ``updated_at``, which the scan can use to skip files.
    """
    updated = F.unix_micros("updated_at")
    checksum = F.sum(F.xxhash64(*UPSERT_COLUMNS).cast("decimal(38,0)")).cast("string")
    months = (
        tickets.groupBy(F.trunc("updated_at", "month").cast("string").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"), F.min(updated).alias("first"), F.max(updated).alias("last"))
        .orderBy("month")
        .collect()  # one row per calendar month
    )
    schema = "month string, rows long, checksum string"
    try:
        applied = {tuple(r) for r in spark.read.schema(schema).json(f"{table}/applied").collect()}
    except AnalysisException:
        applied = set()
    for m in months:
        done = (m["month"], m["rows"], m["checksum"])
        if done in applied:
            continue
        span = F.col("updated_at").between(F.timestamp_micros(F.lit(m["first"])), F.timestamp_micros(F.lit(m["last"])))
        apply_batch(spark, table, tickets.where(F.col("updated_at").isNull() if m["month"] is None else span))
        spark.createDataFrame([done], schema).coalesce(1).write.mode("append").json(f"{table}/applied")
    current = read_current_table(spark, table)
    return merge_versions(None, tickets) if current is None else current
