"""Access to the Parquet tables of a ticket data folder.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Readers stay lazy so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKETS = "tickets"
BUILDINGS = "buildings"
REQUESTS = "requests"
EXPORT_LINES = "export_lines"
HISTORY_EXPORT_LINES = "history_export_lines"
MODEL_DOCUMENTS = "model_documents"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ticket history: every exported version of every ticket."""
    return read_table(spark, data_dir, TICKETS)


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The building register."""
    return read_table(spark, data_dir, BUILDINGS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ticket requests waiting to be scored."""
    return read_table(spark, data_dir, REQUESTS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports, one row per line (a record may hold a quoted newline)."""
    return read_table(spark, data_dir, EXPORT_LINES)


def read_history_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV exports of tickets that are in the history, in the form of ``export_lines``."""
    return read_table(spark, data_dir, HISTORY_EXPORT_LINES)


def read_model_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved tree-ensemble models as JSON documents, one row per version."""
    return read_table(spark, data_dir, MODEL_DOCUMENTS)
