"""The feature spec of a ticket history that grows.

A spec belongs to one state of the history.  So it is saved with the files it was fitted on
and holds only as long as these are the history's files.  What fitting needs of each ticket's latest version
is saved too.  When files were only added, a refit reads these and that small table; when a
file was replaced or removed, it reads the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.operators.features import FeatureSpec, fit_feature_spec
from slarisk.sinks import read_table, write_table
from slarisk.sources.history import latest_per_key

_FITTED = ("ticket_id", "updated_at", "management", "macro_category", "building_id", "delay_hours")


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files of a table; no file is opened."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def history_spec(spark: SparkSession, tickets_path: str, folder: str, refit: bool = False) -> FeatureSpec:
    """The spec of the ticket table as it is now: the one saved in ``folder``, refitted if files have changed.

    With ``refit`` the whole history is read, whatever is saved.
    """
    files = {tuple(r) for r in file_versions(spark, tickets_path).collect()}
    try:
        last = None if refit else read_table(spark, f"{folder}/spec").first()
    except FileNotFoundError:
        last = None
    known = {tuple(f) for f in last["files"]} if last else set()
    if known == files and last:
        return FeatureSpec.from_row(last)
    tickets = spark.read.parquet(tickets_path)
    if known and known < files:
        added = spark.read.schema(tickets.schema).parquet(*[path for path, *_ in files - known])
        rows = spark.read.parquet(last["tickets"]).unionByName(added.select(*_FITTED))
    else:
        rows = tickets.select(*_FITTED)
    latest = write_table(latest_per_key(rows, "ticket_id", "updated_at"), f"{folder}/tickets")
    spec = fit_feature_spec(latest)
    fitted_on = spark.createDataFrame([(sorted(files),)], "files array<struct<path: string, length: long, modified: timestamp>>")
    state = latest.inputFiles()[0].rpartition("/")[0]
    write_table(spec.to_frame(spark).crossJoin(fitted_on).withColumn("tickets", F.lit(state)), f"{folder}/spec")
    return spec
