"""Ticket histories and models read straight from files.

``read_ticket_csv`` reads CSV files of closed tickets with a header row, as the
ticketing system exports them: fields are read as text, columns bind by header name,
missing-value tokens become nulls and fields are typed by the same rules as export
ingestion (:mod:`slarisk.sources.exports`).  ``read_model_file`` reads a saved
tree-ensemble JSON document into the ``model_documents`` shape, so that
:func:`slarisk.sources.models.load_tree_models` and the scorer take it as they take the
documents table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slarisk.sources.csv_records import read_csv_records
from slarisk.sources.exports import EXPORT_COLUMNS, NEEDED_COLUMNS, csv_fields, missing_as_null, typed_columns, values_parse


def read_ticket_csv(spark: SparkSession, path: str, bad_records: str = "fail") -> DataFrame:
    """Typed tickets from CSV files with a header; fails if a needed column is missing.

    All files under ``path`` must have the needed columns where the first file has them; another
    header fails the job.  Each record is one ticket; files without a
    ``ticket_id`` column get ids that are unique within the result.
    A record with another field count or a field that does not parse fails the job, or with
    ``bad_records="drop"`` is left out.  Many tasks share a large file.
    """
    header = spark.read.option("header", True).csv(path).columns
    has_id = "ticket_id" in header
    missing = [c for c in NEEDED_COLUMNS if c not in header and c != "ticket_id"]
    if missing:
        raise ValueError(f"CSV at {path} lacks needed columns: {', '.join(missing)}")
    place = {name: header.index(name) for name in NEEDED_COLUMNS if name in header}
    records = read_csv_records(spark, path).select("header", csv_fields("record").alias("fields"))
    same = reduce(and_, [F.get("fields", F.lit(i)).eqNullSafe(name) for name, i in place.items()])
    other = F.raise_error(F.lit("a file has its columns at other places than the first one"))
    raw = records.where(F.when(F.col("header"), F.when(same, False).otherwise(other)).otherwise(True))
    no_value = F.lit(None).cast("string")
    values = {name: missing_as_null(F.get("fields", F.lit(place[name]))) if name in header else no_value for name in NEEDED_COLUMNS}
    ok = values_parse(values, needs_id=has_id) & (F.size("fields") == len(header))
    typed = typed_columns(values)
    out = raw.select(ok.alias("_ok"), *[typed[EXPORT_COLUMNS[n]].alias(EXPORT_COLUMNS[n]) for n in NEEDED_COLUMNS])
    if bad_records == "fail":
        out = out.withColumn("_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.lit("malformed ticket record"))))
    elif bad_records != "drop":
        raise ValueError(f"bad_records must be 'drop' or 'fail', not {bad_records!r}")
    out = out.where(F.col("_ok")).drop("_ok")
    return out if has_id else out.withColumn("ticket_id", F.monotonically_increasing_id())


def write_ticket_csv(tickets: DataFrame, path: str) -> None:
    """Write tickets as CSV files that :func:`read_ticket_csv` reads.

    CSV has no null: text that is one of the tokens for missing values is read back as missing.
    """
    names = {column: header for header, column in EXPORT_COLUMNS.items()}
    rows = tickets.select(*names).withColumnsRenamed(names)
    rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_model_file(spark: SparkSession, path: str, model_name: str, version: int = 1) -> DataFrame:
    """A saved tree-ensemble JSON file as one ``model_documents`` row."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.lit(model_name).alias("model_name"),
        F.lit(version).cast("int").alias("version"),
        F.current_timestamp().alias("saved_at"),
        F.get_json_object("value", "$.learner.objective.name").alias("objective"),
        F.col("value").alias("document"),
    )
