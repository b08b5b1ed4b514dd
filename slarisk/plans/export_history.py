"""Exports held against the ticket history: an audit of the exports, and a history completed from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slarisk.sources.exports import EXPORT_COLUMNS, missing_as_null

VALUE_COLUMNS = [c for c in EXPORT_COLUMNS.values() if c != "ticket_id"]
_TEXTS = ("urgency", "macro_category", "management")


def reconcile(accepted: DataFrame, current: DataFrame) -> DataFrame:
    """Every accepted export record with the columns in which it differs from its current ticket.

    Values compare exactly, null with null only; history text that an export can only write as a
    missing value counts as null.
    """

    def stored(name: str) -> Column:
        return missing_as_null(F.col(name)) if name in _TEXTS else F.col(name)

    history = current.select("ticket_id", F.struct(*[stored(c).alias(c) for c in VALUE_COLUMNS]).alias("old"))
    joined = accepted.join(history, "ticket_id", "left")
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in sorted(VALUE_COLUMNS)]))
    missing = F.col("old").isNull()
    joined = joined.withColumn("differing_columns", F.when(missing, F.array().cast("array<string>")).otherwise(differing))
    status = F.when(missing, "missing").when(F.size("differing_columns") > 0, "differs").otherwise("agrees")
    return joined.select("export_id", "line_no", "ticket_id", status.alias("status"), "differing_columns")


def complete_history(current: DataFrame, accepted: list[DataFrame]) -> DataFrame:
    """One row per ticket of the history or the exports.

    A closed ticket keeps its values.  An open or unknown one takes those of its last export record:
    the greatest export, then the greatest line, then the table that comes first in ``accepted``.
    An open ticket that was never exported keeps its values.  All candidates of a ticket meet in one
    window, and each task passes on only the best of its own.
    """

    closed = F.col("closed_at").isNotNull()
    history = current.select("ticket_id", F.lit("history").alias("source"), *VALUE_COLUMNS, F.when(closed, 0).otherwise(2).alias("_order"))
    parts = [history.withColumns({"_export": F.lit(None).cast("bigint"), "_line": F.lit(None).cast("int"), "_table": F.lit(0)})]
    for i, rows in enumerate(accepted):
        exported = rows.select("ticket_id", F.lit("export").alias("source"), *VALUE_COLUMNS, F.lit(1).alias("_order"), F.col("export_id").alias("_export"), F.col("line_no").alias("_line"))
        parts.append(exported.withColumn("_table", F.lit(i)))
    best = Window.partitionBy("ticket_id").orderBy("_order", F.col("_export").desc(), F.col("_line").desc(), "_table")
    rows = reduce(DataFrame.unionByName, parts).withColumn("_rank", F.row_number().over(best))
    return rows.where(F.col("_rank") == 1).select("ticket_id", "source", *VALUE_COLUMNS)
