"""Distributed running totals and rank statistics.

Running totals over an unbounded ordered set (for instance every distinct score of a
model) must not pass through a single task.  ``running_totals`` range-partitions the
rows by the ordering column, checkpoints them so that every later pass sees the same
partitions, sums each partition, turns the per-partition sums (one row per partition)
into offsets, and adds each row's offset to its within-partition running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.sinks import ensure_checkpoint_dir

_PID = "_range_part"


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over all rows with ``order_col`` at most this row's.

    ``order_col`` must be unique per row (aggregate first); the result is exact.
    """
    n = partitions or _partitions(df)
    ensure_checkpoint_dir(df.sparkSession)
    # The input is materialized first, so range sampling and partitioning read it once
    # instead of recomputing its plan; the partitioned copy is materialized too, so
    # every later pass sees the same partition ids.
    base = df.checkpoint()
    ranged = base.repartitionByRange(n, F.col(order_col).asc()).withColumn(_PID, F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    upto = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(upto).alias(f"_loc_{v}") for v in value_cols])
    # ``offsets`` has one row per range partition, a bound set by the caller.
    joined = local.join(F.broadcast(offsets), _PID)
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"cum_{v}") for v in value_cols],
    )


def mann_whitney_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """One row: positives, negatives and the ROC AUC of ``score_col`` for binary ``label_col``.

    AUC is the probability that a random positive outscores a random negative, ties
    counting one half.  Rows are first reduced to one row per distinct score.
    """
    labelled = df.where(F.col(label_col).isNotNull() & F.col(score_col).isNotNull())
    per_score = labelled.groupBy(F.col(score_col).alias("score")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )
    cum = running_totals(per_score, "score", ["neg"])
    u = cum.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")).cast("double") + F.lit(0.5) * F.col("neg")))
        .alias("u"),
    )
    return u.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def r_squared(target: str, prediction: str) -> F.Column:
    """R-squared aggregate of ``prediction`` against ``target``; null when the target is constant.

    The total sum of squares uses Spark's numerically stable population variance.
    """
    t, p = F.col(target).cast("double"), F.col(prediction).cast("double")
    sse = F.sum((t - p) * (t - p))
    sst = F.var_pop(t) * F.count(t)
    return F.when(sst > 0, F.lit(1.0) - sse / sst)
