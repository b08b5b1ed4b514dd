"""Split a building's or contractor's breach rate into the mix of its tickets and their handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def breach_gap_breakdown(current: DataFrame) -> DataFrame:
    """Breach rate, the rate expected from similar tickets, and the portfolio's, per building and contractor.

    Similar tickets share category and urgency level, a null counting as a value.  What the expected
    rate is above the portfolio's comes from harder tickets; what the actual rate is above the
    expected one comes from their handling.  Tickets are counted once, into one row per combination
    of the four columns; all that follows reads these rows.
    """
    known = current.where(F.col("is_delayed").isNotNull())
    cells = known.groupBy("building_id", "management", "macro_category", "urgency_level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("breaches")
    )
    cohort = Window.partitionBy("macro_category", "urgency_level")
    cells = cells.withColumn("expected", F.col("n") * F.sum("breaches").over(cohort) / F.sum("n").over(cohort))
    dimensions = F.array(
        F.struct(F.lit("building").alias("dimension"), F.col("building_id").cast("string").alias("value")),
        F.struct(F.lit("contractor").alias("dimension"), F.col("management").alias("value")),
        F.struct(F.lit("portfolio").alias("dimension"), F.lit("all").alias("value")),
    )
    rows = cells.select(F.explode(dimensions).alias("d"), "n", "breaches", "expected").where(F.col("d.value").isNotNull())
    rates = rows.groupBy("d.dimension", "d.value").agg(
        F.sum("n").alias("tickets"),
        (100.0 * F.sum("breaches") / F.sum("n")).alias("breach_rate"),
        (100.0 * F.sum("expected") / F.sum("n")).alias("expected_rate"),
    )
    # One row per building and contractor is left by now.
    portfolio = F.max(F.when(F.col("dimension") == "portfolio", F.col("breach_rate"))).over(Window.partitionBy(F.lit(0)))
    return rates.withColumn("portfolio_rate", portfolio).where(F.col("dimension") != "portfolio")
