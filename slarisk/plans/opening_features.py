"""What was known about a ticket's contractor and building when the ticket opened.

A contractor can have a third of all tickets, so its tickets can't be sorted in one task.  Running totals are
taken within each of the contractor's days, and over its days: the first is shared by many tasks, the second
is small, with a row for each day.  The rows of a day are the tickets' openings and closings, so the
totals are found where the tickets are and need not be joined to them.  Buildings are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions.lookups import contractor_or_unknown

_DAY = 86_400_000_000


def totals_before(found: DataFrame, tickets: DataFrame, key: str) -> DataFrame:
    """Add to each row of ``found``, a ticket that opened at ``moment`` (in microseconds), the totals of its ``key`` before.

    They are the ``tickets`` that had ``opened``, those of them ``finished``, and among the latter those with a known breach
    flag (``flagged``) and the sum of these flags (``breached``).  All are null without a key.
    """
    opening = {"moment": F.unix_micros("opened_at"), "closing": F.lit(0), "flag": F.lit(None).cast("int")}
    # A closing time before the opening counts from the opening on.
    end = F.when(F.col("closed_at").isNotNull(), F.greatest("opened_at", "closed_at"))
    closing = {"moment": F.unix_micros(end), "closing": F.lit(1), "flag": F.col("is_delayed").cast("int")}
    sums = {"events": F.count("moment"), "finished": F.sum("closing"), "flagged": F.count("flag"), "breached": F.sum("flag")}
    day = F.floor(F.col("moment") / _DAY)
    known = tickets.where(F.col(key).isNotNull())

    both = F.array(*[F.struct(*[c.alias(n) for n, c in event.items()]) for event in (opening, closing)])
    days = known.select(key, F.inline(both)).where("moment is not null").groupBy(key, day.alias("day"))
    earlier_days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.agg(*[total.alias(c) for c, total in sums.items()])
    days = days.select(key, "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_days") for c in sums])

    closings = known.select(key, *[c.alias(n) for n, c in closing.items()]).where("moment is not null")
    openings = found.withColumns({n: opening[n] for n in ("closing", "flag")})
    same_day = Window.partitionBy(key, "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    events = openings.unionByName(closings, allowMissingColumns=True).withColumn("day", day)
    events = events.withColumns({c: F.coalesce(total.over(same_day), F.lit(0)) for c, total in sums.items()})
    totals = {c: F.col(c) + F.col(f"{c}_days") for c in sums}
    totals["opened"] = totals.pop("events") - totals["finished"]
    return events.where("closing = 0").join(days, [key, "day"], "left").select(*found.columns, *[t.alias(c) for c, t in totals.items()])


def features_at_opening(current: DataFrame) -> DataFrame:
    """Open and finished tickets and breach rate of each ticket's contractor and building as it opened.

    Only tickets that opened earlier count, and only outcomes of those that had closed by then, so
    nothing is known that wasn't known at the time: these are safe inputs for a model.  Tickets without a
    contractor share the contractor ``UNK``; those without a building have no building features.
    """
    rows = current.select("ticket_id", contractor_or_unknown().alias("contractor"), F.col("building_id").alias("building"), "opened_at", "closed_at", "is_delayed")
    found = rows.select("ticket_id", "contractor", "building", F.unix_micros("opened_at").alias("moment"))
    for key in ("contractor", "building"):
        found = totals_before(found, rows, key).select(
            *found.columns,
            (F.col("opened") - F.col("finished")).alias(f"{key}_open"),
            F.col("finished").alias(f"{key}_finished"),
            F.when(F.col("flagged") > 0, 100.0 * F.col("breached") / F.col("flagged")).alias(f"{key}_breach_rate"),
        )
    return found.drop("contractor", "building", "moment")
