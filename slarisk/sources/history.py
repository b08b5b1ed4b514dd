"""The current ticket history: one row per ticket, its latest exported version.

The ticketing system exports a ticket several times (opened, then closed, sometimes
with another contractor), and some rows are exact repeats.  Every report reads the
current version of each ticket.

The reduction is a ``row_number`` window over ``ticket_id`` ordered by ``updated_at``
descending, kept at rank 1.  Spark plans it with a partial ``WindowGroupLimit`` on the
map side, so each map task already keeps one row per ticket before the shuffle (which
also defuses a hot ticket id), and Catalyst prunes every column the caller does not
use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_version_rank"


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Rows of ``df`` with the greatest ``order_col`` per ``key``, one per key.

    Rows equal in ``key`` and ``order_col`` must be equal in every column for the
    result to be unique; the ticket tables promise this.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def current_tickets(tickets: DataFrame) -> DataFrame:
    """Reduce the ticket history to the current (latest ``updated_at``) version of each ticket."""
    return latest_per_key(tickets, "ticket_id", "updated_at")
