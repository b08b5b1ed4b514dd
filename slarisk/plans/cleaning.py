"""The cleaned ticket table: one row per ticket, one spelling per value, consistent flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slarisk.functions import lookups
from slarisk.sources.exports import EXPORT_COLUMNS

# All characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: str | Column) -> Column:
    """The text without leading and trailing white space of any kind; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def clean_tickets(current: DataFrame) -> DataFrame:
    """Current tickets with every value in its one valid spelling; none is dropped.

    * An urgency label in other case or spacing gets its usual spelling.  If it can't be read, the
      urgency level decides.  The level then follows the label, so both always agree.
    * Categories are in lower case, contractors in upper case; codes that aren't known stay.
    * Time allowed that isn't one of the SLA tiers is unknown, as is a delay that isn't a number.
    * A ticket is delayed if its delay is above zero.  Without a delay a valid flag stays.

    Cleaning the result again changes nothing.
    """
    labels = {label.lower(): label for label in lookups.URGENCY_LEVELS}
    by_level = {level: label for label, level in lookups.URGENCY_LEVELS.items()}
    label = F.coalesce(
        lookups.lookup(labels, F.lower(trimmed("urgency"))),
        lookups.lookup(by_level, F.col("urgency_level"), key_type="int"),
    )
    delay = F.when(~F.isnan("delay_hours"), F.col("delay_hours"))
    cleaned = {
        "urgency": label,
        "urgency_level": lookups.urgency_level(label),
        "macro_category": F.lower(trimmed("macro_category")),
        "management": F.upper(trimmed("management")),
        "sla_hours": F.when(F.col("sla_hours").isin(list(lookups.SLA_HOURS)), F.col("sla_hours")),
        "delay_hours": delay,
        "is_delayed": F.when(delay.isNotNull(), (delay > 0).cast("int")).when(F.col("is_delayed").isin(0, 1), F.col("is_delayed")),
    }
    return current.select(*[cleaned.get(c, F.col(c)).alias(c) for c in EXPORT_COLUMNS.values()])
