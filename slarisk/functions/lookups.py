"""Literal lookups of the ticket domain, as JVM-side map expressions.

All comparisons are exact: case, accents and surrounding spaces matter, so a label such
as ``' Urgency'`` or ``'emergency'`` is not a known value.  Lookups are ``try_element_at``
over literal maps, which Catalyst folds into the surrounding whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Urgency labels and their levels, in level order.
URGENCY_LEVELS = {"No emergency": 0, "Urgency": 1, "Emergency": 2}

# Multiplier of the Risk Priority Score per urgency level.
URGENCY_MULTIPLIERS = {0: 1.0, 1: 1.5, 2: 2.0}

# SLA labels offered to requesters and the hours each allows.
SLA_LABEL_HOURS = {
    "45 min (0.75h)": 0.75,
    "60 min (1h)": 1.0,
    "120 min (2h)": 2.0,
    "3h": 3.0,
    "5h": 5.0,
    "12h": 12.0,
    "24h": 24.0,
    "10 days (240h)": 240.0,
}

# The valid SLA tiers in hours.
SLA_HOURS = (0.75, 1.0, 2.0, 3.0, 5.0, 12.0, 24.0, 240.0)

# Maintenance category codes and their display names; other codes are "General".
CATEGORY_NAMES = {
    "ar": "Architecture",
    "av": "Audio-Video",
    "ce": "Summer Climate",
    "ci": "Winter Climate",
    "el": "Electrical",
    "ie": "Elevators",
    "is": "Water-Sanitary",
    "me": "Edile (Masonry)",
    "ms": "Window Frames",
    "mv": "Green areas",
    "pu": "Cleaning",
}
GENERAL_CATEGORY = "General"

# Stand-in for a missing contractor when encoding features.
UNKNOWN_CONTRACTOR = "UNK"


def literal_map(mapping: dict, key_type: str | None = None, value_type: str | None = None) -> Column:
    """A ``MapType`` literal built from a small Python dict."""
    pairs = []
    for k, v in mapping.items():
        kc = F.lit(k) if key_type is None else F.lit(k).cast(key_type)
        vc = F.lit(v) if value_type is None else F.lit(v).cast(value_type)
        pairs.extend([kc, vc])
    return F.create_map(*pairs) if pairs else F.create_map()


def lookup(mapping: dict, key: Column, key_type: str | None = None, value_type: str | None = None) -> Column:
    """Value of ``key`` in ``mapping``; null for a null or absent key."""
    return F.try_element_at(literal_map(mapping, key_type, value_type), key)


def urgency_level(label: str | Column = "urgency") -> Column:
    """Urgency label to level 0, 1 or 2; null for null or any other text."""
    c = F.col(label) if isinstance(label, str) else label
    return lookup(URGENCY_LEVELS, c, value_type="int")


def urgency_multiplier(level: str | Column = "urgency_level") -> Column:
    """Urgency level to the score multiplier; null for null or an invalid level such as 3."""
    c = F.col(level) if isinstance(level, str) else level
    return lookup(URGENCY_MULTIPLIERS, c.cast("int"), key_type="int", value_type="double")


def sla_label_hours(label: str | Column = "sla_label") -> Column:
    """SLA label to allowed hours; null for null or an unknown label."""
    c = F.col(label) if isinstance(label, str) else label
    return lookup(SLA_LABEL_HOURS, c, value_type="double")


def category_name(code: str | Column = "macro_category") -> Column:
    """Display name of a category code; unnamed codes are ``General``, null stays null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(lookup(CATEGORY_NAMES, c), F.lit(GENERAL_CATEGORY))
    )


def contractor_or_unknown(management: str | Column = "management") -> Column:
    """Contractor with a missing value shown as ``UNK`` (for encoding and pick lists only)."""
    c = F.col(management) if isinstance(management, str) else management
    return F.coalesce(c, F.lit(UNKNOWN_CONTRACTOR))


def is_one_of(col: str | Column, values) -> Column:
    """True when ``col`` is exactly one of ``values``; false (not null) for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(values)), F.lit(False))
