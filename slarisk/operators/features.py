"""Feature encoding: the fitted spec and the model input columns.

The spec holds what encoding needs from the whole current history:

* ``contractors``: distinct contractors with a missing one as ``UNK``, by code point;
* ``categories``: distinct non-null categories, by code point;
* ``buildings``: distinct non-null building ids, ascending numerically; a building's
  code is its 0-based position (10 comes before 101);
* ``shift``: ``abs(min(delay_hours)) + 1``, which turns the regressor's log output back
  into hours.

It is fitted once on the whole history and saved next to the models; requests and
filtered reports reuse it unchanged, so one new building or a new least delay never
renumbers or shifts existing scores.  The vocabularies are bounded by the domain (a
campus has a few hundred buildings and a dozen contractors); fitting reduces them to
distinct values in a distributed aggregation and brings at most a bounded number of
rows to the driver, refusing beyond ``MAX_VALUES`` rather than pulling an unbounded list.

Feature columns are plain expressions: indicators compare text exactly, and the
building code is a literal map lookup for the usual few hundred buildings, falling
back to a join with the dictionary table for larger registers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slarisk.functions import lookups
from slarisk.functions.cyclical import CYCLIC_COLUMNS, cyclical_columns
from slarisk.operators.ranking import running_totals
from slarisk.sources.models import BUILDING_CODE, CATEGORY_PREFIX, CONTRACTOR_PREFIX

# Distinct contractors, categories and buildings that the driver holds together at most.
MAX_VALUES = 5_000_000
# Up to this many buildings the code is a literal map in the expression; beyond, a join.
MAP_LITERAL_LIMIT = 5_000
UNSEEN_CODE = -1

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("contractors", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("buildings", T.ArrayType(T.LongType())),
        T.StructField("shift", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class FeatureSpec:
    """Encoding state fitted on the whole current ticket history."""

    contractors: tuple[str, ...]
    categories: tuple[str, ...]
    buildings: tuple[int, ...]
    shift: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The spec as a one-row DataFrame (the saved form)."""
        row = (list(self.contractors), list(self.categories), list(self.buildings), self.shift)
        return spark.createDataFrame([row], SPEC_SCHEMA)

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Write the spec as a one-row JSON table (replacing an earlier one only if asked)."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite" if replace else "errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeatureSpec:
        """Read a spec written by :meth:`save`."""
        rows = spark.read.schema(SPEC_SCHEMA).json(path).take(2)
        if len(rows) != 1:
            raise ValueError(f"expected one feature spec row at {path}, found {len(rows)}")
        return FeatureSpec.from_row(rows[0])

    @staticmethod
    def from_row(row) -> FeatureSpec:
        return FeatureSpec(
            tuple(row["contractors"] or ()),
            tuple(row["categories"] or ()),
            tuple(int(b) for b in (row["buildings"] or ())),
            None if row["shift"] is None else float(row["shift"]),
        )

    # -- encoders ---------------------------------------------------------------

    def building_code(self, building_id: str | Column = "building_id") -> Column:
        """0-based code of a building in the history; -1 for null or unseen ids."""
        c = F.col(building_id) if isinstance(building_id, str) else building_id
        if len(self.buildings) > MAP_LITERAL_LIMIT:
            raise ValueError("building register too large for a literal map; use with_building_codes()")
        codes = {b: i for i, b in enumerate(self.buildings)}
        hit = lookups.lookup(codes, c.cast("bigint"), key_type="bigint", value_type="int")
        return F.coalesce(hit, F.lit(UNSEEN_CODE))

    def with_building_codes(self, df: DataFrame, spark: SparkSession, out_col: str = BUILDING_CODE) -> DataFrame:
        """Add the building code as a column, by map lookup or, for large registers, by join."""
        if len(self.buildings) <= MAP_LITERAL_LIMIT:
            return df.withColumn(out_col, self.building_code())
        dictionary = spark.createDataFrame(
            [(b, i) for i, b in enumerate(self.buildings)], "building_id bigint, _code int"
        )
        return (
            df.join(dictionary, "building_id", "left")
            .withColumn(out_col, F.coalesce(F.col("_code"), F.lit(UNSEEN_CODE)))
            .drop("_code")
        )


def spec_values(current: DataFrame, *per: str) -> DataFrame:
    """What a spec is made of, in one distributed pass: distinct values and the least delay, for each group of ``per``.

    A grouping-sets aggregation yields one row per distinct contractor, category and
    building plus a grand-total row carrying the least delay; ``gid`` tells them apart.
    """
    values = current.select(
        *per,
        lookups.contractor_or_unknown().alias("contractor"),
        F.col("macro_category").alias("category"),
        F.col("building_id").cast("bigint").alias("building"),
        F.col("delay_hours").cast("double").alias("delay"),
    )
    sets = [[*per, "contractor"], [*per, "category"], [*per, "building"], [*per]]
    grouped = values.groupingSets(sets, *per, "contractor", "category", "building")
    return grouped.agg(F.grouping_id().alias("gid"), F.min("delay").alias("min_delay"))


def collect_spec_values(values: DataFrame, specs: int = 1) -> list[Row]:
    """The values of so many specs; more than ``MAX_VALUES`` for each are refused instead of collected."""
    limit = (MAX_VALUES + 1) * specs
    rows = values.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("vocabularies too large to fit a feature spec")
    return rows


def spec_of(rows: list[Row]) -> FeatureSpec:
    """The spec that the rows of :func:`spec_values` make up."""
    contractors, categories, buildings, min_delay = [], [], [], None
    for r in rows:
        if r["gid"] == 0b011:
            contractors.append(r["contractor"])
        elif r["gid"] == 0b101 and r["category"] is not None:
            categories.append(r["category"])
        elif r["gid"] == 0b110 and r["building"] is not None:
            buildings.append(int(r["building"]))
        elif r["gid"] == 0b111:
            min_delay = r["min_delay"]
    shift = None if min_delay is None else abs(float(min_delay)) + 1.0
    # Python orders text by code point, as the SQL definition of the vocabularies does.
    return FeatureSpec(tuple(sorted(contractors)), tuple(sorted(categories)), tuple(sorted(buildings)), shift)


def fit_feature_spec(current: DataFrame) -> FeatureSpec:
    """Fit the encoding state on the current ticket history; only its distinct values reach the driver."""
    return spec_of(collect_spec_values(spec_values(current)))


def delay_shift(current: DataFrame) -> DataFrame:
    """One row: the least known delay and the shift ``abs(min) + 1`` (null if no delay)."""
    return current.agg(F.min(F.col("delay_hours").cast("double")).alias("min_delay_hours")).select(
        "min_delay_hours", (F.abs("min_delay_hours") + F.lit(1.0)).alias("shift")
    )


def building_dictionary(current: DataFrame) -> DataFrame:
    """Each distinct non-null building id with its code, the number of smaller ids.

    The ids are reduced to the distinct set, and their codes are running totals over ranges of
    ids, so neither a task nor the driver holds them all.
    """
    ids = current.select(F.col("building_id").cast("bigint").alias("building_id")).where(F.col("building_id").isNotNull())
    numbered = running_totals(ids.distinct().withColumn("one", F.lit(1)), "building_id", ["one"])
    return numbered.select("building_id", (F.col("cum_one") - 1).cast("int").alias("building_code"))


def indicator_array(value: Column, vocabulary: list[str] | tuple[str, ...]) -> Column:
    """0/1 entries, one per vocabulary entry in order, 1 where it equals ``value`` exactly."""
    if not vocabulary:
        return F.array().cast("array<int>")
    return F.transform(F.lit(list(vocabulary)), lambda v: F.coalesce((value == v).cast("int"), F.lit(0)))


def feature_column(name: str, spec: FeatureSpec) -> Column:
    """The expression for one model feature, from ticket-shaped columns.

    Ticket-shaped means ``sla_hours``, ``urgency_level``, the six cyclic columns,
    ``management``, ``macro_category`` and ``building_code`` (see
    :meth:`FeatureSpec.with_building_codes`).
    """
    if name == "SLA_hours":
        return F.col("sla_hours").cast("double")
    if name == "urgency_level" or name in CYCLIC_COLUMNS:
        return F.col(name).cast("double")
    if name.startswith(CONTRACTOR_PREFIX):
        value = name[len(CONTRACTOR_PREFIX):]
        return F.when(lookups.contractor_or_unknown() == F.lit(value), 1.0).otherwise(0.0)
    if name.startswith(CATEGORY_PREFIX):
        value = name[len(CATEGORY_PREFIX):]
        return F.when(F.col("macro_category") == F.lit(value), 1.0).otherwise(0.0)
    if name == BUILDING_CODE:
        return F.col(BUILDING_CODE).cast("double")
    raise ValueError(f"model feature cannot be built from ticket columns: {name!r}")


def feature_columns(names: list[str] | tuple[str, ...], spec: FeatureSpec) -> list[Column]:
    """All model features in model order; fails on a name that cannot be built."""
    return [feature_column(n, spec) for n in names]


def encode_requests(requests: DataFrame) -> DataFrame:
    """Give requests the ticket-shaped columns: level, SLA hours and cyclic time."""
    return requests.withColumns(
        {
            "urgency_level": lookups.urgency_level("urgency"),
            "sla_hours": lookups.sla_label_hours("sla_label"),
            **cyclical_columns(),
        }
    )
