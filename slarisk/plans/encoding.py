"""Views of the feature encoding: vocabularies, indicators and model input vectors.

These are the inspection and audit views of what the scorer feeds the models; the
scorer itself builds the same expressions column by column (see ``operators``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slarisk.functions import lookups
from slarisk.functions.cyclical import CYCLIC_COLUMNS
from slarisk.operators.features import FeatureSpec, indicator_array
from slarisk.operators.scoring import feature_vector, with_building_code
from slarisk.operators.trees import TreeEnsemble


def contractor_indicators(current: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each ticket's contractor (missing as ``UNK``) one-hot encoded over the fitted vocabulary."""
    contractor = lookups.contractor_or_unknown("management")
    return current.select(
        "ticket_id", contractor.alias("contractor"), indicator_array(contractor, spec.contractors).alias("indicators")
    )


def category_indicators(current: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each ticket's category one-hot encoded; missing or unseen categories give all zeros."""
    return current.select("ticket_id", indicator_array(F.col("macro_category"), spec.categories).alias("indicators"))


def numeric_features(current: DataFrame) -> DataFrame:
    """The eight numeric model inputs of each ticket as doubles; nulls stay null."""
    return current.select(
        "ticket_id",
        F.col("sla_hours").cast("double").alias("sla_hours"),
        F.col("urgency_level").cast("double").alias("urgency_level"),
        *[F.col(c).cast("double").alias(c) for c in CYCLIC_COLUMNS],
    )


def feature_matrix(current: DataFrame, spec: FeatureSpec, model: TreeEnsemble) -> DataFrame:
    """Each ticket's input vector in the model's feature order (missing values stay null)."""
    coded = with_building_code(current, spec)
    return coded.select("ticket_id", F.array(*feature_vector(model.feature_names, spec)).alias("features"))


def dimension_values(current: DataFrame) -> DataFrame:
    """Selectable values per dimension with their 0-based position.

    Categories (non-null) and contractors (missing as ``UNK``) are ordered by code point,
    buildings numerically.  One pass reduces the three dimensions to distinct values, in every
    task before the shuffle, so each window sees one row per value.
    """

    def value(dimension: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), text.alias("value"), number.cast("bigint").alias("num"))

    building = F.col("building_id")
    dimensions = F.array(
        value("category", F.col("macro_category"), F.lit(None)),
        value("contractor", lookups.contractor_or_unknown("management"), F.lit(None)),
        value("building", building.cast("string"), building),
    )
    values = current.select(F.explode(dimensions).alias("v")).select("v.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return values.select("dimension", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))


def category_names(current: DataFrame) -> DataFrame:
    """Each distinct category code of the history with its display name."""
    return (
        current.where(F.col("macro_category").isNotNull())
        .select("macro_category")
        .distinct()
        .select("macro_category", lookups.category_name("macro_category").alias("category_name"))
    )


def urgency_multiplier(current: DataFrame) -> DataFrame:
    """Each ticket's urgency level and its score multiplier."""
    return current.select("ticket_id", "urgency_level", lookups.urgency_multiplier("urgency_level").alias("urgency_mult"))
