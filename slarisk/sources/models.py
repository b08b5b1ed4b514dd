"""Saved tree-ensemble models, read as a table of tree nodes.

A model document is the JSON a gradient-boosting library saves: feature names under
``learner.feature_names``, the base score under ``learner.learner_model_param.base_score``
(a string, bracketed in newer versions), and the trees under
``learner.gradient_booster.model.trees`` as parallel arrays.  A node whose left child is
-1 is a leaf and holds its value in ``split_conditions``.

The documents are parsed with ``from_json`` and exploded with ``posexplode`` so that the
node table is an ordinary DataFrame; unsupported documents fail inside the plan through
``raise_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slarisk.functions.cyclical import CYCLIC_COLUMNS

# Objectives the scorer understands: a logistic classifier and a squared-error regressor.
SUPPORTED_OBJECTIVES = ("binary:logistic", "reg:squarederror")
SUPPORTED_BOOSTER = "gbtree"

# Model feature names built from plain ticket columns; indicator names are prefixes.
NUMERIC_FEATURES = ("SLA_hours", "urgency_level") + CYCLIC_COLUMNS
CONTRACTOR_PREFIX = "mgmt_"
CATEGORY_PREFIX = "cat_"
BUILDING_CODE = "building_code"

_TREE = T.StructType(
    [
        T.StructField("left_children", T.ArrayType(T.IntegerType())),
        T.StructField("right_children", T.ArrayType(T.IntegerType())),
        T.StructField("split_indices", T.ArrayType(T.IntegerType())),
        T.StructField("split_conditions", T.ArrayType(T.DoubleType())),
        T.StructField("default_left", T.ArrayType(T.IntegerType())),
        T.StructField("split_type", T.ArrayType(T.IntegerType())),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "learner",
            T.StructType(
                [
                    T.StructField("feature_names", T.ArrayType(T.StringType())),
                    T.StructField(
                        "learner_model_param",
                        T.StructType([T.StructField("base_score", T.StringType())]),
                    ),
                    T.StructField("objective", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "gradient_booster",
                        T.StructType(
                            [
                                T.StructField("name", T.StringType()),
                                T.StructField(
                                    "model",
                                    T.StructType([T.StructField("trees", T.ArrayType(_TREE))]),
                                ),
                            ]
                        ),
                    ),
                ]
            ),
        )
    ]
)

def feature_name_is_buildable(name: Column) -> Column:
    """True for the feature names the encoder can build from ticket columns."""
    return (
        name.isin(list(NUMERIC_FEATURES))
        | name.startswith(CONTRACTOR_PREFIX)
        | name.startswith(CATEGORY_PREFIX)
        | (name == BUILDING_CODE)
    )


def _base_margin(base_score: Column, objective: Column) -> Column:
    p = F.regexp_replace(base_score, r"[\[\]\s]", "").cast("double")
    return F.when(objective == "binary:logistic", F.log(p / (F.lit(1.0) - p))).otherwise(p)


def parse_model_documents(model_documents: DataFrame) -> DataFrame:
    """One row per model document with its parsed header and its trees array.

    Fails (at execution) on an unsupported objective or booster, and on a feature
    name the encoder cannot build.
    """
    doc = F.from_json("document", DOCUMENT_SCHEMA)
    parsed = model_documents.select(
        "model_name",
        F.col("version").cast("int").alias("version"),
        "objective",
        doc["learner"].alias("learner"),
    )
    learner = F.col("learner")
    doc_objective = learner["objective"]["name"]
    booster = learner["gradient_booster"]["name"]
    bad_names = F.filter(learner["feature_names"], lambda n: ~feature_name_is_buildable(n))
    checked = (
        F.when(
            ~F.coalesce(F.col("objective").isin(list(SUPPORTED_OBJECTIVES)), F.lit(False)),
            F.raise_error(F.concat(F.lit("unsupported model objective: "), F.coalesce(F.col("objective"), F.lit("null")))),
        )
        .when(
            F.coalesce(doc_objective != F.col("objective"), F.lit(False)),
            F.raise_error(F.concat(F.lit("document objective differs from its row: "), doc_objective)),
        )
        .when(
            ~F.coalesce(booster == SUPPORTED_BOOSTER, F.lit(False)),
            F.raise_error(F.concat(F.lit("unsupported booster: "), F.coalesce(booster, F.lit("null")))),
        )
        .when(
            F.size(bad_names) > 0,
            F.raise_error(F.concat(F.lit("model feature cannot be built from tickets: "), F.array_join(bad_names, ","))),
        )
        .otherwise(F.lit(True))
    )
    return parsed.select(
        "model_name",
        "version",
        "objective",
        _base_margin(learner["learner_model_param"]["base_score"], F.col("objective")).alias("base_margin"),
        learner["feature_names"].alias("feature_names"),
        learner["gradient_booster"]["model"]["trees"].alias("trees"),
        checked.alias("_checked"),
    ).where(F.col("_checked")).drop("_checked")


def load_tree_models(model_documents: DataFrame) -> DataFrame:
    """One row per node of every tree of every (model_name, version).

    ``tree_id`` is the position of the tree, ``node_id`` the index in its parallel
    arrays.  Leaves have null split fields and a ``leaf_value``; split nodes have a
    float threshold, children, ``default_left`` and a null ``leaf_value``.
    """
    models = parse_model_documents(model_documents)
    trees = models.select(
        "model_name",
        "version",
        "objective",
        "base_margin",
        "feature_names",
        F.posexplode("trees").alias("tree_id", "tree"),
    )
    t = F.col("tree")
    nodes = trees.select(
        "model_name",
        "version",
        "objective",
        "base_margin",
        "feature_names",
        "tree_id",
        F.posexplode(
            F.arrays_zip(
                t["left_children"].alias("left"),
                t["right_children"].alias("right"),
                t["split_indices"].alias("feature"),
                t["split_conditions"].alias("condition"),
                t["default_left"].alias("default_left"),
                t["split_type"].alias("split_type"),
            )
        ).alias("node_id", "n"),
    )
    n = F.col("n")
    is_leaf = n["left"] == -1
    split = ~is_leaf
    categorical = split & (F.coalesce(n["split_type"], F.lit(0)) != 0)
    return nodes.select(
        "model_name",
        "version",
        "objective",
        "base_margin",
        F.col("tree_id").cast("int").alias("tree_id"),
        F.col("node_id").cast("int").alias("node_id"),
        F.when(
            categorical,
            F.raise_error(F.lit("categorical splits are not supported")),
        )
        .when(split, n["feature"])
        .cast("int")
        .alias("feature_index"),
        F.when(split, F.get(F.col("feature_names"), n["feature"])).alias("feature_name"),
        F.when(split, n["condition"].cast("float")).alias("threshold"),
        F.when(split, n["left"]).alias("left_id"),
        F.when(split, n["right"]).alias("right_id"),
        F.when(split, n["default_left"] == 1).alias("default_left"),
        F.when(is_leaf, n["condition"]).alias("leaf_value"),
    )
