"""Training of the decision models: forests that predict a pitch's value from count, outs and location.

The take model learns from pitches called a ball or a strike without a swing, the swing model from
all others. Spark grows the trees level by level from binned histograms of the whole training set,
so no pitches are gathered anywhere. A forest is kept as a table of tree nodes, the form in which
:class:`pitchlab.operators.scoring.TreeEnsemble` scores pitches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.scoring import TreeEnsemble, feature_columns, features_complete, score_pitches
from pitchlab.operators.values import pitch_values
from pitchlab.schema import MODEL_FEATURES, TAKE_CALLS

C = F.col
MODELS = ("take", "swing")
#: One pitch in this many is held out, by its id.
HOLD_OUT = 5


@dataclass(frozen=True)
class Forest:
    """Size of a forest. Leaves of many pitches keep the noise of single results out."""

    trees: int = 30
    depth: int = 6
    pitches_per_leaf: int = 50
    bins: int = 64
    seed: int = 1


def model_of_pitch() -> Column:
    """The model that a pitch teaches and is judged by: ``take`` or ``swing`` (also without a call)."""
    return F.when(C("PitchCall").isin(*TAKE_CALLS), F.lit("take")).otherwise(F.lit("swing"))


def valued_features(dated: DataFrame) -> DataFrame:
    """Pitches with a value and all features: PitchUID, the features, model, pitch_value and held_out."""
    valued = pitch_values(dated, keep=("PitchCall", *MODEL_FEATURES))
    features = feature_columns()
    return valued.where(features_complete(features)).select(
        "PitchUID",
        *(column.alias(name) for name, column in features.items()),
        model_of_pitch().alias("model"),
        "pitch_value",
        (F.pmod("PitchUID", F.lit(HOLD_OUT)) == 0).alias("held_out"),
    )


def train_forest(rows: DataFrame, folder: str, forest: Forest = Forest()) -> DataFrame:
    """Fit ``pitch_value`` by the features, save the fitted model to ``folder`` and return its nodes.

    Columns: tree, node, feature, threshold, left_node, right_node, value. The prediction is the
    sum of one leaf per tree; without rows it is a single leaf of 0.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        leaf = [(0, 0, "leaf", 0.0, -1, -1, 0.0)]
        return spark.createDataFrame(leaf, "tree int, node int, feature string, threshold double, left_node int, right_node int, value double")
    regressor = RandomForestRegressor(
        labelCol="pitch_value",
        numTrees=forest.trees,
        maxDepth=forest.depth,
        minInstancesPerNode=forest.pitches_per_leaf,
        maxBins=forest.bins,
        featureSubsetStrategy="all",
        subsamplingRate=0.7,
        seed=forest.seed,
    )
    assembled = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features").transform(rows)
    regressor.fit(assembled).write().save(folder)
    inner = C("n.leftChild") >= 0
    names = F.array(*(F.lit(name) for name in MODEL_FEATURES))
    return spark.read.parquet(f"{folder}/data").select("treeID", C("nodeData").alias("n")).select(
        C("treeID").alias("tree"),
        C("n.id").alias("node"),
        F.when(inner, F.get(names, C("n.split.featureIndex"))).otherwise(F.lit("leaf")).alias("feature"),
        F.when(inner, F.get("n.split.leftCategoriesOrThreshold", F.lit(0))).otherwise(F.lit(0.0)).alias("threshold"),
        C("n.leftChild").alias("left_node"),
        C("n.rightChild").alias("right_node"),
        F.when(inner, F.lit(0.0)).otherwise(C("n.prediction") / forest.trees).alias("value"),
    )


def stored_models(nodes: DataFrame) -> tuple[TreeEnsemble, TreeEnsemble]:
    """The take and the swing model of a node table, whose size is set by the forests, not by the pitches."""
    table = nodes.toPandas()
    take, swing = (TreeEnsemble(table[table["model"] == name]) for name in MODELS)
    return take, swing


def held_out_errors(rows: DataFrame, take: TreeEnsemble, swing: TreeEnsemble) -> DataFrame:
    """Per model, over the held-out rows: pitches, mean squared error, variance of the value, and their ratio."""
    scored = score_pitches(rows.where("held_out"), take, swing)
    predicted = F.when(C("model") == "take", C("take_dv")).otherwise(C("swing_dv"))
    errors = scored.groupBy("model").agg(
        F.count("*").alias("pitches"),
        F.avg((predicted - C("pitch_value")) ** 2).alias("squared_error"),
        F.var_pop("pitch_value").alias("variance"),
    )
    return errors.withColumn("error_share", F.try_divide("squared_error", "variance"))
