"""Training the decision models and scoring pitches with them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import training
from pitchlab.operators.scoring import score_pitches
from pitchlab.plans.base import dated
from pitchlab.session import scratch_path
from pitchlab.sources.tables import table_path


def train_decision_models(
    spark: SparkSession, data_dir: str, root: str | None = None, forest: training.Forest = training.Forest()
) -> DataFrame:
    """Train the take and the swing model on the pitch log and score every dated pitch with them.

    Writes below ``root`` (a new folder of the shared storage by default): ``take`` and ``swing``,
    the fitted Spark models; ``model_nodes.parquet``, both as the table of tree nodes that later
    jobs score with; and ``held_out_errors.parquet``, how well each predicts pitches that it did
    not learn from. Returns PitchUID, take_dv and swing_dv, 0 where a feature is missing.
    """
    root = root or scratch_path(spark, f"decision-models-{uuid.uuid4().hex}")
    pitches = dated(spark, data_dir)
    # Written once: both forests read it several times, and the errors are taken over it.
    training.valued_features(pitches).write.parquet(f"{root}/valued_pitches.parquet")
    rows = spark.read.parquet(f"{root}/valued_pitches.parquet")
    learned = rows.where("not held_out")
    nodes = [
        training.train_forest(learned.where(F.col("model") == name), f"{root}/{name}", forest).withColumn("model", F.lit(name))
        for name in training.MODELS
    ]
    reduce(DataFrame.unionByName, nodes).write.parquet(table_path(root, "model_nodes"))
    take, swing = training.stored_models(spark.read.parquet(table_path(root, "model_nodes")))
    training.held_out_errors(rows, take, swing).write.parquet(f"{root}/held_out_errors.parquet")
    return score_pitches(pitches, take, swing).select("PitchUID", "take_dv", "swing_dv")
