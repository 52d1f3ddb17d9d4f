"""Swing-or-take decision scoring.

Each pitch is scored by a take model and a swing model on five features
(Balls, Strikes, Outs, PlateLocHeight, PlateLocSide as doubles). A pitch missing any
feature scores 0 under both. Scores are rounded to 3 places.

A model is either

* an *expression model*, with ``expression(features) -> Column``: scored inside the
  JVM with whole-stage codegen, no Python worker; or
* a *predict model*, with ``predict(pandas.DataFrame) -> array``: the usual trained
  regressor. It is shipped once as a broadcast and scored through an iterator pandas
  UDF on Arrow batches, so each Python worker deserialises it once.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlab.schema import MODEL_FEATURES, TAKE_CALLS


def feature_columns(df: DataFrame | None = None) -> dict[str, Column]:
    """The five model features as doubles (unresolved columns, so no plan analysis)."""
    return {name: F.col(name).cast("double") for name in MODEL_FEATURES}


def features_complete(feats: dict[str, Column]) -> Column:
    ok = None
    for c in feats.values():
        term = c.isNotNull() & ~F.isnan(c)
        ok = term if ok is None else ok & term
    return ok


class ZoneRuleTakeModel:
    """Closed-form take model: value of taking a pitch by zone, count and outs.

    A stand-in used when no trained take model is supplied.
    """

    def expression(self, f: dict[str, Column]) -> Column:
        x, z = f["PlateLocSide"], f["PlateLocHeight"]
        inside = (F.abs(x) <= 0.833) & z.between(1.5, 3.5)
        return F.when(inside, -412 - 301 * f["Strikes"] + 10 * f["Outs"]).otherwise(
            521 + 151 * f["Balls"] + 10 * f["Outs"]
        ) / 10000.0

    def predict(self, X: pd.DataFrame) -> np.ndarray:
        x, z = X["PlateLocSide"].to_numpy(float), X["PlateLocHeight"].to_numpy(float)
        inside = (np.abs(x) <= 0.833) & (z >= 1.5) & (z <= 3.5)
        strikes, balls, outs = (X[c].to_numpy(float) for c in ("Strikes", "Balls", "Outs"))
        return np.where(inside, -412 - 301 * strikes + 10 * outs, 521 + 151 * balls + 10 * outs) / 10000.0


class ZoneRuleSwingModel:
    """Closed-form swing model: value of swinging by zone and strikes.

    A stand-in used when no trained swing model is supplied.
    """

    def expression(self, f: dict[str, Column]) -> Column:
        x, z, s = f["PlateLocSide"], f["PlateLocHeight"], f["Strikes"]
        heart = (F.abs(x) <= 0.558) & z.between(1.75, 3.0)
        return (
            F.when(heart, 312 - 100 * s).when(F.abs(x) <= 1.1, -513 - 100 * s).otherwise(-832 - 100 * s) / 10000.0
        )

    def predict(self, X: pd.DataFrame) -> np.ndarray:
        x, z = X["PlateLocSide"].to_numpy(float), X["PlateLocHeight"].to_numpy(float)
        s = X["Strikes"].to_numpy(float)
        heart = (np.abs(x) <= 0.558) & (z >= 1.75) & (z <= 3.0)
        return np.where(heart, 312 - 100 * s, np.where(np.abs(x) <= 1.1, -513 - 100 * s, -832 - 100 * s)) / 10000.0


class PredictOnly:
    """Wrap a model so that only its ``predict`` method is used (forces the Python path)."""

    def __init__(self, model):
        self.model = model

    def predict(self, X: pd.DataFrame):
        return self.model.predict(X)


class TreeEnsemble:
    """A regressor stored as tree nodes: a prediction is the sum of one leaf per tree."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        first = nodes.groupby("tree").head(1).index.to_numpy()
        start = np.repeat(first, np.diff(np.append(first, len(nodes))))
        self.roots = first
        self.feature = nodes["feature"].map({name: k for k, name in enumerate(MODEL_FEATURES)}).fillna(-1).to_numpy(int)
        self.threshold, self.value = nodes["threshold"].to_numpy(float), nodes["value"].to_numpy(float)
        self.left, self.right = start + nodes["left_node"].to_numpy(), start + nodes["right_node"].to_numpy()

    def predict(self, X: pd.DataFrame) -> np.ndarray:
        rows = X[list(MODEL_FEATURES)].to_numpy(float)
        total = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            going = np.flatnonzero(self.feature[node] >= 0)
            while len(going):
                at = node[going]
                below = rows[going, self.feature[at]] <= self.threshold[at]
                node[going] = np.where(below, self.left[at], self.right[at])
                going = going[self.feature[node[going]] >= 0]
            total += self.value[node]
        return total


def load_model(path: str):
    """Load a pickled or joblib-saved regressor from a shared path."""
    try:
        import joblib

        return joblib.load(path)
    except ImportError:
        with open(path, "rb") as fh:
            return pickle.load(fh)


# Models loaded from a shipped file, kept per Python worker process so each loads once.
# A file that was replaced has another time or size, and is loaded again.
_WORKER_MODELS: dict[tuple[str, int, int], object] = {}


class ModelFile:
    """A model file shipped to every node with ``SparkContext.addFile`` (any Hadoop path)."""

    def __init__(self, spark_context, path: str):
        spark_context.addFile(path)
        self.name = os.path.basename(path.rstrip("/"))

    def load(self):
        path = SparkFiles.get(self.name)
        state = os.stat(path)
        key = path, state.st_mtime_ns, state.st_size
        if key not in _WORKER_MODELS:
            _WORKER_MODELS[key] = load_model(path)
        return _WORKER_MODELS[key]


def _worker_model(source):
    if isinstance(source, ModelFile):
        return source.load()
    return source.value  # a broadcast: deserialised once per worker and cached there


def _predict_udf(sources: dict):
    @F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in sources]))
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        models = {name: _worker_model(source) for name, source in sources.items()}
        for cols in batches:
            X = pd.DataFrame({name: c.astype("float64") for name, c in zip(MODEL_FEATURES, cols)})
            complete = X.notna().all(axis=1).to_numpy()
            out = pd.DataFrame(0.0, index=X.index, columns=list(models))
            if complete.any():
                known = X.loc[complete].reset_index(drop=True)
                for name, model in models.items():
                    pred = np.asarray(model.predict(known), dtype="float64")
                    out.loc[complete, name] = np.round(pred.reshape(-1), 3)
            yield out

    return score


def with_model_scores(df: DataFrame, models: dict) -> DataFrame:
    """Add each model's rounded score under its name; 0 when a feature is missing.

    All models that predict in Python share one pass over the rows.
    """
    feats = feature_columns(df)
    complete = features_complete(feats)
    sc = df.sparkSession.sparkContext
    inside = {name: m for name, m in models.items() if hasattr(m, "expression")}
    sources = {
        name: ModelFile(sc, os.fspath(m)) if isinstance(m, str | os.PathLike) else sc.broadcast(m)
        for name, m in models.items()
        if name not in inside
    }
    if sources:
        clean = [F.when(~F.isnan(c), c) for c in feats.values()]
        df = df.withColumn("_scores", _predict_udf(sources)(*clean))
        df = df.withColumns({name: F.col("_scores")[name] for name in sources}).drop("_scores")
    scores = {name: F.when(complete, F.round(m.expression(feats), 3)).otherwise(F.lit(0.0)) for name, m in inside.items()}
    return df.withColumns(scores) if scores else df


def score_pitches(df: DataFrame, take_model=None, swing_model=None) -> DataFrame:
    """Add ``take_dv`` and ``swing_dv`` for every row."""
    take_model = take_model or ZoneRuleTakeModel()
    swing_model = swing_model or ZoneRuleSwingModel()
    return with_model_scores(df, {"take_dv": take_model, "swing_dv": swing_model})


def with_decision_value(df: DataFrame, take_calls: tuple[str, ...] = TAKE_CALLS) -> DataFrame:
    """``dv`` is the take score for a taken pitch, else the swing score; ``other_dv`` the other.

    Every call outside ``take_calls`` (HitByPitch, Undefined, NULL) counts as a swing.
    ``good_decision`` is dv > other_dv; a tie is false.
    """
    took = F.coalesce(F.col("PitchCall").isin(*take_calls), F.lit(False))
    dv = F.when(took, F.col("take_dv")).otherwise(F.col("swing_dv"))
    other = F.when(took, F.col("swing_dv")).otherwise(F.col("take_dv"))
    return df.withColumns({"dv": dv, "other_dv": other, "good_decision": F.coalesce(dv > other, F.lit(False))})
