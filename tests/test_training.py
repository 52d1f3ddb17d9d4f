"""Trained decision models: held-out errors, the saved tables, and pitches whose value follows the zone."""

import os

import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from pitchlab.operators.training import Forest, stored_models
from pitchlab.plans import models, pitches
from pitchlab.plans.base import dated
from pitchlab.schema import MODEL_FEATURES, TAKE_CALLS
from tests.conftest import data_root
from tests.rows import pitch_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_held_out_pitches_are_predicted(spark, tmp_path, folder):
    data_dir, root = os.path.join(data_root(), folder), str(tmp_path / "models")
    scores = {r.PitchUID: r for r in models.train_decision_models(spark, data_dir, root).collect()}
    now = {r.PitchUID: r for r in dated(spark, data_dir).select("PitchUID", "PitchCall", *MODEL_FEATURES).collect()}
    assert scores.keys() == now.keys()

    def features(row):
        found = tuple(row[f] for f in MODEL_FEATURES)
        return None if any(v is None or v != v for v in found) else found

    by_features = {}
    for key, row in scores.items():
        own = features(now[key])
        if own is None:
            assert (row.take_dv, row.swing_dv) == (0, 0)
        else:
            assert by_features.setdefault(own, row[1:]) == row[1:]
    errors = {"take": [], "swing": []}
    for row in pitches.pitch_values(spark, data_dir).where("PitchUID % 5 = 0").collect():
        if features(now[row.PitchUID]) is not None:
            kind = "take" if now[row.PitchUID].PitchCall in TAKE_CALLS else "swing"
            errors[kind].append((row.pitch_value, scores[row.PitchUID][f"{kind}_dv"]))
    reported = {r.model: r for r in spark.read.parquet(f"{root}/held_out_errors.parquet").collect()}
    for kind, found in errors.items():
        mean = sum(v for v, _ in found) / len(found)
        share = sum((v - p) ** 2 for v, p in found) / sum((v - mean) ** 2 for v, _ in found)
        assert share <= (1.3 if len(found) < 500 else {"take": 0.9, "swing": 1.05}[kind])
        assert reported[kind].pitches == len(found) and reported[kind].error_share == pytest.approx(share)


def test_saved_models_score_later_pitches_alike(spark, sf_small, tmp_path):
    root = str(tmp_path / "models")
    models.train_decision_models(spark, sf_small, root, Forest(trees=5, depth=4)).count()
    take, _ = stored_models(spark.read.parquet(f"{root}/model_nodes.parquet"))
    rows = spark.read.parquet(f"{root}/valued_pitches.parquet").where("model = 'take'").limit(50).toPandas()
    fitted = RandomForestRegressionModel.load(f"{root}/take")
    from pyspark.ml.linalg import Vectors

    own = [fitted.predict(Vectors.dense(row)) for row in rows[list(MODEL_FEATURES)].to_numpy()]
    assert take.predict(rows) == pytest.approx(own)


def test_tables_without_pitches_to_learn_from_score_zero(spark, tmp_path):
    for name, rows in (("none", []), ("unfinished", [dict(PlateLocSide=0.0, PlateLocHeight=2.0, PitchofPA=None)])):
        pitch_rows(spark, rows).write.parquet(str(tmp_path / name / "pitch_log.parquet"))
        found = models.train_decision_models(spark, str(tmp_path / name), str(tmp_path / name / "models"))
        assert found.where((F.col("take_dv") != 0) | (F.col("swing_dv") != 0)).count() == 0 and found.count() == len(rows)
