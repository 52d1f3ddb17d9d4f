"""Trained models: stored tree nodes, and model files that are replaced."""

import os
import pickle

import numpy as np
import pandas as pd

from pitchlab.operators.scoring import PredictOnly, TreeEnsemble, ZoneRuleSwingModel, ZoneRuleTakeModel, score_pitches
from pitchlab.plans import pitches
from pitchlab.schema import MODEL_FEATURES
from tests.rows import pitch_rows


def test_stored_trees_score_as_a_plain_walk_does(spark, sf_small):
    nodes = pd.read_parquet(os.path.join(sf_small, "model_nodes.parquet"))
    rows = pd.DataFrame(np.random.default_rng(3).uniform(-1, 4, (50, 5)), columns=list(MODEL_FEATURES))
    for name in ("take", "swing"):
        own = nodes[nodes["model"] == name]
        by_place = {(n.tree, n.node): n for n in own.itertuples()}
        want = []
        for _, row in rows.iterrows():
            total = 0.0
            for tree in own["tree"].unique():
                node = by_place[tree, 0]
                while node.feature != "leaf":
                    node = by_place[tree, node.left_node if row[node.feature] <= node.threshold else node.right_node]
                total += node.value
            want.append(total)
        assert np.allclose(TreeEnsemble(own).predict(rows), want)
    scored = pitches.decision_scoring_trained_models(spark, sf_small)
    assert scored.count() == pitches.pitch_dates(spark, sf_small).where("game_date is not null").count()
    assert scored.where("take_dv != 0 and swing_dv != 0").count() > 0


def test_model_files_share_one_python_pass(spark, tmp_path):
    paths = []
    for name, model in (("take.pkl", ZoneRuleTakeModel()), ("swing.pkl", ZoneRuleSwingModel())):
        (tmp_path / name).write_bytes(pickle.dumps(PredictOnly(model)))
        paths.append(str(tmp_path / name))
    rows = pitch_rows(spark, [dict(PlateLocSide=0.1 * k, PlateLocHeight=2.0) for k in range(12)] + [dict()])
    scored = score_pitches(rows, *paths)
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    plain = {r.PitchUID: (r.take_dv, r.swing_dv) for r in score_pitches(rows).collect()}
    assert {r.PitchUID: (r.take_dv, r.swing_dv) for r in scored.collect()} == plain
