"""Upsert semantics of the stored pitch table on made-up re-exports."""

import datetime as dt
from pitchlab.operators.dedup import latest_by_key
from pitchlab.schema import PITCH_LOG_SCHEMA


def _rows(spark, specs):
    # Made-up pitches: (PitchUID, GameID, export day, PlayResult)
    rows = []
    for uid, game, day, result in specs:
        r = {f.name: None for f in PITCH_LOG_SCHEMA.fields}
        r.update(PitchUID=uid, GameID=game, ExportTime=dt.datetime(2025, 3, day), PlayResult=result, Date="3/1/2025")
        rows.append(tuple(r[f.name] for f in PITCH_LOG_SCHEMA.fields))
    return spark.createDataFrame(rows, PITCH_LOG_SCHEMA)


def test_latest_versions_are_found_without_a_sort_before_the_shuffle(spark, capsys):
    rows = spark.createDataFrame([(k % 5, k, f"v{k}") for k in range(20)], "PitchUID long, ExportTime long, name string")
    latest = latest_by_key(rows)
    assert sorted(tuple(r) for r in latest.collect()) == [(k, 15 + k, f"v{15 + k}") for k in range(5)]
    latest.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "WindowGroupLimit" not in plan
