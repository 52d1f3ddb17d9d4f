"""Build made-up pitch rows for tests: every pitch-log column, with overrides."""

from __future__ import annotations

import datetime as dt

from pitchlab.schema import PITCH_LOG_SCHEMA

DEFAULTS = dict(
    GameID="20250301-TST-00000001",
    ExportTime=dt.datetime(2025, 3, 2, 12, 0),
    Date="3/1/2025",
    Batter="Doe, Jan",
    BatterTeam="T0",
    BatterSide="Right",
    Pitcher="Roe, Kim",
    PitcherTeam="T2",
    PitcherThrows="Right",
    Level="D1",
    Inning=1,
    PAofInning=1,
    PitchofPA=1,
    Balls=0,
    Strikes=0,
    Outs=0,
    TaggedPitchType="Fastball",
    PitchCall="BallCalled",
    KorBB="Undefined",
    TaggedHitType="Undefined",
    PlayResult="Undefined",
)


def pitch_rows(spark, specs: list[dict]):
    rows = []
    for n, spec in enumerate(specs, start=1):
        r = {f.name: None for f in PITCH_LOG_SCHEMA.fields}
        r.update(DEFAULTS)
        r.update(PitchUID=n, PitchNo=n)
        r.update(spec)
        rows.append(tuple(r[f.name] for f in PITCH_LOG_SCHEMA.fields))
    return spark.createDataFrame(rows, PITCH_LOG_SCHEMA)
