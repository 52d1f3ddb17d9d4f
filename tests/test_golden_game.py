"""A ten-pitch game with answers worked by hand from the metric definitions."""

import pytest

from pitchlab.operators import enrich as E
from pitchlab.operators import summaries as S
from tests.rows import pitch_rows

U = "Undefined"
# (PAofInning, Strikes, type, call, KorBB, hit type, result, side, height, exit speed, angle, strike zone, attack zone)
GAME = [
    (1, 0, "Fastball", "StrikeCalled", U, U, U, 0.0, 2.5, None, None, "Izone", "Heart"),
    (1, 1, "Slider", "FoulBall", U, U, U, 0.7, 2.0, 96.0, 40.0, "Izone", "Side Shadow"),
    (1, 2, "Slider", "StrikeSwinging", "Strikeout", U, U, 1.3, 1.0, None, None, "Ozone", "Chase"),
    (2, 0, "Fastball", "InPlay", U, "LineDrive", "Single", 0.2, 2.2, 94.0, 15.0, "Izone", "Heart"),
    (3, 0, "Fastball", "FoulBallNotFieldable", U, U, U, 0.0, 3.2, None, None, "Izone", "Top Shadow"),
    (3, 1, "Fastball", "InPlay", U, "FlyBall", "HomeRun", -0.3, 2.8, 104.0, 28.0, "Izone", "Heart"),
    (4, 0, "Fastball", "InPlay", U, "FlyBall", "Sacrifice", 0.0, 1.6, 88.0, 35.0, "Izone", "Bottom Shadow"),
    (5, 0, "Fastball", "HitByPitch", U, U, U, -2.0, 3.0, None, None, "Ozone", "Waste"),
    (6, 0, "Fastball", "BallCalled", "Walk", U, U, None, None, None, None, "Ozone", "Waste"),
    (7, 0, "Slider", "InPlay", U, "GroundBall", "Out", 1.1, 2.0, 80.0, -10.0, "Ozone", "Waste"),
]
KEYS = ("PAofInning", "Strikes", "TaggedPitchType", "PitchCall", "KorBB", "TaggedHitType", "PlayResult",
        "PlateLocSide", "PlateLocHeight", "ExitSpeed", "Angle")


@pytest.fixture(scope="module")
def enriched(spark):
    specs = [dict(zip(KEYS, g[:11]), PitchofPA=i + 1) for i, g in enumerate(GAME)]
    return E.enrich(pitch_rows(spark, specs), None).cache()


def one(df, **where):
    rows = [r for r in df.collect() if all(getattr(r, k) == v for k, v in where.items())]
    assert len(rows) == 1
    return rows[0]


def test_zones(enriched):
    got = [(r.strike_zone, r.attack_zone) for r in enriched.orderBy("PitchUID").collect()]
    assert got == [(g[11], g[12]) for g in GAME]


def test_batted_ball_overall_and_fastball(enriched):
    t = S.batted_ball_table(enriched)
    o = one(t, pitch_type="Overall")
    assert (o.pitches, o.pa, o.bip) == (10, 7, 4)
    assert o.avg_ev == pytest.approx(92.4) and o.avg_la == pytest.approx(21.6)
    assert o.babip == pytest.approx(0.5) and o.hh_pct == pytest.approx(75.0) and o.ss_pct == pytest.approx(25.0)
    assert o.avg == pytest.approx(0.4) and round(o.obp, 3) == 0.571 and o.slg == pytest.approx(1.0)
    assert round(o.ops, 3) == 1.571 and round(o.woba, 3) == 0.614
    f = one(t, pitch_type="Fastball")
    assert (f.pitches, f.pa, f.bip) == (7, 5, 3)
    assert f.avg == pytest.approx(1.0) and f.slg == pytest.approx(2.5)  # the sacrifice is no at-bat here


def test_swing_overall(enriched):
    o = one(S.swing_table(enriched), pitch_type="Overall")
    assert o.swing_pct == pytest.approx(60.0) and o.called_strike_pct == pytest.approx(10.0)
    assert o.chase_pct == pytest.approx(50.0) and o.chase2k_pct == pytest.approx(100.0)
    assert round(o.whiff_pct, 1) == 14.3 and o.iz_pct == pytest.approx(60.0)
    assert round(o.iz_swing_pct, 1) == 83.3 and o.izw_pct == pytest.approx(0.0)
    assert round(o.k_pct, 1) == 14.3 and round(o.bb_pct, 1) == 14.3


def test_leaderboard_batter_and_overall_rows_use_opposite_swing_sets(enriched):
    board = S.leaderboard(enriched)
    b = one(board, is_total=False)
    assert (b.Batter, b.BatterSide, b.ab, b.hh) == ("Doe, Jan", "Right", 4, 2)
    assert b.avg == pytest.approx(0.4) and b.avg_ev == pytest.approx(91.5) and b.avg_la == pytest.approx(17.0)
    assert b.max_ev == 104.0 and b.hh_pct == pytest.approx(50.0) and b.barrel_pct == pytest.approx(25.0)
    assert b.swing_pct == pytest.approx(70.0) and round(b.whiff_pct, 1) == 14.3 and round(b.iz_swing_pct, 1) == 66.7
    o = one(board, is_total=True)
    assert (o.Batter, o.BatterSide) == ("Overall", "N/A")
    assert round(o.whiff_pct, 1) == 16.7 and round(o.iz_swing_pct, 1) == 83.3
    assert o.avg == b.avg and o.swing_pct == b.swing_pct


def test_empty_leaderboard_still_has_its_total_row(spark, enriched):
    board = S.leaderboard(enriched.filter("false")).collect()
    assert len(board) == 1
    total = board[0]
    assert total.is_total and total.p == 0 and total.pa == 0 and total.avg is None and total.dv_plus is None
