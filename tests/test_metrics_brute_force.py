"""Leaderboard and batted-ball metrics against a plain-Python count over random made-up pitches."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab.operators import enrich as E
from pitchlab.operators import summaries as S
from tests.rows import pitch_rows

HIT = {"Single", "Double", "Triple", "HomeRun"}
BIPR = HIT | {"Out", "Sacrifice", "Error", "FieldersChoice"}
SW3 = {"StrikeSwinging", "InPlay", "FoulBall"}
SW5 = SW3 | {"FoulBallFieldable", "FoulBallNotFieldable"}

pitch = st.fixed_dictionaries(
    {
        "Batter": st.sampled_from(["A, A", "B, B", None]),
        "BatterSide": st.sampled_from(["Right", "Left"]),
        "TaggedPitchType": st.sampled_from(["Fastball", "Slider", None]),
        "PitchCall": st.sampled_from(["BallCalled", "StrikeCalled", "StrikeSwinging", "FoulBall", "FoulBallFieldable", "InPlay", "HitByPitch", None]),
        "KorBB": st.sampled_from(["Strikeout", "Walk", "Undefined"]),
        "PlayResult": st.sampled_from(["Undefined", "Single", "Double", "Triple", "HomeRun", "Out", "Sacrifice", "Error", None]),
        "PlateLocSide": st.one_of(st.none(), st.sampled_from([0.0, 0.5, 0.9, 1.3, 2.0])),
        "PlateLocHeight": st.sampled_from([1.0, 2.0, 3.2, 4.0]),
        "Strikes": st.sampled_from([0, 1, 2, None]),
        "ExitSpeed": st.one_of(st.none(), st.sampled_from([80.0, 94.0, 95.0, 101.5])),
        "Angle": st.one_of(st.none(), st.sampled_from([-5.0, 9.0, 12.0, 31.0])),
    }
)


def izone(p):
    x, z = p["PlateLocSide"], p["PlateLocHeight"]
    return x is not None and abs(x) <= 0.833 and 1.5 <= z <= 3.5


def div(a, b):
    return None if b == 0 else a / b


def leaderboard_row(ps, total):
    n = len(ps)
    def count(f):
        return sum(1 for p in ps if f(p))

    bipr = count(lambda p: p["PlayResult"] in BIPR)
    k, bb = count(lambda p: p["KorBB"] == "Strikeout"), count(lambda p: p["KorBB"] == "Walk")
    hbp = count(lambda p: p["PitchCall"] == "HitByPitch")
    pa = bipr + k + bb + hbp
    h = count(lambda p: p["PlayResult"] in HIT)
    sw3, sw5 = count(lambda p: p["PitchCall"] in SW3), count(lambda p: p["PitchCall"] in SW5)
    whiff = count(lambda p: p["PitchCall"] == "StrikeSwinging")
    iz = count(izone)
    iz_sw3 = count(lambda p: izone(p) and p["PitchCall"] in SW3)
    iz_sw5 = count(lambda p: izone(p) and p["PitchCall"] in SW5)
    ev = [p["ExitSpeed"] for p in ps if p["PlayResult"] in BIPR and p["ExitSpeed"] is not None]
    return {
        "p": n, "pa": pa, "bip": bipr,
        "ab": count(lambda p: p["PlayResult"] in BIPR - {"Sacrifice"}) + k,
        "avg": div(h, bipr + k), "obp": div(h + bb + hbp, pa),
        "max_ev": max(ev) if ev else None, "avg_ev": div(sum(ev), len(ev)) if ev else None,
        "swing_pct": div(100 * sw5, n),
        "whiff_pct": div(100 * whiff, sw3 if total else sw5),
        "iz_swing_pct": div(100 * (iz_sw5 if total else iz_sw3), iz),
        "chase_pct": div(100 * count(lambda p: not izone(p) and p["PitchCall"] in SW5), n - iz),
    }


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@settings(max_examples=12, deadline=None)
@given(st.lists(pitch, min_size=1, max_size=40))
def test_leaderboard_matches_a_plain_count(spark, specs):
    board = S.leaderboard(E.enrich(pitch_rows(spark, specs), None)).collect()
    groups = {}
    for p in specs:
        groups.setdefault((p["Batter"], p["BatterSide"]), []).append(p)
    want = {key: leaderboard_row(ps, False) for key, ps in groups.items()}
    want[("Overall", "N/A")] = leaderboard_row(specs, True)
    got = {(r.Batter, r.BatterSide): r for r in board}
    assert set(got) == set(want)
    for key, row in want.items():
        for name, value in row.items():
            assert close(getattr(got[key], name), value), (key, name, getattr(got[key], name), value)


@settings(max_examples=12, deadline=None)
@given(st.lists(pitch, min_size=1, max_size=40))
def test_batted_ball_overall_rows_match_a_plain_count(spark, specs):
    table = S.batted_ball_table(E.enrich(pitch_rows(spark, specs), None)).filter("pitch_type = 'Overall'").collect()
    by_batter = {}
    for p in specs:
        by_batter.setdefault(p["Batter"], []).append(p)
    assert {r.Batter for r in table} == set(by_batter)
    for r in table:
        ps = by_batter[r.Batter]
        bip = sum(1 for p in ps if p["PitchCall"] == "InPlay")
        hits = sum(1 for p in ps if p["PlayResult"] in HIT)
        speeds = [p["ExitSpeed"] for p in ps if p["ExitSpeed"] is not None]
        assert r.pitches == len(ps) and r.bip == bip
        assert close(r.babip, div(hits, bip))
        assert close(r.hh_pct, div(100 * sum(1 for s in speeds if s >= 94), bip))
        assert close(r.avg_ev, div(sum(speeds), len(speeds)) if speeds else None)
