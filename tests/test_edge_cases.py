"""Zone edges, date texts, NULL handling, at-bat fallbacks and display rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlab.functions import dates, rounding, zones
from pitchlab.operators import drilldown, enrich as E
from pitchlab.operators import summaries as S
from pitchlab.operators.filters import PitchFilter, roster
from pitchlab.settings import Roster
from tests.rows import pitch_rows

EDGES = [
    (0.558, 1.75, "Izone", "Heart"),
    (0.833, 3.5, "Izone", "Top Shadow"),
    (0.834, 2.0, "Ozone", "Side Shadow"),
    (0.7, 1.75, "Izone", "Waste"),
    (0.7, 3.0, "Izone", "Waste"),
    (-1.1, 2.0, "Ozone", "Waste"),
    (1.1, 3.833, "Ozone", "Top Shadow"),
    (0.0, 1.16, "Ozone", "Chase"),
    (1.67, 2.0, "Ozone", "Waste"),
    (0.0, 4.5, "Ozone", "Waste"),
    (None, 2.0, "Ozone", "Waste"),
    (float("nan"), 2.0, "Ozone", "Waste"),
]


def test_zone_edges(spark):
    df = spark.createDataFrame([(x, z) for x, z, _, _ in EDGES], "x double, z double")
    df = E.nan_as_null(df, ["x"])
    got = df.select(zones.strike_zone(F.col("x"), F.col("z")), zones.attack_zone(F.col("x"), F.col("z"))).collect()
    assert [tuple(r) for r in got] == [(s, a) for _, _, s, a in EDGES]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2/14/2025", dt.date(2025, 2, 14)),
        ("02/14/25", dt.date(2025, 2, 14)),
        (" 2/14/2025 ", dt.date(2025, 2, 14)),
        ("12/31/99", dt.date(2099, 12, 31)),
        ("2/30/2025", None),
        ("2025-02-14", None),
        ("", None),
        ("TBD", None),
        ("2/14/025", None),
        (None, None),
    ],
)
def test_game_date_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(dates.parse_game_date(F.col("d"))).first()[0]
    assert got == expected


def test_dv_is_zero_when_a_feature_is_missing_and_hit_by_pitch_counts_as_a_swing(spark):
    df = E.enrich(pitch_rows(spark, [
        dict(PlateLocSide=None, PlateLocHeight=2.0, PitchCall="BallCalled"),
        dict(PlateLocSide=0.0, PlateLocHeight=2.0, Outs=None, PitchCall="StrikeCalled"),
        dict(PlateLocSide=0.0, PlateLocHeight=2.0, PitchCall="HitByPitch", Strikes=1),
    ]), None)
    rows = df.orderBy("PitchUID").collect()
    assert [(r.take_dv, r.swing_dv, r.dv, r.good_decision) for r in rows[:2]] == [(0.0, 0.0, 0.0, False)] * 2
    assert rows[2].dv == rows[2].swing_dv == round((312 - 100) / 10000, 3)
    table = drilldown.at_bat_pitch_table(df).orderBy("PitchUID").collect()
    assert table[0].dv is None and table[0].good_decision == "No"


def test_strikeout_with_out_adds_two_plate_appearances(spark):
    df = E.enrich(pitch_rows(spark, [dict(KorBB="Strikeout", PlayResult="Out", PitchCall="StrikeSwinging")]), None)
    assert S.leaderboard(df).filter("NOT is_total").first().pa == 2


def test_roster_keeps_null_batter_and_drops_exact_excluded_names(spark):
    df = pitch_rows(spark, [dict(Batter=None), dict(Batter="Out, Left"), dict(Batter="Out, Left "), dict(BatterTeam="T1")])
    kept = roster(df, Roster("T0", ("Out, Left",))).select("Batter").collect()
    assert sorted(r.Batter or "<null>" for r in kept) == ["<null>", "Out, Left "]


def test_empty_filter_list_matches_nothing_and_none_matches_all(spark):
    df = E.enrich(pitch_rows(spark, [dict(), dict(Level=None)]), None)
    assert PitchFilter(levels=()).apply(df).count() == 0
    assert PitchFilter().apply(df).count() == 2
    assert PitchFilter(levels=("D1",)).apply(df).count() == 1


def test_two_opponents_on_a_date_and_two_pitchers_in_an_at_bat(spark):
    teams = spark.createDataFrame([("T2", "Team Two", "C"), ("T3", "Team Three", "C")], "team_code string, team_name string, conference string")
    df = E.enrich(pitch_rows(spark, [
        dict(PAofInning=1, PitcherTeam="T2", Pitcher="A, A"),
        dict(PAofInning=1, PitcherTeam="T2", Pitcher="B, B", PitchofPA=2),
        dict(PAofInning=2, PitcherTeam="T3", Pitcher="C, C", PitcherThrows=None),
    ]), teams)
    games = drilldown.game_list(df).collect()
    assert sorted(r.label for r in games) == ["2025-03-01 - Team Three", "2025-03-01 - Team Two"]
    headers = {r.at_bat_id: r for r in drilldown.at_bat_header(df, teams).collect()}
    first, second = headers["2025-03-01_Doe, Jan_1_1"], headers["2025-03-01_Doe, Jan_1_2"]
    assert first.opponent == second.opponent == "Pitcher Team: Not Available"
    assert first.pitcher == "Pitcher: Not Available" and second.pitcher == "NA C, C"
    assert first.inning == "Inning: 1"


@pytest.mark.parametrize("value,digits,expected", [(6.25, 1, 6.2), (0.3125, 3, 0.312), (9 / 80, 3, 0.113), (-0.04, 1, 0.0), (1234.5, 0, 1234.0), (None, 1, None)])
def test_display_rounding_follows_printf(spark, value, digits, expected):
    got = spark.createDataFrame([(value,)], "v double").select(rounding.fixed(F.col("v"), digits)).first()[0]
    assert got == expected and (got is None or str(got) != "-0.0")


def test_drill_down_narrows_by_batter_date_and_at_bat(spark):
    from pitchlab.operators.filters import drill

    df = E.enrich(pitch_rows(spark, [
        dict(Batter="A, A"), dict(Batter="A, A", PAofInning=2), dict(Batter="A, A", Date="3/2/2025"), dict(Batter="B, B"),
    ]), None)
    assert drill(df, "A, A").count() == 3
    assert drill(df, "A, A", "2025-03-01").count() == 2
    assert drill(df, "A, A", "2025-03-01", "2025-03-01_A, A_1_2").count() == 1


def test_for_display_rounds_only_metric_columns(spark):
    board = spark.createDataFrame([("X", 14.2857142, 0.61428571, 97.4499, 12.0)], "Batter string, whiff_pct double, woba double, dv_plus double, p double")
    row = rounding.for_display(board).first()
    assert (row.Batter, row.whiff_pct, row.woba, row.dv_plus, row.p) == ("X", 14.3, 0.614, 97.0, 12.0)
