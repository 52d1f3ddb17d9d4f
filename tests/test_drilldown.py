"""The drill-down to selected at-bats, on made-up pitches."""

import datetime as dt

from pitchlab.operators import drilldown, enrich
from tests.rows import pitch_rows

SELECTION = "Batter string, game_date date, at_bat_id string"


def test_only_the_selected_at_bats_are_shown_with_display_decimals(spark):
    specs = [
        dict(PitchofPA=1, RelSpeed=90.25, Angle=1.005),
        dict(PitchofPA=2, Balls=1, RelSpeed=90.35),
        dict(PAofInning=2, Pitcher="Other, One"),
        dict(Batter=None),
        dict(Date="2/1/2025", GameID="20250201-TST-00000002"),
    ]
    teams = spark.createDataFrame([("T2", "Team Two", "C")], "team_code string, team_name string, conference string")
    pitches = enrich.enrich(enrich.current_pitches(pitch_rows(spark, specs)), None)
    opening = drilldown.opening_at_bats(pitches)
    assert [(r.Batter, r.game_date) for r in opening.collect()] == [("Doe, Jan", dt.date(2025, 3, 1))]
    shown = {r.PitchUID: r for r in drilldown.at_bat_drilldown(pitches, teams, opening.union(opening)).collect()}
    assert shown.keys() == {1, 2}
    # 90.25 is an exact tie and goes to the even digit; 90.35 and 1.005 lie just below or above theirs
    assert (shown[1].RelSpeed, shown[2].RelSpeed, shown[1].Angle, shown[2].Angle) == (90.2, float("%.1f" % 90.35), float("%.2f" % 1.005), None)
    assert shown[1].opponent == "Opponent: Team Two" and shown[1].inning == "Inning: 1" and "Roe, Kim" in shown[1].pitcher
    nothing = spark.createDataFrame([(None, dt.date(2025, 3, 1), None)], SELECTION)
    assert drilldown.at_bat_drilldown(pitches, teams, nothing).count() == 0
