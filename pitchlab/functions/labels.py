"""Readable labels: at-bat key, count, pitch result, display names, header lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.schema import FOUL


def na(c: Column) -> Column:
    """Text of a value, with a missing value printed as 'NA'."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def at_bat_id(game_date: Column, batter: Column, inning: Column, pa_of_inning: Column) -> Column:
    """``yyyy-MM-dd_Batter_Inning_PAofInning``; a missing part prints 'NA'.

    The key carries no game id, so a batter's two games on one date share keys.
    """
    return F.concat_ws(
        "_",
        na(F.date_format(game_date, "yyyy-MM-dd")),
        na(batter),
        na(inning),
        na(pa_of_inning),
    )


def count_label(balls: Column, strikes: Column) -> Column:
    """Ball-strike count before the pitch, e.g. '3-2' or 'NA-1'."""
    return F.concat_ws("-", na(balls), na(strikes))


def display_name(name: Column, team_name: Column) -> Column:
    """'Name (Team)', with 'NA' for a missing name or team."""
    return F.concat(na(name), F.lit(" ("), na(team_name), F.lit(")"))


_OUT_BY_HIT_TYPE = (
    ("GroundBall", "Ground Out"),
    ("FlyBall", "Fly Out"),
    ("LineDrive", "Line Out"),
    ("Popup", "Pop Out"),
    ("Bunt", "Bunt Out"),
)


def result_label(pitch_call: Column, play_result: Column, hit_type: Column, kor_bb: Column) -> Column:
    """Readable pitch result, first matching rule wins; a rule whose test is NULL does not match."""
    in_play = pitch_call == "InPlay"
    out = in_play & (play_result == "Out")
    label = None
    for hit, text in _OUT_BY_HIT_TYPE:
        cond = out & (hit_type == hit)
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    strikeout = kor_bb == "Strikeout"
    return (
        label.when(in_play, play_result)
        .when(strikeout & (pitch_call == "StrikeSwinging"), F.lit("Strikeout Swinging"))
        .when(strikeout & (pitch_call == "StrikeCalled"), F.lit("Strikeout Looking"))
        .when(kor_bb.isin("Strikeout", "Walk"), kor_bb)
        .when(pitch_call == "BallCalled", F.lit("Ball"))
        .when(pitch_call == "StrikeSwinging", F.lit("Strike Swinging"))
        .when(pitch_call == "StrikeCalled", F.lit("Strike Called"))
        .when(pitch_call.isin(*FOUL), F.lit("Foul Ball"))
        .otherwise(pitch_call)
    )


def pitcher_hand_label(pitcher: Column, throws: Column) -> Column:
    """'RHP name' for a right-hander, 'NA name' when the hand is missing, else 'LHP name'."""
    prefix = F.when(throws.isNull(), F.lit("NA")).when(throws == "Right", F.lit("RHP")).otherwise(F.lit("LHP"))
    return F.concat(prefix, F.lit(" "), na(pitcher))
