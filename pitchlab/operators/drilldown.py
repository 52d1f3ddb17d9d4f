"""At-bat drill-down: hitter and game pickers, at-bat numbering, headers and pitch tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import labels
from pitchlab.functions.rounding import fixed
from pitchlab.operators.dimension import team_name_lookup, with_team_name

C = F.col


def batter_list(roster: DataFrame) -> DataFrame:
    """Distinct reported hitters with display labels, in binary name order (NULL last)."""
    return roster.select("Batter", "batter_full_name").distinct().orderBy(F.asc_nulls_last("Batter"))


def game_list(roster: DataFrame) -> DataFrame:
    """Each hitter's games (date and opponent), newest first, labelled 'yyyy-MM-dd - Team'."""
    games = roster.select("Batter", "game_date", "PitcherTeam", "pitcher_team_name").distinct()
    label = F.concat(F.date_format("game_date", "yyyy-MM-dd"), F.lit(" - "), labels.na(C("pitcher_team_name")))
    return games.select("Batter", "game_date", "PitcherTeam", label.alias("label")).orderBy(
        F.asc_nulls_last("Batter"), F.desc("game_date"), F.asc_nulls_last("PitcherTeam")
    )


def at_bat_list(roster: DataFrame) -> DataFrame:
    """Number each hitter's plate appearances within a game date, 'At Bat #n'.

    The window runs over distinct plate appearances, not pitches: one partition is a
    hitter's day, a handful of rows however large the table.
    """
    pas = roster.select("Batter", "game_date", "Inning", "PAofInning").distinct()
    w = Window.partitionBy("Batter", "game_date").orderBy(F.asc_nulls_last("Inning"), F.asc_nulls_last("PAofInning"))
    numbered = pas.withColumn("at_bat_no", F.row_number().over(w))
    return numbered.select(
        "Batter",
        "game_date",
        "at_bat_no",
        "Inning",
        "PAofInning",
        labels.at_bat_id(C("game_date"), C("Batter"), C("Inning"), C("PAofInning")).alias("at_bat_id"),
        F.concat(F.lit("At Bat #"), C("at_bat_no").cast("string")).alias("label"),
    )


def _bounds(values: Column) -> tuple[Column, Column]:
    """Smallest and largest value of a group, where NULL counts as a value."""
    wrapped = F.struct(values.alias("v"))
    return F.min(wrapped), F.max(wrapped)


def at_bat_header(roster: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Header lines per at-bat: opponent (judged over the hitter's whole day), pitcher
    with hand, and inning, each with its 'Not Available' fallback.

    One aggregation per at-bat carries the bounds of the day-level value too; a window
    over those aggregated rows (a hitter's day is a handful of at-bats) then decides
    whether the whole day faced one team, so the pitches are read and shuffled once.
    """
    team_lo, team_hi = _bounds(C("PitcherTeam"))
    pitcher_lo, pitcher_hi = _bounds(F.struct("Pitcher", "PitcherThrows"))
    inning_lo, inning_hi = _bounds(C("Inning"))
    at_bats = roster.groupBy("Batter", "game_date", "at_bat_id").agg(
        team_lo.alias("_team_lo"), team_hi.alias("_team_hi"),
        pitcher_lo.alias("_pitcher_lo"), pitcher_hi.alias("_pitcher_hi"),
        inning_lo.alias("_inning_lo"), inning_hi.alias("_inning_hi"),
    )
    day = Window.partitionBy("Batter", "game_date")
    at_bats = at_bats.withColumn("_day_lo", F.min("_team_lo").over(day)).withColumn("_day_hi", F.max("_team_hi").over(day))
    named = with_team_name(
        at_bats.withColumn("_team", C("_day_lo.v")), team_name_lookup(team_codes), "_team", "_team_name"
    )
    one_team = C("_day_lo").eqNullSafe(C("_day_hi"))
    one_pitcher = C("_pitcher_lo").eqNullSafe(C("_pitcher_hi"))
    one_inning = C("_inning_lo").eqNullSafe(C("_inning_hi"))
    return named.select(
        "Batter",
        "game_date",
        "at_bat_id",
        F.when(one_team, F.concat(F.lit("Opponent: "), labels.na(C("_team_name"))))
        .otherwise(F.lit("Pitcher Team: Not Available"))
        .alias("opponent"),
        F.when(one_pitcher, labels.pitcher_hand_label(C("_pitcher_lo.v.Pitcher"), C("_pitcher_lo.v.PitcherThrows")))
        .otherwise(F.lit("Pitcher: Not Available"))
        .alias("pitcher"),
        F.when(one_inning, F.concat(F.lit("Inning: "), labels.na(C("_inning_lo.v"))))
        .otherwise(F.lit("Inning: Not Available"))
        .alias("inning"),
    )


def _pitch_lines(roster: DataFrame, *keep: str) -> DataFrame:
    """The pitch table's columns, with those named in ``keep`` after them."""
    return roster.select(
        "PitchUID",
        "Batter",
        "at_bat_id",
        C("PitchofPA").alias("pitch_no"),
        labels.count_label(C("Balls"), C("Strikes")).alias("count_label"),
        labels.result_label(C("PitchCall"), C("PlayResult"), C("TaggedHitType"), C("KorBB")).alias("result"),
        "TaggedPitchType",
        "RelSpeed",
        "InducedVertBreak",
        "HorzBreak",
        "ExitSpeed",
        "Angle",
        "Distance",
        F.when(C("dv") != 0, C("dv")).alias("dv"),
        F.when(C("good_decision"), F.lit("Yes")).otherwise(F.lit("No")).alias("good_decision"),
        *keep,
    )


def at_bat_pitch_table(roster: DataFrame) -> DataFrame:
    """Pitch-by-pitch table of every at-bat, rows of an at-bat together and by pitch number.

    Rows are clustered by at-bat with a hash shuffle and sorted inside each partition,
    which orders every at-bat without a global range sort.
    """
    return _pitch_lines(roster).repartition("at_bat_id").sortWithinPartitions("at_bat_id", F.asc_nulls_last("pitch_no"))


def opening_at_bats(roster: DataFrame) -> DataFrame:
    """What the pickers open on: each hitter's first at-bat on the latest game date."""
    first = at_bat_list(roster).filter("at_bat_no = 1 AND Batter IS NOT NULL")
    latest = first.groupBy("Batter").agg(F.max(F.struct("game_date", "at_bat_id")).alias("at_bat"))
    return latest.select("Batter", "at_bat.*")


#: Decimals of the drill-down's measurements.
SHOWN_DIGITS = {"RelSpeed": 1, "InducedVertBreak": 1, "HorzBreak": 1, "ExitSpeed": 1, "Angle": 2, "Distance": 1, "dv": 3}


def at_bat_drilldown(roster: DataFrame, team_codes: DataFrame, selections: DataFrame) -> DataFrame:
    """The selected at-bats' pitches with their header lines, rounded for display.

    ``selections`` holds Batter, game_date and at_bat_id; all three must be equal, NULL equals
    nothing, and a repeated selection counts once. Headers judge the hitter's whole day, so
    that day's other at-bats are read for them as well.
    """
    key = ["Batter", "game_date", "at_bat_id"]
    days = roster.join(selections, ["Batter", "game_date"], "left_semi")
    headers = at_bat_header(days, team_codes).join(selections, key, "left_semi")
    lines = _pitch_lines(days, "game_date").join(headers, key)
    shown = {name: fixed(C(name), digits) for name, digits in SHOWN_DIGITS.items()}
    return lines.withColumns(shown).select(
        "PitchUID", *key, "opponent", "pitcher", "inning", "pitch_no", "count_label", "result", "TaggedPitchType", *SHOWN_DIGITS, "good_decision"
    )
