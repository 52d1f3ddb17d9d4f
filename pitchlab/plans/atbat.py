"""At-bat page jobs: pickers, headers, pitch table and chart point sets for the reported team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators import charts, drilldown
from pitchlab.plans.base import roster_pitches
from pitchlab.sources.tables import read_team_codes


def batter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported hitters with display labels, sorted by name."""
    return drilldown.batter_list(roster_pitches(spark, data_dir, names=True))


def game_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hitter's games, newest first, labelled by date and opponent."""
    return drilldown.game_list(roster_pitches(spark, data_dir, names=True))


def at_bat_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hitter's at-bats within a game date, numbered 'At Bat #n'."""
    return drilldown.at_bat_list(roster_pitches(spark, data_dir))


def at_bat_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent, pitcher and inning header lines of every at-bat."""
    return drilldown.at_bat_header(roster_pitches(spark, data_dir), read_team_codes(spark, data_dir))


def at_bat_pitch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch-by-pitch table of every at-bat."""
    return drilldown.at_bat_pitch_table(roster_pitches(spark, data_dir))


def at_bat_drilldown(spark: SparkSession, data_dir: str, selections: DataFrame | None = None) -> DataFrame:
    """Selected at-bats as the at-bat page shows them; by default those that its pickers open on."""
    home = roster_pitches(spark, data_dir)
    chosen = drilldown.opening_at_bats(home) if selections is None else selections
    return drilldown.at_bat_drilldown(home, read_team_codes(spark, data_dir), chosen)


def contact_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact points of each hitter's swings seen from above."""
    return charts.contact_points(roster_pitches(spark, data_dir))


def pitch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch locations from the catcher's view, inside the slice chart's viewport."""
    return charts.pitch_locations(roster_pitches(spark, data_dir))


def spray_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field coordinates of each hitter's measured batted balls."""
    return charts.spray_points(roster_pitches(spark, data_dir))
