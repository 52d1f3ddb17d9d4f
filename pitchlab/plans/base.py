"""The stages every job starts from: current pitches, dated pitches, enriched pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators import enrich as E
from pitchlab.operators.filters import roster
from pitchlab.settings import HOME_ROSTER, Roster
from pitchlab.sources.tables import read_pitch_log, read_team_codes


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per PitchUID: its latest export."""
    return E.current_pitches(read_pitch_log(spark, data_dir))


def dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pitches whose Date parses, with game_date and year."""
    return E.dated_pitches(current(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, names: bool = False, take_model=None, swing_model=None) -> DataFrame:
    """The enriched pitch table of all teams; ``names`` adds team and display names."""
    teams = read_team_codes(spark, data_dir) if names else None
    return E.enrich(current(spark, data_dir), teams, take_model, swing_model)


def roster_pitches(spark: SparkSession, data_dir: str, spec: Roster = HOME_ROSTER, names: bool = False) -> DataFrame:
    """Enriched pitches of the reported team's hitters."""
    return roster(enriched(spark, data_dir, names=names), spec)
