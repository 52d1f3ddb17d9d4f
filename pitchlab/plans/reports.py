"""Report jobs: hitter tables, leaderboards, splits and profiles over enriched pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import labels
from pitchlab.operators import profiles as P
from pitchlab.operators import summaries as S
from pitchlab.operators.dimension import team_name_lookup, with_team_name
from pitchlab.operators.filters import in_scope
from pitchlab.plans.base import enriched, roster_pitches
from pitchlab.sources.tables import read_team_codes

C = F.col


def batted_ball_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batted-ball results per hitter and pitch type plus an overall row per hitter."""
    return S.batted_ball_table(enriched(spark, data_dir))


def swing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate-discipline rates per hitter and pitch type plus an overall row per hitter."""
    return S.swing_table(enriched(spark, data_dir))


def location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and zone DV+ per hitter and attack zone."""
    return S.location_table(enriched(spark, data_dir))


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reported team's leaderboard: one row per batter and side, plus the overall row."""
    return S.leaderboard(in_scope(roster_pitches(spark, data_dir)))


def leaderboard_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboards for every team and season at once, each with its overall row."""
    return S.leaderboard(in_scope(enriched(spark, data_dir)), by=["BatterTeam", "year"])


def leaderboard_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good/bad grades of the team leaderboard's rounded cells."""
    return S.leaderboard_grades(team_leaderboard(spark, data_dir))


def batted_ball_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull %, pulled launch angle, fly-ball distance and LD+FB % per hitter."""
    return P.batted_ball_profile(enriched(spark, data_dir))


def game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game batting lines for every hitter."""
    return P.game_logs(enriched(spark, data_dir))


def hitter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hitter's rates over the latest ten games, after every dated game."""
    return P.rolling_form(P.game_logs(enriched(spark, data_dir)))


def pitcher_hand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hitting and discipline metrics per hitter and pitcher hand."""
    return S.split_table(enriched(spark, data_dir), ["BatterTeam", "Batter", "PitcherThrows"])


def level_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hitting and discipline metrics per hitter and competition level."""
    return S.split_table(enriched(spark, data_dir), ["BatterTeam", "Batter", "Level"])


def season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hitting and discipline metrics per hitter and season."""
    return S.split_table(enriched(spark, data_dir), ["BatterTeam", "Batter", "year"])


def count_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hitting and discipline metrics per hitter and ball-strike count."""
    df = enriched(spark, data_dir).withColumn("count_label", labels.count_label(C("Balls"), C("Strikes")))
    return S.split_table(df, ["BatterTeam", "Batter", "count_label"])


def opponent_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hitting and discipline metrics per hitter and opposing team, with the team's name."""
    g = S.split_table(enriched(spark, data_dir), ["BatterTeam", "Batter", "PitcherTeam"])
    named = with_team_name(g, team_name_lookup(read_team_codes(spark, data_dir)), "PitcherTeam", "opponent_name")
    rates = [c for c in g.columns if c not in ("BatterTeam", "Batter", "PitcherTeam")]
    return named.select("BatterTeam", "Batter", "PitcherTeam", "opponent_name", *rates)


def pitcher_against_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What batters did against each pitcher (per team, pitcher and recorded hand)."""
    return S.split_table(enriched(spark, data_dir), ["PitcherTeam", "Pitcher", "PitcherThrows"])


def decision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good-decision share and mean decision value per hitter and attack zone."""
    return P.decision_quality(enriched(spark, data_dir))


def contact_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact counts per hitter, pitch type and contact-depth band."""
    return P.contact_band_profile(enriched(spark, data_dir))


def zone_pitch_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches, swing rate and whiff rate per hitter, attack zone and pitch type."""
    return P.zone_pitch_type_matrix(enriched(spark, data_dir))


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plate appearance with its final count, outcome and pitcher."""
    return P.plate_appearances(enriched(spark, data_dir))


def pitch_mix_faced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pitch type every hitter faced, per pitcher hand."""
    return P.pitch_mix_faced(enriched(spark, data_dir))
