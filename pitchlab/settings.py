"""Deployment settings: which team the hitter pages report on, and the grading thresholds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Roster:
    """The reported team and the batters left out of its pages (exact, case-sensitive names)."""

    team: str
    excluded: tuple[str, ...] = ()


# The home team whose hitters the pages and the team leaderboard cover.
HOME_ROSTER = Roster(
    team="ROS_RAM",
    excluded=(
        "Wynner, Saler",
        "Dalmann, Zeliah",
        "Greham, Haliah",
        "Kelsen, Jorie",
        "Isholt, Saler",
        "Brinton, Dalan",
    ),
)


@dataclass(frozen=True)
class GradeThresholds:
    """Dashboard thresholds for grading leaderboard cells (good when the test holds)."""

    whiff_pct_max: float = 20.0
    swing_pct_max: float = 40.0
    chase_pct_max: float = 20.0
    woba_min_exclusive: float = 0.365


@dataclass(frozen=True)
class LeaderboardScope:
    """Pitcher hands and competition levels the leaderboards count."""

    pitcher_throws: tuple[str, ...] = ("Right", "Left")
    levels: tuple[str, ...] = ("TeamExclusive", "D1", "LiveHitters")


DEFAULT_SCOPE = LeaderboardScope()
DEFAULT_GRADES = GradeThresholds()
