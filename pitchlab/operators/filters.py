"""Row filters: the team roster, the per-hitter preset slice, drill-down and viewports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.settings import DEFAULT_SCOPE, LeaderboardScope, Roster


def roster(df: DataFrame, spec: Roster) -> DataFrame:
    """Pitches of one team's hitters, less the excluded batters (exact names; NULL kept)."""
    keep = F.col("BatterTeam") == spec.team
    if spec.excluded:
        keep = keep & ~F.coalesce(F.col("Batter").isin(*spec.excluded), F.lit(False))
    return df.filter(keep)


def in_scope(df: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE) -> DataFrame:
    """Pitches the leaderboards count: listed pitcher hands and competition levels."""
    return df.filter(F.col("PitcherThrows").isin(*scope.pitcher_throws) & F.col("Level").isin(*scope.levels))


@dataclass(frozen=True)
class PitchFilter:
    """The per-hitter page's filter. ``None`` leaves a field unconstrained; an empty
    tuple matches nothing; a NULL value never matches a constrained field.

    ``dates`` is an inclusive ``(first, last)`` pair of ISO dates, or ``"observed"`` for
    the earliest and latest game date of the input.
    """

    dates: tuple[str, str] | str | None = None
    pitcher_throws: tuple[str, ...] | None = None
    levels: tuple[str, ...] | None = None
    pitch_types: tuple[str, ...] | None = None
    pitch_calls: tuple[str, ...] | None = None
    play_results: tuple[str, ...] | None = None
    hit_types: tuple[str, ...] | None = None
    balls: tuple[int, ...] | None = None
    strikes: tuple[int, ...] | None = None
    batters: tuple[str, ...] | None = None

    @classmethod
    def dashboard(cls) -> PitchFilter:
        """The page's widget defaults, which are also the only values it offers."""
        return cls(
            dates="observed",
            pitcher_throws=("Right", "Left"),
            levels=("TeamExclusive", "D1", "LiveHitters"),
            pitch_types=("Fastball", "Sinker", "Slider", "Curveball", "ChangeUp", "Splitter", "Cutter"),
            pitch_calls=("BallCalled", "StrikeCalled", "StrikeSwinging", "FoulBall", "HitByPitch", "InPlay"),
            play_results=("Undefined", "Out", "Single", "Double", "Triple", "HomeRun"),
            hit_types=("Undefined", "GroundBall", "FlyBall", "LineDrive", "Popup"),
            balls=(0, 1, 2, 3),
            strikes=(0, 1, 2),
        )

    def _membership(self) -> Column:
        cond = F.lit(True)
        for col, values in (
            ("PitcherThrows", self.pitcher_throws),
            ("Level", self.levels),
            ("TaggedPitchType", self.pitch_types),
            ("PitchCall", self.pitch_calls),
            ("PlayResult", self.play_results),
            ("TaggedHitType", self.hit_types),
            ("Balls", self.balls),
            ("Strikes", self.strikes),
            ("Batter", self.batters),
        ):
            if values is not None:
                cond = cond & (F.coalesce(F.col(col).isin(*values), F.lit(False)) if values else F.lit(False))
        return cond

    def condition(self) -> Column:
        """Whether a pitch passes; never NULL."""
        if self.dates is None:
            return self._membership()
        if self.dates == "observed":
            # The input's own first and last dates bound every dated row, so the
            # observed range only removes rows without a date; no extra pass needed.
            return self._membership() & F.col("game_date").isNotNull()
        first, last = (F.to_date(F.lit(day)) for day in self.dates)
        return self._membership() & F.coalesce(F.col("game_date").between(first, last), F.lit(False))

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition())


def selected(df: DataFrame, selections: dict[str, PitchFilter]) -> DataFrame:
    """Each pitch once for every selection that it passes, named in the column ``selection``; one pass for all."""
    names = [F.when(chosen.condition(), F.lit(name)) for name, chosen in selections.items()]
    return df.withColumn("selection", F.explode(F.array_compact(F.array(*names))))


def drill(df: DataFrame, batter: str | None = None, game_date: str | None = None, at_bat_id: str | None = None) -> DataFrame:
    """The at-bat page's drill-down: one hitter, then one game date (ISO), then one at-bat.

    Each given level is an equality filter; Spark pushes the batter test into the scan.
    """
    cond = F.lit(True)
    if batter is not None:
        cond = cond & (F.col("Batter") == batter)
    if game_date is not None:
        cond = cond & (F.col("game_date") == F.to_date(F.lit(game_date)))
    if at_bat_id is not None:
        cond = cond & (F.col("at_bat_id") == at_bat_id)
    return df.filter(cond)


def within(df: DataFrame, x: str, y: str, xlim: tuple[float, float], ylim: tuple[float, float]) -> DataFrame:
    """Rows whose point lies in the viewport, edges included; missing points drop."""
    return df.filter(F.col(x).between(*xlim) & F.col(y).between(*ylim))


