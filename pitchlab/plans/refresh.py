"""The scheduled end-to-end refresh.

1. Load what arrived since the last run into the stored pitch table: new rows of the pitch log, and
   export files by their first delivery. Rejected lines and records without a PitchUID are quarantined.
2. Validate dates on the merged table: unparseable rows are quarantined, and a strict run stops
   before any report is built.
3. Carry the changed pitches into the enriched table, rewriting only the years they belong to.
4. Bring the hitter tables and season leaderboards up to date for the hitters and seasons that
   changed, and rebuild the other report tables, if any pitch changed.

A run that was cut off leaves its changes open, and the next run works them off. Returns one row per
written table with its row count.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import labels
from pitchlab.operators import drilldown, profiles as P, store, summaries as S
from pitchlab.operators.dedup import latest_by_key
from pitchlab.operators.dimension import team_name_lookup, with_team_name
from pitchlab.operators.enrich import quarantine_invalid_dates, update_enriched
from pitchlab.operators.filters import PitchFilter, in_scope, roster
from pitchlab.operators.stored_reports import REPORTS, read_report, update_reports
from pitchlab.plans.exports import load_news
from pitchlab.plans.pages import at_bat_report_tables, hitter_report_tables, write_concurrently
from pitchlab.session import scratch_path
from pitchlab.settings import HOME_ROSTER, Roster
from pitchlab.sources.tables import read_pitch_log, read_team_codes

C = F.col


def report_tables(enriched: DataFrame, team_codes: DataFrame, spec: Roster = HOME_ROSTER) -> dict[str, DataFrame]:
    """Every report table, computed from one enriched pitch table."""
    home = roster(enriched, spec)
    board = S.leaderboard(in_scope(home))
    opponents = S.split_table(enriched, ["BatterTeam", "Batter", "PitcherTeam"])
    opponents = with_team_name(opponents, team_name_lookup(team_codes), "PitcherTeam", "opponent_name")
    with_count = enriched.withColumn("count_label", labels.count_label(C("Balls"), C("Strikes")))
    tables = {
        "batted_ball_table": S.batted_ball_table(enriched),
        "swing_table": S.swing_table(enriched),
        "location_table": S.location_table(enriched),
        "team_leaderboard": board,
        "leaderboard_grades": S.leaderboard_grades(board),
        "leaderboard_by_season": S.leaderboard(in_scope(enriched), by=["BatterTeam", "year"]),
        "batted_ball_profile": P.batted_ball_profile(enriched),
        "game_logs": P.game_logs(enriched),
        "pitcher_hand_splits": S.split_table(enriched, ["BatterTeam", "Batter", "PitcherThrows"]),
        "level_splits": S.split_table(enriched, ["BatterTeam", "Batter", "Level"]),
        "season_splits": S.split_table(enriched, ["BatterTeam", "Batter", "year"]),
        "count_splits": S.split_table(with_count, ["BatterTeam", "Batter", "count_label"]),
        "opponent_splits": opponents,
        "pitcher_against_table": S.split_table(enriched, ["PitcherTeam", "Pitcher", "PitcherThrows"]),
        "decision_quality": P.decision_quality(enriched),
        "contact_band_profile": P.contact_band_profile(enriched),
        "zone_pitch_type_matrix": P.zone_pitch_type_matrix(enriched),
        "plate_appearances": P.plate_appearances(enriched),
        "pitch_mix_faced": P.pitch_mix_faced(enriched),
        "batter_list": drilldown.batter_list(home),
        "game_list": drilldown.game_list(home),
        "at_bat_list": drilldown.at_bat_list(home),
    }
    page_slice = PitchFilter.dashboard().apply(home)
    tables.update({f"hitter_page/{k}": v for k, v in hitter_report_tables(page_slice).items()})
    tables.update({f"at_bat_page/{k}": v for k, v in at_bat_report_tables(home, team_codes).items()})
    return tables


def daily_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False, take_model=None, swing_model=None
) -> DataFrame:
    """Run the refresh over ``data_dir`` writing under ``root`` (a fresh shared folder by default)."""
    root = root or scratch_path(spark, f"refresh-{uuid.uuid4().hex}")
    load_news(spark, data_dir, root)
    current = store.read_store(spark, f"{root}/current_pitches")
    quarantine_invalid_dates(current, f"{root}/quarantine/invalid_dates", strict)

    team_codes, enriched_path = read_team_codes(spark, data_dir), f"{root}/enriched_pitches"
    noted, changed = store.open_changes(spark, f"{root}/current_pitches")
    news = changed is not None and not changed.isEmpty()
    if news:
        latest = changed.drop("before", store.PARTITION)
        if len(noted) > 1:  # a single load notes each pitch once
            latest = latest_by_key(latest, "PitchUID", "version")
        update_enriched(spark, enriched_path, latest, team_codes, take_model, swing_model, version="version")
    enriched = store.read_partitioned(spark, enriched_path, column="year")
    tables = {name: table for name, table in report_tables(enriched, team_codes).items() if name not in REPORTS}
    if news:
        update_reports(spark, f"{root}/reports", enriched, changed)

        def report_writer(df: DataFrame, name: str):
            return lambda: df.write.mode("overwrite").parquet(f"{root}/reports/{name}")

        write_concurrently({n: report_writer(df, n) for n, df in tables.items()})
    store.close_changes(spark, noted)

    stored = {
        "current_pitches": current,
        "enriched_pitches": enriched,
        "quarantine/invalid_dates": spark.read.parquet(f"{root}/quarantine/invalid_dates"),
        "quarantine/export_rejects": spark.read.parquet(f"{root}/loads/*/export_rejects"),
        "quarantine/export_unkeyed": spark.read.parquet(f"{root}/loads/*/export_unkeyed"),
    }
    stored |= {f"reports/{name}": spark.read.parquet(f"{root}/reports/{name}") for name in tables}
    stored |= {f"reports/{name}": read_report(spark, f"{root}/reports", name) for name in REPORTS}
    counts: dict[str, int] = {}

    def counter(name: str):
        return lambda: counts.update({name: stored[name].count()})

    write_concurrently({name: counter(name) for name in stored})
    return spark.createDataFrame([(name, counts[name]) for name in stored], "table string, rows long")


def apply_exports(spark: SparkSession, root: str, exports: DataFrame) -> DataFrame:
    """Merge rows of the pitch log into the tables below ``root`` and return the report rows that this changes."""
    changed = store.upsert(spark, f"{root}/current_pitches", exports)
    update_enriched(spark, f"{root}/enriched_pitches", changed.drop("before", store.PARTITION), None)
    enriched = store.read_partitioned(spark, f"{root}/enriched_pitches", column="year")
    return update_reports(spark, f"{root}/reports", enriched, changed)


def report_refresh(spark: SparkSession, data_dir: str, since: str = "2025-04-09 00:00:00", root: str | None = None) -> DataFrame:
    """Store the hitter tables and season leaderboards of the exports before ``since`` (UTC), then bring
    them up to date with the later ones, and list the report rows that those changed."""
    root = root or scratch_path(spark, f"report-refresh-{uuid.uuid4().hex}")
    log = read_pitch_log(spark, data_dir)
    later = C("ExportTime") >= F.lit(datetime.fromisoformat(since).replace(tzinfo=timezone.utc))
    apply_exports(spark, root, log.where(~later))
    return apply_exports(spark, root, log.where(later))
