"""Per-pitch jobs: dedup, date validation, keys, labels, zones, scores and filters."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import dates, labels, zones
from pitchlab.operators import enrich as E
from pitchlab.operators import players, store, values
from pitchlab.operators.dimension import sized_for_broadcast
from pitchlab.operators.filters import PitchFilter, roster
from pitchlab.operators.history import corrections
from pitchlab.operators.scoring import PredictOnly, ZoneRuleSwingModel, ZoneRuleTakeModel, score_pitches, with_decision_value
from pitchlab.operators.training import stored_models
from pitchlab.plans.base import current, dated
from pitchlab.schema import PITCH_LOG_COLUMNS
from pitchlab.session import scratch_path
from pitchlab.settings import HOME_ROSTER
from pitchlab.sources.tables import read_pitch_log, read_team_codes, table_path

C = F.col


def current_pitches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest version of every pitch after re-exports and repeated loads, columns as stored.

    Writes the table to ``path``, a new folder of the shared storage by default.
    """
    path = path or scratch_path(spark, f"current-pitches-{uuid.uuid4().hex}")
    current(spark, data_dir).select(*PITCH_LOG_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def pitch_upsert_merge(spark: SparkSession, data_dir: str, since: str = "2024-01-01 00:00:00", path: str | None = None) -> DataFrame:
    """Merge the exports from ``since`` (UTC) on into the stored table of the earlier ones, and return the table."""
    path = path or scratch_path(spark, f"upsert-merge-{uuid.uuid4().hex}")
    log = read_pitch_log(spark, data_dir)
    later = C("ExportTime") >= F.lit(datetime.fromisoformat(since).replace(tzinfo=timezone.utc))
    store.upsert(spark, path, log.where(~later))
    store.upsert(spark, path, log.where(later))
    return store.read_store(spark, path).select(*PITCH_LOG_COLUMNS)


def pitch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of a pitch each later export changed."""
    return corrections(read_pitch_log(spark, data_dir))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of every hitter's name, matched to one player."""
    return players.player_directory(current(spark, data_dir))


def pitch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each pitch changed its plate appearance's expected result."""
    return values.pitch_values(dated(spark, data_dir))


def invalid_dates(spark: SparkSession, data_dir: str, strict: bool = False, path: str | None = None) -> DataFrame:
    """Current pitches whose Date text does not parse, written to the quarantine table at ``path``
    (a new folder of the shared storage by default). A ``strict`` load stops here if there are any."""
    path = path or scratch_path(spark, f"invalid-dates-{uuid.uuid4().hex}")
    return E.quarantine_invalid_dates(current(spark, data_dir), path, strict)


def pitch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current pitch's Date text with its parsed game_date and year (NULL when invalid)."""
    return E.with_game_date(current(spark, data_dir)).select("PitchUID", "Date", "game_date", "year")


def at_bat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-bat key of every dated pitch: date, batter, inning and plate appearance."""
    return E.with_at_bat_id(dated(spark, data_dir)).select("PitchUID", "at_bat_id")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batter's team name and 'Name (Team)' labels for batter and pitcher."""
    df = E.with_display_names(dated(spark, data_dir), read_team_codes(spark, data_dir))
    return df.select("PitchUID", "team_name", "batter_full_name", "pitcher_full_name")


def strike_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-book strike zone of every dated pitch."""
    df = E.nan_as_null(dated(spark, data_dir))
    return df.select("PitchUID", zones.strike_zone(C("PlateLocSide"), C("PlateLocHeight")).alias("strike_zone"))


def attack_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-way attack zone of every dated pitch."""
    df = E.nan_as_null(dated(spark, data_dir))
    return df.select("PitchUID", zones.attack_zone(C("PlateLocSide"), C("PlateLocHeight")).alias("attack_zone"))


def result_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable result of every dated pitch."""
    df = dated(spark, data_dir)
    return df.select(
        "PitchUID", labels.result_label(C("PitchCall"), C("PlayResult"), C("TaggedHitType"), C("KorBB")).alias("result")
    )


def count_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Balls-Strikes' count before every dated pitch."""
    return dated(spark, data_dir).select("PitchUID", labels.count_label(C("Balls"), C("Strikes")).alias("count_label"))


def pull_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1/0 flags for pulled batted balls and balls in play, NULL when undecidable."""
    df = E.nan_as_null(dated(spark, data_dir))
    pulled = ((C("BatterSide") == "Right") & (C("Direction") < 0)) | ((C("BatterSide") == "Left") & (C("Direction") > 0))
    return df.select("PitchUID", pulled.cast("int").alias("is_pulled"), (C("PitchCall") == "InPlay").cast("int").alias("is_bip"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take and swing scores of every dated pitch (0 when a feature is missing), in the JVM."""
    df = score_pitches(dated(spark, data_dir), ZoneRuleTakeModel(), ZoneRuleSwingModel())
    return df.select("PitchUID", "take_dv", "swing_dv")


def model_scores_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scores through model objects' ``predict`` on Arrow batches (pandas UDF)."""
    df = score_pitches(dated(spark, data_dir), PredictOnly(ZoneRuleTakeModel()), PredictOnly(ZoneRuleSwingModel()))
    return df.select("PitchUID", "take_dv", "swing_dv")


def decision_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision value, the alternative's value and whether the decision was the better one."""
    df = with_decision_value(score_pitches(dated(spark, data_dir)))
    return df.select("PitchUID", "dv", "other_dv", "good_decision")


def pitch_enrichment(spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Enriched pitch table: the added columns with the key.

    Writes ``enriched_pitches``, partitioned by year, and ``invalid_dates``, the pitches left out,
    below ``root`` (a new folder of the shared storage by default). With the root of an earlier run
    only years with changed pitches are written anew. A ``strict`` run stops at invalid dates.
    """
    root = root or scratch_path(spark, f"enrichment-{uuid.uuid4().hex}")
    pitches = current(spark, data_dir)
    E.quarantine_invalid_dates(pitches, f"{root}/invalid_dates", strict)
    E.update_enriched(spark, f"{root}/enriched_pitches", pitches, read_team_codes(spark, data_dir))
    return store.read_partitioned(spark, f"{root}/enriched_pitches", column="year").select("PitchUID", *E.ENRICHMENT_COLUMNS)


def hitter_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches of the reported team's hitters, less the excluded batters."""
    return roster(dated(spark, data_dir), HOME_ROSTER).select("PitchUID", "Batter")


def pitch_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated pitches kept by the per-hitter page's preset filter."""
    return PitchFilter.dashboard().apply(dated(spark, data_dir)).select("PitchUID", "Batter")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last game date per (team, batter), with a 'MM/dd/yy - MM/dd/yy' label."""
    g = dated(spark, data_dir).groupBy("BatterTeam", "Batter").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date")
    )
    label = F.concat_ws(" - ", dates.short_date(C("first_date")), dates.short_date(C("last_date")))
    return g.withColumn("label", label)


def unknown_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team codes used by dated pitches that the team dimension lacks, with pitch counts."""
    codes = dated(spark, data_dir).select(
        F.explode(F.array_distinct(F.array(C("BatterTeam"), C("PitcherTeam")))).alias("team_code")
    ).filter(C("team_code").isNotNull())
    known = sized_for_broadcast(read_team_codes(spark, data_dir).select("team_code"))
    return codes.join(known, "team_code", "left_anti").groupBy("team_code").agg(F.count(F.lit(1)).alias("pitches"))


def decision_scoring_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every dated pitch with the trained take and swing regressors stored in ``model_nodes``."""
    take, swing = stored_models(spark.read.parquet(table_path(data_dir, "model_nodes")))
    df = with_decision_value(score_pitches(E.nan_as_null(dated(spark, data_dir)), take, swing))
    return df.select("PitchUID", "take_dv", "swing_dv", "dv", "other_dv", "good_decision")


def decision_scores_from_model_files(spark: SparkSession, data_dir: str, take_model_path: str, swing_model_path: str) -> DataFrame:
    """Score every dated pitch with trained take and swing regressors saved as files
    (pickle or joblib) on shared storage; each Python worker loads each file once."""
    df = with_decision_value(score_pitches(E.nan_as_null(dated(spark, data_dir)), take_model_path, swing_model_path))
    return df.select("PitchUID", "take_dv", "swing_dv", "dv", "other_dv", "good_decision")
