"""From the stored pitch log to the enriched pitch table every report reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import dates, labels, zones
from pitchlab.operators import store
from pitchlab.operators.dedup import latest_by_key
from pitchlab.operators.dimension import sized_for_broadcast, team_name_lookup, with_team_name
from pitchlab.operators.scoring import score_pitches, with_decision_value
from pitchlab.schema import MEASUREMENT_COLUMNS

# Columns the enrichment adds to every pitch.
ENRICHMENT_COLUMNS = [
    "game_date",
    "year",
    "at_bat_id",
    "take_dv",
    "swing_dv",
    "dv",
    "other_dv",
    "good_decision",
    "team_name",
    "batter_full_name",
    "pitcher_full_name",
    "strike_zone",
    "attack_zone",
]


def current_pitches(pitch_log: DataFrame) -> DataFrame:
    """Latest export of each pitch (greatest ExportTime per PitchUID), columns as stored."""
    return latest_by_key(pitch_log, "PitchUID", "ExportTime")


def with_game_date(df: DataFrame) -> DataFrame:
    """Add ``game_date`` (parsed Date text, NULL when it does not parse) and ``year``."""
    return df.withColumn("game_date", dates.parse_game_date(F.col("Date"))).withColumn(
        "year", F.year("game_date")
    )


def dated_pitches(current: DataFrame) -> DataFrame:
    """Current pitches whose Date parses, with ``game_date`` and ``year``."""
    return with_game_date(current).filter(F.col("game_date").isNotNull())


def invalid_dates(current: DataFrame) -> DataFrame:
    """Current pitches whose Date does not parse: the load's quarantine."""
    return with_game_date(current).filter(F.col("game_date").isNull()).select("PitchUID", "GameID", "Date")


def quarantine_invalid_dates(current: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the current pitches whose Date does not parse to ``path`` and return them.

    They are counted while they are written. With ``strict`` a ValueError stops the load if there
    are any; a lenient load goes on without them.
    """
    found = Observation()
    invalid_dates(current).observe(found, F.count("*").alias("rows")).write.mode("overwrite").parquet(path)
    if strict and found.get["rows"]:
        raise ValueError(f"{found.get['rows']} pitch dates do not parse; see {path}")
    return current.sparkSession.read.parquet(path)


def nan_as_null(df: DataFrame, cols: list[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Read NaN measurements as missing, so comparisons and means skip them."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in present})


def with_zones(df: DataFrame) -> DataFrame:
    x, z = F.col("PlateLocSide"), F.col("PlateLocHeight")
    return df.withColumns({"strike_zone": zones.strike_zone(x, z), "attack_zone": zones.attack_zone(x, z)})


def with_at_bat_id(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "at_bat_id", labels.at_bat_id(F.col("game_date"), F.col("Batter"), F.col("Inning"), F.col("PAofInning"))
    )


def with_display_names(df: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Add ``team_name`` (batter's team), and 'Name (Team)' labels for batter and pitcher."""
    lookup = sized_for_broadcast(team_name_lookup(team_codes))
    out = with_team_name(df, lookup, "BatterTeam", "team_name", checked=True)
    out = with_team_name(out, lookup, "PitcherTeam", "pitcher_team_name", checked=True)
    return out.withColumn("batter_full_name", labels.display_name(F.col("Batter"), F.col("team_name"))).withColumn(
        "pitcher_full_name", labels.display_name(F.col("Pitcher"), F.col("pitcher_team_name"))
    )


def enrich_scores(dated: DataFrame, take_model=None, swing_model=None) -> DataFrame:
    """Model scores and decision value for dated, NaN-cleaned pitches."""
    return with_decision_value(score_pitches(dated, take_model, swing_model))


def enrich(current: DataFrame, team_codes: DataFrame | None, take_model=None, swing_model=None) -> DataFrame:
    """Enriched pitches: every current pitch with a parsed date, all its columns plus
    dates, at-bat key, model scores and decision value, zones and, when ``team_codes``
    is given, team and display names.

    NaN measurements are read as NULL. Rows whose Date does not parse are left out here
    and reported by :func:`invalid_dates`. Reports that print no names pass
    ``team_codes=None`` and skip the lookups altogether.
    """
    df = enrich_scores(nan_as_null(dated_pitches(current)), take_model, swing_model)
    x, z = F.col("PlateLocSide"), F.col("PlateLocHeight")
    at_bat = labels.at_bat_id(F.col("game_date"), F.col("Batter"), F.col("Inning"), F.col("PAofInning"))
    scores = ("take_dv", "swing_dv", "dv", "other_dv", "good_decision")
    df = df.select(
        *(c for c in df.columns if c not in scores),
        at_bat.alias("at_bat_id"),
        *scores,
        zones.strike_zone(x, z).alias("strike_zone"),
        zones.attack_zone(x, z).alias("attack_zone"),
    )
    if team_codes is not None:
        df = with_display_names(df, team_codes)
    return df


def update_enriched(
    spark: SparkSession, path: str, pitches: DataFrame, team_codes: DataFrame, take_model=None, swing_model=None, version: str = "ExportTime"
) -> None:
    """Bring the enriched table at ``path``, partitioned by year, up to date with ``pitches``.

    These are current pitches, all or just some; those that the table already holds in the same
    ``version`` change nothing. Only years that gain, lose or change a pitch are rewritten, the files
    of all others stay. A pitch whose new Date does not parse leaves the table.
    """
    store.finish_write(spark, path, "year")
    if not store.table_exists(spark, path):
        store.replace_partitions(spark, path, enrich(pitches, team_codes, take_model, swing_model), [], "year", spread=True)
        return
    stored = store.read_partitioned(spark, path, column="year")
    known = stored.select("PitchUID", F.col(version).alias("_known"), F.col("year").alias("_year"))
    # Found by key first, so that whole rows are read for the changed pitches only.
    newer = F.col("_known").isNull() | (F.col(version) > F.col("_known"))
    ids = pitches.select("PitchUID", version).join(known, "PitchUID", "left").where(newer).select("PitchUID", "_year")
    ids = store.first_written(spark, f"{path}_changes/{uuid.uuid4().hex}", ids)
    rows = enrich(pitches.join(ids, "PitchUID", "left_semi"), team_codes, take_model, swing_model)
    years = store.partition_values(rows.select("year").union(ids.select("_year")), "year")
    if years:
        store.replace_groups(spark, path, rows, ids.select("PitchUID"), years, "year", spread=True)
