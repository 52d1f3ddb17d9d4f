"""Grouped hitter summaries: counts in one aggregation, with total rows from grouping sets.

A report's detail rows and its total rows come from the same scan: Spark expands each
pitch once per grouping set and aggregates partially on the map side, so a batter or
team holding a large share of the pitches is pre-aggregated before the shuffle.
Total rows are told apart with ``grouping()``, never by a NULL key, so NULL keys in the
data stay ordinary groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import metrics as M
from pitchlab.schema import ATTACK_ZONES, DV_AVERAGE, DV_PLUS_DIRECT_ZONES, ZONE_DV_BASELINES
from pitchlab.settings import DEFAULT_GRADES, GradeThresholds

C = F.col
#: How a report takes a percentage from a count and its total.
Percent = Callable[[Column, Column], Column]


def grouped_counts(df: DataFrame, keys: list[str], counts: list[str], total_keys: list[str] | None = None) -> DataFrame:
    """Counts per ``keys``; with ``total_keys``, also one total row per ``total_keys`` group.

    Adds ``is_total`` (true on total rows) when totals are requested. ``df`` holds pitches, or counts
    of pitches by finer keys, which add up to the same; every report so works on either.
    """
    aggs = M.merge_aggregates(counts) if "pitches" in df.columns else M.count_aggregates(counts)
    if total_keys is None:
        return df.groupBy(*keys).agg(*aggs)
    detail = [k for k in keys if k not in total_keys]
    grouped = df.groupingSets([keys, total_keys], *keys).agg(*aggs, F.grouping(detail[0]).alias("_total_set"))
    return grouped.withColumn("is_total", C("_total_set") == 1).drop("_total_set")


def with_keyless_total(counted: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Make sure the keyless total row exists: on empty input it carries zero counts.

    Merges one all-zero total row into the (small) aggregated result, so the pitches are
    still scanned once.
    """
    spark = counted.sparkSession
    zero_fields = {n: (F.lit(None).cast("double") if n.endswith("_max") else F.lit(0).cast("long")) for n in counts}
    zero = spark.range(1).select(
        *[F.lit(None).cast(counted.schema[k].dataType).alias(k) for k in keys],
        *[zero_fields[n].cast(counted.schema[n].dataType).alias(n) for n in counts],
        F.lit(True).alias("is_total"),
    )
    return counted.unionByName(zero).groupBy(*keys, "is_total").agg(*M.merge_aggregates(counts))


# ---- batted-ball table ---------------------------------------------------------------

BATTED_BALL_COUNTS = [
    "pitches", "n_hit", "n_bipr", "n_bipr_nosac", "n_1b", "n_2b", "n_3b", "n_hr", "n_k", "n_bb", "n_hbp",
    "n_inplay", "ev_sum", "ev_n", "la_sum", "la_n", "n_hh_all", "n_ss",
]


def batted_ball_table(enriched: DataFrame, by: list[str] = ("BatterTeam", "Batter"), percent: Percent = M.pct) -> DataFrame:
    """Batted-ball results per hitter and pitch type, with an 'Overall' row per hitter.

    At-bats leave sacrifices out on pitch-type rows but count them on the overall row.
    """
    by = list(by)
    g = grouped_counts(enriched, by + ["TaggedPitchType"], BATTED_BALL_COUNTS, total_keys=by)
    ab = F.when(C("is_total"), M.ab_including_sacrifices()).otherwise(M.ab_excluding_sacrifices())
    obp, slg = M.obp(), M.ratio(M.total_bases(), ab)
    out = g.select(
        *by,
        F.when(C("is_total"), F.lit("Overall")).otherwise(C("TaggedPitchType")).alias("pitch_type"),
        C("pitches"),
        M.pa().alias("pa"),
        C("n_inplay").alias("bip"),
        M.ratio(C("ev_sum"), C("ev_n")).alias("avg_ev"),
        M.ratio(C("la_sum"), C("la_n")).alias("avg_la"),
        M.ratio(C("n_hit"), C("n_inplay")).alias("babip"),
        percent(C("n_hh_all"), C("n_inplay")).alias("hh_pct"),
        percent(C("n_ss"), C("n_inplay")).alias("ss_pct"),
        M.ratio(C("n_hit"), ab).alias("avg"),
        obp.alias("obp"),
        slg.alias("slg"),
        (obp + slg).alias("ops"),
        M.woba().alias("woba"),
        C("is_total").alias("_total"),
    )
    return by_pitch_type_order(out, by)


def by_pitch_type_order(table: DataFrame, by: list[str]) -> DataFrame:
    """Within each hitter, pitch types by pitches seen (most first), the overall row last."""
    keys = [F.asc_nulls_last(k) for k in by]
    return table.orderBy(*keys, "_total", F.desc("pitches"), F.asc_nulls_last("pitch_type")).drop("_total")


# ---- swing (plate-discipline) table --------------------------------------------------

SWING_COUNTS = [
    "pitches", "n_bipr", "n_k", "n_bb", "n_hbp", "n_sw3", "n_sw5", "n_called_strike", "n_whiff",
    "n_ozone", "n_sw5_ozone", "n_ozone_2k", "n_sw5_ozone_2k", "n_izone", "n_sw5_izone", "n_whiff_izone",
]


def swing_table(enriched: DataFrame, by: list[str] = ("BatterTeam", "Batter"), percent: Percent = M.pct) -> DataFrame:
    """Plate-discipline rates per hitter and pitch type, with an 'Overall' row per hitter."""
    by = list(by)
    g = grouped_counts(enriched, by + ["TaggedPitchType"], SWING_COUNTS, total_keys=by)
    out = g.select(
        *by,
        F.when(C("is_total"), F.lit("Overall")).otherwise(C("TaggedPitchType")).alias("pitch_type"),
        C("pitches"),
        M.pa().alias("pa"),
        percent(C("n_sw3"), C("pitches")).alias("swing_pct"),
        percent(C("n_called_strike"), C("pitches")).alias("called_strike_pct"),
        percent(C("n_sw5_ozone"), C("n_ozone")).alias("chase_pct"),
        percent(C("n_sw5_ozone_2k"), C("n_ozone_2k")).alias("chase2k_pct"),
        percent(C("n_whiff"), C("n_sw5")).alias("whiff_pct"),
        percent(C("n_izone"), C("pitches")).alias("iz_pct"),
        percent(C("n_sw5_izone"), C("n_izone")).alias("iz_swing_pct"),
        percent(C("n_whiff_izone"), C("n_sw5_izone")).alias("izw_pct"),
        percent(C("n_k"), M.pa()).alias("k_pct"),
        percent(C("n_bb"), M.pa()).alias("bb_pct"),
        C("is_total").alias("_total"),
    )
    return by_pitch_type_order(out, by)


# ---- location (attack-zone) table ----------------------------------------------------

LOCATION_COUNTS = [
    "pitches", "n_hit", "n_bipr", "n_1b", "n_2b", "n_3b", "n_hr", "n_k", "n_bb", "n_hbp",
    "n_sw5", "n_whiff", "n_called_strike", "dv_milli",
]


def location_table(
    enriched: DataFrame,
    by: list[str] = ("BatterTeam", "Batter"),
    baselines: dict[str, float] = ZONE_DV_BASELINES,
    percent: Percent = M.pct,
) -> DataFrame:
    """Results and zone DV+ per hitter and observed attack zone (no total row)."""
    by = list(by)
    g = grouped_counts(enriched, by + ["attack_zone"], LOCATION_COUNTS)
    ab = M.ab_including_sacrifices()
    obp, slg = M.obp(), M.ratio(M.total_bases(), ab)
    out = g.select(
        *by,
        C("attack_zone"),
        C("pitches"),
        M.pa().alias("pa"),
        percent(C("n_sw5"), C("pitches")).alias("swing_pct"),
        percent(C("n_whiff"), C("n_sw5")).alias("whiff_pct"),
        percent(C("n_called_strike"), C("pitches")).alias("called_strike_pct"),
        M.ratio(C("n_hit"), ab).alias("avg"),
        obp.alias("obp"),
        slg.alias("slg"),
        (obp + slg).alias("ops"),
        M.woba().alias("woba"),
        M.dv_plus_by_zone(C("attack_zone"), baselines, DV_PLUS_DIRECT_ZONES, percent).alias("dv_plus"),
    )
    return out.orderBy(*[F.asc_nulls_last(k) for k in by], zone_order(C("attack_zone")))


def zone_order(zone: Column) -> Column:
    """Position of an attack zone in report order (Heart first, Waste last)."""
    return F.array_position(F.array(*[F.lit(z) for z in ATTACK_ZONES]), zone)


# ---- leaderboards --------------------------------------------------------------------

LEADERBOARD_COUNTS = [
    "pitches", "n_hit", "n_bipr", "n_bipr_nosac", "n_1b", "n_2b", "n_3b", "n_hr", "n_k", "n_bb", "n_hbp",
    "ev_bipr_sum", "ev_bipr_n", "ev_bipr_max", "la_bipr_sum", "la_bipr_n", "n_hh_bipr", "n_barrel",
    "n_sw3", "n_sw5", "n_whiff", "n_ozone", "n_sw5_ozone", "n_izone", "n_sw5_izone", "n_sw3_izone",
    "n_whiff_izone", "dv_milli",
]

LEADERBOARD_COLUMNS = [
    "p", "pa", "ab", "bip", "avg_la", "avg_ev", "max_ev", "hh", "hh_pct", "barrel_pct", "swing_pct",
    "whiff_pct", "chase_pct", "iz_pct", "iz_swing_pct", "izw_pct", "k_pct", "bb_pct", "avg", "obp",
    "slg", "woba", "dv_plus",
]


def leaderboard_rates(dv_baseline: float = DV_AVERAGE) -> list[Column]:
    """Leaderboard metrics from counts. Batter rows and the total row define Whiff % and
    IZ-Swing % over opposite swing sets (three-call swings on one, five-call on the other);
    the board keeps those definitions so its totals read as they always have."""
    total = C("is_total")
    ab_sac = M.ab_including_sacrifices()
    return [
        C("pitches").alias("p"),
        M.pa().alias("pa"),
        M.ab_excluding_sacrifices().alias("ab"),
        C("n_bipr").alias("bip"),
        M.ratio(C("la_bipr_sum"), C("la_bipr_n")).alias("avg_la"),
        M.ratio(C("ev_bipr_sum"), C("ev_bipr_n")).alias("avg_ev"),
        C("ev_bipr_max").alias("max_ev"),
        C("n_hh_bipr").alias("hh"),
        M.pct(C("n_hh_bipr"), C("n_bipr")).alias("hh_pct"),
        M.pct(C("n_barrel"), C("n_bipr")).alias("barrel_pct"),
        M.pct(C("n_sw5"), C("pitches")).alias("swing_pct"),
        F.when(total, M.pct(C("n_whiff"), C("n_sw3"))).otherwise(M.pct(C("n_whiff"), C("n_sw5"))).alias("whiff_pct"),
        M.pct(C("n_sw5_ozone"), C("n_ozone")).alias("chase_pct"),
        M.pct(C("n_izone"), C("pitches")).alias("iz_pct"),
        F.when(total, M.pct(C("n_sw5_izone"), C("n_izone")))
        .otherwise(M.pct(C("n_sw3_izone"), C("n_izone")))
        .alias("iz_swing_pct"),
        M.pct(C("n_whiff_izone"), C("n_sw5_izone")).alias("izw_pct"),
        M.pct(C("n_k"), M.pa()).alias("k_pct"),
        M.pct(C("n_bb"), M.pa()).alias("bb_pct"),
        M.ratio(C("n_hit"), ab_sac).alias("avg"),
        M.obp().alias("obp"),
        M.ratio(M.total_bases(), ab_sac).alias("slg"),
        M.woba().alias("woba"),
        M.dv_plus_overall(dv_baseline).alias("dv_plus"),
    ]


def leaderboard(scoped: DataFrame, by: list[str] = (), dv_baseline: float = DV_AVERAGE) -> DataFrame:
    """One row per ``by`` + (Batter, BatterSide), and per ``by`` group an 'Overall'/'N/A'
    total row. With no ``by`` the single total row exists even on empty input."""
    by = list(by)
    keys = by + ["Batter", "BatterSide"]
    g = grouped_counts(scoped, keys, LEADERBOARD_COUNTS, total_keys=by)
    if not by:
        g = with_keyless_total(g, keys, LEADERBOARD_COUNTS)
    out = g.select(
        *by,
        F.when(C("is_total"), F.lit("Overall")).otherwise(C("Batter")).alias("Batter"),
        F.when(C("is_total"), F.lit("N/A")).otherwise(C("BatterSide")).alias("BatterSide"),
        C("is_total"),
        *leaderboard_rates(dv_baseline),
    )
    # Group-key order with each overall row last; the board is not ranked.
    keys = [F.asc_nulls_last(k) for k in by]
    return out.orderBy(*keys, "is_total", F.asc_nulls_last("Batter"), F.asc_nulls_last("BatterSide"))


def leaderboard_grades(board: DataFrame, thresholds: GradeThresholds | None = None) -> DataFrame:
    """Good/bad grades of leaderboard cells, after the display rounding
    (half away from zero: percentages to 1 place, wOBA to 3)."""
    t = thresholds or DEFAULT_GRADES
    return board.select(
        "Batter",
        "BatterSide",
        "is_total",
        (F.round("whiff_pct", 1) <= t.whiff_pct_max).alias("whiff_good"),
        (F.round("swing_pct", 1) <= t.swing_pct_max).alias("swing_good"),
        (F.round("chase_pct", 1) <= t.chase_pct_max).alias("chase_good"),
        (F.round("woba", 3) > t.woba_min_exclusive).alias("woba_good"),
    )


def split_table(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Hitting and discipline metrics per ``keys`` (no total rows)."""
    g = grouped_counts(enriched, list(keys), M.SPLIT_COUNTS)
    return g.select(*keys, *M.split_rates())
