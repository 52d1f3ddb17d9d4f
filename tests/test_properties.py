"""Properties: totals add up, partitioning does not change results, geometry holds, plans are lean."""

import math

from pyspark.sql import functions as F

from pitchlab.operators import charts, density
from pitchlab.operators import summaries as S
from pitchlab.plans import base, reports
from tests.compare import _close, _key, _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_type_rows_add_up_to_the_overall_row(spark, sf_mid):
    t = reports.batted_ball_table(spark, sf_mid)
    parts = t.filter("pitch_type <> 'Overall' OR pitch_type IS NULL").groupBy("BatterTeam", "Batter").agg(
        F.sum("pitches").alias("p"), F.sum("bip").alias("b")
    )
    total = t.filter("pitch_type = 'Overall'").select("BatterTeam", "Batter", "pitches", "bip")
    joined = parts.join(total, [parts.BatterTeam.eqNullSafe(total.BatterTeam), parts.Batter.eqNullSafe(total.Batter)])
    assert joined.filter("p <> pitches OR b <> bip").count() == 0
    assert joined.count() == total.count()


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    enriched = base.enriched(spark, sf_mid)
    a = S.leaderboard(enriched, by=["BatterTeam", "year"])
    b = S.leaderboard(enriched.repartition(13, "PitchUID"), by=["BatterTeam", "year"])
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q) for p, q in zip(x, y))


def test_spray_coordinates_keep_the_distance(spark, sf_mid):
    pts = charts.spray_points(base.roster_pitches(spark, sf_mid)).join(
        base.roster_pitches(spark, sf_mid).select("PitchUID", "Distance"), "PitchUID"
    )
    bad = pts.filter(F.abs(F.col("x") * F.col("x") + F.col("z") * F.col("z") - F.col("Distance") ** 2) > 1e-6)
    assert pts.count() > 0 and bad.count() == 0


def test_density_of_interior_points_integrates_to_about_one(spark):
    rows = [("A", i, 0.3 * math.sin(i), 2.5 + 0.4 * math.cos(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "Batter string, PitchUID long, PlateLocSide double, PlateLocHeight double")
    cell = (6 / 99) * (5 / 99)
    total = density.location_density(df).agg(F.sum("density")).first()[0] * cell
    assert abs(total - 1) < 0.02


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_scan_once_and_keep_python_out(spark, sf_mid):
    for job in (reports.batted_ball_table, reports.team_leaderboard, reports.leaderboard_by_season, reports.game_logs):
        plan = _plan(job(spark, sf_mid))
        assert plan.count("pitch_log.parquet") == 1, job.__name__
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_team_names_are_broadcast(spark, sf_mid):
    plan = _plan(reports.opponent_splits(spark, sf_mid))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
