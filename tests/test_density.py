"""Location density: exact against reference SQL and a brute-force sum; approximation within 1%."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.operators import density
from pitchlab.plans import density as density_jobs
from pitchlab.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _points(spark, rows):
    schema = "Batter string, PitchUID long, PlateLocSide double, PlateLocHeight double"
    return spark.createDataFrame(rows, schema)


def _brute_force(points, i, j):
    gu, gv = -3 + 6 * i / 99, 5 * j / 99
    kept = [(-x, z) for x, z in points if x is not None and z is not None and -3 <= -x <= 3 and 0 <= z <= 5]
    phi = lambda t: math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    return sum(phi((gu - u) / 0.2) * phi((gv - v) / 0.2) for u, v in kept) / (len(kept) * 0.04)


def test_single_point_on_a_node_peaks_at_one_over_two_pi_sigma_squared(spark):
    df = _points(spark, [("A", 1, -(-3 + 6 * 40 / 99), 5 * 60 / 99)])
    got = density.location_density(df).filter("i = 40 AND j = 60").first()
    assert got.density == pytest.approx(1 / (2 * math.pi * 0.04), rel=1e-12)


def test_matches_brute_force_with_nulls_outside_points_and_a_null_batter(spark):
    rows = [
        ("A", 1, 0.1, 2.5), ("A", 2, -0.4, 1.9), ("A", 3, None, 2.0), ("A", 4, 3.5, 2.0),
        ("A", 5, 0.1, 2.5), ("B", 6, 1.0, 4.9), (None, 7, 0.0, 0.0), (None, 8, 2.9, 3.0),
    ]
    df = _points(spark, rows)
    # rows_per_task=1 splits every batter over several salt buckets
    out = density.location_density(df, rows_per_task=1)
    got = {(r.Batter, r.i, r.j): r.density for r in out.collect()}
    assert len(got) == 3 * 100 * 100
    for b in ("A", "B", None):
        pts = [(x, z) for bb, _, x, z in rows if bb == b]
        for i, j in [(0, 0), (49, 50), (51, 49), (99, 99), (48, 60)]:
            assert got[(b, i, j)] == pytest.approx(_brute_force(pts, i, j), rel=1e-9, abs=1e-12)


def test_batter_without_points_has_no_rows(spark):
    df = _points(spark, [("A", 1, None, None), ("B", 2, 0.0, 2.0)])
    assert {r.Batter for r in density.location_density(df).select("Batter").distinct().collect()} == {"B"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_matches_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(density_jobs.location_density(spark, data_dir), reference_sql("location_density"), data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximation_within_one_percent_of_peak(spark, folder):
    sf_mid = os.path.join(data_root(), folder)
    key = F.coalesce(F.col("Batter"), F.lit("<none>")).alias("Batter")
    exact = density_jobs.location_density(spark, sf_mid).select(key, "i", "j", F.col("density").alias("exact"))
    approx = density_jobs.approx_location_density(spark, sf_mid).select(key, "i", "j", F.col("density").alias("approx"))
    joined = exact.join(approx, ["Batter", "i", "j"], "full_outer")
    assert joined.filter(F.col("exact").isNull() | F.col("approx").isNull()).count() == 0
    worst = (
        joined.groupBy("Batter")
        .agg((F.max(F.abs(F.col("exact") - F.col("approx"))) / F.max("exact")).alias("err"))
        .agg(F.max("err"))
        .first()[0]
    )
    assert worst < 0.01
    assert np.isfinite(worst)
