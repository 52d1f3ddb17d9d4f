"""Page jobs: every hitter's per-hitter page and every at-bat's page, written as tables.

A page is several tables over one slice of pitches. The slice is written once to
shared storage, which cuts the lineage, and every table of the page reads it, so the
pitch log is deduplicated and enriched once per run rather than once per table.
Each job returns an index of what it wrote: one row per (table, batter) with the
number of rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import charts, density, display, drilldown, summaries
from pitchlab.operators.filters import PitchFilter
from pitchlab.plans.base import roster_pitches
from pitchlab.session import storage_dir
from pitchlab.sources.tables import read_team_codes


def _out_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or os.path.join(storage_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_concurrently(jobs: dict[str, Callable[[], None]], parallel: int = 4) -> None:
    """Run independent write jobs from a few driver threads, so Spark schedules them side by
    side; the first failure is raised once all have finished or failed."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(job) for job in jobs.values()]
        for f in futures:
            f.result()


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Write each table under ``out_dir`` and return (table, Batter, rows) for all of them."""

    def writer(df: DataFrame, path: str) -> Callable[[], None]:
        return lambda: df.write.mode("overwrite").parquet(path)

    write_concurrently({n: writer(df, os.path.join(out_dir, n)) for n, df in tables.items()}, parallel)
    index = None
    for name in tables:
        path = os.path.join(out_dir, name)
        counts = spark.read.parquet(path).groupBy("Batter").agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(name).alias("table"), "Batter", "rows")
        index = counts if index is None else index.unionByName(counts)
    return index


def hitter_page_display(spark: SparkSession, data_dir: str, page_filter: PitchFilter | None = None) -> DataFrame:
    """Every cell of the per-hitter page's three tables with the decimals that the page prints."""
    page_filter = page_filter or PitchFilter.dashboard()
    return display.hitter_page_cells(page_filter.apply(roster_pitches(spark, data_dir)))


def hitter_report_tables(page_slice: DataFrame) -> dict[str, DataFrame]:
    """The per-hitter page's tables over an already filtered slice, for every hitter."""
    by = ["BatterTeam", "Batter"]
    return {
        "batted_ball_table": summaries.batted_ball_table(page_slice, by),
        "swing_table": summaries.swing_table(page_slice, by),
        "location_table": summaries.location_table(page_slice, by),
        "location_density": density.location_density(page_slice),
        "spray_points": charts.spray_points(page_slice),
        "pitch_locations": charts.pitch_locations(page_slice, charts.SLICE_VIEW),
    }


def hitter_report(spark: SparkSession, data_dir: str, page_filter: PitchFilter | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the per-hitter page of every reported hitter under the page's filter
    (the preset by default) and return the index of the written tables."""
    out = _out_dir(spark, "hitter-report", out_dir)
    page_filter = page_filter or PitchFilter.dashboard()
    slice_path = os.path.join(out, "slice")
    page_filter.apply(roster_pitches(spark, data_dir)).write.mode("overwrite").parquet(slice_path)
    return write_tables(spark, hitter_report_tables(spark.read.parquet(slice_path)), out)


def at_bat_report_tables(pitches: DataFrame, team_codes: DataFrame) -> dict[str, DataFrame]:
    """The at-bat page's tables for every at-bat."""
    spray = charts.spray_points(pitches).filter("in_play")  # the at-bat chart shows balls in play only
    return {
        "at_bat_header": drilldown.at_bat_header(pitches, team_codes),
        "at_bat_pitch_table": drilldown.at_bat_pitch_table(pitches),
        "contact_points": charts.contact_points(pitches),
        "pitch_locations": charts.pitch_locations(pitches, charts.AT_BAT_VIEW),
        "spray_points": spray,
    }


def at_bat_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the at-bat page of every reported at-bat and return the index of the written tables."""
    out = _out_dir(spark, "at-bat-report", out_dir)
    pitches_path = os.path.join(out, "pitches")
    roster_pitches(spark, data_dir).write.mode("overwrite").parquet(pitches_path)
    tables = at_bat_report_tables(spark.read.parquet(pitches_path), read_team_codes(spark, data_dir))
    return write_tables(spark, tables, out)
