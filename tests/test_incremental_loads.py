"""Loads in several runs against one run, and the enriched table's files when only one year changes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitchlab.plans import pitches
from pitchlab.plans.exports import export_load
from tests.conftest import data_root
from tests.rows import pitch_rows

TABLES = ("pitch_log", "export_lines", "export_files")


def _folder_until(spark, data_dir, folder, until):
    """The tables as they stood at ``until``: later log rows and deliveries, and files not yet delivered, are missing."""
    log, lines, files = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in TABLES)
    files = files.where(F.col("ArrivalTime") < F.lit(until))
    log.where(F.col("ExportTime") < F.lit(until)).write.parquet(f"{folder}/pitch_log.parquet")
    lines.join(files, "file_name", "left_semi").write.parquet(f"{folder}/export_lines.parquet")
    files.write.parquet(f"{folder}/export_files.parquet")
    return folder


def _rows(table):
    return sorted(map(repr, table.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_in_order_of_arrival_equal_one_load(spark, tmp_path, folder):
    data_dir, root = os.path.join(data_root(), folder), str(tmp_path / "root")
    for year in (2022, 2024):
        part = _folder_until(spark, data_dir, str(tmp_path / str(year)), dt.datetime(year, 4, 1))
        export_load(spark, part, root)
    in_steps = _rows(export_load(spark, data_dir, root))
    assert in_steps == _rows(export_load(spark, data_dir)) and len(in_steps) > 1000
    assert _rows(export_load(spark, data_dir, root)) == in_steps  # nothing new
    arrivals = spark.read.parquet(os.path.join(data_dir, "export_files.parquet")).groupBy("file_name").agg(F.min("ArrivalTime").alias("t"))
    assert _rows(spark.read.parquet(f"{root}/loaded_files").select("file_name", F.col("ExportTime").alias("t"))) == _rows(arrivals)


def test_equal_times_prefer_the_log_then_the_last_file_and_line(spark, tmp_path):
    # Made-up exports that arrive at the same moment.
    at, folder = dt.datetime(2025, 3, 2, 12), str(tmp_path)
    pitch_rows(spark, [dict(PitchUID=1, Outs=0, ExportTime=at)]).write.parquet(f"{folder}/pitch_log.parquet")
    lines = [(f, n, t) for f, outs in (("a", 1), ("b", 2)) for n, t in ((1, "PitchUID,Outs"), (2, f"1,{outs}"), (3, f"2,{outs}"), (4, f"2,{outs + 5}"), (5, "bad"))]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{folder}/export_lines.parquet")
    for name in ("b", "a"):  # the later file in name order is loaded first
        spark.createDataFrame([(name, at, "g")], "file_name string, ArrivalTime timestamp, GameID string").write.mode("append").parquet(f"{folder}/export_files.parquet")
        found = {r.PitchUID: r.Outs for r in export_load(spark, folder, f"{folder}/root").collect()}
    assert found == {1: 0, 2: 7}
    assert spark.read.parquet(f"{folder}/root/loads/*/export_rejects").count() == 2


def test_only_changed_years_are_written_anew(spark, tmp_path):
    data, root = str(tmp_path / "data"), tmp_path / "root"
    games = [dict(Date=f"3/{1 + k}/{2022 + k % 3}", PAofInning=k) for k in range(9)] + [dict(Date="TBD")]
    pitch_rows(spark, games).write.parquet(f"{data}/pitch_log.parquet")
    spark.createDataFrame([("T0", "Team Zero", "C")], "team_code string, team_name string, conference string").write.parquet(f"{data}/team_codes.parquet")
    assert pitches.pitch_enrichment(spark, data, str(root)).count() == 9
    files = set((root / "enriched_pitches").rglob("part-*"))
    later = dict(ExportTime=dt.datetime(2025, 6, 1))
    # One pitch moves from 2023 to 2024, and one of 2024 loses its date.
    moved = [dict(PitchUID=2, Date="3/2/2024", **later), dict(PitchUID=3, Date="2/30/2024", **later)]
    pitch_rows(spark, moved).write.mode("append").parquet(f"{data}/pitch_log.parquet")
    found = {r.PitchUID: r.year for r in pitches.pitch_enrichment(spark, data, str(root)).collect()}
    assert found == {uid: (2024 if uid == 2 else 2022 + (uid - 1) % 3) for uid in range(1, 10) if uid != 3}
    now = set((root / "enriched_pitches").rglob("part-*"))
    assert {f for f in files if "year=2022" in str(f)} == files & now
    assert spark.read.parquet(str(root / "invalid_dates")).count() == 2


def test_a_strict_load_stops_at_invalid_dates(spark, tmp_path):
    pitch_rows(spark, [dict(Date="3/1/2025"), dict(Date="TBD")]).write.parquet(str(tmp_path / "pitch_log.parquet"))
    assert [r.Date for r in pitches.invalid_dates(spark, str(tmp_path)).collect()] == ["TBD"]
    for job in (pitches.invalid_dates, pitches.pitch_enrichment):
        with pytest.raises(ValueError, match="1 pitch dates"):
            job(spark, str(tmp_path), strict=True)
    assert pitches.invalid_dates(spark, str(tmp_path)).where("Date != 'TBD'").count() == 0
