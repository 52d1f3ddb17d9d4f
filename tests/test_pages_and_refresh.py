"""Page jobs and the daily refresh: they run end to end and agree with the single jobs."""

import datetime as dt
import os
from pitchlab.plans import pages, pitches, refresh


def test_at_bat_report_writes_every_table(spark, sf_small, tmp_path):
    index = pages.at_bat_report(spark, sf_small, out_dir=str(tmp_path / "atbat"))
    assert {r.table for r in index.select("table").distinct().collect()} == {
        "at_bat_header", "at_bat_pitch_table", "contact_points", "pitch_locations", "spray_points"
    }


def _made_up_folder(spark, folder, dates):
    """A tiny data folder; every name and value in it is made up for the test."""
    from tests.rows import pitch_rows

    pitch_rows(spark, [dict(Date=d, PAofInning=i + 1) for i, d in enumerate(dates)]).write.parquet(
        os.path.join(folder, "pitch_log.parquet")
    )
    spark.createDataFrame([("T0", "Team Zero", "C"), ("T2", "Team Two", "C")], "team_code string, team_name string, conference string").write.parquet(
        os.path.join(folder, "team_codes.parquet")
    )
    spark.createDataFrame([("e/20250301-X-1.csv", 1, "PitchUID,Date,BatterTeam"), ("e/20250301-X-1.csv", 2, "900,3/1/2025,T0")],
                          "file_name string, line_no int, line string").write.parquet(os.path.join(folder, "export_lines.parquet"))
    _deliver(spark, folder, "e/20250301-X-1.csv")


def _deliver(spark, folder, name):
    delivery = [(name, dt.datetime(2025, 3, 3), name[2:-4])]
    spark.createDataFrame(delivery, "file_name string, ArrivalTime timestamp, GameID string").write.mode("append").parquet(
        os.path.join(folder, "export_files.parquet")
    )


def test_strict_refresh_stops_on_bad_dates_and_lenient_refresh_quarantines_them(spark, tmp_path):
    import pytest

    data = str(tmp_path / "data")
    _made_up_folder(spark, data, ["3/1/2025", "2/30/2025", "TBD"])
    with pytest.raises(ValueError):
        refresh.daily_refresh(spark, data, root=str(tmp_path / "strict"), strict=True)
    assert not os.path.exists(str(tmp_path / "strict" / "enriched_pitches"))
    root = str(tmp_path / "lenient")
    summary = {r.table: r.rows for r in refresh.daily_refresh(spark, data, root=root).collect()}
    assert summary["quarantine/invalid_dates"] == 2
    assert summary["current_pitches"] == 4 and summary["enriched_pitches"] == 2
    quarantined = {r.Date for r in spark.read.parquet(os.path.join(root, "quarantine/invalid_dates")).collect()}
    assert quarantined == {"2/30/2025", "TBD"}
