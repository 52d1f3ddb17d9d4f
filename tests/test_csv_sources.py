"""Reading pitch CSV files and per-game export files from disk."""

import os

from pitchlab.sources import exports
from pitchlab.sources.csv_files import read_export_files, read_pitch_csv


def test_pitch_csv_binds_by_name_reads_na_and_quoted_names(spark, tmp_path):
    # Made-up tracker CSV: extra column, names with commas, NA and NaN.
    path = tmp_path / "pitches.csv"
    path.write_text(
        "Stadium,Batter,PitchUID,Balls,ExitSpeed,Date\n"
        'Field A,"Doe, Jan",1,2,NA,3/1/2025\n'
        'Field A,"O\'Neil, ""Sky""",2,x,NaN,3/1/2025\n'
    )
    rows = {r.PitchUID: r for r in read_pitch_csv(spark, str(path)).collect()}
    assert rows[1].Batter == "Doe, Jan" and rows[1].Balls == 2 and rows[1].ExitSpeed is None
    assert rows[2].Batter == "O'Neil, \"Sky\"" and rows[2].Balls is None and rows[2].ExitSpeed is None
    assert rows[1].PitchofPA is None  # a column the file lacks


def test_export_files_bind_each_file_by_its_own_header(spark, tmp_path):
    # Made-up export files: different column orders, CRLF endings, a trailing newline.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "20250301-AAA-1.csv").write_bytes(b"PitchUID,Batter,Balls\r\n1,\"Doe, Jan\",2\r\n2;Roe;1\r\n")
    (folder / "20250302-BBB-1.csv").write_bytes(b"\xef\xbb\xbfBalls,PitchUID\n3,7\n\n")
    lines = read_export_files(spark, str(folder))
    by_file = sorted((os.path.basename(r.file_name), r.line_no) for r in lines.collect())
    assert by_file == [("20250301-AAA-1.csv", 1), ("20250301-AAA-1.csv", 2), ("20250301-AAA-1.csv", 3),
                       ("20250302-BBB-1.csv", 1), ("20250302-BBB-1.csv", 2), ("20250302-BBB-1.csv", 3)]
    parsed = exports.parse_export_lines(lines)
    typed = {r.PitchUID: r for r in exports.typed_records(parsed).collect()}
    assert typed[1].Batter == "Doe, Jan" and typed[1].Balls == 2 and typed[7].Balls == 3
    assert [r.line_no for r in exports.rejected_records(parsed).collect()] == [3]
    pitch_log = exports.as_pitch_log(exports.typed_records(parsed))
    assert sorted(r.GameID for r in pitch_log.collect()) == ["20250301-AAA-1", "20250302-BBB-1"]


def test_pitch_csv_files_with_other_column_orders_bind_by_their_own_headers(spark, tmp_path):
    # Made-up tracker files.
    (tmp_path / "a.csv").write_text('PitchUID,Batter,Balls\n1,"Doe, Jan",2\n')
    (tmp_path / "b.csv").write_text("Balls,PitchUID,Batter\n3,2,Bob\n")
    rows = {(r.PitchUID, r.Batter, r.Balls) for r in read_pitch_csv(spark, str(tmp_path)).collect()}
    assert rows == {(1, "Doe, Jan", 2), (2, "Bob", 3)}
