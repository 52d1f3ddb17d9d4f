"""Export-file parsing against a plain-Python reading of the same lines."""

import os

import pytest

from pitchlab.plans import exports as export_jobs
from pitchlab.schema import EXPORT_FIELDS
from pitchlab.sources import exports
from tests.conftest import data_root


def _split(text):
    """Brute-force reading: walk the characters, toggling on quotes."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out, not quoted


def _convert(value, dtype):
    if value is None or value in ("NA", "NaN", ""):
        return None
    kind = dtype.typeName()
    try:
        if kind in ("integer", "long"):
            v = int(value.strip())
            return v if (kind == "long" or -(2**31) <= v < 2**31) else None
        if kind == "double":
            return float(value)
    except ValueError:
        return None
    return value


def _expected(lines):
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line[:-1] if line.endswith("\r") else line
    accepted, rejected = [], []
    for f, by_no in files.items():
        header = None
        if 1 in by_no:
            header, _ = _split(by_no[1].lstrip("\ufeff") if by_no[1].startswith("\ufeff") else by_no[1])
        for n, text in by_no.items():
            if n == 1 or text == "":
                continue
            fields, closed = _split(text)
            raw = next(line for ff, nn, line in lines if ff == f and nn == n)
            if header is None or not closed or len(fields) != len(header):
                rejected.append((f, n, raw))
                continue
            row = [f, n]
            for name, dtype in EXPORT_FIELDS:
                row.append(_convert(fields[header.index(name)] if name in header else None, dtype))
            accepted.append(tuple(row))
    return sorted(accepted), sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_rejects_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    lines = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "export_lines.parquet")).collect()]
    want_ok, want_bad = _expected(lines)
    got_ok = sorted(tuple(r) for r in export_jobs.export_ingest(spark, data_dir).collect())
    got_bad = sorted(tuple(r) for r in export_jobs.export_rejects(spark, data_dir).collect())
    assert got_bad == want_bad
    assert len(got_ok) == len(want_ok)
    for g, w in zip(got_ok, want_ok):
        assert g == w
    non_empty = {(f, n) for f, n, line in lines if n > 1 and line.rstrip("\r") != ""}
    assert {(r[0], r[1]) for r in got_ok} | {(r[0], r[1]) for r in got_bad} == non_empty


def test_made_up_lines_with_quotes_bom_cr_and_reordered_columns(spark):
    # Invented export lines for the test: BOM, CR endings, quoted commas, a reordered file.
    rows = [
        ("a.csv", 1, "\ufeffPitchUID,Batter,Balls,RelSpeed\r"),
        ("a.csv", 2, '7,"Doe, ""JJ"" Jr",2,91.5\r'),
        ("a.csv", 3, "8,NA,x,NaN\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, '9,"unclosed,1,2'),
        ("a.csv", 6, "10;Smith;1;80.0"),
        ("b.csv", 1, "RelSpeed,PitchUID,Batter"),
        ("b.csv", 2, "88.0,11, Lee "),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = exports.parse_export_lines(lines)
    typed = {r.PitchUID: r for r in exports.typed_records(parsed).collect()}
    assert typed[7].Batter == 'Doe, "JJ" Jr' and typed[7].Balls == 2 and typed[7].RelSpeed == 91.5
    assert typed[8].Batter is None and typed[8].Balls is None and typed[8].RelSpeed is None
    assert typed[11].Batter == " Lee " and typed[11].RelSpeed == 88.0 and typed[11].Balls is None
    assert sorted((r.file_name, r.line_no) for r in exports.rejected_records(parsed).collect()) == [("a.csv", 5), ("a.csv", 6)]


def test_a_line_with_very_many_quotes_parses(spark):
    # Made-up export with a note of 100,000 doubled quotes.
    quotes = '""' * 50_000
    lines = [("f.csv", 1, "PitchUID,Notes,Balls"), ("f.csv", 2, f'5,"a,{quotes}b",3')]
    from pitchlab.sources import exports

    parsed = exports.parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()
    assert parsed[0].accepted and parsed[0].fields == ["5", "a," + '"' * 50_000 + "b", "3"]


def test_export_load_takes_each_file_once_and_keeps_the_newest(spark, tmp_path):
    # Made-up exports: a pitch of the log exported again, delivered twice, and a file without delivery.
    import datetime as dt

    from pitchlab.plans.exports import export_load
    from tests.rows import pitch_rows

    folder = str(tmp_path)
    log = [dict(PitchUID=1, Outs=0), dict(PitchUID=2, Outs=0, ExportTime=dt.datetime(2025, 3, 9))]
    pitch_rows(spark, log).write.parquet(f"{folder}/pitch_log.parquet")
    lines = [(f, n, t) for f in ("a", "b") for n, t in ((1, "PitchUID,Outs"), (2, "1,2"), (3, "2,2"), (4, "NA,1"))]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{folder}/export_lines.parquet")
    times = [("a", dt.datetime(2025, 3, 5), "g"), ("a", dt.datetime(2025, 4, 1), "g")]
    spark.createDataFrame(times, "file_name string, ArrivalTime timestamp, GameID string").write.parquet(f"{folder}/export_files.parquet")
    assert {r.PitchUID: (r.Outs, r.GameID == "g") for r in export_load(spark, folder).collect()} == {1: (2, True), 2: (0, False)}
