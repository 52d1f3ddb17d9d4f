"""Raw tracker export files: typed pitch records bound by header name, and a reject list.

The files arrive as lines (``file_name, line_no, line``); line 1 of a file is its
header. Parsing stays in the JVM: a line is cut at its double quotes, the commas of every
other part separate fields, and each record is joined to its file's header so
that fields bind by name, never by position. A file is one game, so neither the
header join nor any later step concentrates rows on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.schema import EXPORT_FIELDS
from pitchlab.sources.tables import conform_pitch_columns

C = F.col

# Stands for a separating comma while a line is cut; a control character that exports do not hold.
_SEPARATOR = "\x1f"
_MISSING = ("NA", "NaN", "")


def _without_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def split_record(text: Column) -> Column:
    """Fields of one CSV record: separators outside quotes, surrounding quotes removed,
    doubled quotes inside a quoted field read as one."""
    parts = F.transform(
        F.split(text, '"', -1), lambda part, at: F.when(at % 2 == 0, F.translate(part, ",", _SEPARATOR)).otherwise(part)
    )
    return F.transform(
        F.split(F.array_join(parts, '"'), _SEPARATOR, -1),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'),
        ).otherwise(f),
    )


def _quotes_closed(text: Column) -> Column:
    return F.pmod(F.length(text) - F.length(F.regexp_replace(text, '"', "")), F.lit(2)) == 0


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Each non-empty record line with its fields, its file's header fields and a verdict.

    Columns: ``file_name, line_no, line, fields, header, accepted``.
    """
    text = _without_cr(C("line"))
    cleaned = lines.select("file_name", "line_no", "line", text.alias("text"))
    headers = cleaned.filter(C("line_no") == 1).select(
        C("file_name").alias("_h_file"),
        split_record(F.regexp_replace(C("text"), "^\ufeff", "")).alias("header"),
    )
    records = cleaned.filter((C("line_no") > 1) & (C("text") != ""))
    joined = records.join(headers, records["file_name"] == headers["_h_file"], "left").drop("_h_file")
    fields = split_record(C("text"))
    accepted = C("header").isNotNull() & _quotes_closed(C("text")) & (F.size(fields) == F.size(C("header")))
    return joined.select("file_name", "line_no", "line", fields.alias("fields"), "header", accepted.alias("accepted"))


def _field(name: str) -> Column:
    pos = F.array_position(C("header"), F.lit(name))
    raw = F.when(pos > 0, F.element_at(C("fields"), pos.cast("int")))
    return F.when(~raw.isin(*_MISSING), raw)


def typed_records(parsed: DataFrame) -> DataFrame:
    """Accepted records as typed pitch columns; a value that does not convert is NULL."""
    ok = parsed.filter("accepted")
    cols = []
    for name, dtype in EXPORT_FIELDS:
        value = _field(name)
        if dtype.typeName() != "string":
            value = value.try_cast(dtype)
        cols.append(value.alias(name))
    return ok.select("file_name", C("line_no").cast("int").alias("line_no"), *cols)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Record lines that do not match their file's header, or hold an unclosed quote."""
    return parsed.filter(~C("accepted")).select("file_name", C("line_no").cast("int").alias("line_no"), "line")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """When each file first arrived (``ExportTime``), and its game: a repeated delivery brings nothing new."""
    return deliveries.groupBy("file_name").agg(F.min("ArrivalTime").alias("ExportTime"), F.min("GameID").alias("GameID"))


def as_pitch_log(typed: DataFrame, export_time: Column | None = None) -> DataFrame:
    """Shape typed export records like the stored pitch log.

    GameID is the file's base name without extension; ExportTime is the time the
    export was loaded (``export_time``, default now); Notes is not carried.
    """
    game_id = F.regexp_extract(C("file_name"), r"([^/]+?)(\.[^./]*)?$", 1)
    out = typed.withColumn("GameID", game_id).withColumn("ExportTime", export_time if export_time is not None else F.current_timestamp())
    return conform_pitch_columns(out)
