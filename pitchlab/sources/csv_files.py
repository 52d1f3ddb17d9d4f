"""Pitch CSV files as the tracker writes them: header row, 'NA' for missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.sources.tables import conform_pitch_columns


def read_pitch_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read pitch CSV files with a header, binding columns by name.

    Spark takes the names from one file of a read, so files are read together only if their
    headers are equal. Large files are split between tasks, unless ``multi_line`` says that
    quoted fields may hold line breaks.

    Every field is read as text and then cast by name (``try_cast``), because an explicit
    schema would bind by position and files differ in column order and extent. 'NA' and
    'NaN' read as missing; a column a file lacks is NULL; unconvertible values are NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("nanValue", "NaN")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("inferSchema", False)
    )
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(spark.read.text(path).inputFiles()):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    if not by_header:
        return conform_pitch_columns(reader.csv(path))
    parts = [conform_pitch_columns(reader.csv(files).replace("NaN", None)) for files in by_header.values()]
    return reduce(DataFrame.unionByName, parts)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export files (one per game) as lines: ``file_name, line_no, line``.

    Each file is read whole and split into numbered lines, so
    :func:`pitchlab.sources.exports.parse_export_lines` can bind every file by its own
    header. A file is one game or session, a few hundred lines, so one row per file
    stays small.
    """
    files = spark.read.text(path, wholetext=True)
    pieces = files.select(F.col("_metadata.file_path").alias("file_name"), F.split("value", "\n", -1).alias("pieces"))
    lines = pieces.select("file_name", F.size("pieces").alias("n"), F.posexplode("pieces").alias("pos", "line"))
    # A final newline leaves one empty piece after it; it is not a line of the file.
    trailing = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return lines.filter(~trailing).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
