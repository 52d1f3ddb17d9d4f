"""Readers for the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.schema import PITCH_LOG_FIELDS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_pitch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pitch log as stored: every export row, repeats and re-exports included.

    Columns are bound by name and cast to the fixed pitch schema, so a file with extra
    or reordered columns reads the same. Column pruning and filters reach the scan.
    """
    raw = spark.read.parquet(table_path(data_dir, "pitch_log"))
    return conform_pitch_columns(raw)


def conform_pitch_columns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the pitch columns by name with their stored types; a missing column is NULL.
    Columns named in ``keep`` follow as they are."""
    present = set(raw.columns)
    cols = []
    for name, dtype in PITCH_LOG_FIELDS:
        if name in present:
            c = F.col(name)
            if raw.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols, *keep)


def read_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team dimension: ``team_code, team_name, conference``; codes are unique."""
    return spark.read.parquet(table_path(data_dir, "team_codes")).select("team_code", "team_name", "conference")


def read_export_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of the export files: ``file_name, ArrivalTime, GameID``."""
    return spark.read.parquet(table_path(data_dir, "export_files")).select("file_name", "ArrivalTime", "GameID")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export files as lines: ``file_name, line_no, line`` (line 1 is the header)."""
    return spark.read.parquet(table_path(data_dir, "export_lines")).select("file_name", "line_no", "line")
