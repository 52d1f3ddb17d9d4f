"""Export-file jobs: typed pitch records, the quarantine of rejected lines, and loads into the pitch table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import store
from pitchlab.schema import PITCH_LOG_COLUMNS
from pitchlab.session import scratch_path
from pitchlab.sources import exports
from pitchlab.sources.tables import conform_pitch_columns, read_export_files_table, read_export_lines, read_pitch_log

C = F.col


def write_records(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once and write both halves: typed records and rejected lines."""
    spark = lines.sparkSession
    parsed = exports.parse_export_lines(lines)
    exports.typed_records(parsed).write.parquet(f"{folder}/typed_records")
    exports.rejected_records(parsed).write.parquet(f"{folder}/export_rejects")
    return spark.read.parquet(f"{folder}/typed_records"), spark.read.parquet(f"{folder}/export_rejects")


def export_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed pitch records of every accepted export line, bound by header name.

    Writes them, and the rejected lines, below ``folder`` (a new one on the shared storage by default).
    """
    folder = folder or scratch_path(spark, f"export-ingest-{uuid.uuid4().hex}")
    return write_records(read_export_lines(spark, data_dir), folder)[0]


def export_rejects(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export lines that cannot be parsed against their file's header, written to a quarantine table below ``folder``."""
    folder = folder or scratch_path(spark, f"export-rejects-{uuid.uuid4().hex}")
    rejected = exports.rejected_records(exports.parse_export_lines(read_export_lines(spark, data_dir)))
    rejected.write.parquet(f"{folder}/export_rejects")
    return spark.read.parquet(f"{folder}/export_rejects")


def load_news(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Merge what arrived since the last load into the pitch table below ``root``; return the pitches that changed.

    New are the pitch log's rows from the last load's latest ExportTime on, and the delivered files
    that ``loaded_files`` does not list yet. A file's records take its first arrival as ExportTime,
    so an old file never replaces a later correction. Of versions with the same time, one from the
    pitch log wins, then the greatest file name and line number.

    Tables: ``current_pitches``; ``loaded_files`` (with first arrivals) and ``loaded_until``, both
    extended once the merge is done, so that a load that was cut off is repeated; and per load, in
    ``loads``, its typed records and the quarantined ones: rejected lines, and records without a PitchUID.
    """
    files_path, until_path = f"{root}/loaded_files", f"{root}/loaded_until"
    files = exports.first_deliveries(read_export_files_table(spark, data_dir))
    if store.is_complete(spark, files_path):
        files = files.join(spark.read.parquet(files_path), "file_name", "left_anti")
    folder = f"{root}/loads/{uuid.uuid4().hex}"
    files.write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    typed, _ = write_records(read_export_lines(spark, data_dir).join(files, "file_name", "left_semi"), folder)
    typed.where("PitchUID is null").write.parquet(f"{folder}/export_unkeyed")
    delivered = conform_pitch_columns(typed.where("PitchUID is not null").join(files, "file_name"), keep=("file_name", "line_no"))

    log = read_pitch_log(spark, data_dir)
    latest = log.agg(F.max("ExportTime").alias("until"))
    latest.write.parquet(f"{folder}/until")
    if store.is_complete(spark, until_path):
        until = spark.read.parquet(until_path).agg(F.max("until")).first()[0]
        log = log if until is None else log.where(C("ExportTime") >= F.lit(until))
    news = log.withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}).unionByName(delivered)
    version = F.struct("ExportTime", C("file_name").isNull().alias("from_log"), "file_name", "line_no")
    news = news.withColumn("version", version).drop("file_name", "line_no")
    changed = store.upsert(spark, f"{root}/current_pitches", news, version="version")
    files.write.mode("append").parquet(files_path)
    spark.read.parquet(f"{folder}/until").write.mode("append").parquet(until_path)
    return changed


def export_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The pitch table after loading the pitch log and every delivered export file, the newest version of each pitch.

    With the ``root`` of an earlier load only what arrived since is merged in, see :func:`load_news`;
    loading everything at once, or in several loads in order of arrival, gives the same table.
    """
    root = root or scratch_path(spark, f"export-load-{uuid.uuid4().hex}")
    load_news(spark, data_dir, root)
    return store.read_store(spark, f"{root}/current_pitches").select([c for c in PITCH_LOG_COLUMNS if c != "Notes"])
