"""What later exports changed: the audit trail of re-exported pitches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def corrections(log: DataFrame, key: str = "PitchUID", version: str = "ExportTime") -> DataFrame:
    """One row per version of a record that differs from the version before it.

    ``changed_columns`` names the differing columns in the log's order; values are compared as
    stored, and NULL equals NULL. A copy of a version follows its twin in the window and so
    differs in nothing: repeated loads need no pass of their own.
    """
    before = F.lag(F.struct(*log.columns)).over(Window.partitionBy(key).orderBy(version))
    compared = log.withColumn("_before", before).filter(F.col("_before").isNotNull())
    changed = [
        F.when(~F.col(name).eqNullSafe(F.col(f"_before.{name}")), F.lit(name)) for name in log.columns if name not in (key, version)
    ]
    return compared.select(
        key,
        version,
        F.col(f"_before.{version}").alias("previous_export_time"),
        F.array_compact(F.array(*changed)).alias("changed_columns"),
    ).filter(F.size("changed_columns") > 0)
