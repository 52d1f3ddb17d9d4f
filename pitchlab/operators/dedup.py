"""Latest-version selection and upserts keyed by a record id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "PitchUID", version: str = "ExportTime") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any one of them stands for the group.
    A window over one shuffle by ``key``; columns the caller does not use are pruned down
    to the scan. The row wanted is the one that no other precedes; asked for by rank, Spark
    would also sort all rows before the shuffle, to drop copies that hardly ever meet there.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_newer", F.lag(F.lit(True)).over(w)).filter("_newer is null").drop("_newer")


def upsert_latest(target: DataFrame, increment: DataFrame, key: str = "PitchUID", version: str = "ExportTime") -> DataFrame:
    """Merge ``increment`` into ``target``: a later version replaces, a new key is inserted.

    An equal or older version changes nothing and nothing is deleted, so applying the same
    increment twice, or in ordered pieces, gives the same table.
    """
    return latest_by_key(target.unionByName(increment), key, version)
