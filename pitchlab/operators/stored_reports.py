"""Report tables that follow the pitches: what changed in the pitch table decides what is recomputed.

Between the pitches and the reports stands one table of counts, by hitter, season and every label that
a report groups by, partitioned by season. Counts add up, so a report row is a sum over a few of them.
When pitches change, the counts of their hitters are taken anew in the seasons they touch, and then
the report rows of these hitters, and the leaderboards of these teams and seasons, are summed again.
Nothing else is read or written, and the reports equal those of a full rebuild.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import metrics as M
from pitchlab.operators import store
from pitchlab.operators import summaries as S
from pitchlab.settings import DEFAULT_SCOPE, LeaderboardScope

C = F.col
COUNT_KEYS = ["BatterTeam", "Batter", "year", "BatterSide", "TaggedPitchType", "attack_zone", "in_scope"]
COUNTS = sorted({*S.BATTED_BALL_COUNTS, *S.SWING_COUNTS, *S.LOCATION_COUNTS, *S.LEADERBOARD_COUNTS})
#: Stored reports are cut into this many parts by team, so that an update leaves most files alone.
PARTS = 64
#: Smaller differences of a value are rounding.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Report:
    """How a report is summed from counts, which rows depend on each other, and what names a row."""

    build: Callable[[DataFrame], DataFrame]
    group: tuple[str, ...]
    label: str
    pitches: str = "pitches"


REPORTS = {
    "batted_ball_table": Report(S.batted_ball_table, ("BatterTeam", "Batter"), "pitch_type"),
    "swing_table": Report(S.swing_table, ("BatterTeam", "Batter"), "pitch_type"),
    "location_table": Report(S.location_table, ("BatterTeam", "Batter"), "attack_zone"),
    "leaderboard_by_season": Report(
        lambda counts: S.leaderboard(counts.where("in_scope"), by=["BatterTeam", "year"]), ("BatterTeam", "year"), "BatterSide", "p"
    ),
}


def pitch_counts(enriched: DataFrame, scope: LeaderboardScope = DEFAULT_SCOPE) -> DataFrame:
    """Everything the reports count, by the finest keys any of them groups by."""
    counted = C("PitcherThrows").isin(*scope.pitcher_throws) & C("Level").isin(*scope.levels)
    return S.grouped_counts(enriched.withColumn("in_scope", F.coalesce(counted, F.lit(False))), COUNT_KEYS, COUNTS)


def _of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows whose key is among ``groups``; missing keys equal each other."""
    same = [rows[name].eqNullSafe(groups[name]) for name in groups.columns]
    return rows.join(groups, same, "left_semi")


def _part() -> Column:
    return F.pmod(F.xxhash64("BatterTeam"), F.lit(PARTS)).cast("int")


def row_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that a report gains, loses or changes: its keys, the change, and the pitches before and after."""
    report = REPORTS[name]
    keys = list(dict.fromkeys(["BatterTeam", "Batter", *report.group, report.label, *(["is_total"] if "is_total" in after.columns else [])]))
    old, new = (frame.select(*(C(c).alias(f"{side}_{c}") for c in after.columns), F.lit(True).alias(side)) for side, frame in (("old", before), ("new", after)))
    joined = old.join(new, [old[f"old_{key}"].eqNullSafe(new[f"new_{key}"]) for key in keys], "full_outer")
    differs = F.lit(False)
    for column, kind in after.dtypes:
        if column not in keys:
            a, b = C(f"old_{column}"), C(f"new_{column}")
            apart = F.abs(a - b) > TOLERANCE if kind == "double" else a != b
            differs = differs | F.coalesce(apart, a.isNull() != b.isNull())
    change = F.when(C("old").isNull(), "added").when(C("new").isNull(), "removed").when(differs, "changed")

    def key(column: str) -> Column:
        return F.when(C("new"), C(f"new_{column}")).otherwise(C(f"old_{column}"))

    return joined.withColumn("change", change).where("change is not null").select(
        F.lit(name).alias("report"),
        key("BatterTeam").alias("BatterTeam"),
        key("Batter").alias("Batter"),
        (key("year") if "year" in keys else F.lit(None).cast("int")).alias("year"),
        key(report.label).alias("row_label"),
        (key("is_total") if "is_total" in keys else F.coalesce(key(report.label) == "Overall", F.lit(False))).alias("is_total"),
        "change",
        C(f"old_{report.pitches}").alias("pitches_before"),
        C(f"new_{report.pitches}").alias("pitches_after"),
    )


def update_reports(spark: SparkSession, root: str, enriched: DataFrame, changed: DataFrame) -> DataFrame:
    """Bring the reports stored below ``root`` up to date and return the report rows that changed.

    ``enriched`` is the whole enriched table after the change, and ``changed`` the changed pitches as
    :func:`pitchlab.operators.store.upsert` returns them. The first call stores the reports of all
    pitches. Repeating a call changes nothing.
    """
    places = store.places(changed).dropna(subset=["year"]).select("BatterTeam", "Batter", "year").distinct()
    noted = f"{root}/report_changes/{uuid.uuid4().hex}"
    places.write.parquet(f"{noted}/places")
    places, counts_path = spark.read.parquet(f"{noted}/places"), f"{root}/report_counts"
    hitters, seasons = places.select("BatterTeam", "Batter").distinct(), store.partition_values(places, "year")
    first = not store.table_exists(spark, counts_path)
    if seasons:
        touched = enriched if first else _of_groups(enriched.where(C("year").isin(seasons)), hitters)
        store.replace_groups(spark, counts_path, pitch_counts(touched), hitters, seasons, "year")
    counts = store.read_partitioned(spark, counts_path, column="year")

    def update(name: str) -> DataFrame:
        report, path = REPORTS[name], f"{root}/{name}"
        groups = places.select(*report.group).distinct()
        if not store.table_exists(spark, path):
            after = report.build(counts)
            store.replace_partitions(spark, path, after.withColumn("part", _part()), [], "part")
            return row_changes(name, after.limit(0), read_report(spark, root, name))
        store.finish_write(spark, path, "part")
        parts = store.partition_values(groups.select(_part().alias("part")), "part")
        after = report.build(_of_groups(counts, groups))
        before = _of_groups(store.read_partitioned(spark, path, parts, "part").drop("part"), groups)
        row_changes(name, before, after).write.parquet(f"{noted}/{name}")
        if parts:
            store.replace_groups(spark, path, after.withColumn("part", _part()), groups, parts, "part")
        return spark.read.parquet(f"{noted}/{name}")

    with ThreadPoolExecutor(len(REPORTS)) as pool:  # independent tables, written side by side
        return reduce(DataFrame.unionByName, pool.map(update, REPORTS))


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored report, with the columns of the report it is kept equal to."""
    return store.read_partitioned(spark, f"{root}/{name}", column="part").drop("part")
