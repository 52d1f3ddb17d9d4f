"""Report values as the hitter page prints them: one row per cell, with fixed decimals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.metrics import pct_of_quotient
from pitchlab.functions.rounding import fixed
from pitchlab.operators import summaries

C = F.col
#: Decimals of the metrics that are not printed with one.
DECIMALS = {"babip": 3, "avg": 3, "obp": 3, "slg": 3, "ops": 3, "woba": 3, "dv_plus": 0}


def shown_cells(table: DataFrame, report: str, label: str) -> DataFrame:
    """The double columns of a report as rows (report, Batter, row_label, metric, shown).

    Values are rounded to the page's decimals; OPS adds the OBP and SLG that the page prints. An
    undefined value keeps its row, with NULL.
    """
    metrics = [name for name, kind in table.dtypes if kind == "double"]
    values = {name: fixed(C(name), DECIMALS.get(name, 1)) for name in metrics}
    if "ops" in values:
        values["ops"] = fixed(values["obp"] + values["slg"], DECIMALS["ops"])
    rounded = table.select("Batter", C(label).alias("row_label"), *(value.alias(name) for name, value in values.items()))
    cells = rounded.unpivot(["Batter", "row_label"], metrics, "metric", "shown")
    return cells.select(F.lit(report).alias("report"), "Batter", "row_label", "metric", "shown")


def hitter_page_cells(page_slice: DataFrame) -> DataFrame:
    """Every cell of the batted-ball, swing and location tables of the sliced pitches, for each hitter."""
    reports = (
        ("batted_ball_table", summaries.batted_ball_table, "pitch_type"),
        ("swing_table", summaries.swing_table, "pitch_type"),
        ("location_table", summaries.location_table, "attack_zone"),
    )
    return reduce(
        DataFrame.unionByName,
        (shown_cells(build(page_slice, by=["Batter"], percent=pct_of_quotient), name, label) for name, build, label in reports),
    )
