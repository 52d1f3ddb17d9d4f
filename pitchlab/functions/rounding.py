"""Display rounding: fixed decimals as C's printf prints them, from a double's exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display decimals per metric kind: percentages, speeds and angles 1; batting rates 3; DV+ 0.
DISPLAY_DIGITS = {"pct": 1, "speed": 1, "angle": 1, "rate": 3, "dv_plus": 0}


def fixed(c: Column, digits: int) -> Column:
    """``c`` rounded to ``digits`` places as a double, exact ties to the even digit (NULL stays NULL).

    Scaling can round a value just beside a tie onto it. What the product lost, found by
    multiplying the upper and the lower half of the value's bits apart, then tells the side.
    """
    size, scale = F.abs(c), F.lit(10.0**digits)
    scaled = size * scale
    upper = size * F.lit(134217729.0) - (size * F.lit(134217729.0) - size)  # 2^27 + 1 cuts 53 bits in two
    lost = (upper * scale - scaled) + (size - upper) * scale
    part = scaled % F.lit(1.0)
    whole = scaled - part
    up = (part > 0.5) | ((part == 0.5) & ((lost > 0) | ((lost == 0) & (whole % F.lit(2.0) == 1))))
    rounded = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / scale
    return F.when(c < 0, -rounded).otherwise(rounded) + F.lit(0.0)


def display_kind(column: str) -> str | None:
    if column.endswith("_pct"):
        return "pct"
    if column in ("avg_ev", "max_ev", "RelSpeed", "ExitSpeed"):
        return "speed"
    if column in ("avg_la", "pull_la", "Angle"):
        return "angle"
    if column in ("avg", "obp", "slg", "ops", "woba", "babip"):
        return "rate"
    if column == "dv_plus":
        return "dv_plus"
    return None


def for_display(df):
    """Round every recognised metric column of a report for display."""
    out = df
    for name in df.columns:
        kind = display_kind(name)
        if kind is not None:
            out = out.withColumn(name, fixed(F.col(name), DISPLAY_DIGITS[kind]))
    return out
