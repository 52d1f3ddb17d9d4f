"""Plate-location classifiers: rule-book strike zone, six-way attack zone, contact depth bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strike_zone(x: Column, z: Column) -> Column:
    """'Izone' when abs(x) <= 0.833 and 1.5 <= z <= 3.5 (edges in), else 'Ozone' (NULL too)."""
    inside = (F.abs(x) <= 0.833) & (z >= 1.5) & (z <= 3.5)
    return F.when(inside, F.lit("Izone")).otherwise(F.lit("Ozone"))


def attack_zone(x: Column, z: Column) -> Column:
    """Six attack zones, first match wins; strict and non-strict edges are deliberate.

    A missing location, and the edge gaps between shadow regions, fall to 'Waste'.
    """
    ax = F.abs(x)
    heart = (ax <= 0.558) & (z >= 1.75) & (z <= 3.0)
    top_shadow = (ax <= 1.1) & (z > 3.0) & (z <= 3.833)
    bottom_shadow = (ax <= 1.1) & (z > 1.16) & (z < 1.75)
    side_shadow = (ax > 0.558) & (ax < 1.1) & (z > 1.75) & (z < 3.0)
    shadow_box = (ax <= 1.1) & (z > 1.16) & (z < 3.833)
    chase = (ax < 1.67) & (z > 0.5) & (z < 4.5) & ~shadow_box
    return (
        F.when(heart, F.lit("Heart"))
        .when(top_shadow, F.lit("Top Shadow"))
        .when(bottom_shadow, F.lit("Bottom Shadow"))
        .when(side_shadow, F.lit("Side Shadow"))
        .when(chase, F.lit("Chase"))
        .otherwise(F.lit("Waste"))
    )


def contact_band(depth: Column) -> Column:
    """Contact-depth band: '<=1', '(1,1.5]', '(1.5,2]', '>2'."""
    return (
        F.when(depth <= 1.0, F.lit("<=1"))
        .when(depth <= 1.5, F.lit("(1,1.5]"))
        .when(depth <= 2.0, F.lit("(1.5,2]"))
        .when(depth > 2.0, F.lit(">2"))
    )
