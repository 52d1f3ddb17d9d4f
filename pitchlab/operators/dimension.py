"""Lookups against small dimension tables, broadcast only after checking their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast; a larger one is shuffle-joined.
MAX_BROADCAST_ROWS = 200_000


def sized_for_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows, else leave it to the planner."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def team_name_lookup(team_codes: DataFrame) -> DataFrame:
    """``team_code -> team_name``; the dimension holds each code once, so a left join
    keeps one row per pitch."""
    return team_codes.select("team_code", "team_name")


def with_team_name(df: DataFrame, lookup: DataFrame, code_col: str, name_col: str, checked: bool = False) -> DataFrame:
    """Add ``name_col``: the team name whose code equals ``code_col`` exactly, else NULL.

    ``checked`` means the caller already passed ``lookup`` through :func:`sized_for_broadcast`.
    """
    dim = lookup.select(F.col("team_code").alias(f"_{name_col}_code"), F.col("team_name").alias(name_col))
    if not checked:
        dim = sized_for_broadcast(dim)
    joined = df.join(dim, df[code_col] == dim[f"_{name_col}_code"], "left")
    return joined.drop(f"_{name_col}_code")
