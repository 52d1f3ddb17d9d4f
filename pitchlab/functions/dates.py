"""Parsing the operator-typed game date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with a one- or two-digit month and day and a two- or four-digit year, between white space.
MDY_PATTERN = r"^\s*(\d{1,2}/\d{1,2}/(?:\d{4}|\d{2}))\s*$"


def parse_game_date(date_text: Column) -> Column:
    """``M/d/yyyy`` or ``M/d/yy`` (years 2000-2099) to a date; anything else is NULL.

    An impossible day such as 2/30/2025 is NULL rather than an error, so one bad row
    cannot fail a load under ANSI mode.
    """
    found = F.regexp_extract(date_text, MDY_PATTERN, 1)
    short_year = F.substring(found, -3, 1) == "/"
    # Few searches of the text, since this runs for every pitch of every report.
    return F.when(short_year, F.try_to_date(found, "M/d/yy")).when(found != "", F.try_to_date(found, "M/d/yyyy"))


def short_date(c: Column) -> Column:
    """``MM/dd/yy`` label text."""
    return F.date_format(c, "MM/dd/yy")
