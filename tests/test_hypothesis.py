"""Zone classification and date parsing against plain-Python readings of their rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlab.functions import dates, zones

EDGE_X = [0.0, 0.558, 0.5581, 0.833, 0.8331, 1.1, 1.0999, 1.67, 1.6699, 2.0]
EDGE_Z = [0.5, 0.5001, 1.16, 1.1601, 1.5, 1.75, 1.7499, 3.0, 3.0001, 3.5, 3.833, 3.8331, 4.5, 4.4999]


def attack_zone(x, z):
    if x is None or z is None:
        return "Waste"
    ax = abs(x)
    if ax <= 0.558 and 1.75 <= z <= 3:
        return "Heart"
    if ax <= 1.1 and 3 < z <= 3.833:
        return "Top Shadow"
    if ax <= 1.1 and 1.16 < z < 1.75:
        return "Bottom Shadow"
    if 0.558 < ax < 1.1 and 1.75 < z < 3:
        return "Side Shadow"
    if ax < 1.67 and 0.5 < z < 4.5 and not (ax <= 1.1 and 1.16 < z < 3.833):
        return "Chase"
    return "Waste"


def strike_zone(x, z):
    return "Izone" if x is not None and z is not None and abs(x) <= 0.833 and 1.5 <= z <= 3.5 else "Ozone"


coord_x = st.one_of(st.none(), st.sampled_from(EDGE_X + [-v for v in EDGE_X]), st.floats(-3, 3, allow_nan=False))
coord_z = st.one_of(st.none(), st.sampled_from(EDGE_Z), st.floats(-1, 6, allow_nan=False))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord_x, coord_z), min_size=1, max_size=60))
def test_zones_match_the_rules(spark, points):
    df = spark.createDataFrame(points, "x double, z double")
    got = df.select(zones.strike_zone(F.col("x"), F.col("z")), zones.attack_zone(F.col("x"), F.col("z"))).collect()
    assert [tuple(r) for r in got] == [(strike_zone(x, z), attack_zone(x, z)) for x, z in points]


def parse(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", text.strip(" \t\r\n\f\v"))
    if not m:
        return None
    month, day, year = int(m[1]), int(m[2]), m[3]
    year = 2000 + int(year) if len(year) == 2 else int(year)
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


date_text = st.one_of(
    st.none(),
    st.builds(
        lambda m, d, y, pad, sep: f"{pad}{m}{sep}{d}{sep}{y}{pad}",
        st.integers(0, 13).map(str) | st.sampled_from(["01", "09", "12", "00"]),
        st.integers(0, 32).map(str) | st.sampled_from(["01", "29", "30", "31"]),
        st.sampled_from(["2024", "2025", "24", "99", "025", "0001", "1999"]),
        st.sampled_from(["", " ", "  "]),
        st.sampled_from(["/", "/", "-"]),
    ),
    st.text(alphabet="0123456789/ -TBD", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=60))
def test_dates_match_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(dates.parse_game_date(F.col("d"))).collect()]
    assert got == [parse(t) for t in texts]
