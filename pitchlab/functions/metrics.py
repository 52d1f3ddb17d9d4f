"""The metric catalogue: count aggregates over pitches, and the rates derived from them.

Every report aggregates a set of *counts* (counts of rows meeting a predicate, sums,
maxima) in one pass and derives its rates from them afterwards. Counts merge by
addition (maxima by max), so a report's total rows and partial results computed
separately combine exactly. Decision value is summed as integer thousandths, so
partitioning cannot change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.schema import BIPR, BIPR_NO_SAC, HIT, SW3, SW5

C = F.col


def _in(col: str, values: tuple[str, ...]) -> Column:
    return C(col).isin(*values)


def _n(pred: Column) -> Column:
    """Rows meeting ``pred``; a NULL test does not count."""
    return F.count_if(pred)


def _bipr() -> Column:
    return _in("PlayResult", BIPR)


def _ozone() -> Column:
    return C("strike_zone") == "Ozone"


def _izone() -> Column:
    return C("strike_zone") == "Izone"


# name -> aggregate expression. Names ending in _max merge by max, all others by sum.
COUNTS: dict[str, Callable[[], Column]] = {
    "pitches": lambda: F.count(F.lit(1)),
    "n_hit": lambda: _n(_in("PlayResult", HIT)),
    "n_bipr": lambda: _n(_bipr()),
    "n_bipr_nosac": lambda: _n(_in("PlayResult", BIPR_NO_SAC)),
    "n_1b": lambda: _n(C("PlayResult") == "Single"),
    "n_2b": lambda: _n(C("PlayResult") == "Double"),
    "n_3b": lambda: _n(C("PlayResult") == "Triple"),
    "n_hr": lambda: _n(C("PlayResult") == "HomeRun"),
    "n_k": lambda: _n(C("KorBB") == "Strikeout"),
    "n_bb": lambda: _n(C("KorBB") == "Walk"),
    "n_hbp": lambda: _n(C("PitchCall") == "HitByPitch"),
    "n_inplay": lambda: _n(C("PitchCall") == "InPlay"),
    "ev_sum": lambda: F.sum("ExitSpeed"),
    "ev_n": lambda: F.count("ExitSpeed"),
    "la_sum": lambda: F.sum("Angle"),
    "la_n": lambda: F.count("Angle"),
    "ev_bipr_sum": lambda: F.sum(F.when(_bipr(), C("ExitSpeed"))),
    "ev_bipr_n": lambda: F.count(F.when(_bipr(), C("ExitSpeed"))),
    "ev_bipr_max": lambda: F.max(F.when(_bipr(), C("ExitSpeed"))),
    "la_bipr_sum": lambda: F.sum(F.when(_bipr(), C("Angle"))),
    "la_bipr_n": lambda: F.count(F.when(_bipr(), C("Angle"))),
    "n_hh_all": lambda: _n(C("ExitSpeed") >= 94),
    "n_ss": lambda: _n((C("ExitSpeed") > 94) & C("Angle").between(8, 32)),
    "n_hh_bipr": lambda: _n((C("ExitSpeed") >= 94) & _bipr()),
    "n_barrel": lambda: _n((C("ExitSpeed") >= 95) & C("Angle").between(10, 30) & _bipr()),
    "n_sw3": lambda: _n(_in("PitchCall", SW3)),
    "n_sw5": lambda: _n(_in("PitchCall", SW5)),
    "n_called_strike": lambda: _n(C("PitchCall") == "StrikeCalled"),
    "n_whiff": lambda: _n(C("PitchCall") == "StrikeSwinging"),
    "n_ozone": lambda: _n(_ozone()),
    "n_sw5_ozone": lambda: _n(_in("PitchCall", SW5) & _ozone()),
    "n_ozone_2k": lambda: _n(_ozone() & (C("Strikes") == 2)),
    "n_sw5_ozone_2k": lambda: _n(_in("PitchCall", SW5) & _ozone() & (C("Strikes") == 2)),
    "n_izone": lambda: _n(_izone()),
    "n_sw5_izone": lambda: _n(_in("PitchCall", SW5) & _izone()),
    "n_sw3_izone": lambda: _n(_in("PitchCall", SW3) & _izone()),
    "n_whiff_izone": lambda: _n((C("PitchCall") == "StrikeSwinging") & _izone()),
    "dv_milli": lambda: F.sum(F.round(C("dv") * 1000).cast("long")),
    "n_good": lambda: _n(C("good_decision")),
}


def count_aggregates(names: list[str]) -> list[Column]:
    return [COUNTS[n]().alias(n) for n in names]


def merge_aggregates(names: list[str]) -> list[Column]:
    """Re-aggregate already counted rows (sum, or max for maxima)."""
    return [(F.max(n) if n.endswith("_max") else F.sum(n)).alias(n) for n in names]


# ---- rates over counts -------------------------------------------------------------


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL over zero."""
    return F.try_divide(num.cast("double"), den)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, NULL over zero."""
    return F.try_divide((F.lit(100) * num).cast("double"), den)


def pct_of_quotient(num: Column, den: Column) -> Column:
    """num / den * 100, NULL over zero: pages round this product, which can differ from :func:`pct` in the last bit."""
    return ratio(num, den) * F.lit(100.0)


def pa() -> Column:
    return C("n_bipr") + C("n_k") + C("n_bb") + C("n_hbp")


def ab_excluding_sacrifices() -> Column:
    return C("n_bipr_nosac") + C("n_k")


def ab_including_sacrifices() -> Column:
    return C("n_bipr") + C("n_k")


def total_bases() -> Column:
    return C("n_1b") + 2 * C("n_2b") + 3 * C("n_3b") + 4 * C("n_hr")


def obp() -> Column:
    return ratio(C("n_hit") + C("n_bb") + C("n_hbp"), pa())


def woba() -> Column:
    num = (
        F.lit(0.7) * (C("n_bb") + C("n_hbp"))
        + F.lit(0.9) * C("n_1b")
        + F.lit(1.25) * C("n_2b")
        + F.lit(1.6) * C("n_3b")
        + F.lit(2.0) * C("n_hr")
    )
    return F.try_divide(num, pa())


def mean_dv() -> Column:
    """Mean decision value over all rows, unscored zeros included."""
    return F.try_divide(C("dv_milli") / F.lit(1000.0), C("pitches"))


def dv_plus_overall(baseline: float) -> Column:
    """100 * (100 * mean DV) / baseline."""
    return F.lit(100.0) * (F.lit(100.0) * mean_dv()) / F.lit(baseline)


def dv_plus_by_zone(
    zone: Column, baselines: dict[str, float], direct_zones: tuple[str, ...], percent: Callable[[Column, Column], Column] = pct
) -> Column:
    """Zone DV+: 100*m/b for zones where higher is better as is, else 100*(2b - m)/b."""
    b = None
    for name, value in baselines.items():
        b = F.when(zone == name, F.lit(value)) if b is None else b.when(zone == name, F.lit(value))
    m = F.lit(100.0) * mean_dv()
    return F.when(zone.isin(*direct_zones), percent(m, b)).otherwise(percent(F.lit(2.0) * b - m, b))


# Counts behind the hitting-and-discipline split tables.
SPLIT_COUNTS = [
    "pitches", "n_hit", "n_bipr", "n_1b", "n_2b", "n_3b", "n_hr", "n_k", "n_bb", "n_hbp",
    "n_sw5", "n_whiff", "n_ozone", "n_sw5_ozone",
]


def split_rates() -> list[Column]:
    """pitches, pa, avg, obp, slg, woba, swing_pct, whiff_pct, chase_pct, k_pct, bb_pct
    (averages over at-bats counting sacrifices; swings are all five swing calls)."""
    ab = ab_including_sacrifices()
    return [
        C("pitches"),
        pa().alias("pa"),
        ratio(C("n_hit"), ab).alias("avg"),
        obp().alias("obp"),
        ratio(total_bases(), ab).alias("slg"),
        woba().alias("woba"),
        pct(C("n_sw5"), C("pitches")).alias("swing_pct"),
        pct(C("n_whiff"), C("n_sw5")).alias("whiff_pct"),
        pct(C("n_sw5_ozone"), C("n_ozone")).alias("chase_pct"),
        pct(C("n_k"), pa()).alias("k_pct"),
        pct(C("n_bb"), pa()).alias("bb_pct"),
    ]
