"""At-bat page jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from pitchlab.plans import atbat
from pitchlab.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root

JOBS = [
    "batter_list", "game_list", "at_bat_list", "at_bat_header", "at_bat_pitch_table",
    "contact_points", "pitch_locations", "spray_points",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(atbat, name)(spark, data_dir)
    assert_same_rows(df, reference_sql(name), data_dir)


def test_batter_list_is_sorted_by_name(spark, sf_mid):
    names = [r.Batter for r in atbat.batter_list(spark, sf_mid).collect()]
    present = [n for n in names if n is not None]
    assert present == sorted(present, key=lambda s: s.encode("utf-8"))
    assert names[len(present):] == [None] * (len(names) - len(present))


def test_pitch_table_keeps_at_bats_together_and_ordered(spark, sf_mid):
    rows = atbat.at_bat_pitch_table(spark, sf_mid).select("at_bat_id", "pitch_no").collect()
    seen, last = set(), None
    for r in rows:
        if r.at_bat_id != (last.at_bat_id if last else None):
            assert r.at_bat_id not in seen, "an at-bat is split"
            seen.add(r.at_bat_id)
        elif r.pitch_no is not None and last.pitch_no is not None:
            assert r.pitch_no >= last.pitch_no
        last = r
