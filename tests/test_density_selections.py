"""Densities of several selections at once, against the exact density of each selected slice."""

import os

import pytest

from pitchlab.operators.density import location_density
from pitchlab.operators.filters import PitchFilter
from pitchlab.plans.base import roster_pitches
from pitchlab.plans.density import density_selections, page_selections
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_selection_is_within_one_percent_of_its_exact_density(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pitches = roster_pitches(spark, data_dir)
    chosen = page_selections(pitches) | {
        "two": PitchFilter(balls=(0, 3), dates=("2022-02-01", "2024-04-30"), pitcher_throws=("Left",)),
        "nobody": PitchFilter(batters=()),
    }
    found = {}
    for r in density_selections(spark, data_dir, chosen).collect():
        found.setdefault((r.selection, r.Batter), {})[r.i, r.j] = (r.density, r.gu, r.gv)
    groups = set()
    for name, selection in chosen.items():
        exact = {}
        for r in location_density(selection.apply(pitches)).collect():
            exact.setdefault(r.Batter, {})[r.i, r.j] = (r.density, r.gu, r.gv)
        for batter, grid in exact.items():
            groups.add((name, batter))
            most, mine = max(d for d, _, _ in grid.values()), found[name, batter]
            assert mine.keys() == grid.keys()
            assert all(abs(mine[cell][0] - grid[cell][0]) <= 0.01 * most and mine[cell][1:] == grid[cell][1:] for cell in grid)
    assert found.keys() == groups and {name for name, _ in groups} == {"page", "whiffs", "season", "two"}
