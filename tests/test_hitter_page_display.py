"""The hitter page's printed cells: against reference SQL, and against exact decimal rounding."""

import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from pitchlab.functions.rounding import fixed
from pitchlab.operators.display import hitter_page_cells
from pitchlab.operators.enrich import enrich
from pitchlab.plans.pages import hitter_page_display
from pitchlab.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.rows import pitch_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cells_match_reference_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same_rows(hitter_page_display(spark, data_dir), reference_sql("hitter_page_display"), data_dir) > 100


def test_rounding_looks_at_the_exact_binary_value(spark):
    values = [a / b * c for a in range(60) for b in (1, 3, 7, 8, 16, 40) for c in (1.0, 100.0)] + [0.125, 2.5, 3.5, -0.04, 1234567.25, 0.0005]
    for digits in (0, 1, 3):
        frame = spark.createDataFrame([(v,) for v in values], "v double")
        for row in frame.select("v", fixed(frame.v, digits).alias("shown")).collect():
            assert row.shown == float(Decimal(row.v).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN))


def test_ops_adds_the_printed_parts_and_undefined_cells_stay(spark):
    # Six made-up plate appearances: OBP 1/6 and SLG 1/6 print as .167 each, so OPS is .334 and not .333.
    out = dict(PitchCall="InPlay", PlayResult="Out", Batter=None)
    pitches = pitch_rows(spark, [dict(out, PAofInning=k) for k in range(5)] + [dict(out, PlayResult="Single", PAofInning=6)])
    cells = {(r.report, r.row_label, r.metric): r.shown for r in hitter_page_cells(enrich(pitches, None)).collect() if r.Batter is None}
    assert cells["batted_ball_table", "Overall", "ops"] == 0.334 and cells["batted_ball_table", "Fastball", "obp"] == 0.167
    assert cells["batted_ball_table", "Overall", "avg_ev"] is None and ("batted_ball_table", "Overall", "avg_ev") in cells
    assert hitter_page_cells(enrich(pitches.limit(0), None)).count() == 0
