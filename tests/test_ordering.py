"""Display order of the hitter tables and the leaderboard."""

from pitchlab.plans import reports
from pitchlab.schema import ATTACK_ZONES


def _groups(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), []).append(r)
    return out


def test_pitch_types_by_pitches_with_overall_last(spark, sf_mid):
    rows = reports.batted_ball_table(spark, sf_mid).collect()
    for hitter in _groups(rows, lambda r: (r.BatterTeam, r.Batter)).values():
        assert hitter[-1].pitch_type == "Overall"
        counts = [r.pitches for r in hitter[:-1]]
        assert counts == sorted(counts, reverse=True)


def test_zones_in_report_order(spark, sf_mid):
    rows = reports.location_table(spark, sf_mid).collect()
    for hitter in _groups(rows, lambda r: (r.BatterTeam, r.Batter)).values():
        pos = [ATTACK_ZONES.index(r.attack_zone) for r in hitter]
        assert pos == sorted(pos)


def test_leaderboard_overall_row_last(spark, sf_mid):
    rows = reports.team_leaderboard(spark, sf_mid).collect()
    assert rows[-1].is_total and not any(r.is_total for r in rows[:-1])
    names = [r.Batter for r in rows[:-1] if r.Batter is not None]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))
