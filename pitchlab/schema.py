"""Column names, types and the category sets the metrics are defined over."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the stored pitch table, in stored order.
PITCH_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("PitchUID", T.LongType()),
    ("GameID", T.StringType()),
    ("ExportTime", T.TimestampType()),
    ("PitchNo", T.IntegerType()),
    ("Date", T.StringType()),
    ("Batter", T.StringType()),
    ("BatterTeam", T.StringType()),
    ("BatterSide", T.StringType()),
    ("Pitcher", T.StringType()),
    ("PitcherTeam", T.StringType()),
    ("PitcherThrows", T.StringType()),
    ("Level", T.StringType()),
    ("Inning", T.IntegerType()),
    ("PAofInning", T.IntegerType()),
    ("PitchofPA", T.IntegerType()),
    ("Balls", T.IntegerType()),
    ("Strikes", T.IntegerType()),
    ("Outs", T.IntegerType()),
    ("TaggedPitchType", T.StringType()),
    ("PitchCall", T.StringType()),
    ("KorBB", T.StringType()),
    ("TaggedHitType", T.StringType()),
    ("PlayResult", T.StringType()),
    ("RelSpeed", T.DoubleType()),
    ("InducedVertBreak", T.DoubleType()),
    ("HorzBreak", T.DoubleType()),
    ("PlateLocHeight", T.DoubleType()),
    ("PlateLocSide", T.DoubleType()),
    ("ExitSpeed", T.DoubleType()),
    ("Angle", T.DoubleType()),
    ("Direction", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("Bearing", T.DoubleType()),
    ("ContactPositionX", T.DoubleType()),
    ("ContactPositionZ", T.DoubleType()),
    ("Notes", T.StringType()),
]

PITCH_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PITCH_LOG_FIELDS])
PITCH_LOG_COLUMNS = [n for n, _ in PITCH_LOG_FIELDS]
MEASUREMENT_COLUMNS = [n for n, t in PITCH_LOG_FIELDS if isinstance(t, T.DoubleType)]

# Pitch columns carried by a tracker export file (no GameID, ExportTime or Notes).
EXPORT_FIELDS = [(n, t) for n, t in PITCH_LOG_FIELDS if n not in ("GameID", "ExportTime", "Notes")]

# PlayResult values that count as hits, and as balls put in play.
HIT = ("Single", "Double", "Triple", "HomeRun")
BIPR = HIT + ("Out", "Sacrifice", "Error", "FieldersChoice")
BIPR_NO_SAC = HIT + ("Out", "Error", "FieldersChoice")

# PitchCall values for foul balls, and the two definitions of a swing.
FOUL = ("FoulBall", "FoulBallFieldable", "FoulBallNotFieldable")
SW5 = ("StrikeSwinging", "InPlay") + FOUL
SW3 = ("StrikeSwinging", "InPlay", "FoulBall")

# Calls where the hitter took the pitch; every other call is scored as a swing.
TAKE_CALLS = ("BallCalled", "StrikeCalled")

# Attack zones in report order.
ATTACK_ZONES = ("Heart", "Top Shadow", "Bottom Shadow", "Side Shadow", "Chase", "Waste")

# League decision-value baselines: mean DV per attack zone, and the overall mean DV.
ZONE_DV_BASELINES = {
    "Bottom Shadow": -0.145014,
    "Chase": 6.434582,
    "Heart": -4.193360,
    "Side Shadow": -3.956908,
    "Top Shadow": -0.800930,
    "Waste": 9.263188,
}
DV_AVERAGE = 1.1652625500270837

# Zones where a higher mean DV is better as it stands; the others flip around the baseline.
DV_PLUS_DIRECT_ZONES = ("Chase", "Waste")

# Model feature columns, in the order the models were trained on.
MODEL_FEATURES = ("Balls", "Strikes", "Outs", "PlateLocHeight", "PlateLocSide")
