SELECT PitchUID,
    CAST((BatterSide = 'Right' AND Direction < 0) OR (BatterSide = 'Left' AND Direction > 0) AS INTEGER) AS is_pulled,
    CAST(PitchCall = 'InPlay' AS INTEGER) AS is_bip
FROM clean
