SELECT PitchUID, coalesce(CAST(Balls AS VARCHAR), 'NA') || '-' || coalesce(CAST(Strikes AS VARCHAR), 'NA') AS count_label
FROM dated
