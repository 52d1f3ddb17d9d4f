"""Named jobs: each reads a folder of stored tables and returns one report DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``pitch_log.parquet``,
``team_codes.parquet`` and ``export_lines.parquet``.
"""
