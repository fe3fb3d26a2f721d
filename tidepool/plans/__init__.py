"""Named queries and jobs: functions of (spark, tables_dir) returning DataFrames."""
