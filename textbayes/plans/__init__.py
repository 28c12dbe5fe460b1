"""Whole jobs over the input tables. Each ``*_job(spark, tables_dir)`` returns a DataFrame."""
