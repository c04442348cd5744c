"""Predefined jobs over a directory of Parquet tables. Each takes (spark, data_dir) and returns a DataFrame.

Jobs that write output also accept a `job_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The files in `sql/` are independent reference implementations in DuckDB SQL.
"""
