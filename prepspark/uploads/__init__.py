"""Prepare many CSV files with different schemas together in shared Spark jobs."""
