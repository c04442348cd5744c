"""Structured Streaming jobs that apply fitted transformations to incoming rows and monitor data quality."""
