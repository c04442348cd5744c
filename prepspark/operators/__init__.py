"""Operators for profiling a table and for fitting and applying individual preprocessing stages."""
