"""Readers and writers for tables, CSV files, published outputs and intermediate results."""
