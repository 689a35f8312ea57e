"""Readers and writers for the lake's tables: Parquet inputs, JSON Bronze, card CSV, dimensions."""
