"""Parquet inputs with declared schemas, and graph table sinks."""
