"""Parquet sources and sinks: validated scans and graph table round trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfgraph.sources import schemas


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Fails before any job runs when a column is missing or its stored type cannot
    be widened to the declared one. Extra columns are dropped, so the scan reads
    only what is declared.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not schemas.compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "input") -> DataFrame:
    """Scan one Parquet file or directory and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, name)


def table_path(base_dir: str, table: str) -> str:
    """Location of an input table inside a folder of ``<table>.parquet`` files."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one of the declared retail inputs from ``base_dir``."""
    return read_table(spark, table_path(base_dir, table), schemas.INPUTS[table], table)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each named table to its own Parquet directory below ``out_dir``.

    The default mode refuses to overwrite, so a graph is never written over the
    location it was read from.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def read_tables(
    spark: SparkSession, paths: Mapping[str, str], schemas_by_name: Mapping[str, T.StructType]
) -> dict[str, DataFrame]:
    """Read tables written by :func:`write_tables` back with their written schemas."""
    return {name: spark.read.schema(schemas_by_name[name]).parquet(path) for name, path in paths.items()}
