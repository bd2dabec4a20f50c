"""Columnar table sources.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
Reads are lazy, so the columns and filters a query uses reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load table ``name`` from ``data_dir`` in format ``fmt`` (Parquet by default)."""
    return spark.read.format(fmt).load(table_path(data_dir, name))


def range_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Integers ``start <= id < end`` in a column ``id``."""
    return spark.range(start, end)
