"""What is stored under which name: a listing of tables from Spark's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.store import table_properties


def _names(values: list[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per ``database.table``: description, key, partitioning and number of rows."""
    rows = []
    for name in names:
        database, table = name.split(".", 1)
        listed = spark.catalog.getTable(name)
        partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        keys = [k for k in table_properties(spark, name).get("key_columns", "").split(",") if k]
        rows.append(
            spark.table(name)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(database).alias("database_name"),
                F.lit(table).alias("table_name"),
                F.lit(listed.description).alias("description"),
                _names(keys).alias("key_columns"),
                _names(partitions).alias("partition_columns"),
                "n_rows",
            )
        )
    return reduce(DataFrame.unionByName, rows)
