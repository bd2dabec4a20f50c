"""CSV sources: declared schema, inferred types, or plain text.

All three read the header line. With a declared schema the columns bind by position
and fields that do not fit their type become null (``PERMISSIVE`` mode); without one
every column is text named by the header. White space around values is kept on
both read and write (Spark's writer trims it unless told not to), so text survives a
round trip exactly.

Files are split over tasks at line ends. Where quoted values hold line breaks, pass
``multi_line=True``; each file is then read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Reader and writer options that keep white space around values.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_declared(
    spark: SparkSession, path: str, ddl: str, multi_line: bool = False
) -> DataFrame:
    """CSV with a header, typed by the DDL column list ``ddl`` (bound by position)."""
    return (
        spark.read.schema(ddl)
        .options(**KEEP_SPACES)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .csv(path)
    )


def csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header and types inferred from the values (one extra pass)."""
    return spark.read.options(**KEEP_SPACES).csv(
        path, header=True, inferSchema=True, multiLine=multi_line, escape='"'
    )


def csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header; every column is text."""
    return spark.read.options(**KEEP_SPACES).csv(path, header=True, multiLine=multi_line, escape='"')


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path``, replacing what is there."""
    (
        df.write.mode("overwrite")
        .options(**KEEP_SPACES)
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
