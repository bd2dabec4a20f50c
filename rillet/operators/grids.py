"""Spreadsheet grids turned into tables.

A fetched grid arrives as rows ``(sheet_id, row_no, cells)``: ``row_no`` counts from 1,
row 1 is the header, and trailing empty cells are never sent, so rows are often
shorter than the header and a blank row is an empty array.

Everything here is a Spark aggregation or join keyed by ``sheet_id``: a sheet's
check is a partially aggregated ``groupBy``, and its rows meet their header through
a join, so a sheet holding a large share of all rows is never gathered into one task
or onto the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import cut_lineage

OK, TOO_WIDE, HEADER_ONLY = "ok", "too_wide", "header_only"


def column_number(letters: str) -> int:
    """1-based column number of spreadsheet column letters: A is 1, Z 26, AA 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_a1_range(text: str) -> tuple[int, int | None, int, int | None]:
    """``(first_col, last_col, first_row, last_row)`` of an A1 range such as ``'B1:D'``.

    A missing row bound means "to the end"; a missing column bound means "to the
    last column". Columns and rows are 1-based and inclusive.
    """
    cell = re.compile(r"^([A-Za-z]*)([0-9]*)$")
    first, _, last = text.partition(":")
    m1, m2 = cell.match(first.strip()), cell.match(last.strip() or first.strip())
    if not m1 or not m2:
        raise ValueError(f"not an A1 range: {text!r}")
    first_col = column_number(m1.group(1)) if m1.group(1) else 1
    last_col = column_number(m2.group(1)) if m2.group(1) else None
    first_row = int(m1.group(2)) if m1.group(2) else 1
    last_row = int(m2.group(2)) if m2.group(2) else None
    return first_col, last_col, first_row, last_row


def grid_range(rows: DataFrame, a1_range: str) -> DataFrame:
    """Cells of the rectangle ``a1_range`` per row; rows shorter than it give fewer cells."""
    first_col, last_col, first_row, last_row = parse_a1_range(a1_range)
    selected = rows.where(F.col("row_no") >= first_row)
    if last_row is not None:
        selected = selected.where(F.col("row_no") <= last_row)
    if last_col is None:
        cells = F.slice("cells", first_col, F.greatest(F.size("cells"), F.lit(first_col)))
    else:
        cells = F.slice("cells", first_col, last_col - first_col + 1)
    return selected.select("sheet_id", "row_no", cells.alias("cells"))


def sheet_report(rows: DataFrame) -> DataFrame:
    """Per sheet: header width, data rows, widest data row, header cells and status.

    ``status`` is 'too_wide' when a data row has more cells than the header, else
    'header_only' without data rows, else 'ok'.
    """
    is_header = F.col("row_no") == 1
    per_sheet = rows.groupBy("sheet_id").agg(
        F.max(F.when(is_header, F.size("cells"))).alias("n_columns"),
        F.first(F.when(is_header, F.col("cells")), ignorenulls=True).alias("header"),
        F.count(F.when(F.col("row_no") >= 2, F.lit(1))).alias("n_data_rows"),
        F.max(F.when(F.col("row_no") >= 2, F.size("cells"))).alias("widest_row"),
    )
    status = (
        F.when(F.col("widest_row") > F.col("n_columns"), F.lit(TOO_WIDE))
        .when(F.col("n_data_rows") == 0, F.lit(HEADER_ONLY))
        .otherwise(F.lit(OK))
    )
    return per_sheet.withColumn("status", status)


def validation_report(rows: DataFrame) -> DataFrame:
    """``sheet_id, n_columns, n_data_rows, status`` for every sheet."""
    return sheet_report(rows).select(
        "sheet_id", F.col("n_columns").cast("int").alias("n_columns"), "n_data_rows", "status"
    )


def import_sheets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Table rows of every well-formed sheet, and the rejected sheets with their reason.

    Rows come out long: one row per data row and header position, ``sheet_id,
    row_no, col_no, column_name, value``, with ``''`` where a row is shorter than the
    header. Header-only sheets give no rows; sheets with a row wider than the
    header are rejected as a whole and reported instead of failing the run.
    """
    # One aggregation over all rows, computed once for both the headers and the report.
    report = cut_lineage(sheet_report(rows))
    headers = report.where(F.col("status") == OK).select("sheet_id", "header")
    rejected = report.where(F.col("status") == TOO_WIDE).select(
        "sheet_id", F.col("status").alias("reason"), "n_columns", "widest_row"
    )
    data = rows.where(F.col("row_no") >= 2).select("sheet_id", "row_no", "cells")
    joined = data.join(headers, on="sheet_id", how="inner")
    cells = joined.select(
        "sheet_id",
        "row_no",
        "cells",
        F.posexplode("header").alias("pos", "column_name"),
    )
    table = cells.select(
        "sheet_id",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        "column_name",
        F.coalesce(F.get("cells", F.col("pos")), F.lit("")).alias("value"),
    )
    return table, rejected


def sheet_to_wide_table(rows: DataFrame, sheet_id: str) -> DataFrame:
    """One sheet as a table whose columns are named by its header row.

    Short rows are padded with ``''``. A sheet with no rows, or with a row wider than
    its header, is an error; a header-only sheet gives an empty table with the
    header's columns. Only the header row is fetched to the driver.
    """
    one = rows.where(F.col("sheet_id") == sheet_id)
    header = one.where(F.col("row_no") == 1).select("cells").first()
    if header is None:
        raise ValueError(f"sheet {sheet_id!r} has no rows")
    names = list(header["cells"])
    too_wide = one.where((F.col("row_no") >= 2) & (F.size("cells") > len(names))).limit(1).count()
    if too_wide:
        raise ValueError(f"sheet {sheet_id!r} has a row wider than its {len(names)}-column header")
    data = one.where(F.col("row_no") >= 2).orderBy("row_no")
    return data.select(
        *[F.coalesce(F.get("cells", F.lit(i)), F.lit("")).alias(n) for i, n in enumerate(names)]
    )
