"""Queries over fetched spreadsheet grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import grids
from rillet.plans import sheet_jobs
from rillet.session import scratch_path
from rillet.sources.tables import read_table
from rillet.store import TableStore

# The range every sheet is read with: the first 26 columns of every row.
DEFAULT_RANGE = "A1:Z"


def _rows(spark: SparkSession, data_dir: str, a1_range: str = DEFAULT_RANGE) -> DataFrame:
    return grids.grid_range(read_table(spark, data_dir, "sheet_rows"), a1_range)


def sheet_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: header width, data rows and whether it can become a table."""
    return grids.validation_report(_rows(spark, data_dir))


SHEET_VALIDATION_REPORT_SQL = """
WITH r AS (SELECT sheet_id, row_no, cells[1:26] AS cells FROM sheet_rows),
s AS (SELECT sheet_id,
             CAST(max(CASE WHEN row_no = 1 THEN len(cells) END) AS INTEGER) AS n_columns,
             count(*) FILTER (WHERE row_no >= 2) AS n_data_rows,
             max(CASE WHEN row_no >= 2 THEN len(cells) END) AS widest
      FROM r GROUP BY sheet_id)
SELECT sheet_id, n_columns, n_data_rows,
       CASE WHEN widest > n_columns THEN 'too_wide'
            WHEN n_data_rows = 0 THEN 'header_only' ELSE 'ok' END AS status
FROM s
"""


def sheet_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table rows of every well-formed sheet (rejected sheets give none).

    Runs the import job on a new store: the rows and the report of rejected sheets
    are stored as tables, and the result reads the rows back.
    """
    store = TableStore(spark, scratch_path(spark, "sheet-import"))
    return sheet_jobs.sheet_import_job(store, read_table(spark, data_dir, "sheet_rows"),
                                       DEFAULT_RANGE)


def sheet_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheets the import rejects, with the reason."""
    _, rejected = grids.import_sheets(_rows(spark, data_dir))
    return rejected


SHEET_IMPORT_JOB_SQL = f"""
WITH r AS (SELECT sheet_id, row_no, cells[1:26] AS cells FROM sheet_rows),
rep AS ({SHEET_VALIDATION_REPORT_SQL}),
h AS (SELECT r.sheet_id, r.cells AS header FROM r JOIN rep USING (sheet_id)
      WHERE r.row_no = 1 AND rep.status = 'ok')
SELECT r.sheet_id, r.row_no, CAST(i AS INTEGER) AS col_no, h.header[i] AS column_name,
       coalesce(r.cells[i], '') AS value
FROM r JOIN h USING (sheet_id),
     LATERAL (SELECT unnest(range(1, len(h.header) + 1)) AS i) t
WHERE r.row_no >= 2
"""


def grid_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns B to D of every row of every sheet, header included."""
    return grids.grid_range(read_table(spark, data_dir, "sheet_rows"), "B1:D")


GRID_RANGE_EXTRACT_SQL = "SELECT sheet_id, row_no, cells[2:4] AS cells FROM sheet_rows"


SHEET_IMPORT_REJECTS_SQL = """
WITH r AS (SELECT sheet_id, row_no, cells[1:26] AS cells FROM sheet_rows),
s AS (SELECT sheet_id, max(CASE WHEN row_no = 1 THEN len(cells) END) AS n_columns,
             max(CASE WHEN row_no >= 2 THEN len(cells) END) AS widest_row
      FROM r GROUP BY sheet_id)
SELECT sheet_id, 'too_wide' AS reason, n_columns, widest_row FROM s WHERE widest_row > n_columns
"""
