"""Import of fetched spreadsheet grids into stored tables.

Well-formed sheets become long table rows (one per data row and column); sheets that
cannot become a table are written to a report with the reason instead of failing the
run. Both tables are replaced on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.operators.grids import grid_range, import_sheets
from rillet.store import TableStore

ROWS_TABLE = "sheets.sheet_rows_imported"
REJECTS_TABLE = "sheets.sheet_rejects"


def sheet_import_job(store: TableStore, fetched: DataFrame, a1_range: str = "A1:Z") -> DataFrame:
    """Import every sheet read with ``a1_range``; store rows and rejects, return the rows."""
    table, rejected = import_sheets(grid_range(fetched, a1_range))
    store.replace(ROWS_TABLE, table, "Spreadsheet rows, one per data row and column")
    store.replace(REJECTS_TABLE, rejected, "Sheets that could not become a table, with the reason")
    return store.read(ROWS_TABLE)
