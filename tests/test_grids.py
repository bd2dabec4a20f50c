"""Spreadsheet grids to tables."""

import pytest

from rillet.operators.grids import (
    grid_range,
    import_sheets,
    parse_a1_range,
    sheet_to_wide_table,
    validation_report,
)

ROWS = "sheet_id string, row_no int, cells array<string>"


def _grid(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_a1_ranges():
    assert parse_a1_range("A1:Z") == (1, 26, 1, None)
    assert parse_a1_range("B1:D") == (2, 4, 1, None)
    assert parse_a1_range("B2:AA10") == (2, 27, 2, 10)


def test_import_pads_short_rows(spark):
    g = _grid(spark, [("s", 1, ["a", "b", "c"]), ("s", 2, ["1", "2", "3"]), ("s", 3, ["4"]),
                      ("s", 4, [])])
    table, rejected = import_sheets(g)
    got = sorted((r.row_no, r.col_no, r.column_name, r.value) for r in table.collect())
    assert got == [(2, 1, "a", "1"), (2, 2, "b", "2"), (2, 3, "c", "3"),
                   (3, 1, "a", "4"), (3, 2, "b", ""), (3, 3, "c", ""),
                   (4, 1, "a", ""), (4, 2, "b", ""), (4, 3, "c", "")]
    assert rejected.count() == 0
    wide = sheet_to_wide_table(g, "s")
    assert wide.columns == ["a", "b", "c"]
    assert [tuple(r) for r in wide.collect()] == [("1", "2", "3"), ("4", "", ""), ("", "", "")]


def test_header_only_and_too_wide(spark):
    g = _grid(spark, [("h", 1, ["a", "b"]), ("w", 1, ["a", "b"]), ("w", 2, ["1", "2", "3"]),
                      ("w", 3, ["x"])])
    table, rejected = import_sheets(g)
    assert table.count() == 0
    assert [(r.sheet_id, r.reason) for r in rejected.collect()] == [("w", "too_wide")]
    report = {r.sheet_id: (r.n_columns, r.n_data_rows, r.status)
              for r in validation_report(g).collect()}
    assert report == {"h": (2, 0, "header_only"), "w": (2, 2, "too_wide")}
    empty = sheet_to_wide_table(g, "h")
    assert empty.columns == ["a", "b"] and empty.count() == 0
    with pytest.raises(ValueError):
        sheet_to_wide_table(g, "w")
    with pytest.raises(ValueError):
        sheet_to_wide_table(g, "missing")


def test_repeated_and_blank_header_names(spark):
    g = _grid(spark, [("s", 1, ["x", "", "x"]), ("s", 2, ["1", " 2 ", "ü"])])
    table, _ = import_sheets(g)
    got = sorted((r.col_no, r.column_name, r.value) for r in table.collect())
    assert got == [(1, "x", "1"), (2, "", " 2 "), (3, "x", "ü")]


def test_grid_range(spark):
    g = _grid(spark, [("s", 1, ["a", "b", "c", "d", "e"]), ("s", 2, ["1", "2"]), ("s", 3, ["1"])])
    got = {r.row_no: r.cells for r in grid_range(g, "B1:D").collect()}
    assert got == {1: ["b", "c", "d"], 2: ["2"], 3: []}
