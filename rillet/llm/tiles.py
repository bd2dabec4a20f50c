"""Comparing the rows that share a key, a bounded tile at a time.

Rows of a key are dealt over slices of about ``TILE_ROWS`` rows. Each pair of slices is
one tile, so that a key shared by a large part of the table is compared by many tasks
and no task holds more than two slices of it. Every pair of rows of a key meets in
exactly one tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def into_tiles(rows: DataFrame, key: str, row_id: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Give each row its tiles: columns ``low``, ``high`` and ``slice`` are added.

    Keys with a single row have nothing to compare and are left out. The result is
    partitioned and sorted so that a tile's rows follow one another.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    slices = F.ceil(F.col("members") / tile_rows).cast("int")
    dealt = rows.join(sizes, key).withColumn(
        "slice", F.pmod(F.xxhash64(row_id, F.lit(7)), slices).cast("int")
    )
    tiles = F.transform(
        F.sequence(F.lit(0), slices - 1),
        lambda other: F.struct(
            F.least(F.col("slice"), other).alias("low"),
            F.greatest(F.col("slice"), other).alias("high"),
        ),
    )
    spread = dealt.withColumn("tile", F.explode(tiles)).select(
        *rows.columns, "slice", "tile.low", "tile.high"
    )
    return spread.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def tile_batches(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup record batches so that no tile is cut; yield each with its tile bounds."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cuts = _bounds(pa.Table.from_batches([batch]), key)
        if held and _same_tile(held[-1], batch, key):
            if len(cuts) == 2:
                held.append(batch)
                continue
            held.append(batch.slice(0, cuts[1]))
            batch = batch.slice(cuts[1])
            cuts = cuts[1:] - cuts[1]
        if held:
            table = pa.Table.from_batches(held)
            yield table, _bounds(table, key)
        held = [batch.slice(cuts[-2])]
        if len(cuts) > 2:
            table = pa.Table.from_batches([batch.slice(0, cuts[-2])])
            yield table, cuts[:-1]
    if held:
        table = pa.Table.from_batches(held)
        yield table, _bounds(table, key)


def _bounds(table: pa.Table, key: str) -> np.ndarray:
    changes = np.zeros(table.num_rows, dtype=bool)
    changes[0] = True
    for name in (key, "low", "high"):
        values = table[name].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changes), table.num_rows)


def _same_tile(left: pa.RecordBatch, right: pa.RecordBatch, key: str) -> bool:
    last = left.num_rows - 1
    return all(left[c][last].as_py() == right[c][0].as_py() for c in (key, "low", "high"))
