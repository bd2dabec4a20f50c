"""Named, keyed tables: Parquet files under one root folder, recorded in Spark's catalog.

Spark's catalog is the only record of a table: its columns, partitioning, description and
where its rows lie, with the key as the table property ``key_columns``. SQL finds every
table as ``database.table``. On a cluster the catalog has to outlive the session, as a Hive
metastore does.

Every write fills a new folder below ``<root>/<database>.db/<table>/`` and then points the
catalog at it, so a refused or stopped write leaves the table as it was, and the next
write runs normally.

* :meth:`TableStore.create_table` / :meth:`TableStore.merge` for keyed tables. A merge
  replaces the rows whose key matches (a null key part matches null), adds new keys and
  keeps everything else. Only the partitions the input touches are read and written anew;
  each of them switches by itself, and running a stopped merge again completes it. The key
  must determine the partition, as a window's end determines its month.
* :meth:`TableStore.replace` for derived tables that each refresh rebuilds whole.

Folders that a later write has superseded are removed if the same store object wrote them.
Others stay, since another session may still read them; :meth:`TableStore.superseded` lists
them for whoever cleans up.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet import fs
from rillet.session import scratch_path

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE = "write"
# Up to this many rows, a merge's input may be sent to every task.
FEW_ROWS = 100_000


class DuplicateKeyError(ValueError):
    """The rows written to a keyed table hold some key more than once."""


class ColumnTypeError(TypeError):
    """The rows written to a table lack a column, or hold it in another type."""


class TableNotFoundError(LookupError):
    """The named table has not been created in this store."""


def key_profile(df: DataFrame, keys: list[str], partition_by: list[str]) -> list:
    """Per partition value of ``df``: its rows and the largest number of rows sharing a key.

    One job: rows are counted per key (and partition, which the key determines), then
    per partition. Both steps aggregate partially before their shuffle. The result has
    one row per touched partition, so it is metadata-sized.
    """
    per_key = df.groupBy(*keys, *partition_by).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy(*partition_by)
        .agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
        .collect()
    )


def _raise_on_duplicates(profile: list, name: str) -> None:
    worst = max((r["most"] or 0 for r in profile), default=0)
    if worst > 1:
        raise DuplicateKeyError(f"input for {name} holds a key {worst} times")


def partition_filter(parts: list[str], touched: list):
    """A filter matching exactly the partition values in ``touched`` (null matches null).

    With one partition column it is an ``IN`` list, which partition pruning applies
    directly; with several it is an OR of null-safe equalities.
    """
    if len(parts) == 1:
        p = parts[0]
        values = [row[p] for row in touched]
        known = [v for v in values if v is not None]
        cond = F.col(p).isin(known) if known else F.lit(False)
        return cond | F.col(p).isNull() if len(known) < len(values) else cond
    return reduce(
        lambda a, b: a | b,
        [
            reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lit(row[c])) for c in parts])
            for row in touched
        ],
    )


def null_safe_match(left: str, right: str, keys: list[str]):
    """Join condition equating ``keys`` of two aliased frames, null equal to null."""
    conds = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def rows_without_match(old: DataFrame, new: DataFrame, keys: list[str], n_new: int) -> DataFrame:
    """The rows of ``old`` whose key none of the ``n_new`` rows of ``new`` has.

    Spark judges ``new`` by the size of its files, which may be a twentieth of what its rows
    take in memory. So many rows are always shuffled, never gathered and sent to every task.
    """
    new = new.alias("new") if n_new <= FEW_ROWS else new.alias("new").hint("merge")
    return old.alias("old").join(new, null_safe_match("old", "new", keys), "left_anti")


def _sql_text(text: str) -> str:
    """``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _kinds(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema}


def _spec(values: dict[str, str]) -> str:
    """A partition in SQL, from the texts that name its folders; '' for a whole table."""
    if not values:
        return ""
    terms = [f"`{c}` = {'null' if v == NULL_PARTITION else _sql_text(v)}" for c, v in values.items()]
    return f"PARTITION ({', '.join(terms)})"


def _waiting_name(name: str, root: str) -> str:
    """The name under which a store's table waits while another store's has ``name``."""
    return f"{name}_of_{hashlib.md5(root.encode()).hexdigest()[:12]}"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties that Spark's catalog keeps with a table."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


class TableStore:
    """Tables of one store root, addressed as ``database.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The current folders this object wrote, by table and partition.
        self._own: dict[tuple[str, str], str] = {}

    # -- names and records ----------------------------------------------------------

    def database_path(self, database: str) -> str:
        return f"{self.root}/{database}.db"

    def table_path(self, name: str) -> str:
        database, table = name.split(".", 1)
        return f"{self.database_path(database)}/{table}"

    def create_database(self, database: str) -> None:
        """Create the database in Spark's catalog if it is absent."""
        place = _sql_text(self.database_path(database))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {place}")

    def exists(self, name: str) -> bool:
        """Whether this store has the table.

        Several stores may hold a table of the same name. The name in SQL then belongs to
        the store asked last; the others' entries wait under names of their own.
        """
        spark, mine = self.spark, _waiting_name(name, self.root)
        if spark.catalog.tableExists(name):
            owner = table_properties(spark, name).get("store")
            if owner == self.root:
                return True
            if owner is None or not spark.catalog.tableExists(mine):
                return False
            spark.sql(f"ALTER TABLE {name} RENAME TO {_waiting_name(name, owner)}")
        elif not spark.catalog.tableExists(mine):
            return False
        spark.sql(f"ALTER TABLE {mine} RENAME TO {name}")
        return True

    def describe(self, name: str) -> dict:
        """The table's key columns, partition columns and description."""
        lists = self._column_lists(name)
        return {
            "keys": lists["key_columns"],
            "partition_by": lists["partition_columns"],
            "description": self.spark.catalog.getTable(name).description,
        }

    def _column_lists(self, name: str) -> dict[str, list[str]]:
        """The table's properties that list columns, see :meth:`_record`."""
        if not self.exists(name):
            raise TableNotFoundError(name)
        kept = table_properties(self.spark, name)
        lists = ("key_columns", "partition_columns", "column_order")
        return {p: [c for c in kept[p].split(",") if c] for p in lists}

    def _locations(self, name: str, parts: list[str]) -> list[str]:
        """Where the catalog says the rows lie: one folder, or one for each partition."""
        database, table = name.split(".", 1)
        if not parts:
            # A column may have this name too; the table's own location comes after it.
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
            return [rows.collect()[-1]["data_type"]]
        folders = []
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            values = dict(part.split("=", 1) for part in row["partition"].split("/"))
            spec = _spec({c: unquote(v) for c, v in values.items()})
            shown = self.spark.sql(f"SHOW TABLE EXTENDED IN `{database}` LIKE '{table}' {spec}")
            text = shown.first()["information"]
            folders.append(text.split("Location: ", 1)[1].split("\n", 1)[0])
        return folders

    def read(self, name: str) -> DataFrame:
        """The table's present rows, in declared column order.

        Later writes of other store objects do not change what the frame returns; those of
        this one may remove its files.
        """
        lists = self._column_lists(name)
        parts, schema = lists["partition_columns"], self._schema(name, lists["column_order"])
        folders = self._locations(name, parts)
        if not parts:
            return self.spark.read.schema(schema).parquet(*folders)
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = StructType(list(schema.fields)).add(WRITE, "string")
        reader = self.spark.read.schema(stored).option("basePath", self.table_path(name))
        return reader.parquet(*folders).select(*schema.fieldNames())

    def _schema(self, name: str, order: list[str]) -> StructType:
        """The table's columns in declared order; the catalog puts partition columns last."""
        schema = self.spark.table(name).schema
        return StructType([schema[c] for c in order])

    def superseded(self, name: str) -> list[str]:
        """Folders of earlier or unfinished writes that hold no present row of the table."""
        folders = self._locations(name, self._column_lists(name)["partition_columns"])
        used = {part for folder in folders for part in folder.split("/") if part.startswith(WRITE)}
        path = self.table_path(name)
        return [f"{path}/{n}" for n in fs.list_names(self.spark, path) if n not in used]

    def _new_folder(self, name: str) -> str:
        return f"{self.table_path(name)}/{WRITE}={uuid.uuid4().hex}"

    def _took_over(self, name: str, spec: str, folder: str) -> None:
        """Remember the current folder; remove the one before it if this object made it."""
        earlier = self._own.get((name, spec))
        self._own[name, spec] = folder
        if earlier:
            fs.delete_own(self.spark, earlier)

    def _record(self, name: str, schema: StructType, folder: str, keys: list[str],
                parts: list[str], description: str) -> None:
        """Enter the rows in ``folder`` as table ``name``, in place of an earlier entry.

        The entry is completed under another name first, so that nobody finds it without
        its partitions.
        """
        spark = self.spark
        self.create_database(name.split(".", 1)[0])
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table managed by Spark; not replacing it")
        entry = f"{name}_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        by = ", ".join(f"`{c}`" for c in parts)
        spark.sql(
            f"CREATE TABLE {entry} ({columns}) USING parquet "
            + (f"PARTITIONED BY ({by}) " if parts else "")
            + f"LOCATION {_sql_text(folder)} COMMENT {_sql_text(description)} "
            f"TBLPROPERTIES ('key_columns' = {_sql_text(','.join(keys))}, "
            f"'store' = {_sql_text(self.root)}, "
            f"'partition_columns' = {_sql_text(','.join(parts))}, "
            f"'column_order' = {_sql_text(','.join(schema.fieldNames()))})"
        )
        if parts:
            spark.sql(f"ALTER TABLE {entry} RECOVER PARTITIONS")
        if spark.catalog.tableExists(name):
            owner = table_properties(spark, name).get("store", self.root)
            spark.sql(
                f"DROP TABLE {name}" if owner == self.root
                else f"ALTER TABLE {name} RENAME TO {_waiting_name(name, owner)}"
            )
        spark.sql(f"ALTER TABLE {entry} RENAME TO {name}")

    def _partition_folders(self, folder: str, parts: list[str]) -> dict[str, str]:
        """The folders of a partitioned write, by their partition in SQL."""
        found = [({}, folder)]
        for c in parts:
            found = [
                (values | {c: unquote(n.split("=", 1)[1])}, f"{place}/{n}")
                for values, place in found
                for n in fs.list_names(self.spark, place)
                if n.startswith(f"{c}=")
            ]
        return {_spec(values): place for values, place in found}

    def _check_columns(self, name: str, df: DataFrame, columns: list[str] | None = None) -> None:
        given = _kinds(df.schema)
        for column, kind in _kinds(self.spark.table(name).schema).items():
            if columns is not None and column not in columns:
                continue
            if given.get(column) != kind:
                held = given.get(column, "absent")
                raise ColumnTypeError(f"{name}.{column} is {kind}; in the rows written it is {held}")

    # -- keyed tables ---------------------------------------------------------------

    def create_table(
        self,
        name: str,
        df: DataFrame,
        keys: list[str],
        partition_by: list[str],
        description: str,
    ) -> bool:
        """Create and load the table unless it exists; return whether it was created.

        An existing table is left untouched. Input holding a key twice is refused.
        """
        if self.exists(name):
            return False
        folder = self._new_folder(name)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        try:
            _raise_on_duplicates(key_profile(written, keys, partition_by), name)
            self._record(name, df.schema, folder, keys, partition_by, description)
        except Exception:
            fs.delete_own(self.spark, folder)
            raise
        for spec, place in self._partition_folders(folder, partition_by).items():
            self._took_over(name, spec, place)
        return True

    def merge(self, name: str, updates: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``updates`` into the keyed table ``name``.

        ``removed`` may hold keys, with their partition columns, whose rows go; a key must
        not be in both. Rows that cannot be merged raise an error and change nothing: a key
        given twice, or a column that is absent or of another type than the table's.

        The input is staged once under the checkpoint folder, so it is computed once
        and a lost executor does not recompute it. Rows of the touched partitions whose key
        the input does not hold are kept, the rest come from the input.
        """
        lists = self._column_lists(name)
        keys, parts, columns = (
            lists[p] for p in ("key_columns", "partition_columns", "column_order")
        )
        self._check_columns(name, updates)
        changes = updates.select(*columns, F.lit(False).alias("_gone"))
        if removed is not None:
            self._check_columns(name, removed, keys + parts)
            gone = removed.select(*dict.fromkeys(keys + parts), F.lit(True).alias("_gone"))
            changes = changes.unionByName(gone, allowMissingColumns=True)
        staged_path = scratch_path(self.spark, "merge-input")
        changes.write.parquet(staged_path)
        try:
            staged = self.spark.read.schema(changes.schema).parquet(staged_path)
            touched = key_profile(staged, keys, parts)
            _raise_on_duplicates(touched, name)
            if not any(r["rows"] for r in touched):
                return
            existing = self.spark.table(name).select(*columns)
            if parts:
                existing = existing.where(partition_filter(parts, touched))
            kept = rows_without_match(existing, staged, keys, sum(r["rows"] for r in touched))
            merged = kept.unionByName(staged.where("NOT _gone").drop("_gone"))
            folder = self._new_folder(name)
            if parts:
                merged.write.partitionBy(*parts).parquet(folder)
                self._switch_partitions(name, folder, parts, touched)
            else:
                merged.write.parquet(folder)
                self._switch(name, folder)
        finally:
            fs.delete_own(self.spark, staged_path)

    def _switch(self, name: str, folder: str) -> None:
        """Point an unpartitioned table at the rows in ``folder``, in one step."""
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_text(folder)}")
        self.spark.catalog.refreshTable(name)
        self._took_over(name, "", folder)

    def _switch_partitions(self, name: str, folder: str, parts: list[str], touched: list) -> None:
        """Point each partition written to ``folder`` at its rows there.

        A touched partition without rows in ``folder`` has lost its last row and goes.
        """
        written = self._partition_folders(folder, parts)
        for spec, place in written.items():
            location = f"LOCATION {_sql_text(place)}"
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec} {location}")
            self.spark.sql(f"ALTER TABLE {name} {spec} SET {location}")
        for row in touched:
            spec = _spec({c: NULL_PARTITION if row[c] is None else str(row[c]) for c in parts})
            if spec not in written:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
        self.spark.catalog.refreshTable(name)
        for spec, place in written.items():
            self._took_over(name, spec, place)

    # -- derived tables -------------------------------------------------------------

    def replace(self, name: str, df: DataFrame, comment: str) -> None:
        """Store ``df`` as table ``name`` with ``comment``, replacing any earlier content."""
        folder = self._new_folder(name)
        df.write.parquet(folder)
        if self.exists(name):
            about = self.describe(name)
            alike = about == {"keys": [], "partition_by": [], "description": comment}
            if alike and list(_kinds(self.spark.table(name).schema).items()) == list(
                _kinds(df.schema).items()
            ):
                self._switch(name, folder)
                return
        self._record(name, df.schema, folder, [], [], comment)
        self._took_over(name, "", folder)
