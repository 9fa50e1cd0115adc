"""A versioned store of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes the old data before writing the new, and cannot update two tables
atomically. Jobs therefore write only to new directories ("parts"), and then publish a small JSON
version file that lists the parts of each table::

    <root>/user_logs/part-<id>/...
    <root>/_versions/00000001.json

A failed or interrupted run never publishes, so readers keep seeing the previous version. Old
versions are never deleted here. A store supports one writer at a time.

Tables can also be registered in the Spark catalog, where they are refreshed after every
commit.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from coursepulse.sources.catalog import Database
from coursepulse.sources.files import ManagedDirectory, SharedPath, escape_glob_path
from coursepulse.sources.scratch import create_scratch_dir

# An upserted table is compacted once it has this many change sets.
MAX_CHANGE_SETS = 12

# A task keeps one file open per output partition. Above this limit, Spark falls back to sorting.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 100

_ABORTED_MARKER = "_withdrawn"
_PARTITION_COLUMN = "section"
_DATABASE = "catalog.database"
_NAMED_TABLES = "catalog.tables"
_PART_PATH_PATTERN = re.compile(r".+/part-[0-9a-f]{32}")


class Snapshot:
    """A point-in-time view of a store's tables and key-value metadata (``notes``)."""

    def __init__(self, spark: SparkSession, root: str, content: dict):
        self.spark = spark
        self.root = root
        self.tables: dict[str, dict] = content.get("tables", {})
        self.notes: dict[str, str | int] = content.get("notes", {})

    def read(self, name: str, if_absent: StructType | None = None) -> DataFrame:
        """Read a table. A missing table is read as empty if ``if_absent`` provides a schema."""
        if name not in self.tables and if_absent is not None:
            return self.scan([], if_absent)
        table = self._table(name)
        base_df = self.scan(table["parts"], self.schema(name))
        if not table.get("changes"):
            return base_df
        changes_df = self._latest_changes(table)
        unchanged_df = base_df.join(changes_df, table["keys"], "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col(_ABORTED_MARKER)).drop(_ABORTED_MARKER)
        )

    def schema(self, name: str) -> StructType:
        """Return the table's schema. Any extra columns in its files are not part of the table."""
        return StructType.fromJson(self._table(name)["schema"])

    def parts(self, name: str) -> list[str]:
        """Return the table's Parquet directories, relative to the root."""
        table = self._table(name)
        if table.get("changes"):
            raise ValueError(
                f"Table {name!r} has upserts that are not folded into its files yet"
            )
        return list(table["parts"])

    def folders(self, name: str) -> list[str]:
        """Return the full paths of the table's ``parts``, for external readers."""
        return [f"{self.root}/{part}" for part in self.parts(name)]

    def scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given parts with the given schema."""
        paths = [escape_glob_path(f"{self.root}/{part}") for part in parts]
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _table(self, name: str) -> dict:
        if name not in self.tables:
            raise LookupError(f"No table {name!r} in {self.root}")
        return self.tables[name]

    def _latest_changes(self, table: dict) -> DataFrame:
        fields = [
            *StructType.fromJson(table["schema"]),
            StructField(_ABORTED_MARKER, BooleanType()),
        ]
        change_sets = (
            self.scan([part], StructType(fields)).withColumn("_order", F.lit(order))
            for order, part in enumerate(table["changes"])
        )
        latest_first_window = Window.partitionBy(*table["keys"]).orderBy(
            F.desc("_order")
        )
        return (
            reduce(DataFrame.unionByName, change_sets)
            .withColumn("_order", F.row_number().over(latest_first_window))
            .filter(F.col("_order") == 1)
            .drop("_order")
        )


class Commit(Snapshot):
    """A pending version of a store. Reads include its own uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str, content: dict):
        super().__init__(spark, root, content)
        self._sectioned: list[ManagedDirectory] = []

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data."""
        part = self.new_part(name)
        rows.write.parquet(f"{self.root}/{part}")
        return self.replace_parts(name, rows.schema, [part])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table without rewriting existing data."""
        self._check_columns(name, rows.schema)
        self.append_parts(name, rows.schema, self._write(name, rows))

    def write_sections(
        self, name: str, rows: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        """Write ``rows`` in one pass, partitioned by the low-cardinality ``partition_expr``.

        Returns the part for each partition value. Parts that no table references are deleted after
        the commit.
        """
        output_dir = ManagedDirectory(self.spark, f"{self.root}/{name}", "part")
        self._sectioned.append(output_dir)
        with _enable_concurrent_writers(rows.sparkSession):
            rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(str(output_dir))
        part = str(output_dir).removeprefix(f"{self.root}/")
        return {
            child.partition("=")[2]: f"{part}/{child}"
            for child in _list_partitions(output_dir)
        }

    def remove_spare_sections(self) -> None:
        """Delete the partitions written by ``write_sections`` that no table references."""
        referenced = {
            f"{self.root}/{part}"
            for table in self.tables.values()
            for part in table["parts"]
        }
        for output_dir in self._sectioned:
            partitions = _list_partitions(output_dir)
            unreferenced = [
                partition
                for partition in partitions
                if f"{output_dir}/{partition}" not in referenced
            ]
            if unreferenced == partitions:
                output_dir.remove()
            else:
                output_dir.remove_children(unreferenced)

    def replace_parts(
        self, name: str, schema: StructType, parts: Sequence[str]
    ) -> DataFrame:
        """Overwrite the table with already written parts and return its rows."""
        if not parts:
            return self.replace(name, self.scan([], schema))
        self.tables[name] = {"schema": schema.jsonValue(), "parts": list(parts)}
        return self.read(name)

    def append_parts(self, name: str, schema: StructType, parts: Sequence[str]) -> None:
        """Append already written parts to the table."""
        if name not in self.tables:
            self.replace_parts(name, schema, parts)
        elif parts:
            self._check_columns(name, schema)
            self.tables[name]["parts"] += parts

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        withdrawn: Column | None = None,
    ) -> None:
        """Upsert one row per non-null key. Rows matching ``withdrawn`` delete their key instead.

        Only the changed rows are written. The base table is rewritten once the change sets have
        grown to its size, so the amortized cost of an upsert is proportional to the change.
        """
        withdrawn = F.lit(False) if withdrawn is None else withdrawn
        if name not in self.tables:
            self.replace(name, rows.filter(~withdrawn))
            return
        self._check_columns(name, rows.schema)
        table = self.tables[name]
        change_set = self._write(name, rows.withColumn(_ABORTED_MARKER, withdrawn))
        table.update(keys=list(keys), changes=table.get("changes", []) + change_set)
        if len(table["changes"]) < MAX_CHANGE_SETS:
            return
        if self._size(table["changes"]) >= self._size(table["parts"]):
            self.replace(name, self.read(name))
        else:
            table["changes"] = self._write(name, self._latest_changes(table))

    def name_tables(self, database: Database, names: Sequence[str]) -> None:
        """Keep these tables registered in the catalog from this version on, once they exist."""
        self.notes.update({_DATABASE: database.name, _NAMED_TABLES: ",".join(names)})

    def new_part(self, name: str) -> str:
        """Return a unique path relative to the root. Record it in ``notes`` if no table uses it."""
        return f"{name}/part-{uuid.uuid4().hex}"

    def _write(self, name: str, rows: DataFrame) -> list[str]:
        """Write ``rows`` to a new part and return ``[part]``, or ``[]`` if there are no rows."""
        output_dir = ManagedDirectory(self.spark, f"{self.root}/{name}", "part")
        observation = Observation()
        rows.observe(observation, F.count("*").alias("count")).write.parquet(
            str(output_dir)
        )
        if observation.get["count"]:
            return [str(output_dir).removeprefix(f"{self.root}/")]
        output_dir.remove()
        return []

    def _size(self, parts: Sequence[str]) -> int:
        return sum(
            SharedPath(self.spark, f"{self.root}/{part}").size() for part in parts
        )

    def _check_columns(self, name: str, schema: StructType) -> None:
        incoming_schema = schema.simpleString()
        if (
            name in self.tables
            and (stored_schema := self.schema(name).simpleString()) != incoming_schema
        ):
            raise ValueError(
                f"Table {name!r} holds {stored_schema}, not {incoming_schema}"
            )


class Store:
    """Versioned tables under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            SharedPath(spark, root) if root else create_scratch_dir(spark, "store")
        )
        self._versions = SharedPath(spark, self.root) / "_versions"
        version_files = (
            name for name in self._versions.names() if name.endswith(".json")
        )
        self._number = max(
            (int(name.removesuffix(".json")) for name in version_files), default=0
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot. Use it for consistent reads across several tables."""
        return Snapshot(self.spark, self.root, self._latest_content())

    def read(self, name: str, if_absent: StructType | None = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.current().read(name, if_absent)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit all writes in the block atomically, unless it raises.

        Raises ``FileExistsError`` if another writer has committed since the block began.
        """
        commit = Commit(self.spark, self.root, self._latest_content())
        next_version_file = self._file(self._number + 1)
        yield commit
        next_version_file.create_text(
            json.dumps({"tables": commit.tables, "notes": commit.notes})
        )
        commit.remove_spare_sections()
        self.refresh_names()

    def refresh_names(self) -> Database | None:
        """Point any catalog tables at the latest version and return their database.

        Runs after every commit. Call it in a new session if the catalog is not persistent.
        """
        snapshot = self.current()
        if _DATABASE not in snapshot.notes:
            return None
        database = Database(
            self.spark, snapshot.notes[_DATABASE], f"{self.root}/_database"
        )
        for name in snapshot.tables.keys() & snapshot.notes[_NAMED_TABLES].split(","):
            database.register(name, snapshot.folders(name), snapshot.schema(name).names)
        return database

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` in a single commit and return the stored data."""
        with self.commit() as commit:
            return commit.replace(name, rows)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs. No catalog table references them.

        They can be deleted once no job is writing to the store or reading an old version.
        """
        self.refresh_names()
        snapshot = self.current()
        root = SharedPath(self.spark, self.root)
        referenced = set(map(str, snapshot.notes.values()))
        for table in snapshot.tables.values():
            referenced.update(table["parts"], table.get("changes", []))
        referenced_parents = {part.rpartition("/")[0] for part in referenced}

        candidates = []
        parts = (
            f"{name}/{part}" for name in root.names() for part in (root / name).names()
        )
        for part in filter(_PART_PATH_PATTERN.fullmatch, parts):
            if part in referenced_parents:
                candidates += (
                    f"{part}/{partition}" for partition in _list_partitions(root / part)
                )
            else:
                candidates.append(part)
        return sorted(
            f"{self.root}/{path}" for path in candidates if path not in referenced
        )

    def _file(self, version: int) -> SharedPath:
        return self._versions / f"{version:08d}.json"

    def _latest_content(self) -> dict:
        while self._file(self._number + 1).exists():
            self._number += 1
        return json.loads(self._file(self._number).read_text()) if self._number else {}


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures them.

    By default each task buffers all its rows to sort them by partition, which can spill to disk.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF)


def _list_partitions(part_dir: SharedPath) -> list[str]:
    return [
        child for child in part_dir.names() if child.startswith(f"{_PARTITION_COLUMN}=")
    ]
