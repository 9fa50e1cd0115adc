"""Register tables in the Spark catalog for use with ``spark.sql`` and ``spark.table``."""

import uuid
from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from coursepulse.sources.files import escape_glob_path
from coursepulse.sources.scratch import get_scratch_root


class Database:
    """A database in the Spark catalog, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        create_sql = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        else:
            spark.sql(create_sql)

    @classmethod
    def new(cls, spark: SparkSession) -> "Database":
        """Create an empty, uniquely named database in the shared scratch directory."""
        return cls._in_shared_folder(spark, uuid.uuid4())

    @classmethod
    def for_folder(cls, spark: SparkSession, path: str) -> "Database":
        """Get or create the database for a data directory or store. Its name is deterministic."""
        return cls._in_shared_folder(spark, uuid.uuid5(uuid.NAMESPACE_URL, str(path)))

    @classmethod
    def _in_shared_folder(
        cls, spark: SparkSession, database_id: uuid.UUID
    ) -> "Database":
        name = f"coursepulse_{database_id.hex}"
        return cls(spark, name, f"{get_scratch_root(spark)}/{name}")

    def table(self, name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self._qualified(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all non-temporary tables and views in this database, keyed by name."""
        entries = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return {
            row.tableName: self.table(row.tableName)
            for row in entries
            if not row.isTemporary
        }

    def create_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as a new Parquet table and return the table. Fails if it already exists."""
        df.write.format("parquet").saveAsTable(self._qualified(name))
        return self.table(name)

    def register(
        self, name: str, locations: Sequence[str], columns: Sequence[str] = ()
    ) -> None:
        """Create or replace a view over Parquet files or directories from a single store.

        The view selects ``columns``, or all columns by default. Replacing it is atomic for
        readers, and dropping it never affects the underlying files.
        """
        parent = commonprefix(list(locations)).rpartition("/")[0] + "/"
        children = ",".join(
            escape_glob_path(path.removeprefix(parent)) for path in locations
        )
        path_glob = _quote_identifier(f"{escape_glob_path(parent)}{{{children}}}")
        query = f"SELECT {', '.join(map(_quote_identifier, columns)) or '*'} FROM parquet.{path_glob}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
