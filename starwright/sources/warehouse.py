"""A warehouse of typed Parquet tables in a single Spark catalog database.

    <location>/v<generation>/tables/<table>/v<version>/            table data
    <location>/v<generation>/commits/                              current version of each table
    <location>/v<generation>/quarantine/<table>/load_id=<id>/      rows rejected by a load
    <location>/v<generation>/...                                   job receipts and checkpoints

The directories are the source of truth and the catalog only references them, so a new session can reopen the warehouse
without a persistent metastore. Only one job may write to a warehouse at a time.
"""

import json
import re
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.schema import Table
from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.scratch import scratch_path
from starwright.sources.versions import VersionedDirectory

# Config key for the bucket count of new tables declared as `bucketed`. Bucketing is disabled by default.
BUCKETS_SETTING = "spark.starwright.buckets"

# Metadata for each rejected row: rejection reason, number of identical rows, and source location if known.
_QUARANTINE_COLUMNS = {
    "status": "string",
    "copies": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "update_id": "bigint",
}


class Warehouse:
    """A catalog database stored under `location`, or under Spark's warehouse directory by default."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = validate_identifier("database name", database)
        self.location = files.qualify(
            spark, location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}"
        )
        self._generations = VersionedDirectory(spark, self.location)
        self._generation = self._generations.latest() or 0
        self._registered: dict[str, int] = {}
        self._catalog_lock = threading.Lock()

    @classmethod
    def open(
        cls, spark: SparkSession, database: str | None, location: str | None = None
    ) -> "Warehouse":
        """Open the named warehouse, or a new scratch warehouse if `database` is None."""
        if database is not None:
            return cls(spark, database, location)
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            location or scratch_path(spark, "warehouse"),
        )

    @classmethod
    def existing(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Open an existing warehouse or raise, so that a mistyped name is not read as an empty warehouse."""
        warehouse = cls(spark, database, location)
        if not files.exists(spark, warehouse.path("tables")):
            raise FileNotFoundError(f"There is no warehouse in {warehouse.location}")
        return warehouse

    def path(self, *parts: str) -> str:
        return "/".join((self._generations.path(self._generation), *parts))

    def create(self, table: Table) -> str:
        """Create the database and table if needed, and return the qualified name of the table's current version."""
        qualified_name = f"`{self.database}`.`{table.name}`"
        with self._catalog_lock:
            version = self._table_versions().get(table.name, 0)
            if self._registered.get(table.name) != version:
                catalog_dir = _quote_sql_string(f"{self.location}/catalog")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {catalog_dir}"
                )
                self._register(qualified_name, table, self._folder(table, version))
                if version:
                    self.spark.sql(
                        f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(self._folder(table, version))}"
                    )
                self._registered[table.name] = version
        return qualified_name

    def read(self, table: Table) -> DataFrame:
        qualified_name = self.create(table)
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def was_written(self, table: Table) -> bool:
        """Return whether the table has been appended to or replaced, even if the replacement was empty."""
        file_names = files.list_names(self.spark, self._folder(table, 0))
        return table.name in self._table_versions() or any(
            name.startswith("part-") for name in file_names
        )

    def is_empty(self, table: Table) -> bool:
        df = self.read(table)
        return not df.inputFiles() or df.isEmpty()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append typed rows, matching columns by name. Constraint checks are left to `starwright.operators.loading`."""
        self._insert(self.create(table), table, df, overwrite=False)

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Atomically overwrite the given tables. The new data may be derived from their current contents.

        All new versions are written first, then committed with a single marker, so a failure leaves no partial update.
        """
        if not dfs_by_table:
            return
        versions = self._table_versions()
        versions |= {
            table.name: versions.get(table.name, 0) + 1 for table in dfs_by_table
        }

        def write_version(table: Table) -> None:
            self.create(table)
            staging_name = f"`{self.database}`.`{table.name}_v{versions[table.name]}`"
            self._register(
                staging_name, table, self._folder(table, versions[table.name])
            )
            self._insert(staging_name, table, dfs_by_table[table], overwrite=True)
            # The staging table is external, so dropping it removes only the catalog entry.
            self.spark.sql(f"DROP TABLE {staging_name}")

        map_concurrently(self.spark, write_version, dfs_by_table)
        commits = self._commits()
        commits.publish(commits.upcoming(), json.dumps(versions))
        for table in dfs_by_table:
            self.create(table)

    def set_aside(self, table: Table, rejected_df: DataFrame, load_id: str) -> None:
        """Quarantine a load's rejected rows as strings, overwriting any previous attempt with the same `load_id`."""
        columns = [
            (F.col(name) if name in rejected_df.columns else F.lit(None))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in _quarantine_types(table).items()
        ]
        rejected_df.select(*columns).write.mode("overwrite").parquet(
            self._quarantine_folder(table, load_id)
        )

    def has_set_aside(self, table: Table, load_id: str) -> bool:
        return files.exists(
            self.spark, f"{self._quarantine_folder(table, load_id)}/_SUCCESS"
        )

    def quarantine(self, table: Table) -> DataFrame:
        """Read the table's quarantined rows, including their `status`, `copies` and `load_id`."""
        quarantine_dir = self.path("quarantine", table.name)
        files.make_directory(self.spark, quarantine_dir)
        types = {**_quarantine_types(table), "load_id": "string"}
        return self.spark.read.schema(
            ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
        ).parquet(quarantine_dir)

    def drop(self) -> None:
        """Drop the database and start an empty generation. The previous generation's data files are retained."""
        catalog = self.spark.catalog
        if catalog.databaseExists(self.database):
            managed_tables = [
                table.name
                for table in catalog.listTables(self.database)
                if table.tableType == "MANAGED"
            ]
            if managed_tables:
                raise ValueError(
                    f"{self.database} is not dropped, because that would delete {', '.join(managed_tables)}"
                )
            self.spark.sql(f"DROP DATABASE `{self.database}` CASCADE")
        self._generation = (self._generations.latest() or 0) + 1
        self._generations.publish(self._generation)
        self._registered.clear()

    def buckets(self, table: Table) -> int:
        """Return the bucket count configured at table creation; the files cannot be read with a different count."""
        if not table.bucketed:
            return 0
        metadata_path = self.path("tables", table.name, "_buckets")
        if not files.exists(self.spark, metadata_path):
            files.create_text_atomically(
                self.spark,
                metadata_path,
                str(int(self.spark.conf.get(BUCKETS_SETTING, "0"))),
            )
        return int(files.read_text(self.spark, metadata_path))

    def _commits(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.path("commits"))

    def _table_versions(self) -> dict[str, int]:
        return json.loads(self._commits().latest_note() or "{}")

    def _folder(self, table: Table, version: int) -> str:
        return self.path("tables", table.name, f"v{version}")

    def _quarantine_folder(self, table: Table, load_id: str) -> str:
        return self.path(
            "quarantine",
            table.name,
            f"load_id={validate_identifier('load id', load_id)}",
        )

    def _register(self, qualified_name: str, table: Table, table_dir: str) -> None:
        num_buckets = self.buckets(table)
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(table.key)}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        files.make_directory(self.spark, table_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.ddl}) USING parquet {bucket_clause} LOCATION {_quote_sql_string(table_dir)}"
        )

    def _insert(
        self, qualified_name: str, table: Table, df: DataFrame, overwrite: bool
    ) -> None:
        if num_buckets := self.buckets(table):
            df = df.repartition(num_buckets, *table.key)
        df.select(*self.spark.table(qualified_name).columns).write.insertInto(
            qualified_name, overwrite
        )


def validate_identifier(description: str, name: str) -> str:
    """Return `name` if it is safe to use in paths and SQL; otherwise raise ValueError."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"The {description} {name!r} may hold only letters, digits and underscores"
        )
    return name


def _quarantine_types(table: Table) -> dict[str, str]:
    return {**dict.fromkeys(table.columns, "string"), **_QUARANTINE_COLUMNS}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
