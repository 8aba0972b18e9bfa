"""Bronze, silver and gold tables, stored under one root and registered in the Spark catalog."""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.text import quoted, to_sql_literal
from ledgerlake.operators.access import AccessPolicy
from ledgerlake.storage import Folder, scratch_path
from ledgerlake.tables.table import (
    ACCESS_POLICY_PROPERTY,
    MIXED_COLUMNS_PROPERTY,
    Table,
    utc_now,
)
from ledgerlake.tables.versions import TableError, Version

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)


def _build_snapshot_sql(table: Table, snapshot: Version) -> str:
    """Build a standalone Spark SQL query that reads a table version."""

    def build_select(available_cols: Collection[str]) -> str:
        exprs = [
            (
                quoted(field.name)
                if field.name in available_cols
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in snapshot.schema
        ]
        return f"SELECT {', '.join(exprs)}"

    if not snapshot.folders:
        return f"{build_select([])} WHERE false"
    folder_names = ",".join(snapshot.folders)
    pattern = folder_names if len(snapshot.folders) == 1 else "{" + folder_names + "}"
    path_glob = quoted(f"{table.data.url()}/{pattern}")
    # Spark infers the schema from a single file unless mergeSchema is enabled.
    merge_schema = snapshot.properties.get(MIXED_COLUMNS_PROPERTY, False)
    from_clause = f"FROM parquet.{path_glob} WITH (recursiveFileLookup = true, mergeSchema = {merge_schema})"
    # A column added by an empty batch does not exist in any data file yet.
    available_cols = (
        table.spark.sql(f"SELECT * {from_clause}").columns
        if merge_schema
        else snapshot.schema.names
    )
    return f"{build_select(available_cols)} {from_clause}"


class Warehouse:
    """Tables stored in `<root>/<layer>/<name>` and published as `<prefix><layer>.<name>`.

    A prefix such as `dev_` lets several warehouses share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        clock: Callable[[], datetime] = utc_now,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.clock = clock
        self._tables: dict[tuple[str, str], Table] = {}

    @classmethod
    def scratch(
        cls, spark: SparkSession, clock: Callable[[], datetime] = utc_now
    ) -> "Warehouse":
        """Create an empty, isolated warehouse in the cluster's shared folder."""
        root = scratch_path(spark, "warehouse")
        return cls(spark, root, f"scratch_{root[-12:]}_", clock)

    def table(self, layer: str, name: str) -> Table:
        """Return the named table, which may not exist yet. All threads share the same instance."""
        if (layer, name) not in self._tables:
            table = Table(self.spark, f"{self.root}/{layer}/{name}", self.clock)
            self._tables.setdefault((layer, name), table)
        return self._tables[layer, name]

    def table_names(self, layer: str) -> list[str]:
        """List the names of the tables stored in a layer."""
        folders = Folder(self.spark, f"{self.root}/{layer}").subfolders()
        return [name for name in folders if self.table(layer, name).exists()]

    def stored_tables(self) -> dict[str, Table]:
        """All tables that exist, by names like `silver.accounts`."""
        return {
            f"{layer}.{name}": self.table(layer, name)
            for layer in LAYERS
            for name in self.table_names(layer)
        }

    def schema(self, layer: str) -> str:
        """Return a layer's catalog schema name, quoted for SQL."""
        return quoted(self.prefix + layer)

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{quoted(name)}"

    def create_schemas(self, layers: Iterable[str] = LAYERS) -> None:
        """Create each layer's catalog schema if it does not exist."""
        for layer in layers:
            location = to_sql_literal(Folder(self.spark, f"{self.root}/{layer}").url())
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION {location}"
            )

    def create_view(self, layer: str, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(layer, name)} AS {query}"
        )

    def analyzed_name(self, layer: str, name: str) -> str:
        """Return the catalog table name for the current folders' optimizer statistics, if any."""
        folders = ",".join(sorted(self.table(layer, name).version().folders))
        return self.sql_name(
            layer, f"{name}_{sha256(folders.encode()).hexdigest()[:16]}"
        )

    def forget_statistics(self, layer: str, name: str) -> None:
        """Drop a table's current and past `analyzed_name` catalog entries. No files are deleted."""
        for row in self.spark.sql(f"SHOW TABLES IN {self.schema(layer)}").collect():
            qualified_name = self.sql_name(layer, row.tableName)
            match = re.fullmatch(
                f"{re.escape(name)}_[0-9a-f]{{16}}", row.tableName, re.IGNORECASE
            )
            if (
                match
                and self.spark.catalog.getTable(qualified_name).tableType == "EXTERNAL"
            ):
                self.spark.sql(f"DROP TABLE {qualified_name}")

    def stored_rows_sql(self, layer: str, name: str) -> str:
        """Return a SQL query for all current rows of a table, bypassing its access policy."""
        table = self.table(layer, name)
        analyzed_name = self.analyzed_name(layer, name)
        if self.spark.catalog.tableExists(analyzed_name):
            return f"SELECT * FROM {analyzed_name}"
        return _build_snapshot_sql(table, table.version())

    def publish(self, layer: str, name: str) -> None:
        """Publish a table's current version as a catalog view, applying its access policy."""
        table = self.table(layer, name)
        query = self.stored_rows_sql(layer, name)
        if policy_config := table.property(ACCESS_POLICY_PROPERTY):
            policy = AccessPolicy(**policy_config)
            grants_identifier = policy.grants.split(".")
            self.create_schemas(grants_identifier[:1])
            self.publish(*grants_identifier)
            query = policy.guarded(
                query, table.version().schema.names, self.sql_name(*grants_identifier)
            )
        self.create_view(layer, name, query)

    def protect(self, layer: str, name: str, policy: AccessPolicy) -> None:
        """Set a table's access policy. The catalog view enforces it; direct reads bypass it."""
        table, (grants_layer, grants_name) = self.table(
            layer, name
        ), policy.grants.split(".")
        self.require(grants_layer, [grants_name])
        if table is self.table(grants_layer, grants_name):
            raise TableError("the table of grants cannot be guarded by itself")
        policy.check(table.version().schema.names)
        table.commit(
            "SET POLICY",
            table.version(),
            properties={ACCESS_POLICY_PROPERTY: asdict(policy)},
        )
        self.create_schemas([layer])
        self.forget_statistics(layer, name)
        self.publish(layer, name)

    def exists(self, layer: str, name: str) -> bool:
        """Return whether a stored table or catalog view with this name exists."""
        is_stored = self.table(layer, name).exists()
        return is_stored or self.spark.catalog.tableExists(self.sql_name(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a stored table's current version, falling back to the view of the same name."""
        table = self.table(layer, name)
        return (
            table.read()
            if table.exists()
            else self.spark.table(self.sql_name(layer, name))
        )

    def require(self, layer: str, names: Iterable[str]) -> None:
        """Fail fast before a job starts, listing every missing input table."""
        missing = [
            f"{layer}.{name}" for name in names if not self.table(layer, name).exists()
        ]
        if missing:
            raise TableError(f"missing tables: {', '.join(missing)}")


def create_scratch_table(
    spark: SparkSession, name: str, clock: Callable[[], datetime] = utc_now
) -> Table:
    """Return a new table at a unique path in the cluster's shared folder."""
    return Table(spark, scratch_path(spark, name), clock)
