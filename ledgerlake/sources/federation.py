"""Read-only federated access to remote relational databases over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class RemoteDatabase:
    """A remote database exposed as the Spark catalog `name`; `options` are Spark's JDBC options.

    Using a catalog lets Spark push down filters, projections and aggregates to the database.
    """

    name: str
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def attach(self, spark: SparkSession) -> None:
        """Make the remote tables available to SQL as `<name>.<schema>.<table>`."""
        spark.conf.set(f"spark.sql.catalog.{self.name}", _JDBC_CATALOG)
        for option, value in {
            "url": self.url,
            "fetchsize": "10000",
            **self.options,
        }.items():
            spark.conf.set(f"spark.sql.catalog.{self.name}.{option}", value)

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        connections: int = 16,
    ) -> DataFrame:
        """Read a remote table, in parallel if `split_by` is a numeric or date partition column."""
        self.attach(spark)
        table_df = spark.table(f"{self.name}.{table}")
        if split_by is None:
            return table_df
        lower_bound, upper_bound = table_df.agg(
            F.min(split_by), F.max(split_by)
        ).first()
        if lower_bound is None:
            return table_df
        reader = spark.read.options(partitionColumn=split_by, numPartitions=connections)
        return reader.options(lowerBound=lower_bound, upperBound=upper_bound).table(
            f"{self.name}.{table}"
        )
