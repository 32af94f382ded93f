"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boardtape.sources.scratch import is_local, new_scratch_path
from boardtape.tables import Table

JDBC_URL_KEY = "spark.boardtape.jdbc.url"
MAX_CONNECTIONS = 8
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database that must be reachable from every executor.

    ``options`` holds additional Spark JDBC options, such as the user and password.
    ``connections`` limits how many tasks access the database concurrently.

    A task that fails just after committing is retried and inserts duplicates. To guard against this, rows are
    written to a staging table, validated by row count, then copied to the target table in one transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    @classmethod
    def from_session(
        cls,
        spark: SparkSession,
        url: str | None = None,
        options: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ) -> "Database":
        """Create a ``Database`` from ``url``, defaulting to the JDBC URL in the session config.

        If neither is set, a local session falls back to a temporary embedded Derby database.
        Other processes cannot access it, so this fallback is never used on a cluster.
        """
        if url := url or spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url, options or {}, connections)
        if not is_local(spark):
            raise ValueError(
                f"set {JDBC_URL_KEY} to a database that every executor can reach"
            )
        path = urlparse(new_scratch_path(spark, "database")).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}.log")
        return cls(spark, f"jdbc:derby:{path};create=true", options or {}, connections)

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite the tables in a single transaction, preserving their indexes and grants."""
        with ExitStack() as stack:
            insert_statements = [
                stack.enter_context(self._staged(table, df))
                for table, df in dfs_by_table.items()
            ]
            self._transact(
                *(f"DELETE FROM {table.name}" for table in dfs_by_table),
                *insert_statements,
            )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows atomically, filling missing columns with nulls."""
        with self._staged(table, df) as insert_statement:
            self._transact(insert_statement)

    def read(self, table: Table, partition_column: str | None = None) -> DataFrame:
        """Read the table with its declared schema, in parallel over ranges of ``partition_column`` if given."""
        reader = (
            self.spark.read.format("jdbc")
            .options(**self._options(table))
            .option("customSchema", table.schema)
        )
        if partition_column and (
            bounds := _get_column_bounds(reader.load(), partition_column)
        ):
            reader.options(
                partitionColumn=partition_column,
                lowerBound=bounds[0],
                upperBound=bounds[1],
            )
        return reader.load().select(*table.columns)

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Stage each row exactly once in a temporary table and yield the INSERT that copies them to ``table``."""
        staging_table = Table(
            f"{table.name}_{uuid4().hex[:12]}", table.schema, table.key
        )
        expected_count = df.count()
        for required_table in (table, staging_table):
            self._save(required_table, required_table.frame(self.spark))
        try:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._save(
                    staging_table,
                    table.conform(df).repartition(self.connections, *table.key),
                )
                if self._count(staging_table) == expected_count:
                    yield f"INSERT INTO {table.name} SELECT * FROM {staging_table.name}"
                    return
                self._transact(f"DELETE FROM {staging_table.name}")
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {table.name}"
            )
        finally:
            self._transact(f"DROP TABLE {staging_table.name}")

    def _save(self, table: Table, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options(table)).mode("append").save()

    def _count(self, table: Table) -> int:
        query_options = {
            "dbtable": f"(SELECT COUNT(*) AS staged_rows FROM {table.name}) counted"
        }
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(table) | query_options)
            .load()
            .first()[0]
        )

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _options(self, table: Table) -> dict[str, object]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table.name}


def _get_column_bounds(df: DataFrame, column: str) -> tuple | None:
    lower_bound, upper_bound = df.selectExpr(f"min({column})", f"max({column})").first()
    return None if lower_bound is None else (lower_bound, upper_bound)
