"""JDBC access to relational databases. Spark tasks transfer the rows; the driver only issues SQL statements."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from netloft.operators.validation import TargetColumn

DATABASE_URL_SETTING = "spark.netloft.database.url"

# The java.sql.Types codes for CHAR, VARCHAR, LONGVARCHAR, NCHAR and NVARCHAR.
_JDBC_TEXT_TYPES = (1, 12, -1, -15, -9)
_MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Writes use at most ``connections`` connections and batches of ``batch_size`` rows."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a small table over a single connection, passing ``options`` to Spark's JDBC source."""
        return self.spark.read.jdbc(
            self.url,
            _validate_table_name(table),
            properties={**self.properties, **options},
        )

    def read_in_ranges(
        self, table: str, partition_column: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        """Read a whole table in parallel range partitions. The bounds should cover most values but do not filter rows."""
        options = {
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }
        return self.read(table, partitionColumn=partition_column, **options)

    def query(self, statement: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=dict(self.properties)
        )

    def create(self, table: str, rows: DataFrame) -> None:
        """Create a table and load ``rows`` into it."""
        self._write(table, rows, "error")

    def append(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, "append")

    def create_empty(self, table: str, columns: Mapping[str, str]) -> None:
        """Create an empty table from a mapping of column names to SQL definitions."""
        definitions = ", ".join(
            f"{self.quoted(name)} {definition}" for name, definition in columns.items()
        )
        self.execute(f"CREATE TABLE {_validate_table_name(table)} ({definitions})")

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    jdbc_statement.executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def columns(self, table: str) -> list[TargetColumn]:
        """Return a table's columns with their nullability and size limits. Text column sizes are treated as bytes."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            metadata = jdbc_statement.executeQuery(
                f"SELECT * FROM {_validate_table_name(table)} WHERE 1 = 0"
            ).getMetaData()
            return [
                TargetColumn(
                    metadata.getColumnName(index),
                    nullable=metadata.isNullable(index) != 0,
                    max_bytes=(
                        metadata.getPrecision(index)
                        if metadata.getColumnType(index) in _JDBC_TEXT_TYPES
                        else None
                    ),
                )
                for index in range(1, metadata.getColumnCount() + 1)
            ]

    def quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def staged(self, rows: DataFrame, expected_count: int) -> Iterator[str]:
        """Load exactly ``expected_count`` rows into a staging table, yield its name and drop it on exit.

        A task retried after committing inserts duplicate rows. The row count check detects this and retries the load.
        """
        for _ in range(_MAX_STAGING_ATTEMPTS):
            table = f"staging_{uuid.uuid4().hex[:16]}"
            self.create(table, rows.limit(0))
            try:
                self.append(table, rows)
                if self._count(table) == expected_count:
                    yield table
                    return
            finally:
                self.execute(f"DROP TABLE {table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows in {_MAX_STAGING_ATTEMPTS} attempts"
        )

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        writer = rows.write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        )
        writer.jdbc(self.url, _validate_table_name(table), mode, dict(self.properties))

    def _count(self, table: str) -> int:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def get_scratch_database(spark: SparkSession) -> Database:
    """Return the empty database configured in ``spark.netloft.database.url``, or a new in-memory Derby database.

    The in-memory database works only in local mode, where tasks run in the driver's JVM.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    if url is None:
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Database(spark, url)


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table
