"""JDBC access to relational databases. Connection details and credentials come from the session's settings."""

import bisect
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from repurchase import schemas, storage
from repurchase.errors import OutputValidationError, SettingsError, UnreadableInputError
from repurchase.functions.rows import is_finite
from repurchase.session import is_local_mode
from repurchase.sources.tables import small_table

SETTINGS_PREFIX = "spark.repurchase.database."

_ROWS_PER_ROUND_TRIP = 10_000
_MAX_CONNECTIONS = 8
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database that accepts up to `connections` parallel readers or writers and uses ANSI identifier quoting."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = _MAX_CONNECTIONS

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured under `spark.repurchase.database.*`, or None if no URL is set."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        if not get_setting("url"):
            return None
        connections = int(get_setting("connections") or _MAX_CONNECTIONS)
        return cls(
            get_setting("url"),
            get_setting("user"),
            get_setting("password"),
            get_setting("jdbcClass"),
            connections,
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the driver JVM. It opens no port, so it only works in local mode."""
        if not is_local_mode(spark):
            raise SettingsError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
            )
        db_dir = urlparse(storage.create_scratch_dir(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{db_dir}/shop;create=true")

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, partitioned by an integer or timestamp column, with an extra partition for nulls.

        Integers are partitioned by modulo, and timestamps into ranges with similar row counts, so outliers
        cannot skew all other rows into one task.
        """
        column = f'"{split_by}"'
        num_partitions = self.connections
        with _wrap_read_errors(table):
            if isinstance(
                self._select(spark, table).schema[split_by].dataType, IntegralType
            ):
                predicates = [
                    f"ABS(MOD({column}, {num_partitions})) = {i}"
                    for i in range(num_partitions)
                ]
            else:
                predicates = _build_range_predicates(
                    column, self._time_cuts(spark, table, column)
                )
            return self._select(spark, table, [*predicates, f"{column} IS NULL"])

    def fetch(
        self, spark: SparkSession, table: str, schema: StructType, key: str, value: int
    ) -> DataFrame:
        """Look up one row's numeric columns by integer key in a single query. The result is empty if none matches."""
        with _wrap_read_errors(table), self._transaction(spark) as connection:
            statement = connection.prepareStatement(
                f'SELECT {_format_column_list(schema.names)} FROM {table} WHERE "{key}" = ?'
            )
            statement.setLong(1, value)
            result_set = statement.executeQuery()
            rows = (
                [tuple(result_set.getObject(i + 1) for i in range(len(schema)))]
                if result_set.next()
                else []
            )
        return small_table(spark, rows, schema)

    def columns(self, spark: SparkSession, table: str) -> list[str]:
        """Return a table's column names."""
        with _wrap_read_errors(table):
            return self._select(spark, table).columns

    def create(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        unique: Sequence[str] = (),
    ) -> None:
        """Create an empty table with a unique index on the `unique` columns, unless the table already exists."""
        if not self._has(spark, table):
            self._insert(small_table(spark, [], schema), table)
            if unique:
                self._execute(
                    spark,
                    f"CREATE UNIQUE INDEX key_{uuid.uuid4().hex} ON {table} ({_format_column_list(unique)})",
                )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if needed. A task that is retried after its commit inserts duplicates."""
        self._insert(df.repartition(self.connections), table)

    def append_missing(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Idempotently insert the rows whose `keys` are not yet in the table, in a single transaction."""
        columns = _format_column_list(df.columns)
        join_condition = " AND ".join(f'held."{key}" = staged."{key}"' for key in keys)
        with self._staged(df) as staging_table:
            anti_join = f"{staging_table} staged WHERE NOT EXISTS (SELECT 1 FROM {table} held WHERE {join_condition})"
            self._execute(
                df.sparkSession,
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {anti_join}",
            )

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows in a single transaction, so readers see the old rows until it commits.

        The table keeps its indexes and grants.
        """
        spark = df.sparkSession
        columns = _format_column_list(df.columns)
        with self._staged(df) as staging_table:
            self.create(spark, table, df.schema)
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self._execute(spark, f"DELETE FROM {table}", insert_sql)

    @contextmanager
    def work_table(self, spark: SparkSession, prefix: str) -> Iterator[str]:
        """Yield a unique name for a temporary table, and drop the table on exit if it was created."""
        table = f"{prefix}_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            if self._has(spark, table):
                self._execute(spark, f"DROP TABLE {table}")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a temporary staging table in parallel and yield the table's name.

        Losing an executor right after its commit duplicates its rows, so the row count is validated and the write
        is retried with a new table on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            with self.work_table(spark, "staged") as table:
                self.append(df, table)
                (actual_count,) = self._select(
                    spark, f"(SELECT COUNT(*) AS held FROM {table}) counted"
                ).first()
                if actual_count == expected_count:
                    yield table
                    return
        raise OutputValidationError(
            f"The database received {actual_count} rows instead of {expected_count}."
        )

    def _time_cuts(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Return SQL timestamp literals that split the table at day boundaries into ranges with similar row counts."""
        daily_sql = f"SELECT MIN({column}) AS opening, COUNT(*) AS held FROM {table} GROUP BY CAST({column} AS DATE)"
        days = sorted(
            day
            for day in self._select(spark, f"({daily_sql}) days").collect()
            if day[0] is not None
        )
        *row_offsets, total = accumulate(
            (row_count for _, row_count in days), initial=0
        )
        boundaries = {
            bisect.bisect_left(row_offsets, total * i / self.connections)
            for i in range(1, self.connections)
        }
        return [
            f"{{ts '{days[index][0].isoformat(' ')}'}}"
            for index in sorted(boundaries)
            if index < len(days)
        ]

    def _has(self, spark: SparkSession, table: str) -> bool:
        try:
            return bool(self.columns(spark, table))
        except UnreadableInputError:
            return False

    def _select(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._properties()
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url,
            table,
            "append",
            {"batchsize": str(_ROWS_PER_ROUND_TRIP), **self._properties()},
        )

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection for statements that Spark cannot issue. Uncommitted work is rolled back on exit."""
        if self.jdbc_class:
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.jdbc_class
            )
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, self.user, self.password
        )
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _properties(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        configured_options = {
            key: value for key, value in options.items() if value is not None
        }
        return {
            "fetchsize": str(_ROWS_PER_ROUND_TRIP),
            "preferTimestampNTZ": "true",
            **configured_options,
        }


def prepare_for_database(transactions: DataFrame, *keys: str) -> DataFrame:
    """Select `keys` and the transaction columns, nulling NaN and infinite prices, which many databases cannot store."""
    price = F.when(is_finite(F.col("unit_price")), F.col("unit_price"))
    return transactions.withColumn("unit_price", price).select(
        *keys, *schemas.TRANSACTION.names
    )


def append_transactions(
    transactions: DataFrame, database: Database, table: str
) -> None:
    """Append invoice lines to a database table."""
    database.append(prepare_for_database(transactions), table)


def read_transactions(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType = schemas.TRANSACTION,
) -> DataFrame:
    """Read invoice lines and cast them to `schema`, regardless of the table's numeric types.

    The result is materialized, so the database is read once and every later action sees the same snapshot.
    """
    raw_df = database.read(spark, table, split_by="invoice_date")
    typed_df = raw_df.select(
        *(F.col(column.name).cast(column.dataType) for column in schema)
    )
    return storage.materialize(typed_df, "transactions")


@contextmanager
def _wrap_read_errors(table: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(
            f"Cannot read the database table {table}."
        ) from error


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _build_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """Return non-overlapping range predicates that cover all non-null values."""
    if not boundaries:
        return [f"{column} IS NOT NULL"]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]}",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
