"""Parquet table I/O with schema validation. Paths may be on any Hadoop file system, such as s3a://."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from repurchase import schemas, storage
from repurchase.errors import UnreadableInputError

_CURRENT_PARTITION = "edition=current"


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the Parquet files at `path`, or its current partition if any, using their stored schema."""
    try:
        data_path = (
            f"{path}/{_CURRENT_PARTITION}"
            if storage.count(spark, f"{path}/{_CURRENT_PARTITION}")
            else path
        )
        return spark.read.option("recursiveFileLookup", True).parquet(data_path)
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"No readable Parquet table at {path}.") from error


def require_columns(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the columns in `schema`, or raise an error listing those that are missing or have the wrong type."""
    dtypes = dict(df.dtypes)
    missing = [
        field.simpleString()
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if missing:
        raise UnreadableInputError(
            f"{label} lacks {', '.join(missing)}; it has {df.schema.simpleString()}."
        )
    return df.select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `schema` columns of a Parquet table. Fails fast on a mismatch, before the job writes anything."""
    return require_columns(open_table(spark, path), schema, path)


def read_month_partitioned_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_table`, but keep the month column for partition pruning if the whole table is partitioned by it."""
    df = read_table(spark, path, schema)
    if (
        not 0
        < storage.count(spark, f"{path}/{schemas.MONTH_PARTITION_COLUMN}=*")
        == storage.count(spark, f"{path}/[!_.]*")
    ):
        return df
    return spark.read.schema(
        schemas.extend(schema, **{schemas.MONTH_PARTITION_COLUMN: StringType()})
    ).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table that is in use and return its new contents. Read it with `open_table`.

    A plain overwrite deletes the old data first. This uses a dynamic overwrite of a single partition, which Spark
    stages and swaps in only when the job succeeds, so a failed job leaves the old rows intact.
    """
    spark, column, value = df.sparkSession, *_CURRENT_PARTITION.split("=")
    if df.isEmpty():
        return overwrite_table(
            small_table(spark, [], df.schema), f"{path}/{_CURRENT_PARTITION}"
        )
    writer = df.withColumn(column, F.lit(value)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=column)
    return spark.read.schema(df.schema).parquet(f"{path}/{_CURRENT_PARTITION}")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return its new contents."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the whole table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a model or its metrics. Uses Arrow so that reads need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class ShopCatalog:
    """A catalog of the shop's tables, each stored as `<name>.parquet` in one directory."""

    spark: SparkSession
    folder: str

    @property
    def model_path(self) -> str:
        """Path of the deployed purchase cycle model."""
        return self._path("cycle_model_trees")

    def transactions(self) -> DataFrame:
        """Read all raw invoice lines ingested so far."""
        return read_table(
            self.spark, self._path("retail_transactions"), schemas.TRANSACTION
        )

    def transactions_by_month(self) -> DataFrame:
        """Read all raw invoice lines, including the month column if the table is partitioned by month."""
        return read_month_partitioned_table(
            self.spark, self._path("retail_transactions"), schemas.TRANSACTION
        )

    def messages(self) -> DataFrame:
        """Read the archived topic messages."""
        return read_table(self.spark, self._path("retail_messages"), schemas.MESSAGE)

    def export_lines(self) -> DataFrame:
        """Read the archived CSV exports, one row per line of a file."""
        return read_table(self.spark, self._path("retail_export"), schemas.EXPORT_LINE)

    def requests(self) -> DataFrame:
        """Read the log of next-purchase prediction requests."""
        return read_table(
            self.spark, self._path("prediction_requests"), schemas.REQUEST
        )

    def grades(self) -> DataFrame:
        """Read the VIP labels assigned by staff."""
        return read_table(self.spark, self._path("customer_grades"), schemas.GRADE)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
