"""Resolve command-line location arguments to topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.errors import SettingsError
from repurchase.mart.store import read_mart
from repurchase.sources.database import SETTINGS_PREFIX, Database, read_transactions
from repurchase.sources.tables import read_table, require_columns
from repurchase.sources.topic import FolderTopic, KafkaTopic, Topic
from repurchase.streaming.sinks import AppendTable, DatabaseTransactions, Sink

HELP = f"""\
A TOPIC is a folder or kafka://HOST:PORT[,HOST:PORT]/NAME. Settings named
spark.repurchase.kafka.* reach the Kafka client as kafka.*.
TRANSACTIONS and a MART are Parquet paths, or db:TABLE for a table of the
database under {SETTINGS_PREFIX}url, .user and .password."""

_KAFKA, _DATABASE = "kafka://", "db:"
_CONF_PREFIX = "spark.repurchase."


class Destination(str):
    """An output directory that a command overwrites."""


class Name(str):
    """An argument that selects what to run and is not treated as a location."""


def open_topic(
    spark: SparkSession, location: str, group_id: str | None = None
) -> Topic:
    """Return a Kafka or directory-backed topic. Kafka uses `group_id` unless the Spark config overrides it."""
    if not location.startswith(_KAFKA):
        return FolderTopic(location)
    bootstrap_servers, _, topic_name = location.removeprefix(_KAFKA).partition("/")
    if not bootstrap_servers or not topic_name:
        raise SettingsError(f"{location} is not of the form {_KAFKA}HOST:PORT/NAME.")
    client_options = {"kafka.group.id": group_id} if group_id else {}
    client_options |= {
        key.removeprefix(_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(f"{_CONF_PREFIX}kafka.")
    }
    return KafkaTopic(bootstrap_servers, topic_name, client_options=client_options)


def open_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Read the transactions from Parquet or the database."""
    if location.startswith(_DATABASE):
        return read_transactions(
            spark, _database(spark), location.removeprefix(_DATABASE)
        )
    return read_table(spark, location, schemas.TRANSACTION)


def transaction_sink(spark: SparkSession, location: str) -> Sink:
    """Return the Parquet or database sink that ingestion appends to."""
    if location.startswith(_DATABASE):
        return DatabaseTransactions(_database(spark), location.removeprefix(_DATABASE))
    return AppendTable(location, schemas.TRANSACTION)


def open_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read the mart from Parquet or the database serving table."""
    if location.startswith(_DATABASE):
        table = _database(spark).read(
            spark, location.removeprefix(_DATABASE), split_by="customer_id"
        )
        return require_columns(table, schemas.MART, location)
    return read_mart(spark, location)


def open_customer(spark: SparkSession, location: str, customer_id: int) -> DataFrame:
    """Look up a customer's row in the mart, if present. A database source is queried exactly once."""
    if location.startswith(_DATABASE):
        return _database(spark).fetch(
            spark,
            location.removeprefix(_DATABASE),
            schemas.MART,
            "customer_id",
            customer_id,
        )
    return read_mart(spark, location).filter(F.col("customer_id") == customer_id)


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SettingsError(f"Set {SETTINGS_PREFIX}url to use a database table.")
    return database
