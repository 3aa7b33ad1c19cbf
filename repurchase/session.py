"""Spark session setup and partition sizing. Library functions use the session of their input DataFrame."""

import math
import re
import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each overridden setting: its original value (keyed by None), followed by the value of each active override.
_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    app_name: str = "repurchase",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a session. Set memory, connector packages and storage credentials in `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore them on exit, even if overrides overlap across threads."""
    token = object()
    try:
        with _OVERRIDES_LOCK:
            for key, value in settings.items():
                _OVERRIDES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values = _OVERRIDES.get((spark, key), {})
    if values.pop(token, None) is None:
        return
    *earlier_values, latest_value = values.values()
    if not earlier_values:
        del _OVERRIDES[spark, key]
    if latest_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count that uses the available cores, with `min_rows` to `max_rows` rows per partition."""
    usable_cores = min(spark.sparkContext.defaultParallelism, row_count // min_rows)
    return max(1, usable_cores, math.ceil(row_count / max_rows))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Larger scans are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df
