"""Partition sizing helpers that keep aggregation tasks bounded as a table grows.

Spark sizes partitions by compressed bytes. Invoice lines compress about 20x, so a high-cardinality aggregation
can use gigabytes of memory per task. These helpers derive the partition count from the row count instead.
"""

import math
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.session import choose_partition_count, session_settings

ROWS_PER_TASK_KEY = "spark.repurchase.rowsPerTask"

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000
_MAX_BYTES_PER_TASK = 16 * 2**20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to process `rows` rows so that each partition fits in memory."""
    return choose_partition_count(
        spark, rows, _MIN_ROWS_PER_TASK, _get_rows_per_task(spark)
    )


def deal(
    rows: DataFrame, keys: Sequence[str], size: int, in_order: bool = False
) -> DataFrame:
    """Repartition by `keys`, sized for up to `size` rows. Uses range partitioning if `in_order`, otherwise hash.

    Downstream aggregations that group by at least these keys need no further shuffle.
    """
    num_partitions = estimate_task_count(rows.sparkSession, size)
    return (
        rows.repartitionByRange(num_partitions, *keys)
        if in_order
        else rows.repartition(num_partitions, *keys)
    )


def apply_per_customer(
    rows: DataFrame,
    func: Callable[[DataFrame], DataFrame],
    among: DataFrame | None = None,
    order: str | None = None,
) -> DataFrame:
    """Apply `func` to all customers, or only those in `among`. Every step must group by the non-null `customer_id`.

    Regular customers are shuffled once for all steps: hash-partitioned by ID, or range-partitioned by `order`, a
    customer attribute that the steps also group by. Hot keys (customers with over half a task's rows) are processed
    separately and rely on each step's own finer-grained shuffle.
    """
    key = F.col("customer_id")
    row_count = F.col("count")
    is_hot = row_count > _get_rows_per_task(rows.sparkSession) // 2
    counts = rows.groupBy(key).count()
    regular_count, hot_keys = counts.agg(
        F.sum(F.when(~is_hot, row_count)), F.collect_list(F.when(is_hot, key))
    ).first()

    regular = deal(
        rows.filter(~key.isin(hot_keys)),
        [order or "customer_id"],
        regular_count or 0,
        in_order=bool(order),
    )
    skewed = rows.filter(key.isin(hot_keys))
    if among is not None:
        regular = regular.join(among, "customer_id")
        skewed = skewed.join(
            F.broadcast(among.filter(key.isin(hot_keys))), "customer_id"
        )
    return func(regular).unionByName(func(skewed)) if hot_keys else func(regular)


def limit_task_size(spark: SparkSession, rows: int = 0) -> AbstractContextManager[None]:
    """Return a context manager that limits partition sizes for scans and for shuffles of about `rows` rows.

    Unlike `deal`, it leaves query plans unchanged, so hot keys are still partially aggregated before each shuffle.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = spark.conf.get(initial_partitions_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings = {
        key: min(_parse_byte_size(spark.conf.get(key)), _MAX_BYTES_PER_TASK)
        for key in _PARTITION_SIZE_KEYS
    }
    settings[initial_partitions_key] = max(
        int(current_partitions), math.ceil(rows / _get_rows_per_task(spark))
    )
    return session_settings(spark, {key: str(value) for key, value in settings.items()})


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, None) or _MAX_ROWS_PER_TASK)


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
