"""Streaming deduplication.

Unlike a batch `distinct`, Spark's streaming deduplication shuffles every duplicate of a row to the task that owns
its state. A producer resending one message, or the lines of one very large invoice, would overload that task. To
limit this skew, rows are deduplicated locally before the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from repurchase.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from repurchase.mart.cleanse import to_fingerprinted_lines, is_valid_sale
from repurchase.session import pickle_module_by_value

pickle_module_by_value(__name__)


def deduplicate_stream_lines(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the valid sales lines in a stream and return the given columns."""
    return deduplicate_by_fingerprint(
        to_fingerprinted_lines(transactions.filter(is_valid_sale()), *columns)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, keeping the first occurrence of each row."""
    return deduplicate_by_fingerprint(df.withColumns(fingerprint(df.columns)))


def deduplicate_by_fingerprint(df: DataFrame, *event_time_cols: str) -> DataFrame:
    """Keep the first row for each fingerprint.

    State takes 16 bytes per distinct row and is evicted only by a watermark on one of `event_time_cols`. Without
    a watermark, duplicates are detected no matter how late they arrive.
    """
    is_first = F.arrow_udf(_first_occurrence_mask, BooleanType()).asNondeterministic()
    return (
        df.filter(is_first(*FINGERPRINT_COLUMNS))
        .dropDuplicates([*FINGERPRINT_COLUMNS, *event_time_cols])
        .drop(*FINGERPRINT_COLUMNS)
    )


def _first_occurrence_mask(high: pa.Array, low: pa.Array) -> pa.Array:
    """Return a mask selecting one row per fingerprint within an Arrow batch of a few thousand rows."""
    fingerprints = np.stack([high.to_numpy(), low.to_numpy()])
    order = np.lexsort(fingerprints)
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = (
        fingerprints[:, order[1:]] != fingerprints[:, order[:-1]]
    ).any(axis=0)
    return pa.array(is_first)
