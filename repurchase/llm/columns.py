"""Helpers for adding DataFrame columns. In all operators, a new column replaces an existing one of the same name."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def other_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns declared in `output_ddl`, computed from `input_col` in Arrow batches.

    Each task calls `make_batch_fn` once and applies the returned function to batches of at most `batch_bytes`.
    Rows above that limit are passed individually. Only `input_col` is serialized to the Python worker.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in _split_batch(batch, batch_bytes):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(batch_fn(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # The Python worker is reused, and its next task may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    # Wrapping the UDF in a generator evaluates it once per row, however many filters and columns use its result.
    return df.select(
        *other_columns(df, schema.names), F.inline(F.array(compute(input_col)))
    )


def with_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which must be unique on `join_keys`. Unmatched rows get nulls."""
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    # Compute the keys before the join to avoid shuffling text that is only needed for its hash.
    join_key = F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    keyed_df = df.select(
        F.struct(*other_columns(df, value_cols)).alias("row"), join_key.alias("key")
    )
    keyed_lookup_df = lookup_df.select(
        F.struct(*value_cols).alias("added"), F.struct(*join_keys).alias("key")
    )
    return keyed_df.join(keyed_lookup_df, "key", "left").select("row.*", "added.*")


def _split_batch(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if batch.nbytes > max_bytes and len(batch) > 1:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch
