"""Column expressions that remain efficient on very large arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string rather than element by element. The optimizer constant-folds it."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )


def running_totals(array_col: Column, chunk_size: int = 256) -> Column:
    """Return the cumulative sums of a non-empty integer array, computed in chunks because appending copies an array."""

    def cumsum(values: Column, start: Column) -> Column:
        return F.aggregate(
            values,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(chunk_size))
        return F.transform(starts, lambda start: F.slice(values, start, chunk_size))

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_sums = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        starts = F.slice(cumsum(chunk_sums, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                starts,
                lambda chunk, start: F.slice(cumsum(chunk, start), 2, chunk_size),
            )
        )

    return bind(bind(array_col, split_into_chunks), accumulate_chunks)
