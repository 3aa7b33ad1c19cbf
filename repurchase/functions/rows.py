"""Generic column expressions for row fingerprints, predicates, rounding and row indexes."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

_SUM_TOLERANCE = 1e-13


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Hash the given columns into a fixed-size 128-bit fingerprint, split across the two `FINGERPRINT_COLUMNS`.

    The probability of any collision among a trillion distinct rows is about 1e-15. Spark's hash skips
    nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return {
        output_col: F.expr(f"xxhash64('{output_col}', {hash_args})")
        for output_col in FINGERPRINT_COLUMNS
    }


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def round_sum(total: Column, decimals: int, magnitude: Column | None = None) -> Column:
    """Round a sum half away from zero, with a tolerance so that summation order cannot change how ties round.

    If terms cancel out, the floating-point error scales with their `magnitude` rather than with the total.
    """
    epsilon = F.least(
        _SUM_TOLERANCE * F.abs(total if magnitude is None else magnitude),
        F.lit(0.001 / 10**decimals),
    )
    return F.round(total + F.signum(total) * epsilon, decimals)


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition: the low 33 bits of `monotonically_increasing_id`."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
