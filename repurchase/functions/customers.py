"""Customer ID parsing and deterministic, hash-based customer sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# Spreadsheet tools export integers as "310452.0" and missing values as "nan".
_CUSTOMER_ID_PATTERN = r"\A *[0-9]{1,18}(?:\.0)? *\z"


def is_valid_customer_id(text: Column) -> Column:
    """Check whether a string is a valid customer ID. Returns null for null input."""
    return text.rlike(_CUSTOMER_ID_PATTERN)


def parse_validated_customer_id(text: Column) -> Column:
    """Parse an already validated customer ID. Avoids casting through double to preserve all 18 digits."""
    return F.substring_index(text, ".", 1).try_cast("bigint")


def customer_number(text: Column) -> Column:
    """Parse a customer ID from a string, returning null if it is invalid."""
    return F.when(is_valid_customer_id(text), parse_validated_customer_id(text))


def hash_customer_id(customer_id: Column, salt: str, seed: int = SEED) -> Column:
    """Hash a customer ID to a uniform 64-bit value. Different salts give independent hashes.

    xxHash64 is a bijection on 64-bit inputs, so distinct customer IDs never collide.
    """
    return F.xxhash64(F.lit(salt), F.lit(seed), customer_id)


def in_customer_sample(
    num_buckets: int, customer_id: Column, salt: str, seed: int = SEED
) -> Column:
    """Check whether a customer falls in a deterministic 1-in-`num_buckets` sample."""
    return F.pmod(hash_customer_id(customer_id, salt, seed), F.lit(num_buckets)) == 0
