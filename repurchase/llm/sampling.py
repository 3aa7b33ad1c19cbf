"""Bounded, deterministic sampling for fitting models and indexes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repurchase.errors import UnreadableInputError

MAX_STRATA = 1000


def bounded_sample(
    df: DataFrame, row_key: Column, limit: int, stratum: Column | None = None
) -> DataFrame:
    """Sample up to `limit` rows, split evenly across strata, but at least one per stratum. Null strata are excluded.

    Rows are selected by a hash of `row_key`, so the sample does not depend on partitioning, and duplicate rows count
    once. Rows are pre-filtered before the shuffle, so little more than the sample itself is shuffled.
    """
    stratum = F.lit(0) if stratum is None else stratum
    hash_fraction = F.pmod(F.xxhash64(row_key, F.lit("sample")), F.lit(2**52)) / 2**52
    strata = df.filter(stratum.isNotNull()).groupBy(stratum.alias("stratum"))
    sizes = strata.agg(F.approx_count_distinct(hash_fraction)).take(MAX_STRATA + 1)
    if len(sizes) > MAX_STRATA:
        raise UnreadableInputError(
            f"Cannot learn more than {MAX_STRATA} different labels."
        )
    if not sizes:
        return df.limit(0)
    stratum_limit = max(1, limit // len(sizes))
    rates = F.create_map(
        *(
            F.lit(item)
            for name, size in sizes
            for item in (name, (1.2 * stratum_limit + 20) / size)
        )
    )
    return (
        df.filter(hash_fraction < rates[stratum])
        .distinct()
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(stratum).orderBy(hash_fraction)),
        )
        .filter(F.col("_place") <= stratum_limit)
        .drop("_place")
    )


def collect_labelled(sample_df: DataFrame, limit_bytes: int) -> tuple[list[str], list]:
    """Collect (text, label) rows in a deterministic order, round-robin by label, up to `limit_bytes` of text.

    Any single text larger than 1/16 of `limit_bytes` is excluded.
    """
    rank_in_label = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"))
    )
    running_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("turn", "label")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    collected = (
        sample_df.filter(F.octet_length("text") <= limit_bytes // 16)
        .withColumn("turn", rank_in_label)
        .withColumn("filled", F.sum(F.octet_length("text")).over(running_window))
        .filter(F.col("filled") <= limit_bytes)
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )
    return collected["text"].to_pylist(), collected["label"].to_pylist()


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % num_folds == fold, F.lit(False))
