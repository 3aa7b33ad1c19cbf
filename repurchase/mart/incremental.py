"""Incremental mart updates that handle new, late-arriving and duplicate rows without a full rebuild."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from repurchase import schemas, storage
from repurchase.errors import UnreadableInputError
from repurchase.functions.rows import FINGERPRINT_COLUMNS
from repurchase.functions.times import month_partition
from repurchase.ingest.upkeep import find_missing_rows
from repurchase.mart import ledger
from repurchase.mart.cleanse import to_fingerprinted_lines, is_valid_sale
from repurchase.mart.features import (
    build_customer_profiles,
    get_reference_date,
    profiles_to_mart,
)
from repurchase.mart.slices import (
    SMALL_PAGE_OPTIONS,
    filter_by_slice_ranges,
    collect_slice_ids,
    with_slice,
)
from repurchase.operators.sizing import apply_per_customer, limit_task_size

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("customer_id", *ledger.IDENTIFIERS, "total_amount")
_LINE_SCHEMA = schemas.make_schema(
    **{name: schemas.CLEAN_LINE[name].dataType for name in _LINE_COLUMNS},
    **dict.fromkeys(FINGERPRINT_COLUMNS, LongType()),
)

# This sort order keeps similar entries adjacent, so files and downstream shuffles compress well.
_ENTRY_ORDER = ("customer_id", "items", "day", "invoice_no", "stock_code")

# Schema and partition columns of each table in a version, in write order.
_TABLES = {
    "lines": (_LINE_SCHEMA, {schemas.MONTH_PARTITION_COLUMN: StringType()}),
    "entries": (
        schemas.extend(ledger.ENTRY_SCHEMA, slice=IntegerType()),
        {"bucket": IntegerType()},
    ),
    "profiles": (schemas.PROFILE, {}),
}


@dataclass(frozen=True)
class IncrementalMart:
    """A versioned mart under `folder` that applies transaction increments and writes only the changes.

    Each increment with new data adds a version: its new lines by month, their ledger entries by customer slice,
    and the updated profiles of the affected customers. Writing the profiles commits the version, so an interrupted
    increment is safe to retry. Recency changes over time for every customer, so it is computed on read.
    """

    spark: SparkSession
    folder: str

    def start(self, transactions: DataFrame) -> bool:
        """Write the mart of `transactions` as version 0. Do nothing and return False if it is already initialized."""
        if self._complete_versions():
            return False
        with limit_task_size(self.spark):
            lines = self._save_lines(0, _get_fingerprinted_sales(transactions))
        self._complete(0, _build_profiles(self._save_entries(0, lines)))
        return True

    def apply(self, transactions: DataFrame) -> bool:
        """Apply an increment and return whether the mart changed. The increment is read twice.

        Deduplication checks only the months present in the increment. Features are recomputed only for customers
        with new lines, from the ledger entries in their slices. Other customers are not rewritten.
        """
        version = self.version() + 1
        new_lines = self._save_lines(
            version,
            find_missing_rows(
                _get_fingerprinted_sales(transactions), self._read("lines", version - 1)
            ),
        )
        if not (slice_ids := collect_slice_ids(new_lines)):
            log.info("The increment holds nothing new.")
            return False

        affected_customers = (
            self._save_entries(version, new_lines).select("customer_id").distinct()
        )
        candidate_entries = filter_by_slice_ranges(
            self._read("entries", version), slice_ids
        )
        self._complete(
            version, _build_merged_profiles(candidate_entries, affected_customers)
        )
        return True

    def version(self) -> int:
        """Return the latest committed version number."""
        if not (version_count := self._complete_versions()):
            raise UnreadableInputError(f"No mart has been started in {self.folder}.")
        return version_count - 1

    def current(self, since_version: int = 0) -> DataFrame:
        """Return the latest mart with `change_kind` since `since_version`: inserted, updated or aged (recency only)."""
        profile_versions = self._read("profiles", self.version()).dropna(
            subset="last_day"
        )
        change_kind = (
            F.when(F.min("version") > since_version, "inserted")
            .when(F.max("version") > since_version, "updated")
            .otherwise("aged")
        )
        latest_values = (
            F.max_by(name, "version").alias(name) for name in schemas.PROFILE.names[1:]
        )
        profiles = profile_versions.groupBy("customer_id").agg(
            *latest_values, change_kind.alias("change_kind")
        )
        return profiles_to_mart(
            profiles, get_reference_date(profile_versions, "last_day"), "change_kind"
        )

    def _complete_versions(self) -> int:
        return storage.count(self.spark, f"{self.folder}/profiles/version=*/_SUCCESS")

    def _save_lines(self, version: int, lines: DataFrame) -> DataFrame:
        """Write lines by month without a shuffle. Duplicates among them do not affect the detection of new rows."""
        lines_with_month = lines.withColumn(
            schemas.MONTH_PARTITION_COLUMN, month_partition()
        )
        return self._write(
            version, "lines", lines_with_month, ["invoice_date", "customer_id"]
        )

    def _save_entries(self, version: int, lines: DataFrame) -> DataFrame:
        entries = apply_per_customer(
            with_slice(lines).drop("bucket"),
            lambda df: _build_entries(df, "slice"),
            order="slice",
        )
        return self._write(
            version,
            "entries",
            with_slice(entries),
            ["slice", *_ENTRY_ORDER],
            **SMALL_PAGE_OPTIONS,
        )

    def _complete(self, version: int, profiles: DataFrame) -> None:
        profiles = profiles.select(*schemas.PROFILE.names)
        profiles.write.mode("overwrite").parquet(
            f"{self.folder}/profiles/version={version}"
        )
        log.info("Saved version %d of the mart in %s.", version, self.folder)

    def _write(
        self,
        version: int,
        table: str,
        rows: DataFrame,
        order: list[str],
        **options: str,
    ) -> DataFrame:
        partition_columns = list(_TABLES[table][1])
        path = f"{self.folder}/{table}/version={version}"
        clustered = rows.sortWithinPartitions(*partition_columns, *order)
        clustered.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=partition_columns, compression="zstd"
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def _read(self, table: str, max_version: int) -> DataFrame:
        data_schema, partition_columns = _TABLES[table]
        schema = schemas.extend(data_schema, version=IntegerType(), **partition_columns)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{table}")
            .filter(F.col("version") <= max_version)
        )


def build_marts_before_and_after(
    existing: DataFrame, increment: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the mart before and after applying `increment` to the existing transactions, reusing the ledger entries."""
    entries = apply_per_customer(
        _get_fingerprinted_sales(existing), _build_entries
    ).sortWithinPartitions(*_ENTRY_ORDER)
    entries = storage.materialize(entries, "entries")
    before = storage.materialize(_build_profiles(entries), "profiles")

    new_lines = storage.materialize(
        find_missing_rows(
            _get_fingerprinted_sales(increment), _get_fingerprinted_sales(existing)
        ),
        "new-lines",
    )
    affected_customers = new_lines.select("customer_id").distinct()
    new_entries = storage.materialize(
        apply_per_customer(new_lines, _build_entries).sortWithinPartitions(
            *_ENTRY_ORDER
        ),
        "entries",
    )
    changed_profiles = storage.materialize(
        _build_merged_profiles(entries.unionByName(new_entries), affected_customers),
        "profiles",
    )
    after = changed_profiles.unionByName(
        before.join(changed_profiles, "customer_id", "left_anti")
    )
    return profiles_to_mart(
        before, get_reference_date(before, "last_day")
    ), profiles_to_mart(after, get_reference_date(after, "last_day"))


def _get_fingerprinted_sales(transactions: DataFrame) -> DataFrame:
    return to_fingerprinted_lines(transactions.filter(is_valid_sale()), *_LINE_COLUMNS)


def _build_entries(lines: DataFrame, *keep: str) -> DataFrame:
    return ledger.build_all_entries(
        lines.select(*_LINE_SCHEMA.names, *keep).distinct(), *keep
    )


def _build_profiles(entries: DataFrame) -> DataFrame:
    return build_customer_profiles(ledger.aggregate_daily(entries))


def _build_merged_profiles(entries: DataFrame, customers: DataFrame) -> DataFrame:
    """Build profiles for `customers`, deduplicating entries that come from separate batches of lines."""
    return apply_per_customer(
        entries,
        lambda df: _build_profiles(ledger.deduplicate_entries(df)),
        among=customers,
    )
