"""Point-in-time mart snapshots. All snapshots derive from one ledger, so the lines are read only once."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.mart.features import (
    build_customer_profiles,
    get_reference_date,
    profiles_to_mart,
    with_features,
)
from repurchase.mart.ledger import build_activity_ledger, compute_running_totals
from repurchase.sources.tables import overwrite_partitions
from repurchase.storage import materialize

HORIZON_DAYS = 90


@dataclass(frozen=True, eq=False)
class History:
    """A materialized activity ledger and its latest date."""

    ledger: DataFrame
    last_day: Column

    @classmethod
    def of(cls, transactions: DataFrame) -> "History":
        """Cleanse the transactions and materialize their ledger."""
        ledger = materialize(build_activity_ledger(transactions), "ledger")
        return cls(ledger, get_reference_date(ledger, "day"))

    def mart(self) -> DataFrame:
        """Build the mart as of `last_day`, including undated lines."""
        return profiles_to_mart(build_customer_profiles(self.ledger), self.last_day)

    def past_mart(self, days_ago: int, *extra_columns: str) -> DataFrame:
        """Build the mart from lines at least `days_ago` days before `last_day`. `mart_day` is its reference date."""
        ledger = self.ledger.filter(self._age() >= days_ago)
        profiles = build_customer_profiles(ledger).withColumn(
            "mart_day", get_reference_date(ledger, "day")
        )
        return profiles_to_mart(profiles, F.col("mart_day"), "mart_day", *extra_columns)

    def hindsight(
        self, days_ago: int, *extra_columns: str, horizon: int = HORIZON_DAYS
    ) -> DataFrame:
        """Label a past mart with outcomes over the next `horizon` days: `returned_day`, if any, and `later_spend`."""
        outcomes = (
            self.ledger.filter(self._age().between(days_ago - horizon, days_ago - 1))
            .groupBy("customer_id")
            .agg(
                F.min("day").alias("returned_day"), F.sum("amount").alias("later_spend")
            )
        )
        return (
            self.past_mart(days_ago, *extra_columns)
            .join(outcomes, "customer_id", "left")
            .fillna({"later_spend": 0.0})
        )

    def monthly_snapshots(self, months: Collection[date] | None = None) -> DataFrame:
        """Build a month-end snapshot for each month with a sale, optionally limited to `months` (month start dates).

        Running totals give a customer's state after each purchase day. That state is valid until the next purchase
        and is exploded to the month ends in between, so cost scales with output size rather than months times lines.
        """
        month_ends = self.ledger.groupBy(F.trunc("day", "month").alias("month")).agg(
            F.max("day").alias("end")
        )
        if months is not None:
            month_ends = month_ends.filter(F.col("month").isin(*months))
        snapshot_dates = [
            end
            for (end,) in month_ends.dropna()
            .select(F.col("end").cast("string"))
            .collect()
        ]

        def is_valid_on(day: Column) -> Column:
            return (F.col("last_day") <= day) & (
                F.col("next_day").isNull() | (day < F.col("next_day"))
            )

        is_last_in_month = ~F.trunc("last_day", "month").eqNullSafe(
            F.trunc("next_day", "month")
        )
        states = (
            with_features(compute_running_totals(self.ledger).filter(is_last_in_month))
            .withColumn(
                "month_end",
                F.explode(
                    F.filter(F.lit(snapshot_dates).cast("array<date>"), is_valid_on)
                ),
            )
            .withColumn("snapshot_month", F.trunc("month_end", "month"))
        )
        return profiles_to_mart(states, F.col("month_end"), "snapshot_month").select(
            "snapshot_month", *schemas.MART.names
        )

    def _age(self) -> Column:
        return F.datediff(self.last_day, "day")


def backfill_snapshots(
    transactions: DataFrame, destination: str, months: Collection[date] | None = None
) -> DataFrame:
    """Write one partition per snapshot month, overwriting only the requested months, and return all saved snapshots."""
    snapshots = History.of(transactions).monthly_snapshots(months)
    return overwrite_partitions(
        snapshots.hint("rebalance", "snapshot_month"), destination, "snapshot_month"
    )
