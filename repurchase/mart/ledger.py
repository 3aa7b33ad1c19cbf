"""The activity ledger: clean lines aggregated to one row of additive measures per customer and day.

Every mart feature can be derived from the ledger, as of the latest or any earlier date. This includes distinct
counts, because each invoice or product is counted once, on the day it first appears. Undated lines are grouped
under a null day.

The ledger prevents data skew from high-volume customers such as wholesalers. Upstream, each shuffle is keyed by
line, invoice, product or day in addition to the customer and uses map-side aggregation; downstream, a customer
has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from repurchase import schemas
from repurchase.functions.rows import all_not_null
from repurchase.functions.times import invoice_day, is_weekend
from repurchase.mart.cleanse import get_sales_with_duplicates, select_clean_lines

LINE_MEASURES = ("lines", "amount", "hours")

# Distinct-count measures and their key columns. Keys containing a null are not counted.
DISTINCT_MEASURES = {
    "purchases": ("invoice_no", "invoice_date"),
    "invoices": ("invoice_no",),
    "items": ("stock_code",),
}
IDENTIFIERS = ("invoice_no", "invoice_date", "stock_code")

LEDGER_SCHEMA = schemas.make_schema(
    customer_id=LongType(),
    day=DateType(),
    lines=LongType(),
    amount=DoubleType(),
    hours=LongType(),
    **dict.fromkeys(DISTINCT_MEASURES, LongType()),
)

# Schema of the entries aggregated into the ledger. Distinct-count entries also carry their key columns.
ENTRY_SCHEMA = schemas.extend(
    LEDGER_SCHEMA, **{name: schemas.TRANSACTION[name].dataType for name in IDENTIFIERS}
)


def build_activity_ledger(transactions: DataFrame) -> DataFrame:
    """Build the ledger from the clean lines in `transactions`.

    Only the sums require deduplication. Distinct counts are computed directly from the source table, where the
    lines of an invoice are still colocated, so map-side aggregation reduces them before the shuffle.
    """
    line_entries = build_line_entries(
        select_clean_lines(transactions, "customer_id", "invoice_date", "total_amount")
    )
    return aggregate_daily(
        line_entries.unionByName(
            build_first_occurrence_entries(get_sales_with_duplicates(transactions)),
            allowMissingColumns=True,
        )
    )


def build_line_entries(lines: DataFrame) -> DataFrame:
    """Build one entry with the `LINE_MEASURES` for each clean line."""
    return lines.withColumns(_line_measures()).select(
        "customer_id", invoice_day().alias("day"), *LINE_MEASURES
    )


def build_first_occurrence_entries(lines: DataFrame) -> DataFrame:
    """Build an entry per customer and distinct purchase, invoice or product in one pass. Duplicates have no effect."""

    def build_indicator(key_columns: tuple[str, ...]) -> Column:
        # A grouping ID has one bit per grouping column, set when the grouping set excludes that column.
        excluded_bits = "".join(
            "0" if name in key_columns else "1" for name in IDENTIFIERS
        )
        return (
            (F.grouping_id() == int(excluded_bits, 2)) & all_not_null(*key_columns)
        ).cast("bigint")

    grouping_sets = [
        ["customer_id", *key_columns] for key_columns in DISTINCT_MEASURES.values()
    ]
    return (
        lines.withColumn("day", invoice_day())
        .groupingSets(grouping_sets, "customer_id", *IDENTIFIERS)
        .agg(
            F.min("day").alias("day"),
            *(
                build_indicator(key_columns).alias(name)
                for name, key_columns in DISTINCT_MEASURES.items()
            ),
        )
    )


def build_all_entries(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Build all entries from deduplicated lines in one aggregation, keeping the customer-level `extra_columns`."""

    def build_entry(**values: Column) -> Column:
        return F.struct(
            *(
                values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in ENTRY_SCHEMA.fields[2:]
            )
        )

    def build_distinct_entry(measure: str, key_columns: tuple[str, ...]) -> Column:
        counts = dict.fromkeys(DISTINCT_MEASURES, F.lit(0)) | {
            measure: all_not_null(*key_columns)
        }
        return build_entry(**counts, **{name: F.col(name) for name in key_columns})

    entries = F.array(
        build_entry(**_line_measures()),
        *(
            build_distinct_entry(*measure_spec)
            for measure_spec in DISTINCT_MEASURES.items()
        ),
    )
    return deduplicate_entries(
        lines.select(
            "customer_id", *extra_columns, invoice_day().alias("day"), F.inline(entries)
        ),
        *extra_columns,
    )


def deduplicate_entries(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Merge entries from separate batches of lines, counting each distinct purchase, invoice and product once."""
    line_entry_day = F.when(F.col("lines").isNotNull(), F.col("day")).alias(
        "day_of_sums"
    )
    return entries.groupBy(
        "customer_id", *extra_columns, line_entry_day, *IDENTIFIERS, *DISTINCT_MEASURES
    ).agg(
        F.min("day").alias("day"), *(F.sum(name).alias(name) for name in LINE_MEASURES)
    )


def aggregate_daily(entries: DataFrame) -> DataFrame:
    """Sum the measures present in `entries` by customer and day."""
    measures = [
        name for name in (*LINE_MEASURES, *DISTINCT_MEASURES) if name in entries.columns
    ]
    return entries.groupBy("customer_id", "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def compute_customer_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger into the per-customer totals used to compute features."""
    aggregates = {**additive_aggregates(), **_interval_aggregates()}
    return (
        _with_gaps(ledger)
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def compute_running_totals(ledger: DataFrame) -> DataFrame:
    """Compute each customer's running totals per purchase day and the `next_day` of purchase. Ignores undated lines."""
    cumulative_window = _customer_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    aggregates = {**additive_aggregates(), **_interval_aggregates()}
    return _with_gaps(ledger.filter(F.col("day").isNotNull())).select(
        "customer_id",
        *(
            expr.over(cumulative_window).alias(name)
            for name, expr in aggregates.items()
        ),
        F.row_number().over(_customer_day_window()).alias("purchase_days"),
        F.lead("day").over(_customer_day_window()).alias("next_day"),
    )


def additive_aggregates() -> dict[str, Column]:
    """Return the ledger aggregates that are order-independent and do not require one row per day."""
    return {
        "line_count": F.sum("lines"),
        "dated_lines": F.sum(F.when(F.col("day").isNotNull(), F.col("lines"))),
        "weekend_lines": F.sum(F.when(is_weekend(F.col("day")), F.col("lines"))),
        "hour_sum": F.sum("hours"),
        "monetary": F.sum("amount"),
        "frequency": F.sum("invoices"),
        "distinct_item_count": F.sum("items"),
        "dated_purchases": F.sum("purchases"),
        "first_day": F.min("day"),
        "last_day": F.max("day"),
    }


def _line_measures() -> dict[str, Column]:
    return {
        "lines": F.lit(1),
        "amount": F.col("total_amount"),
        "hours": F.hour("invoice_date"),
    }


def _interval_aggregates() -> dict[str, Column]:
    """Return the purchase interval aggregates. Same-day intervals are zero, so only gaps between days are needed."""
    last_interval = F.when(F.col("purchases") > 1, 0).otherwise(F.col("gap"))
    return {
        "squared_gaps": F.sum(F.col("gap").cast("bigint") * F.col("gap")),
        "last_purchase_interval": F.max_by(last_interval, "day"),
    }


def _customer_day_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("day")


def _with_gaps(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(
        "gap", F.datediff("day", F.lag("day").over(_customer_day_window()))
    )
