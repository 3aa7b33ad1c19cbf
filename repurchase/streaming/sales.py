"""Live sales views: hourly revenue and best-selling products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.times import (
    clock_seconds,
    hour_start,
    invoice_day,
    is_one_of_days,
)
from repurchase.ingest.messages import to_transactions
from repurchase.mart.cleanse import to_fingerprinted_lines, is_valid_sale
from repurchase.operators.ranking import top_k_per_group
from repurchase.streaming.repeats import (
    deduplicate_by_fingerprint,
    deduplicate_stream_lines,
)
from repurchase.streaming.views import LiveView


class HourlyRevenue(LiveView):
    """Valid line count and revenue by hour and country.

    Each hourly window is emitted on its first line and updated as more arrive. `wait` is the watermark delay: once
    the watermark passes a window, its state is evicted and late lines are dropped. With `wait=None` there is no
    watermark, so every line is counted and state is never evicted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait: str | None = "24 hours"
    ) -> None:
        super().__init__(spark, folder)
        self.wait = wait
        schema = "hour_start timestamp_ntz, country string, line_count bigint, revenue double"
        self.hours = self.table("hours", schema, "hour_start", "country")

    def changes(self, messages: DataFrame) -> DataFrame:
        # Watermarks require timestamps after 1970. Wall-clock seconds satisfy this and are time zone independent,
        # although Spark's progress reports show them 1,969 years ahead.
        event_time = F.timestamp_seconds(clock_seconds(F.col("invoice_date")))
        sales = (
            to_transactions(messages)
            .filter(is_valid_sale())
            .dropna(subset="invoice_date")
        )
        lines = to_fingerprinted_lines(sales, "invoice_date", "country", "total_amount")
        events = lines.withColumn("event_time", event_time)
        if self.wait:
            events = events.withWatermark("event_time", self.wait)
        return (
            deduplicate_by_fingerprint(events, "event_time")
            .groupBy(
                F.window("event_time", "1 hour"),
                hour_start(F.col("invoice_date")).alias("hour_start"),
                "country",
            )
            .agg(
                F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue")
            )
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.hours.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


class TopProducts(LiveView):
    """Best-selling products in each sliding window of `period_days` days.

    State is keyed by day and product rather than by window, so each line updates one total instead of seven.
    After each batch, the windows that contain a changed day are re-ranked.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period_days: int = 7, top_k: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self.period_days = period_days
        self.places = top_k
        self.days = self.table(
            "days",
            "day date, stock_code string, units bigint, revenue double",
            "day",
            "stock_code",
        )
        schema = "period_start date, stock_code string, sales_rank int, units bigint, revenue double"
        self.rankings = self.table("rankings", schema, "period_start", "sales_rank")

    def changes(self, messages: DataFrame) -> DataFrame:
        transactions = to_transactions(messages).dropna(
            subset=["invoice_date", "stock_code"]
        )
        return (
            deduplicate_stream_lines(
                transactions, "invoice_date", "stock_code", "quantity", "total_amount"
            )
            .groupBy(invoice_day().alias("day"), "stock_code")
            .agg(
                F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
            )
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.days.upsert(changes, batch_id)
        changed_days = (
            self.days.changed_in(batch_id)
            .select(F.unix_date("day"))
            .distinct()
            .collect()
        )
        period_starts = {
            day - offset
            for (day,) in changed_days
            for offset in range(self.period_days)
        }
        required_days = {
            start + offset
            for start in period_starts
            for offset in range(self.period_days)
        }
        totals = (
            self.days.read(batch_id)
            .filter(is_one_of_days("day", required_days))
            .withColumn(
                "period_start",
                F.explode(
                    F.sequence(F.date_sub("day", self.period_days - 1), F.col("day"))
                ),
            )
            .filter(is_one_of_days("period_start", period_starts))
            .groupBy("period_start", "stock_code")
            .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        )
        ranked = top_k_per_group(
            totals,
            ["period_start"],
            [F.desc("units"), "stock_code"],
            self.places,
            "sales_rank",
        )
        self.rankings.upsert(ranked, batch_id)

    def read(self) -> DataFrame:
        return self.rankings.read()
