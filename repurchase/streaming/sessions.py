"""Sessionization of customer purchases by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repurchase.functions.times import seconds_between, time_slot
from repurchase.ingest.messages import to_transactions
from repurchase.operators.joins import lookup_join
from repurchase.streaming.repeats import deduplicate_stream_lines
from repurchase.streaming.runner import cached
from repurchase.streaming.views import LiveView, get_affected_rows


def sessionize(purchases: DataFrame, gap_minutes: int) -> DataFrame:
    """Group rows of (customer_id, invoice_date, invoice_no, line_count, revenue) into sessions.

    Purchases in the same `gap_minutes` time slot always belong to the same session. Only the slots are sorted, so
    each customer's window partition is bounded by the time range rather than by purchase volume.
    """
    gap_seconds = gap_minutes * 60
    slotted_purchases = purchases.withColumn(
        "slot", time_slot(F.col("invoice_date"), gap_minutes)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    idle_seconds = seconds_between(F.lag("last").over(customer_window), F.col("first"))
    slots = (
        slotted_purchases.groupBy("customer_id", "slot")
        .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
        .withColumn(
            "opening",
            F.when(
                idle_seconds.isNull() | (idle_seconds > gap_seconds), F.col("first")
            ),
        )
        .select(
            "customer_id",
            "slot",
            F.max("opening").over(customer_window).alias("session_start"),
        )
    )
    return (
        lookup_join(slotted_purchases, slots, ["customer_id", "slot"])
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("invoice_date").alias("session_end"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


class ShoppingSessions(LiveView):
    """Shopping sessions that remain correct with arbitrarily late data.

    Spark's session windows require a watermark and drop late rows. This view instead recomputes the sessions of
    each customer in a batch, starting from the earliest session that the batch can affect.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self.quiet_minutes = gap_minutes
        self.purchases = self.log(
            "purchases",
            "invoice_date timestamp_ntz, customer_id bigint, invoice_no string, line_count bigint, revenue double",
            "invoice_date",
        )
        self.sessions = self.table(
            "sessions",
            "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
            " invoices bigint, line_count bigint, revenue double",
            *("session_end", "customer_id"),
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        transactions = to_transactions(messages).dropna(subset="invoice_date")
        return deduplicate_stream_lines(
            transactions, "customer_id", "invoice_no", "invoice_date", "total_amount"
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        def read_sessions_since(min_time: Column) -> DataFrame:
            return self.sessions.read(batch_id - 1).filter(
                F.col("session_end") >= min_time
            )

        new_purchases = changes.groupBy(
            "invoice_date", "customer_id", "invoice_no"
        ).agg(F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue"))
        new_times = self.purchases.append(new_purchases, batch_id).select(
            "customer_id", F.col("invoice_date").alias("since")
        )
        session_gap = F.make_dt_interval(mins=F.lit(self.quiet_minutes))
        lookback_times = new_times.withColumn("since", F.col("since") - session_gap)
        with cached(
            get_affected_rows(lookback_times, read_sessions_since, "session_end")
        ) as stale_sessions:
            start_times = new_times.union(
                stale_sessions.select("customer_id", "session_start")
            )
            purchases = get_affected_rows(
                start_times, self.purchases.since, "invoice_date"
            )
            self.sessions.upsert(
                sessionize(purchases, self.quiet_minutes),
                batch_id,
                withdrawn=stale_sessions,
            )

    def read(self) -> DataFrame:
        return self.sessions.read()
