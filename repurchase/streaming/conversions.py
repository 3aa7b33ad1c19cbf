"""Conversion tracking: whether a customer made a purchase soon after a prediction request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase.functions.customers import customer_number
from repurchase.ingest.messages import to_transactions
from repurchase.mart.cleanse import get_sales_with_duplicates
from repurchase.operators.joins import as_of_join
from repurchase.streaming.runner import cached
from repurchase.streaming.views import LiveView, get_affected_rows

# A micro-batch covers a short time range, so narrow time buckets are needed to spread a hot customer key across tasks.
_SLOT_MINUTES = 10


class RequestConversions(LiveView):
    """A live view matching each prediction request to the customer's first purchase in the next `hours`, if any.

    A stream-stream join would pair every request of a customer with all their purchases in range, and would emit
    an unconverted request only after the watermark passes. This view unions both streams into one event log and
    recomputes the requests affected by each batch with an as-of join, so either side may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 72) -> None:
        super().__init__(spark, folder)
        self.hours = hours
        self.events = self.log(
            "events",
            "time timestamp_ntz, customer_id bigint, request_id bigint, invoice_no string",
            "time",
        )
        self.outcomes = self.table(
            "outcomes",
            "request_id bigint, customer_id bigint, requested_at timestamp_ntz,"
            " converted boolean, purchased_at timestamp_ntz, invoice_no string",
            "request_id",
        )

    def changes(self, requests: DataFrame, messages: DataFrame) -> DataFrame:
        request_events = requests.select(
            customer_number(F.col("customer_id")).alias("customer_id"),
            F.col("requested_at").alias("time"),
            "request_id",
        )
        purchases = get_sales_with_duplicates(to_transactions(messages)).select(
            "customer_id", F.col("invoice_date").alias("time"), "invoice_no"
        )
        return request_events.unionByName(purchases, allowMissingColumns=True).dropna(
            subset=["customer_id", "time"]
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        new_events = self.events.append(changes.distinct(), batch_id)
        conversion_window = F.make_dt_interval(hours=F.lit(self.hours))
        lookback_starts = new_events.select(
            "customer_id", (F.col("time") - conversion_window).alias("since")
        )
        with cached(
            get_affected_rows(lookback_starts, self.events.since, "time").distinct()
        ) as events:
            self.outcomes.upsert(
                _resolve_request_outcomes(events, conversion_window), batch_id
            )

    def read(self) -> DataFrame:
        return self.outcomes.read()


def _resolve_request_outcomes(
    events: DataFrame, conversion_window: Column
) -> DataFrame:
    """Return the conversion outcome of each request in `events`."""
    time = F.col("time")
    requests = events.dropna(subset="request_id").select(
        "request_id", "customer_id", time.alias("requested_at")
    )
    purchases = events.dropna(subset="invoice_no").select(
        "customer_id", time.alias("purchased_at"), "invoice_no"
    )
    matched = as_of_join(
        requests,
        purchases,
        ["customer_id"],
        "requested_at",
        "purchased_at",
        "forward",
        _SLOT_MINUTES,
    )
    is_converted = (
        F.col("purchased_at") <= F.col("requested_at") + conversion_window
    ).eqNullSafe(True)
    purchase_columns = {
        name: F.when(is_converted, F.col(name))
        for name in ("purchased_at", "invoice_no")
    }
    return matched.withColumns({"converted": is_converted, **purchase_columns})
