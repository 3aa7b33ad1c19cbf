"""Live customer views: the customer mart, reactivation of overdue customers, and inactivity alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repurchase import schemas, storage
from repurchase.functions.customers import customer_number
from repurchase.functions.rows import FINGERPRINT_COLUMNS, all_not_null
from repurchase.functions.times import invoice_day, time_literal
from repurchase.ingest.messages import to_transactions
from repurchase.marketing.scoring import filter_overdue, score
from repurchase.mart.cleanse import (
    to_fingerprinted_lines,
    is_valid_sale,
    get_sales_with_duplicates,
)
from repurchase.mart.features import (
    build_customer_mart,
    get_reference_date,
    profiles_to_mart,
    with_features,
)
from repurchase.mart.ledger import DISTINCT_MEASURES, IDENTIFIERS, additive_aggregates
from repurchase.models.trees import TreeModel
from repurchase.streaming.repeats import deduplicate_stream_lines, deduplicate_stream
from repurchase.streaming.runner import cached
from repurchase.streaming.views import LiveView

_MOST_BROADCAST_CUSTOMERS = 2_000_000
_NUM_SALTS = 32


class StreamingMart(LiveView):
    """An incrementally updated customer mart whose cost per batch depends on the batch size, not the history.

    Each invoice line is exploded into four facts (line, purchase, invoice and product), which are deduplicated
    across batches. This makes every measure additive and reduces a customer's state to a few sums and their
    purchase days. Recency changes for all customers as the reference date advances, so it is computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.profiles = self.table("profiles", schemas.PROFILE, "customer_id")

    def changes(self, messages: DataFrame) -> DataFrame:
        entries = _to_ledger_entries(
            deduplicate_stream(
                _explode_facts(to_transactions(messages).filter(is_valid_sale()))
            )
        )
        purchase = F.struct(*DISTINCT_MEASURES["purchases"]).alias("purchase")
        is_purchase = F.col("purchases") == 1
        epoch_day = F.unix_date("day")
        totals = entries.groupBy("customer_id").agg(
            *(agg_expr.alias(name) for name, agg_expr in additive_aggregates().items()),
            F.sort_array(F.collect_set("day")).alias("days"),
            F.min(F.when(is_purchase, F.struct(-epoch_day, purchase)))[
                "purchase"
            ].alias("opens_last_day"),
            F.max(F.when(is_purchase, F.struct(epoch_day, purchase)))["purchase"].alias(
                "closes_last_day"
            ),
        )
        gaps = F.transform(
            "days", lambda day, i: F.datediff(day, F.get("days", i - 1)).cast("bigint")
        )
        last_interval = F.when(
            F.col("opens_last_day") != F.col("closes_last_day"), 0
        ).otherwise(F.try_element_at(gaps, F.lit(-1)))
        squared_gaps = F.aggregate(
            gaps,
            F.lit(0).cast("bigint"),
            lambda acc, gap: acc + F.zeroifnull(gap * gap),
        )
        return with_features(
            totals.withColumns(
                {
                    "squared_gaps": squared_gaps,
                    "last_purchase_interval": last_interval.cast("int"),
                }
            )
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        profiles = self.profiles.read()
        return profiles_to_mart(profiles, get_reference_date(profiles, "last_day"))


def _explode_facts(sales: DataFrame) -> DataFrame:
    """Explode each sale into four rows, one per fact `kind`, with only that kind's key columns populated."""
    lines = to_fingerprinted_lines(sales, "customer_id", *IDENTIFIERS, "total_amount")
    keys_by_kind = {
        "lines": ("invoice_date", "total_amount", *FINGERPRINT_COLUMNS),
        **DISTINCT_MEASURES,
    }

    def nullify_unless_key(name: str) -> Column:
        kinds = [kind for kind, keys in keys_by_kind.items() if name in keys]
        return F.when(F.col("kind").isin(*kinds), F.col(name)).alias(name)

    exploded_df = lines.withColumn("kind", F.explode(F.lit(list(keys_by_kind))))
    return exploded_df.select(
        "customer_id", "kind", *map(nullify_unless_key, lines.columns[1:])
    )


def _to_ledger_entries(facts: DataFrame) -> DataFrame:
    is_line = F.col("kind") == "lines"
    measure_flags = {
        kind: (F.col("kind") == kind) & all_not_null(*keys)
        for kind, keys in DISTINCT_MEASURES.items()
    }
    return facts.withColumns(
        {
            "day": invoice_day(),
            "amount": F.col("total_amount"),
            "hours": F.when(is_line, F.hour("invoice_date")),
            **{
                kind: flag.cast("int")
                for kind, flag in {"lines": is_line, **measure_flags}.items()
            },
        }
    )


class ReactivationTracker(LiveView):
    """A live view of overdue customers who have purchased since being scored. Call `watch` before the first run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._watchlist_path = f"{folder}/watchlist"
        schema = (
            "customer_id bigint, days_overdue double, comeback_at timestamp_ntz,"
            " invoice_no string, revenue_since double"
        )
        self.comebacks = self.table("comebacks", schema, "customer_id")

    def watch(self, transactions: DataFrame, model: TreeModel) -> None:
        """Save the watchlist of overdue customers and their scoring time. It then stays fixed, even across restarts."""
        if not storage.exists(self.spark, f"{self._watchlist_path}/_SUCCESS"):
            scored_at = (
                get_sales_with_duplicates(transactions)
                .agg(F.max("invoice_date"))
                .scalar()
            )
            overdue_customers = filter_overdue(
                score(build_customer_mart(transactions), model)
            )
            watchlist = overdue_customers.select(
                "customer_id", "days_overdue", scored_at.alias("scored_at")
            )
            watchlist.write.mode("overwrite").parquet(self._watchlist_path)

    def changes(self, messages: DataFrame) -> DataFrame:
        scored_at = self._watchlist().agg(F.max("scored_at").cast("string")).first()[0]
        is_new = (
            F.col("invoice_date") > time_literal(scored_at)
            if scored_at
            else F.col("invoice_date").isNotNull()
        )
        new_transactions = self._of_watched_customers(
            to_transactions(messages).filter(is_new)
        )
        return (
            deduplicate_stream_lines(
                new_transactions,
                "customer_id",
                "invoice_no",
                "invoice_date",
                "total_amount",
            )
            .groupBy("customer_id")
            .agg(
                F.min(
                    F.struct(F.col("invoice_date").alias("comeback_at"), "invoice_no")
                ).alias("first"),
                F.sum("total_amount").alias("revenue_since"),
            )
            .select("customer_id", "first.*", "revenue_since")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        # Materialize the batch first: a join may stop reading its input early, leaving the streaming state uncommitted.
        with cached(changes):
            changes.count()
            self.comebacks.upsert(
                changes.join(self._watchlist(), "customer_id"), batch_id
            )

    def read(self) -> DataFrame:
        return self.comebacks.read()

    def _of_watched_customers(self, transactions: DataFrame) -> DataFrame:
        """Filter transactions to watchlist customers, so only their lines enter the streaming state.

        A watchlist too large to broadcast is salted, because streaming queries have no skew join optimization.
        """
        watched_ids = self._watchlist().select(F.col("customer_id").alias("watched"))
        is_watched = customer_number(F.col("customer_id")) == F.col("watched")
        if watched_ids.count() <= _MOST_BROADCAST_CUSTOMERS:
            return transactions.join(F.broadcast(watched_ids), is_watched, "left_semi")
        salted_ids = watched_ids.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        salt = F.pmod(F.hash("invoice_no", "stock_code"), F.lit(_NUM_SALTS))
        return transactions.join(
            salted_ids, is_watched & (salt == F.col("salt")), "left_semi"
        )

    def _watchlist(self) -> DataFrame:
        schema = "customer_id bigint, days_overdue double, scored_at timestamp_ntz"
        return self.spark.read.schema(schema).parquet(self._watchlist_path)


class InactivityAlerts(LiveView):
    """A live view of inactive periods longer than `quiet_days` after a purchase day, as of the latest sale date.

    A customer's state is their set of purchase days. Each batch recomputes the alerts of its own customers. When
    the reference date advances, it also checks those who purchased within `quiet_days` of the previous date and
    raises alerts for any who have just crossed the threshold. An open alert's duration is computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, quiet_days: int = 30) -> None:
        super().__init__(spark, folder)
        self.quiet_days = quiet_days
        self.buyers = self.log(
            "buyers", "customer_id bigint, last_day date, days array<date>", "last_day"
        )
        schema = "customer_id bigint, last_purchase_day date, returned_day date"
        self.alerts = self.table("alerts", schema, "customer_id", "last_purchase_day")
        self.clock = self.table("clock", "day date", "day")

    def changes(self, messages: DataFrame) -> DataFrame:
        return (
            get_sales_with_duplicates(
                to_transactions(messages).dropna(subset="invoice_date")
            )
            .groupBy("customer_id")
            .agg(F.sort_array(F.collect_set(invoice_day())).alias("days"))
            .withColumn("last_day", F.array_max("days"))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        updates = self.buyers.append(changes, batch_id)
        previous_reference_date = get_reference_date(
            self.clock.read(batch_id - 1), "day"
        )
        reference_date = F.greatest(
            previous_reference_date, get_reference_date(updates, "last_day")
        )
        self.clock.upsert(
            self.spark.range(1, numPartitions=1).select(reference_date.alias("day")),
            batch_id,
        )
        gaps = updates.select(
            "customer_id",
            "days",
            F.posexplode("days").alias("place", "last_purchase_day"),
        ).select(
            "customer_id",
            "last_purchase_day",
            F.get("days", F.col("place") + 1).alias("returned_day"),
        )
        alert_candidates = (
            self.buyers.since(F.date_sub(previous_reference_date, self.quiet_days))
            .filter(reference_date > previous_reference_date)
            .groupBy("customer_id")
            .agg(F.max("last_day"), F.lit(None).cast("date"))
        )
        alerts = gaps.union(alert_candidates).filter(
            _inactive_days(reference_date) > self.quiet_days
        )
        self.alerts.upsert(
            alerts,
            batch_id,
            self.alerts.read(batch_id - 1).join(updates, "customer_id", "left_semi"),
        )

    def read(self) -> DataFrame:
        return self.alerts.read().withColumn(
            "silent_days", _inactive_days(get_reference_date(self.clock.read(), "day"))
        )


def _inactive_days(reference_date: Column) -> Column:
    return F.datediff(F.coalesce("returned_day", reference_date), "last_purchase_day")
