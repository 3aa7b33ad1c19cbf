"""Basket index and exact co-occurrence counts for product pairs.

Self-joining a basket's items is quadratic in its size, and a single invoice may list the whole catalogue. Four
optimizations avoid that cost while keeping the counts exact:

* Products that appear in exactly the same baskets are equivalent, and each group is represented by its lead, the
  product with the smallest code.
* Products in too few baskets to reach the minimum count are pruned first.
* The largest baskets are not fully expanded into pairs. Each is a bit in a per-product bitmask, so the number that
  two products share is the popcount of the AND of their masks. Such a basket only has to generate pairs that occur
  in no smaller one. By prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), those can reach a count of n only if
  both products are in n - 1 even larger baskets, so all other products are pruned from it.
* The remaining items are split into chunks of bounded size. Each pair of chunks feeds directly into a task's
  partial aggregation, so no task holds a whole basket and only counts are shuffled.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from repurchase.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from repurchase.mart.cleanse import get_sales_with_duplicates
from repurchase.operators.joins import lookup_join
from repurchase.operators.sizing import limit_task_size
from repurchase.session import choose_partition_count
from repurchase.sources.tables import small_table
from repurchase.storage import materialize

BASKET_KEYS = ["customer_id", "invoice_no"]
CHUNK_SIZE = 64

_MASK_BITS = 63
_MIN_TILES_PER_TASK = 100
_MAX_TILES_PER_TASK = 1000
# An id pair with its count takes about a quarter of the memory of an invoice line.
_PAIRS_PER_ROW = 4


@dataclass(frozen=True, eq=False)
class Baskets:
    """The distinct products of each (customer_id, invoice_no), materialized for reuse.

    `items` has one row per basket and product. `large` lists the multi-chunk baskets with their chunk count
    (`pieces`). `products` has each product's `id`, basket count (`baskets`), bitmask (`mask`) and `lead_code`,
    the smallest code in its equivalence group. `masked` maps each of the largest baskets to its `bit`.
    """

    items: DataFrame
    large: DataFrame
    masked: DataFrame
    products: DataFrame
    count: int
    piece_size: int

    @classmethod
    def of(cls, transactions: DataFrame, piece_size: int = CHUNK_SIZE) -> "Baskets":
        """Build the basket index from the valid sales lines of stored transactions."""
        with limit_task_size(transactions.sparkSession, transactions.count()):
            return cls._of_lines(
                get_sales_with_duplicates(transactions.dropna(subset="stock_code")),
                piece_size,
            )

    @classmethod
    def _of_lines(cls, lines: DataFrame, piece_size: int) -> "Baskets":
        items = materialize(
            lines.select(*BASKET_KEYS, "stock_code").distinct(), "basket-items"
        )
        num_chunks = F.col("pieces")
        observation = Observation()
        large = materialize(
            items.groupBy(*BASKET_KEYS)
            .agg(F.ceil(F.count("*") / piece_size).alias("pieces"))
            .observe(observation, F.count("*").alias("count"))
            .filter(num_chunks > 1),
            "large-baskets",
        )
        largest = (
            large.orderBy(num_chunks.desc(), *BASKET_KEYS)
            .select(*BASKET_KEYS)
            .take(_MASK_BITS)
        )
        basket_bits = small_table(
            lines.sparkSession,
            [(*basket, 1 << rank) for rank, basket in enumerate(largest)],
            "customer_id bigint, invoice_no string, bit bigint",
        )
        products = materialize(
            items.join(F.broadcast(basket_bits), BASKET_KEYS, "left")
            .groupBy("stock_code")
            .agg(
                F.count("*").alias("baskets"),
                F.zeroifnull(F.bit_or("bit")).alias("mask"),
                *(
                    F.bit_xor(hash_col).alias(name)
                    for name, hash_col in fingerprint(BASKET_KEYS).items()
                ),
            ),
            "products",
        )
        leads = products.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("stock_code").alias("lead_code")
        )
        products = lookup_join(products, leads, FINGERPRINT_COLUMNS).withColumn(
            "id", F.monotonically_increasing_id()
        )
        return cls(
            items,
            large,
            basket_bits,
            materialize(products, "products"),
            observation.get["count"],
            piece_size,
        )

    def pairs(self, min_shared: int) -> DataFrame:
        """Return (stock_code, partner_code, shared_baskets) once per pair sharing at least `min_shared` baskets."""
        members = self.products.filter(F.col("baskets") >= min_shared).select(
            "lead_code", "stock_code"
        )
        lead_pairs = self.lead_pairs(min_shared).union(self._twin_pairs(min_shared))
        lead_pairs = lead_pairs.withColumnsRenamed(
            {"stock_code": "lead_code", "partner_code": "partner_lead"}
        )
        pairs = lead_pairs.join(members, "lead_code").join(
            members.toDF("partner_lead", "partner_code"), "partner_lead"
        )
        is_canonical = (F.col("lead_code") != F.col("partner_lead")) | (
            F.col("stock_code") < F.col("partner_code")
        )
        return pairs.filter(is_canonical).select(
            "stock_code", "partner_code", "shared_baskets"
        )

    def lead_pairs(
        self, min_shared: int, min_size_ratio: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return one row per pair of lead products that share at least `min_shared` baskets.

        Columns: `stock_code` and `partner_code`, their `baskets` and `partner_baskets`, and `shared_baskets`. Pairs are
        pruned before counting if one product has fewer than `min_size_ratio` times the baskets of the other.
        """
        leads = self.products.filter(
            (F.col("baskets") >= min_shared)
            & (F.col("stock_code") == F.col("lead_code"))
        )
        products = leads.select("id", "stock_code", "baskets", "mask")
        partners = products.toDF(
            "partner_id", "partner_code", "partner_baskets", "partner_mask"
        )
        smaller_count = F.least("one.baskets", "other.baskets")
        larger_count = F.greatest("one.baskets", "other.baskets")
        meets_size_ratio = (
            smaller_count * min_size_ratio.denominator
            >= larger_count * min_size_ratio.numerator
        )
        spark = self.items.sparkSession
        with limit_task_size(spark, self.items.count()):
            chunks = self._pieces(products, min_shared)
        pair_counts = _count_pairs(chunks, meets_size_ratio)
        enriched = lookup_join(
            lookup_join(pair_counts, products, ["id"]), partners, ["partner_id"]
        )
        shared_count = F.col("unmasked") + F.bit_count(
            F.col("mask").bitwiseAND(F.col("partner_mask"))
        )
        pairs = enriched.select(
            "stock_code",
            "partner_code",
            "baskets",
            "partner_baskets",
            shared_count.alias("shared_baskets"),
        ).filter(F.col("shared_baskets") >= min_shared)
        with limit_task_size(spark, _estimate_pair_count(chunks) // _PAIRS_PER_ROW):
            return materialize(pairs, "pairs")

    def lead_partners(self, min_shared: int) -> DataFrame:
        """Return `lead_pairs` in both directions, plus self-pairs that represent a lead's equivalent products."""
        pairs = self.lead_pairs(min_shared)
        reversed_pair = F.struct(
            "partner_code", "stock_code", "partner_baskets", "baskets", "shared_baskets"
        )
        symmetric_pairs = pairs.select(
            F.inline(
                F.array(F.struct(*pairs.columns), reversed_pair.cast(pairs.schema))
            )
        )
        return symmetric_pairs.union(self._twin_pairs(min_shared))

    def _twin_pairs(self, min_shared: int) -> DataFrame:
        non_leads = self.products.filter(
            (F.col("baskets") >= min_shared)
            & (F.col("stock_code") != F.col("lead_code"))
        )
        return (
            non_leads.select("lead_code", "baskets")
            .distinct()
            .select(*["lead_code"] * 2, *["baskets"] * 3)
        )

    def _pieces(self, products: DataFrame, min_shared: int) -> DataFrame:
        """Split baskets into chunks (`piece`) of `members`. `counts` is false for baskets counted via the bitmask."""
        larger_basket_count = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
        members = (
            lookup_join(self.items, products, ["stock_code"])
            .join(F.broadcast(self.masked), BASKET_KEYS, "left")
            .filter(F.col("bit").isNull() | (larger_basket_count >= min_shared - 1))
        )
        max_chunks = max(1, math.ceil(products.count() / self.piece_size))
        chunks = (
            lookup_join(members, self.large, BASKET_KEYS, "left")
            .withColumn(
                "pieces", F.least(F.coalesce("pieces", F.lit(1)), F.lit(max_chunks))
            )
            .withColumns(
                {
                    "piece": F.pmod(F.xxhash64("id"), "pieces"),
                    "counts": F.col("bit").isNull(),
                }
            )
            .groupBy(*BASKET_KEYS, "pieces", "piece", "counts")
            .agg(F.collect_list(F.struct("id", "baskets")).alias("members"))
        )
        return materialize(chunks, "basket-pieces")


def _estimate_pair_count(chunks: DataFrame) -> int:
    """Estimate the total number of product pair occurrences across all baskets."""
    return int(
        chunks.agg(
            F.sum(F.col("pieces") * F.size("members") * F.size("members") / 2)
        ).first()[0]
        or 0
    )


def _count_pairs(chunks: DataFrame, pair_filter: Column) -> DataFrame:
    """Return each co-occurring id pair with its number of shared baskets outside the bitmask (`unmasked`)."""
    return (
        _pair_within_chunks(chunks)
        .union(_pair_across_chunks(chunks.filter(F.col("pieces") > 1)))
        .filter(pair_filter)
        .groupBy(
            F.least("one.id", "other.id").alias("id"),
            F.greatest("one.id", "other.id").alias("partner_id"),
        )
        .agg(F.count_if("counts").alias("unmasked"))
    )


def _pair_within_chunks(chunks: DataFrame) -> DataFrame:
    exploded = chunks.select(
        "counts", "members", F.posexplode("members").alias("place", "one")
    )
    return exploded.select(
        "counts", "one", F.explode(F.slice("members", 1, F.col("place"))).alias("other")
    )


def _pair_across_chunks(chunks: DataFrame) -> DataFrame:
    """Pair products from different chunks of a basket, distributing the chunk pairs (tiles) across tasks."""
    num_tiles = (chunks.agg(F.sum(F.col("pieces") - 1)).first()[0] or 0) // 2
    num_partitions = choose_partition_count(
        chunks.sparkSession, num_tiles, _MIN_TILES_PER_TASK, _MAX_TILES_PER_TASK
    )
    tile_keys = [*BASKET_KEYS, "low", "high"]
    return (
        chunks.repartition(num_partitions, *BASKET_KEYS, "piece")
        .withColumn("other_piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumns(
            {
                "low": F.least("piece", "other_piece"),
                "high": F.greatest("piece", "other_piece"),
            }
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys, "counts")
        .agg(F.collect_list("members").alias("sides"))
        .select("counts", "sides", F.explode(F.get("sides", 1)).alias("one"))
        .select("counts", "one", F.explode(F.get("sides", 0)).alias("other"))
    )
