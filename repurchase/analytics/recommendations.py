"""Product recommendations using implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008).

Training time is linear in the number of purchases, regardless of basket size, and no product pairs are generated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.functions.customers import SEED
from repurchase.functions.times import invoice_day
from repurchase.mart.cleanse import get_sales_with_duplicates
from repurchase.mart.features import get_reference_date
from repurchase.mart.history import HORIZON_DAYS
from repurchase.operators.joins import lookup_join
from repurchase.operators.ranking import top_k_per_group, with_global_row_number
from repurchase.session import choose_partition_count, pickle_module_by_value
from repurchase.sources.tables import small_table
from repurchase.storage import materialize

pickle_module_by_value(__name__)

_RECOMMENDATION_KEYS = ["customer_id", "stock_code"]
_TILE_SIDE = 16_384
_MIN_CUSTOMERS_PER_TILE = 1024
_CUSTOMER_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-11
_MIN_PURCHASES_PER_BLOCK = 50_000
_MAX_PURCHASES_PER_BLOCK = 5_000_000

_Arrays = tuple[np.ndarray, ...]


@dataclass(frozen=True, eq=False)
class Tastes:
    """A fitted ALS model: customer and product indexes, purchases (`owned`) and (id, features) latent factors."""

    customers: DataFrame
    products: DataFrame
    owned: DataFrame
    customer_factors: DataFrame
    product_factors: DataFrame

    @classmethod
    def learn(cls, transactions: DataFrame, num_factors: int = 16) -> "Tastes":
        """Fit the model on all valid sales lines. Products are indexed in stock code order."""
        spark = transactions.sparkSession
        purchases = materialize(
            get_sales_with_duplicates(transactions.dropna(subset="stock_code"))
            .select(*_RECOMMENDATION_KEYS)
            .distinct(),
            "bought",
        )
        customers = with_global_row_number(
            purchases.select("customer_id").distinct(), ["customer_id"], "customer"
        )
        products = with_global_row_number(
            purchases.select("stock_code").distinct(), ["stock_code"], "product"
        )
        indexed = purchases.join(customers, "customer_id").join(products, "stock_code")
        interactions = materialize(indexed.select("customer", "product"), "owned")
        if not (num_purchases := interactions.count()):
            empty_factors = small_table(spark, [], "id int, features array<float>")
            return cls(customers, products, interactions, empty_factors, empty_factors)
        als = ALS(
            rank=num_factors,
            maxIter=6,
            regParam=1.0,
            implicitPrefs=True,
            alpha=5.0,
            userCol="customer",
            itemCol="product",
        )
        num_blocks = choose_partition_count(
            spark, num_purchases, _MIN_PURCHASES_PER_BLOCK, _MAX_PURCHASES_PER_BLOCK
        )
        model = (
            als.setSeed(SEED)
            .setNumBlocks(num_blocks)
            .fit(interactions.withColumn("rating", F.lit(1.0)))
        )
        factor_tables = (
            materialize(factors, "factors")
            for factors in (model.userFactors, model.itemFactors)
        )
        return cls(customers, products, interactions, *factor_tables)

    def offers(self, top_k: int = 10, tile_side: int = _TILE_SIDE) -> DataFrame:
        """Return each customer's `top_k` highest-scoring unpurchased products from the full catalogue.

        A score is bounded by the product of its two vector norms, so products are scanned by descending norm until none
        can reach the customer's k-th best score (Teflioudi, Gemulla and Mykytiuk, 2015). All customers are searched
        against the first `tile_side` products, and against later blocks only if the bound allows. The result matches
        brute-force scoring, as does the running time if all products have the same norm.
        """
        spark = self.owned.sparkSession
        order = [F.desc("score"), "product"]
        num_row_blocks = choose_partition_count(
            spark, self.customer_factors.count(), _MIN_CUSTOMERS_PER_TILE, tile_side
        )
        customers = _with_norms(self.customer_factors, "customer")
        products = _with_norms(self.product_factors, "product")
        products = with_global_row_number(
            products, [F.desc("length"), "product"], "place"
        )
        products = products.withColumn(
            "column", F.floor((F.col("place") - 1) / tile_side)
        )

        first_block = products.filter(F.col("column") == 0)
        initial_queries = customers.withColumns(
            {"column": F.lit(0), "floor": F.lit(-math.inf)}
        )
        purchases = self.owned.join(
            F.broadcast(first_block.select("product", "column")), "product"
        )
        scored = materialize(
            _score_tiles(
                initial_queries, first_block, purchases, num_row_blocks, top_k
            ),
            "offers",
        )

        kth_score = F.when(F.count("*") == top_k, F.min("score")).alias("floor")
        thresholds = customers.join(
            scored.groupBy("customer").agg(kth_score), "customer", "left"
        )
        remaining_products = products.filter(F.col("column") > 0)
        block_max_norms = remaining_products.groupBy("column").agg(
            F.max("length").alias("longest")
        )
        queries = thresholds.withColumn(
            "floor", F.coalesce("floor", F.lit(-math.inf))
        ).join(
            F.broadcast(block_max_norms),
            F.col("length") * F.col("longest") + _ROUNDING_TOLERANCE >= F.col("floor"),
        )
        if not (queries := materialize(queries, "visits")).isEmpty():
            purchases = lookup_join(
                self.owned, queries.select("customer").distinct(), ["customer"]
            )
            purchases = lookup_join(
                purchases, remaining_products.select("product", "column"), ["product"]
            )
            scored = scored.union(
                _score_tiles(
                    queries, remaining_products, purchases, num_row_blocks, top_k
                )
            )
        ranked = top_k_per_group(scored, ["customer"], order, top_k, "offer_rank")
        recommendations = ranked.join(self.customers, "customer").join(
            self.products, "product"
        )
        return recommendations.select(*_RECOMMENDATION_KEYS, "offer_rank", "score")


def backtest_recommendations(
    transactions: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Recommend from lines at least `holdout_days` old, and flag hits in the holdout period as `bought_later`."""
    lines = get_sales_with_duplicates(transactions.dropna(subset="stock_code"))
    age_days = F.datediff(get_reference_date(lines, invoice_day()), invoice_day())
    holdout = (
        lines.filter(age_days < holdout_days)
        .select(*_RECOMMENDATION_KEYS, F.lit(True).alias("bought_later"))
        .distinct()
    )
    recommendations = Tastes.learn(
        transactions.filter(age_days >= holdout_days)
    ).offers()
    return recommendations.join(holdout, _RECOMMENDATION_KEYS, "left").fillna(
        {"bought_later": False}
    )


def _with_norms(factors: DataFrame, id_col: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("features").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return factors.select(
        F.col("id").cast("long").alias(id_col),
        "features",
        F.sqrt(squared_norm).alias("length"),
    )


def _score_tiles(
    queries: DataFrame, products: DataFrame, purchases: DataFrame, rows: int, count: int
) -> DataFrame:
    """Return the top `count` products per (customer, product block) query, pruning by its score threshold (`floor`).

    A tile pairs one of `rows` customer blocks with a product block (`column`). Each purchase belongs to one tile, so
    even a wholesaler's purchases are spread across tiles. Products are replicated only to tiles that have queries.
    """
    row_block = (F.col("customer") % rows).alias("row")
    queries = queries.select(
        row_block, "column", "customer", "features", "length", "floor"
    )
    tiles = queries.select("row", "column").distinct()
    replicated_products = products.select(
        "column", "product", "features", "length"
    ).join(F.broadcast(tiles), "column")
    return (
        queries.unionByName(replicated_products, allowMissingColumns=True)
        .unionByName(
            purchases.select(row_block, "column", "customer", "product"),
            allowMissingColumns=True,
        )
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _score_tile(tile, count),
            "customer long, product long, score double",
        )
    )


def _score_tile(tile: pa.Table, count: int) -> pa.Table:
    """Score one tile. Rows hold customer factors (null product), product factors (null customer) or a purchase."""
    customers = tile.filter(pc.field("product").is_null())
    products = tile.filter(pc.field("customer").is_null()).sort_by(
        [("length", "descending")]
    )
    purchases = tile.filter(pc.field("features").is_null())
    indices = [
        pc.index_in(purchases[key], table[key])
        for key, table in (("customer", customers), ("product", products))
    ]
    buyer_idx, purchased_idx = (
        column.to_numpy()
        for column in pa.table(indices, ["who", "what"])
        .drop_null()
        .sort_by("who")
        .columns
    )
    catalogue = (
        products["product"].to_numpy(),
        _factors(products),
        products["length"].to_numpy(),
    )
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(customers) if count > 0 else 0, _CUSTOMER_BATCH_SIZE):
        purchase_slice = slice(
            *np.searchsorted(buyer_idx, [start, start + _CUSTOMER_BATCH_SIZE])
        )
        batch_purchases = (
            buyer_idx[purchase_slice] - start,
            purchased_idx[purchase_slice],
        )
        results.append(
            _search(
                customers.slice(start, _CUSTOMER_BATCH_SIZE),
                catalogue,
                batch_purchases,
                count,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["customer", "product", "score"],
    )


def _search(
    customers: pa.Table, catalogue: _Arrays, purchases: _Arrays, count: int
) -> _Arrays:
    """Scan a catalogue sorted by descending norm, stopping once no remaining product can enter the top `count`.

    `purchases` holds the pairs to exclude, as parallel arrays of indices into `customers` and `catalogue`.
    """
    (products, product_factors, product_norms), (buyer_idx, purchased_idx) = (
        catalogue,
        purchases,
    )
    customer_factors = _factors(customers)
    customer_norms = customers["length"].to_numpy()
    thresholds = customers["floor"].to_numpy()
    top_scores = np.full((len(customers), count), -np.inf)
    top_products = np.zeros((len(customers), count), np.int64)
    for start in range(0, len(products), _PRODUCT_BATCH_SIZE):
        thresholds = np.maximum(thresholds, top_scores[:, -1])
        is_active = (
            customer_norms * product_norms[start] + _ROUNDING_TOLERANCE >= thresholds
        )
        if not len(rows := np.flatnonzero(is_active)):
            break
        batch = slice(start, start + _PRODUCT_BATCH_SIZE)
        scores = customer_factors[rows] @ product_factors[batch].T
        in_batch = (
            (purchased_idx >= batch.start)
            & (purchased_idx < batch.stop)
            & is_active[buyer_idx]
        )
        scores[
            np.searchsorted(rows, buyer_idx[in_batch]), purchased_idx[in_batch] - start
        ] = -np.inf
        can_improve = scores.max(axis=1) + _ROUNDING_TOLERANCE >= thresholds[rows]
        rows = rows[can_improve]
        top_scores[rows], top_products[rows] = _merge_top_k(
            top_scores[rows], top_products[rows], scores[can_improve], products[batch]
        )
    is_valid = np.isfinite(top_scores)
    return (
        customers["customer"].to_numpy()[is_valid.nonzero()[0]],
        top_products[is_valid],
        top_scores[is_valid],
    )


def _merge_top_k(
    top_scores: np.ndarray,
    top_products: np.ndarray,
    scores: np.ndarray,
    products: np.ndarray,
) -> _Arrays:
    """Merge a batch of scored products into each row's running top k. Ties go to the smaller product id."""
    product_order = np.argsort(products)
    rows = np.arange(len(scores))
    k = top_scores.shape[1]
    # Round so that floating-point error in the matrix product does not break ties between equivalent products.
    scores = scores.take(product_order, axis=1).round(12)
    products = products[product_order]
    top_scores = np.tile(top_scores, 2)
    top_products = np.tile(top_products, 2)
    for position in range(k, 2 * k):
        best_idx = scores.argmax(axis=1)
        top_scores[:, position], top_products[:, position] = (
            scores[rows, best_idx],
            products[best_idx],
        )
        scores[rows, best_idx] = -np.inf
    order = np.lexsort((top_products, -top_scores))[:, :k]
    return np.take_along_axis(top_scores, order, 1), np.take_along_axis(
        top_products, order, 1
    )


def _factors(rows: pa.Table) -> np.ndarray:
    values = pc.list_flatten(rows["features"]).to_numpy().astype(float)
    return values.reshape(len(rows), len(values) // max(1, len(rows)))
