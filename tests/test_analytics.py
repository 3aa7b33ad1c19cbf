"""Tests that compare basket counts, recommendations and approximate customer counts with brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from repurchase.analytics import affinity, queries, recommendations
from repurchase.analytics.baskets import Baskets
from repurchase.analytics.recommendations import Tastes
from repurchase.mart.sql import DATED_LINES
from tests.shops import EDGE_CASE_LINES
from tests.support import (
    assert_same_rows,
    as_pandas,
    make_line,
    collect_rows,
    run_sql,
    transactions,
)


def make_basket_lines(baskets: list[list[str]], num_customers: int = 7) -> list[tuple]:
    rows = [
        make_line(str(n % num_customers), str(n), code=code)
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    return [
        *rows,
        *rows[:9],
        make_line("0", "0", code=None),
        *(row for row in EDGE_CASE_LINES if row[0] in ("130", "140", "C1")),
    ]


def random_baskets(sizes: list[int], products: int) -> list[list[str]]:
    rng = Random(4)
    return [
        sorted(f"P{index}" for index in rng.sample(range(products), size))
        for size in sizes
    ]


def count_itemsets(baskets: list[list[str]], size: int) -> Counter:
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize(
    ("sizes", "min_shared"),
    [
        ([1, 2, 3, 4] * 30 + [6, 9, 15] * 30 + [60], 3),
        ([60, 50, 40, 30, 2, 2], 3),
        ([60, 9, 2], 1),
    ],
    ids=[
        "more large baskets than bits",
        "pairs that meet only in large baskets",
        "every pair",
    ],
)
def test_pair_counts_are_exact(spark, sizes, min_shared):
    baskets = random_baskets(sizes, products=60)
    pairs = Baskets.of(
        transactions(spark, make_basket_lines(baskets)), piece_size=4
    ).pairs(min_shared)
    pair_counts = [(*sorted(row[:2]), row[-1]) for row in collect_rows(pairs)]
    assert_same_rows(
        pair_counts,
        [
            (*pair, n)
            for pair, n in count_itemsets(baskets, 2).items()
            if n >= min_shared
        ],
    )


def test_full_catalogue_invoice_avoids_pair_explosion(spark):
    baskets = [
        [f"P{index}" for index in range(30_000)],
        ["P1", "P2"],
        ["P1", "P2", "P3"],
    ]
    copurchases = affinity.find_top_copurchases(
        Baskets.of(transactions(spark, make_basket_lines(baskets)))
    )
    assert_same_rows(
        copurchases, [("P1", "P2", 1, 3, 1.0, 1.0), ("P2", "P1", 1, 3, 1.0, 1.0)]
    )


def test_identical_large_invoices_avoid_pair_explosion(spark):
    codes = [f"P{index:05}" for index in range(10_000)]
    transactions_df = transactions(spark, make_basket_lines([codes] * 3 + [["other"]]))
    baskets = Baskets.of(transactions_df)
    assert baskets.lead_pairs(3).isEmpty()
    expected = [
        (code, partner)
        for code in codes
        for partner in [candidate for candidate in codes[:6] if candidate != code][:5]
    ]
    assert (
        sorted(
            collect_rows(
                affinity.find_top_copurchases(baskets).select(
                    "stock_code", "partner_code"
                )
            )
        )
        == expected
    )
    assert_same_rows(
        affinity.cluster_product_families(baskets).drop("stock_code").distinct(),
        [(codes[0], 10_000), ("other", 1)],
    )
    assert Counter(as_pandas(Tastes.learn(transactions_df).offers()).customer_id) == {
        0: 1,
        1: 1,
        2: 1,
        3: 10,
    }


def test_pair_counts_and_ranks_when_some_products_always_cooccur(spark):
    cooccurring_codes = {"P1": ["A", "P1a", "Z"], "P2": ["B"], "P3": list("CDEFGHI")}
    baskets = random_baskets([2, 3, 4] * 15, products=9)
    baskets = [
        sorted(
            item for code in basket for item in [code, *cooccurring_codes.get(code, [])]
        )
        for basket in baskets
    ]
    expected_pairs = [
        (*pair, pair_count)
        for pair, pair_count in count_itemsets(baskets, 2).items()
        if pair_count >= 3
    ]
    indexed_baskets = Baskets.of(transactions(spark, make_basket_lines(baskets)))
    assert_same_rows(
        [(*sorted(row[:2]), row[2]) for row in collect_rows(indexed_baskets.pairs(3))],
        expected_pairs,
    )
    partners = defaultdict(list)
    for left, right, pair_count in expected_pairs:
        partners[left].append((-pair_count, right))
        partners[right].append((-pair_count, left))
    expected_ranks = [
        (code, partner, rank)
        for code in partners
        for rank, (_, partner) in enumerate(sorted(partners[code])[:5], 1)
    ]
    assert_same_rows(
        affinity.find_top_copurchases(indexed_baskets).select(
            "stock_code", "partner_code", "partner_rank"
        ),
        expected_ranks,
    )


def test_finds_all_frequent_itemsets(spark):
    baskets = random_baskets([1, 3, 5, 8] * 15 + [14] * 2, products=14)
    itemsets = affinity.find_frequent_itemsets(
        Baskets.of(transactions(spark, make_basket_lines(baskets)), piece_size=6)
    )
    counts = [
        item for size in (2, 3, 4) for item in count_itemsets(baskets, size).items()
    ]
    assert_same_rows(
        itemsets,
        [
            (list(codes), len(codes), n, n / len(baskets))
            for codes, n in counts
            if n >= 5
        ],
    )


def test_recommendations_match_brute_force_top_k(spark):
    baskets = random_baskets([1, 2, 3, 5] * 40 + [38], products=40)
    num_customers = 50
    purchased = defaultdict(set)
    for index, basket in enumerate(baskets):
        purchased[index % num_customers].update(basket)
    model = Tastes.learn(transactions(spark, make_basket_lines(baskets, num_customers)))
    factor_tables = model.customer_factors, model.product_factors
    factors = [
        [vector for _, vector in sorted(collect_rows(table))] for table in factor_tables
    ]
    product_factors = dict(zip(sorted(set().union(*baskets)), factors[1], strict=True))

    offers = as_pandas(model.offers(4, tile_side=16)).sort_values("offer_rank")
    for customer, codes in purchased.items():
        scores = {
            code: np.dot(factors[0][customer], product_factors[code])
            for code in set(product_factors) - codes
        }
        customer_offers = offers[offers.customer_id == customer]
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:4])
        assert (
            list(customer_offers.score) == top_scores
            and [scores[code] for code in customer_offers.stock_code] == top_scores
        )


def test_tile_scoring_prunes_products_and_breaks_ties_by_lowest_index(monkeypatch):
    rng = np.random.default_rng(3)
    scored_pair_counts = []
    customer_factors = np.vstack([rng.integers(1, 4, (300, 3)), np.zeros(3)])
    product_factors = (
        rng.integers(0, 4, (5000, 3))
        * np.where(np.arange(5000) % 20, 1 / 64, 1)[:, None]
    )
    purchased = [
        (customer, int(product))
        for customer in range(301)
        for product in 20 * rng.integers(0, 250, 30)
    ]

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            scored_pair_counts.append(len(self) * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    def make_factor_table(id_column: str, vectors: np.ndarray) -> pa.Table:
        columns = [
            range(len(vectors)),
            list(vectors),
            np.linalg.norm(vectors, axis=1),
            [-np.inf] * len(vectors),
        ]
        return pa.table(columns, [id_column, "features", "length", "floor"])

    tables = [
        make_factor_table("customer", customer_factors),
        make_factor_table("product", product_factors),
        pa.table(list(zip(*purchased)), ["customer", "product"]),
    ]
    original_factors = recommendations._factors
    monkeypatch.setattr(
        recommendations, "_factors", lambda rows: original_factors(rows).view(MatmulSpy)
    )
    offers = recommendations._score_tile(
        pa.concat_tables(tables, promote_options="default"), 10
    )

    scores = customer_factors @ product_factors.T
    scores[tuple(zip(*purchased))] = -np.inf
    top_products = np.argsort(-scores, kind="stable")[:, :10].tolist()
    assert_same_rows(
        offers,
        [
            (customer, product, float(scores[customer, product]))
            for customer in range(301)
            for product in top_products[customer]
        ],
    )
    assert 0 < sum(scored_pair_counts) < scores.size / 10


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    purchases_sql = f"SELECT DISTINCT customer_id, stock_code, age >= 90 FROM ({DATED_LINES}) WHERE stock_code IS NOT NULL"
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, code, is_history in collect_rows(run_sql(purchases_sql, large_shop)):
        (history if is_history else holdout)[customer].add(code)
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    def count_baseline_hits(customer: int) -> int:
        candidates = [
            code
            for code in popular_codes[: len(history[customer]) + 10]
            if code not in history[customer]
        ]
        return len(holdout[customer].intersection(candidates[:10]))

    offers = collect_rows(
        queries.recommend_products(spark, large_shop).select(
            "customer_id", "stock_code", "bought_later"
        )
    )
    assert Counter(customer for customer, _, _ in offers) == dict.fromkeys(history, 10)
    assert all(
        code not in history[customer] and hit == (code in holdout[customer])
        for customer, code, hit in offers
    )
    assert sum(hit for _, _, hit in offers) > sum(map(count_baseline_hits, history))


def test_approx_active_customer_counts_are_within_tolerance(spark, large_shop):
    daily_buyers_sql = (
        f"SELECT day, list(DISTINCT customer_id) FROM ({DATED_LINES}) GROUP BY 1"
    )
    buyers_by_day = dict(collect_rows(run_sql(daily_buyers_sql, large_shop)))
    estimates = collect_rows(queries.approx_active_customers(spark, large_shop))
    assert sorted(row[:2] for row in estimates) == [
        (day, window_days)
        for day in sorted(buyers_by_day)
        for window_days in (1, 7, 30)
    ]
    for day, window_days, estimate in estimates:
        exact = len(
            {
                customer
                for lag in range(window_days)
                for customer in buyers_by_day.get(day - timedelta(lag), ())
            }
        )
        assert abs(estimate - exact) <= max(2, 0.05 * exact)
