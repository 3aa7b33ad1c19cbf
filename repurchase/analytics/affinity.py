"""Product affinity analysis: top co-purchases, frequent itemsets and product families."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repurchase.analytics.baskets import BASKET_KEYS, Baskets
from repurchase.operators.components import connected_components
from repurchase.operators.joins import lookup_join
from repurchase.operators.ranking import top_k_per_group
from repurchase.operators.sizing import limit_task_size
from repurchase.storage import materialize

MIN_SHARED_BASKETS = 3


def find_top_copurchases(baskets: Baskets, top_k: int = 5) -> DataFrame:
    """Return each product's `top_k` most frequently co-purchased products, with confidence and lift.

    Equivalent products (those in exactly the same baskets) tie, so only the first few of each group can rank. A group
    also shares one partner list, which holds one extra entry because a product is excluded from its own results.
    """
    order = [F.desc("shared_baskets"), "partner_code"]
    confidence = F.col("shared_baskets") / F.col("baskets")
    members = baskets.products.select("lead_code", "stock_code")
    top_members = top_k_per_group(
        members, ["lead_code"], ["stock_code"], top_k + 1, "place"
    ).drop("place")
    candidates = (
        baskets.lead_partners(MIN_SHARED_BASKETS)
        .withColumnsRenamed({"stock_code": "lead_code", "partner_code": "partner_lead"})
        .join(top_members.toDF("partner_lead", "partner_code"), "partner_lead")
    )
    with limit_task_size(members.sparkSession, baskets.items.count()):
        top_partners = materialize(
            top_k_per_group(candidates, ["lead_code"], order, top_k + 1, "place"),
            "partners",
        )
    pairs = lookup_join(members, top_partners, ["lead_code"]).filter(
        F.col("stock_code") != F.col("partner_code")
    )
    ranked = top_k_per_group(pairs, ["stock_code"], order, top_k, "partner_rank")
    return ranked.select(
        "stock_code",
        "partner_code",
        "partner_rank",
        "shared_baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("partner_baskets")).alias("lift"),
    )


def cluster_product_families(
    baskets: Baskets, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each product to a family: its connected component, identified by the smallest stock code.

    Two products share an edge if the Jaccard similarity of their basket sets is at least `min_jaccard`.
    """
    intersection_size = F.col("shared_baskets")
    union_size = F.col("baskets") + F.col("partner_baskets") - intersection_size
    pairs = baskets.lead_pairs(MIN_SHARED_BASKETS, min_size_ratio=min_jaccard)
    edges = (
        pairs.filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("stock_code", "partner_code")
        .union(
            baskets.products.filter(F.col("baskets") >= MIN_SHARED_BASKETS).select(
                "stock_code", "lead_code"
            )
        )
    )
    components = connected_components(edges, "stock_code", "partner_code").toDF(
        "stock_code", "family_code"
    )
    members = baskets.products.join(components, "stock_code", "left").select(
        "stock_code", F.coalesce("family_code", "stock_code").alias("family_code")
    )
    family_sizes = components.groupBy("family_code").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members_with_size = lookup_join(
        members, family_sizes, ["family_code"], "left"
    ).fillna({"family_size": 1})
    return members_with_size.select("stock_code", "family_code", "family_size")


def find_frequent_itemsets(
    baskets: Baskets,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return all itemsets of two to `max_size` products that meet both thresholds, with exact counts.

    Uses Apriori (Agrawal and Srikant, 1994): itemsets grow one product at a time, and baskets are only searched for
    candidates that can still be frequent. Spark's FP-growth has no itemset size limit, so a few large, similar baskets
    would make it enumerate all of their subsets.
    """
    min_count = max(min_baskets, math.ceil(min_support * baskets.count))
    pair = F.sort_array(F.array("stock_code", "partner_code"))
    levels = [
        materialize(
            baskets.pairs(min_count)
            .select(pair, "shared_baskets")
            .toDF("stock_codes", "baskets"),
            "sets",
        )
    ]

    # At most (mean basket size / min_support) products are frequent, which bounds the size of these arrays.
    paired_codes = (
        levels[0].select(F.explode("stock_codes").alias("stock_code")).distinct()
    )
    basket_contents = materialize(
        lookup_join(baskets.items, paired_codes, ["stock_code"], "left_semi")
        .groupBy(*BASKET_KEYS)
        .agg(F.collect_list("stock_code").alias("contents"))
        .filter(F.size("contents") > 2)
        .select("contents"),
        "basket-contents",
    )
    for _ in range(2, max_size):
        candidate_counts = _count_itemsets(
            basket_contents, [*levels, _candidates(levels[-1])]
        )
        levels.append(
            materialize(candidate_counts.filter(F.col("baskets") >= min_count), "sets")
        )
    return reduce(DataFrame.unionByName, levels).select(
        "stock_codes",
        F.size("stock_codes").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Group sorted itemsets by prefix (all but the last code), returning (stock_codes, next_codes)."""
    prefix = F.slice("stock_codes", 1, F.size("stock_codes") - 1)
    extensions = itemsets.select(
        prefix.alias("stock_codes"), F.element_at("stock_codes", -1).alias("next_code")
    )
    return extensions.groupBy("stock_codes").agg(
        F.collect_list("next_code").alias("next_codes")
    )


def _candidates(itemsets: DataFrame) -> DataFrame:
    """Generate the candidate (k + 1)-itemsets whose k-item prefix and suffix are both frequent."""
    suffixes = itemsets.select(
        F.get("stock_codes", 0), F.slice("stock_codes", 2, F.size("stock_codes"))
    )
    return (
        lookup_join(
            suffixes.toDF("first_code", "stock_codes"),
            _group_by_prefix(itemsets),
            ["stock_codes"],
        )
        .withColumn("next_code", F.explode("next_codes"))
        .select(
            F.concat(F.array("first_code"), "stock_codes", F.array("next_code")).alias(
                "stock_codes"
            )
        )
    )


def _count_itemsets(basket_contents: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Count the baskets containing each itemset in the last level, matching its prefixes level by level."""
    matches = basket_contents.filter(F.size("contents") > len(levels)).select(
        "contents", F.explode("contents").alias("code")
    )
    matches = matches.select("contents", F.array("code").alias("stock_codes"))
    for itemsets in levels:
        matches = (
            lookup_join(matches, _group_by_prefix(itemsets), ["stock_codes"])
            .withColumn("code", F.explode(F.array_intersect("next_codes", "contents")))
            .select(
                "contents",
                F.concat("stock_codes", F.array("code")).alias("stock_codes"),
            )
        )
    return matches.groupBy("stock_codes").agg(F.count("*").alias("baskets"))
