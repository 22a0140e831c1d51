"""Recommend products based on each user's category affinities.

This is a mixture model: a user picks a product group (the ``shelf`` column) by affinity, then a
product by its share of that group's demand. There is one group per category, weighted by how many
of its products the user has viewed or purchased, and a global group with a small constant weight.

Products are ranked once per group. A user's top products can only come from the top of the groups
they have an affinity for, so users are never scored against the full catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tillstream.functions.measures import is_purchase
from tillstream.workspace import materialize

# A buyer's contribution to product demand. A user who only viewed the product contributes 1.
_BUYER_WEIGHT = 10

# Every user's affinity for the global group. Each product interacted with adds 1 to its category.
_GLOBAL_AFFINITY = 1.0


def recommend(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's top unpurchased products as ``place, product_id, score``."""
    interactions = events.groupBy("user_id", "product_id").agg(
        bool_or(is_purchase()).alias("bought")
    )
    interactions = materialize(interactions, "product-contacts")
    rankings = materialize(_rank_products(events, interactions), "shelves")

    # Take one extra candidate per purchase in the group, so enough remain after excluding them.
    candidate_ranks = sequence(lit(1), col("bought_there").cast("int") + top_n)
    raw_score = col("taste") * col("shelf_share") + _GLOBAL_AFFINITY * col("shop_share")
    candidates = (
        _compute_user_affinities(interactions, rankings)
        .withColumn("rank", explode(candidate_ranks))
        .join(rankings, ["shelf", "rank"])
        .select("user_id", "product_id", (raw_score / col("all_tastes")).alias("score"))
    )
    purchases = interactions.filter("bought").select("user_id", "product_id")
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        candidates.unionByName(purchases, allowMissingColumns=True)
        # The aggregation and window share one shuffle; a user has at most three rows per product.
        .repartition("user_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("bought"))
        .filter(~col("bought"))
        .select(
            "user_id",
            row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(col("place") <= top_n)
    )


def _rank_products(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rank each product by demand, both globally and within its most frequent category."""
    categories = (
        events.groupBy("product_id", col("product_category").alias("category"))
        .count()
        .groupBy("product_id")
        .agg(F.max(struct("count", "category"))["category"].alias("category"))
    )
    weight = when(col("bought"), _BUYER_WEIGHT).otherwise(1)
    demand = interactions.groupBy("product_id").agg(F.sum(weight).alias("demand"))

    # Use a struct as the join key so that the global group, whose category is null, also matches.
    group_keys = array(
        struct("category"), struct(lit(None).cast("string").alias("category"))
    )
    group_window = Window.partitionBy("shelf")
    return (
        demand.join(categories, "product_id")
        .withColumn("shelf", explode(group_keys))
        .select(
            "product_id",
            "shelf",
            row_number()
            .over(group_window.orderBy(desc("demand"), "product_id"))
            .alias("rank"),
            (col("demand") / F.sum("demand").over(group_window)).alias("shelf_share"),
            (col("demand") / demand.agg(F.sum("demand")).scalar()).alias("shop_share"),
        )
    )


def _compute_user_affinities(interactions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute affinity above the baseline (``taste``) and purchased products per user and group."""
    total_affinity = (
        F.sum("taste").over(Window.partitionBy("user_id")) + _GLOBAL_AFFINITY
    )
    return (
        interactions.join(rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(
            count("shelf.category").alias("taste"),
            count_if("bought").alias("bought_there"),
        )
        .withColumn("all_tastes", total_affinity)
    )
