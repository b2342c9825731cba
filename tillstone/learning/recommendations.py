"""Product recommendations based on category affinity and product popularity.

A purchase is modelled in two stages. The customer first selects either a category, in proportion to
their purchase history, or the full catalog; the ``shelf`` column identifies this group. They then
select a product from the group in proportion to its distinct buyer count. A product's score is its
probability under this mixture model.

Within a group, less popular products score lower. Candidate generation therefore only needs the
top few products in each of a customer's groups that they have not already purchased.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import PRODUCTS
from tillstone.functions.text import normalize_text
from tillstone.operators.joins import hide_partitioning, lookup_join
from tillstone.operators.ordering import explode_range, with_running_totals
from tillstone.operators.versions import get_current_rows, top_per_group
from tillstone.scratch import materialize

# Pseudo-count of catalog-wide purchases per customer, to avoid overfitting to a single purchase.
_PRIOR_PURCHASES = 3

# Category names are lowercased, so they cannot collide with this sentinel.
_ALL_CATEGORIES = "ALL"


def recommend(purchases: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each customer in ``purchases`` has not yet purchased.

    Only products that appear in ``products`` and have at least one purchase are considered.
    """
    category = F.coalesce(normalize_text("category"), F.lit("")).alias("shelf")
    product_categories = get_current_rows(products, PRODUCTS, "category").select(
        "product_id", category
    )
    interactions = materialize(
        hide_partitioning(
            lookup_join(purchases, product_categories, "product_id", "inner")
        )
        .select("customer_id", "product_id", "shelf")
        .distinct()
    )
    exploded_interactions = interactions.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_ALL_CATEGORIES)))
    )
    ranked_products = materialize(_rank_products_by_category(exploded_interactions))
    affinities = _compute_category_affinities(
        exploded_interactions, ranked_products, count
    )

    candidate_slots = explode_range(
        affinities, F.col("first_slot"), F.col("last_slot"), "slot"
    )
    candidates = (
        lookup_join(candidate_slots, ranked_products.drop("shelf"), "slot", "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("chance_per_buyer") * F.col("buyers")).alias("score"))
        .join(interactions, ["customer_id", "product_id"], "left_anti")
    )
    order_by = [F.desc("score"), F.asc("product_id")]
    top_products = top_per_group(
        candidates, ["customer_id"], order_by, count, "recommendation_rank"
    )
    return top_products.select(
        "customer_id", "recommendation_rank", "product_id", "score"
    )


def _rank_products_by_category(interactions: DataFrame) -> DataFrame:
    """Assign consecutive global ``slot`` indices, ordered by category and descending buyer count."""
    popularity = interactions.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    order_by = [F.asc("shelf"), F.desc("buyers"), F.asc("product_id")]
    ranked = with_running_totals(popularity, order_by, {"slots": F.lit(1)})
    return ranked.select(
        "shelf", F.col("slots_before").alias("slot"), "product_id", "buyers"
    )


def _compute_category_affinities(
    interactions: DataFrame, ranked_products: DataFrame, count: int
) -> DataFrame:
    """Compute the candidate slot range and per-buyer score weight for each customer and category."""
    is_all_categories = F.col("shelf") == _ALL_CATEGORIES
    purchase_counts = interactions.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    category_stats = ranked_products.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("end_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )

    def sum_per_customer(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("customer_id"))

    total_purchases = sum_per_customer(F.when(is_all_categories, F.col("owned")))
    smoothed_share = F.col("owned") / (total_purchases + _PRIOR_PURCHASES)
    category_probability = F.when(is_all_categories, 0.0).otherwise(smoothed_share)
    affinities = purchase_counts.withColumn(
        "to_category", category_probability
    ).withColumn("to_whole_shop", 1 - sum_per_customer(F.col("to_category")))
    total_interactions = (
        category_stats.filter(is_all_categories).select("shelf_buyers").scalar()
    )
    score_per_buyer = (
        F.col("to_category") / F.col("shelf_buyers")
        + F.col("to_whole_shop") / total_interactions
    )
    max_candidate_slot = F.col("first_slot") + F.col("owned") + (count - 1)
    return lookup_join(affinities, category_stats, "shelf", "inner").select(
        "customer_id",
        "first_slot",
        F.least(max_candidate_slot, "end_slot").alias("last_slot"),
        score_per_buyer.alias("chance_per_buyer"),
    )
