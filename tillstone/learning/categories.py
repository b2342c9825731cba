"""Naive Bayes classifier that predicts a product's category from the tokens in its name.

The model is a table with one row per observed (category, token) pair, and scoring is a join, so
the vocabulary never needs to be truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.keys import surrogate_key
from tillstone.operators.joins import lookup_join
from tillstone.operators.versions import top_per_group
from tillstone.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def with_split(products: DataFrame) -> DataFrame:
    """Add ``data_split``, holding out 3/16 of the labelled products by surrogate key hash."""
    is_held_out = F.substring(surrogate_key("product_id"), 1, 1).isin("0", "1", "2")
    split = (
        F.when(F.isnull("category"), UNLABELLED)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )
    return products.withColumn("data_split", split)


def train(labelled: DataFrame) -> DataFrame:
    """Train on ``product_name`` with a non-null ``category`` as the label.

    In each model row, ``products`` counts the products in ``category`` that contain ``word``,
    ``all_products`` is the category's product count, and ``smoothed_words`` is its token count plus
    the vocabulary size (Laplace smoothing). An empty token is added to every product, so that
    categories with only unnamed products still appear in the model.
    """
    tokens = labelled.select(
        "category",
        F.explode(F.array_append(_tokenize_product_name(), "")).alias("word"),
    )
    counts = materialize(
        tokens.groupBy("category", "word").agg(F.count("*").alias("products"))
    )
    is_nonempty = F.col("word") != ""
    vocabulary_size = (
        counts.filter(is_nonempty).select(F.count_distinct("word")).scalar()
    )
    totals = counts.groupBy("category").agg(
        F.max("products").alias("all_products"),
        F.sum(F.when(is_nonempty, F.col("products"))).alias("smoothed_words"),
    )
    smoothed = totals.withColumn(
        "smoothed_words", F.col("smoothed_words") + vocabulary_size
    )
    return lookup_join(counts, smoothed, "category")


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category``: the most probable category that shares a token with the name.

    Products with no in-vocabulary tokens fall back to the most frequent category, or null if the
    model is empty. Ties are broken by category name in ascending order.
    """
    keyed_products = products.withColumn("_name", F.coalesce("product_name", F.lit("")))
    distinct_names = keyed_products.select(
        "_name", _tokenize_product_name().alias("words")
    ).distinct()
    tokens = distinct_names.select("_name", F.explode("words").alias("word"))
    matched_tokens = lookup_join(tokens, model, "word", "inner")
    token_counts = matched_tokens.groupBy("_name").agg(
        F.count_distinct("word").alias("known_words")
    )
    log_count_sums = matched_tokens.groupBy(
        "_name", "category", "all_products", "smoothed_words"
    ).agg(F.sum(F.log1p("products")).alias("evidence"))
    log_normalizer = F.col("known_words") * F.log("smoothed_words")
    score = F.log("all_products") + F.col("evidence") - log_normalizer
    # Round away floating-point differences caused by summation order.
    order_by = [F.round(score, 9).desc(), F.asc("category")]
    predictions = top_per_group(
        log_count_sums.join(token_counts, "_name"), ["_name"], order_by, 1, "rank"
    )

    majority_class = (
        model.orderBy(F.desc("all_products"), "category").limit(1).select("category")
    )
    classified = lookup_join(
        keyed_products,
        predictions.select("_name", F.col("category").alias("_best")),
        "_name",
    )
    predicted_category = F.coalesce("_best", majority_class.scalar()).alias(
        "predicted_category"
    )
    return classified.select(*products.columns, predicted_category)


def _tokenize_product_name() -> Column:
    name = F.lower(F.coalesce("product_name", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))
