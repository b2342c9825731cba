"""Jobs that train models on a data directory's raw tables and score unseen data.

Models and tables are written to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A saved model is never overwritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.defaults import FORECAST_START, REPORT_DAY, TRAINING_CUTOFF
from tillstone.feeds import ORDERS, PRODUCTS
from tillstone.learning import (
    cancellation,
    categories,
    churn,
    forecast,
    recommendations,
    segments,
)
from tillstone.operators.sales import compute_rfm_measures, get_sales
from tillstone.operators.versions import get_current_rows
from tillstone.scratch import materialize, resolve_output_dir
from tillstone.sources.tables import read_raw
from tillstone.sources.versioned import overwrite_table


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the cancellation model on orders before the cutoff and score orders on or after it."""
    orders = read_raw(spark, data_dir, ORDERS)
    products = read_raw(spark, data_dir, PRODUCTS)
    features = materialize(cancellation.order_features(orders, products))
    model = cancellation.CancellationModel.train(
        features.filter(F.col("order_date") < cutoff)
    )
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/cancellation_model")
    scored = model.score(features.filter(F.col("order_date") >= cutoff))
    return scored.select("order_id", "was_cancelled", "cancel_probability")


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    lookback_days: int = churn.LOOKBACK_DAYS,
) -> DataFrame:
    """Train on orders before the cutoff and predict customer churn over the following 90 days."""
    purchase_days = materialize(
        churn.get_purchase_days(read_raw(spark, data_dir, ORDERS))
    )
    model = churn.train(purchase_days, cutoff, lookback_days)
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/churn_model")
    return churn.score(model, purchase_days, cutoff, lookback_days)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Cluster customers into five RFM segments (0 has the lowest revenue) and save the centroids."""
    rfm = materialize(
        compute_rfm_measures(read_raw(spark, data_dir, ORDERS), report_day)
    )
    features = segments.with_scaled_features(
        rfm.withColumn("revenue", F.col("revenue").cast("double"))
    )
    segmented = segments.with_segment(features, segments.fit_centroids(features))
    overwrite_table(
        segments.summarize_segments(segmented),
        f"{resolve_output_dir(spark, output_dir)}/segments",
    )
    return segmented.select("customer_id", *segments.RFM_METRICS, "segment")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Save the top ten product recommendations per customer, based on purchases before the cutoff."""
    sales = get_sales(
        read_raw(spark, data_dir, ORDERS), "customer_id", "product_id", "order_date"
    )
    history = sales.filter(F.col("order_date") < cutoff)
    top_products = recommendations.recommend(
        history, read_raw(spark, data_dir, PRODUCTS)
    )
    return overwrite_table(
        top_products, f"{resolve_output_dir(spark, output_dir)}/recommendations"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    level_weeks: int = forecast.LEVEL_WEEKS,
    pattern_weeks: int = forecast.SEASONALITY_WEEKS,
) -> DataFrame:
    """Forecast four weeks of daily units per category and join the actuals."""
    orders = read_raw(spark, data_dir, ORDERS)
    products = read_raw(spark, data_dir, PRODUCTS)
    demand = materialize(forecast.daily_demand(orders, products))
    forecasts = forecast.forecast(
        demand, start, level_weeks=level_weeks, pattern_weeks=pattern_weeks
    )
    return forecast.join_actuals(forecasts, demand)


def category_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on product names and predict a category for every product."""
    raw_products = read_raw(spark, data_dir, PRODUCTS)
    current_products = get_current_rows(
        raw_products, PRODUCTS, "product_name", "category"
    )
    products = materialize(categories.with_split(current_products))
    model = categories.train(products.filter(F.col("data_split") == categories.TRAIN))
    saved_model = overwrite_table(
        model, f"{resolve_output_dir(spark, output_dir)}/category_model"
    )
    return categories.predict(saved_model, products).drop("product_name")
