"""Churn model: the probability that a customer makes no purchase in the next 90 days.

Labels are not yet observable at the cutoff, so the model is trained one horizon earlier, where
they are known. Features use fixed lookback windows, so they are comparable at both dates.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.learning.logistic import LogisticModel, quantized_log1p, sigmoid
from tillstone.operators.sales import get_sales

HORIZON_DAYS = 90
LOOKBACK_DAYS = 180
FEATURES = ("log_recency", "log_active_lately", "log_active")


def get_purchase_days(orders: DataFrame) -> DataFrame:
    """Return the distinct (customer, purchase date) pairs."""
    columns = ["customer_id", "order_date"]
    return get_sales(orders, *columns).select(*columns).dropna().distinct()


def build_churn_features(
    purchase_days: DataFrame, cutoff: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build :data:`FEATURES` for every customer with a purchase before ``cutoff``.

    Activity features count purchase days in the last ``lookback_days`` and in the most recent third
    of that window. The recency feature is capped at ``lookback_days``. Only the ``churned`` label
    uses data on or after the cutoff.
    """
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    recency = F.min(F.when(days_ago > 0, days_ago))
    windows = {"log_active_lately": lookback_days // 3, "log_active": lookback_days}
    activity = [
        quantized_log1p(F.count_if(days_ago.between(1, windows[name]))).alias(name)
        for name in windows
    ]
    return (
        purchase_days.groupBy("customer_id")
        .agg(
            recency.alias("recency_days"),
            (F.count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
            quantized_log1p(F.least(recency, F.lit(lookback_days))).alias(
                "log_recency"
            ),
            *activity,
        )
        .filter(F.isnotnull("recency_days"))
    )


def train(
    purchase_days: DataFrame, cutoff: date, lookback_days: int = LOOKBACK_DAYS
) -> LogisticModel:
    """Train on the rows from :func:`get_purchase_days` dated before ``cutoff``."""
    history = purchase_days.filter(F.col("order_date") < cutoff)
    training_data = build_churn_features(
        history, cutoff - timedelta(HORIZON_DAYS), lookback_days
    )
    return LogisticModel.fit(training_data, "churned", FEATURES)


def score(
    model: LogisticModel,
    purchase_days: DataFrame,
    cutoff: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each customer's ``churn_probability`` as of ``cutoff``, with the observed label."""
    return build_churn_features(purchase_days, cutoff, lookback_days).select(
        "customer_id",
        "recency_days",
        "churned",
        sigmoid(model.log_odds()).alias("churn_probability"),
    )
