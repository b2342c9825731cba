"""Daily demand forecast per category, from a weekly level and day-of-week seasonality.

The level is the median of recent weekly totals, which makes it robust to outliers such as a holiday
or bulk order. Each category's seasonality is shrunk towards the global seasonality, which dominates
when the category has few orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.sales import get_sales, sales_aggregates, with_category

LEVEL_WEEKS = 5
SEASONALITY_WEEKS = 26

# Weight of the global seasonality prior, as a pseudo-count of orders per category.
_SEASONALITY_PRIOR_ORDERS = 2000


def daily_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``order_count`` and ``units`` by category and date, omitting days with no sales."""
    sales = with_category(get_sales(orders, "product_id", "order_date"), products)
    group_keys = ["category", "order_date"]
    return (
        sales.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*sales_aggregates())
        .drop("revenue")
    )


def forecast(
    demand: DataFrame,
    start: date,
    horizon_days: int = 28,
    level_weeks: int = LEVEL_WEEKS,
    pattern_weeks: int = SEASONALITY_WEEKS,
) -> DataFrame:
    """Compute ``forecast_units`` for ``horizon_days`` days from ``start``, using only earlier demand.

    The lookback window is ``level_weeks`` for the level and ``pattern_weeks`` for the seasonality.
    """
    weeks_ago = F.floor((F.datediff(F.lit(start), "order_date") - 1) / 7)

    def sum_if(condition: Column, measure: str) -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    weekly_units = F.array(
        *(sum_if(weeks_ago == n, "units") for n in range(level_weeks))
    )
    is_recent = weeks_ago < pattern_weeks
    weekday_orders = F.array(
        *(
            sum_if(is_recent & (F.weekday("order_date") == n), "order_count")
            for n in range(7)
        )
    )
    recent_orders = sum_if(is_recent, "order_count")
    seasonality = F.struct(weekday_orders.alias("by_day"), recent_orders.alias("all"))

    history = demand.filter(F.col("order_date") < start)
    category_stats = history.groupBy("category").agg(
        F.sort_array(weekly_units)[level_weeks // 2].alias("level"),
        seasonality.alias("own"),
    )
    forecast_dates = F.sequence(
        F.lit(start), F.lit(start + timedelta(horizon_days - 1))
    )
    weekday = F.weekday("forecast_date")
    global_share = (F.get("shop.by_day", weekday) + 1) / (F.col("shop.all") + 7)
    smoothed_share = (
        F.get("own.by_day", weekday) + _SEASONALITY_PRIOR_ORDERS * global_share
    ) / (F.col("own.all") + _SEASONALITY_PRIOR_ORDERS)
    return (
        category_stats.withColumn("shop", history.select(seasonality).scalar())
        .withColumn("forecast_date", F.explode(forecast_dates))
        .withColumn("forecast_units", F.greatest("level", F.lit(0)) * smoothed_share)
        .select("category", "forecast_date", "forecast_units")
    )


def join_actuals(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join ``actual_units`` onto the forecasts, using 0 for days with no sales."""
    actuals = demand.withColumnsRenamed(
        {"order_date": "forecast_date", "units": "actual_units"}
    )
    return (
        forecasts.join(actuals, ["category", "forecast_date"], "left")
        .fillna(0, ["actual_units"])
        .select("category", "forecast_date", "actual_units", "forecast_units")
    )
