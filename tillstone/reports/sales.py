"""Sales reports by time period and dimension."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, ORDERS
from tillstone.functions.clock import month_start
from tillstone.functions.money import finite_or_null, money_or_zero, safe_divide
from tillstone.functions.sketches import distinct_sketch
from tillstone.operators.joins import find_hot_keys, hide_partitioning
from tillstone.operators.sales import (
    is_sale,
    get_sales,
    sales_aggregates,
    with_category,
)
from tillstone.operators.versions import get_current_rows
from tillstone.runtime import estimate_num_buckets

CUBE_DIMENSIONS = ("order_month", "category", "customer_city", "payment_method")
GRAINS = ("day", "week", "month", "year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Salt buckets share a task with other rows, so keep them well below the hot-key threshold.
_SKEW_SALT_BUCKETS = 16


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate daily orders, buyers, units and revenue, with rolling 7-day and YTD revenue."""
    day = F.col("order_date")
    daily_sales = (
        get_sales(orders, "customer_id", "order_date")
        .groupBy("order_date")
        .agg(*sales_aggregates(), F.count_distinct("customer_id").alias("buyers"))
    )
    # Partition by year, copying its last six days into the next year to complete the 7-day lookback.
    years = F.array_distinct(F.array(F.year(day), F.year(F.date_add(day, 6))))
    is_same_year = F.col("year").eqNullSafe(F.year(day))
    year_window = Window.partitionBy("year").orderBy(F.unix_date(day))
    revenue_7d = F.sum("revenue").over(year_window.rangeBetween(-6, 0))
    revenue_ytd = F.sum(F.when(is_same_year, F.col("revenue"))).over(year_window)
    return (
        daily_sales.withColumn("year", F.explode(years))
        .withColumns({"week": revenue_7d, "year_to_date": revenue_ytd})
        .filter(is_same_year)
        .select(
            "order_date",
            "order_count",
            "buyers",
            "units",
            F.col("revenue").cast("double"),
            safe_divide(F.col("revenue"), F.col("order_count")).alias(
                "avg_order_value"
            ),
            F.when(day.isNotNull(), F.col("week")).cast("double").alias("revenue_7d"),
            F.when(day.isNotNull(), F.col("year_to_date"))
            .cast("double")
            .alias("revenue_ytd"),
        )
    )


def aggregate_monthly_category_sales(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by month and category, with revenue share and month-over-month growth."""
    sales = get_sales(orders, "product_id", "order_date").filter(
        F.isnotnull("order_date")
    )
    monthly_sales = (
        with_category(sales, products)
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(*sales_aggregates())
    )
    month_number = F.year("order_month") * 12 + F.month("order_month")
    prev_month_window = (
        Window.partitionBy("category").orderBy(month_number).rangeBetween(-1, -1)
    )
    revenue = F.col("revenue")
    prev_revenue = F.col("previous")
    return monthly_sales.withColumn(
        "previous", F.sum(revenue).over(prev_month_window)
    ).select(
        "order_month",
        "category",
        "order_count",
        "units",
        revenue.cast("double"),
        safe_divide(
            revenue, F.sum(revenue).over(Window.partitionBy("order_month"))
        ).alias("month_share"),
        prev_revenue.cast("double").alias("previous_revenue"),
        F.when(
            prev_revenue > 0, safe_divide(revenue - prev_revenue, prev_revenue)
        ).alias("growth"),
    )


def cube(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    crowd_size: int = 2**14,
) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue over all 16 grouping sets.

    ``rolled_up`` is a grouping ID with one bit set per rolled-up dimension. The first of
    :data:`CUBE_DIMENSIONS` is the most significant bit. Sales are partitioned by customer, and
    customers with roughly ``crowd_size`` or more order rows are salted to reduce skew. Salting
    affects only performance.
    """
    cities = get_current_rows(customers, CUSTOMERS, "city").withColumnRenamed(
        "city", "customer_city"
    )
    id_columns = ["order_id", "customer_id", "product_id"]
    sales = get_sales(
        orders, *id_columns, "order_date", "payment_method", "total_amount"
    )
    sums = [F.sum(name).alias(name) for name in ("order_count", "revenue")]
    order_dimensions = ["order_month", "category", "payment_method"]

    # Spark sizes tasks by their input, but each row is replicated once per grouping set.
    # Add 50% headroom to sort the input rows for the join.
    num_partitions = estimate_num_buckets(
        orders, copies=2 ** len(order_dimensions) * 3 // 2
    )

    hot_keys = find_hot_keys(orders, "customer_id", crowd_size)
    salt_buckets = _salt_bucket_count(hot_keys)
    join_keys = ["customer_id", "slice"] if hot_keys else ["customer_id"]
    salt = F.pmod(F.xxhash64("order_id"), salt_buckets).cast("int")
    sales = sales.withColumns({"order_month": month_start("order_date"), "slice": salt})
    cities = cities.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )

    # A decimal takes three times the space of a double, so cast after the shuffles.
    enriched_sales = (
        with_category(sales, products)
        .repartition(num_partitions, *join_keys)
        .join(hide_partitioning(cities), join_keys, "left")
        .withColumns(
            {"revenue": money_or_zero(F.col("total_amount")), "rolled_up": F.lit(0)}
        )
    )

    # Distinct buyer counts are not additive across months, categories or payment methods, so roll
    # those up per customer. Each customer has one city, so city can be rolled up from the totals.
    # Until then, group each salted customer separately so all their salt buckets count as one buyer.
    by_city = (
        _expand_grouping_sets(enriched_sales, order_dimensions)
        .groupBy(*join_keys, "rolled_up", *CUBE_DIMENSIONS)
        .agg(*sales_aggregates())
        .withColumn("sliced_buyer", F.when(salt_buckets > 1, F.col("customer_id")))
        .groupBy("sliced_buyer", "rolled_up", *CUBE_DIMENSIONS)
        .agg(
            *sums,
            F.when(F.isnull("sliced_buyer"), F.count("*")).otherwise(1).alias("buyers"),
        )
    )
    return (
        _expand_grouping_sets(by_city, ["customer_city"])
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sums, F.sum("buyers").alias("buyers"))
        .withColumn("revenue", F.col("revenue").cast("double"))
        .select("rolled_up", *CUBE_DIMENSIONS, "order_count", "buyers", "revenue")
    )


def build_daily_buyer_sketches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count sales and build a mergeable HyperLogLog sketch of buyers per day and category."""
    sales = get_sales(orders, "customer_id", "product_id", "order_date").filter(
        F.isnotnull("order_date")
    )
    return (
        with_category(sales, products)
        .groupBy("order_date", "category")
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category at each time grain by merging the daily sketches."""

    def build_period_struct(grain: str) -> Column:
        start = F.col("order_date") if grain == "day" else F.trunc("order_date", grain)
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    return (
        sketches.select("*", F.inline(F.array(*map(build_period_struct, GRAINS))))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def compute_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute min, max and approximate :data:`QUANTILES` of sale amounts by month and payment method."""
    amount = F.col("total_amount")
    estimates = F.percentile_approx(
        amount, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_current_rows(
            orders, ORDERS, "order_date", "total_amount", "status", "payment_method"
        )
        .filter(is_sale() & finite_or_null(amount).isNotNull())
        .groupBy(month_start("order_date").alias("order_month"), "payment_method")
        .agg(
            F.count("*").alias("order_count"),
            F.min(amount).alias("min_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(amount).alias("max_amount"),
        )
    )


def _salt_bucket_count(hot_keys: Mapping[str, int]) -> Column:
    """Return the number of salt buckets for each row's customer, or 1 if it is not a hot key."""
    if not hot_keys:
        return F.lit(1)
    customer_id = F.col("customer_id")
    skew_factors = F.create_map(
        *(F.lit(part) for entry in hot_keys.items() for part in entry)
    )
    return F.when(
        customer_id.isin(*hot_keys), _SKEW_SALT_BUCKETS * skew_factors[customer_id]
    ).otherwise(1)


def _expand_grouping_sets(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replicate each row per subset of ``dimensions``, nulling those columns and setting their bits.

    Unlike ``DataFrame.cube``, this preserves partitioning, so the expanded rows need no shuffle.
    """
    bits = {name: 8 >> CUBE_DIMENSIONS.index(name) for name in dimensions}
    masks = [mask for mask in range(16) if mask & sum(bits.values()) == mask]
    rollup_mask = F.col("left_out")
    masked_columns = {
        name: F.when(rollup_mask.bitwiseAND(bits[name]) == 0, F.col(name))
        for name in bits
    }
    return (
        df.withColumn("left_out", F.explode(F.lit(masks)))
        .withColumns({**masked_columns, "rolled_up": F.col("rolled_up") + rollup_mask})
        .drop("left_out")
    )
