"""Customer reports.

Orders are pre-aggregated per customer before joining the customer table to avoid skew: a hot key,
such as a guest account with a large share of all orders, contributes only a few rows to each join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS
from tillstone.functions.clock import month_start
from tillstone.functions.money import safe_divide
from tillstone.functions.text import normalize_text
from tillstone.operators.components import connected_components
from tillstone.operators.joins import lookup_join
from tillstone.operators.ordering import with_running_totals
from tillstone.operators.sales import (
    compute_rfm_measures,
    current_orders,
    get_sales,
    with_category,
)
from tillstone.operators.versions import get_current_rows
from tillstone.scratch import materialize

TOP_SCORE = 5


def build_customer_lifetime_summary(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize orders, revenue, first purchase and top category per customer, even non-buyers."""
    sale_date = F.when(F.col("is_sale"), F.col("order_date"))
    per_category = (
        with_category(
            current_orders(orders, "customer_id", "product_id", "order_date"), products
        )
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_sale").alias("sales"),
            F.sum(F.when(F.col("is_sale"), F.col("revenue"))).alias("revenue"),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
        )
    )
    is_candidate = F.isnotnull("category") & (F.col("sales") > 0)
    top_category = F.min(F.when(is_candidate, F.struct(-F.col("sales"), "category")))[
        "category"
    ]
    per_customer = per_category.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("sales").alias("sale_count"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("first_sale").alias("first_sale_date"),
        F.max("last_sale").alias("last_sale_date"),
        top_category.alias("favourite_category"),
    )
    return (
        get_current_rows(customers, CUSTOMERS, "signup_date")
        .join(per_customer, "customer_id", "left")
        .fillna(0)
        .select(
            *per_customer.drop("favourite_category").columns,
            F.datediff("first_sale_date", "signup_date").alias("days_to_first_sale"),
            "favourite_category",
        )
    )


def compute_rfm_scores(orders: DataFrame, report_day: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue, by the share ranked lower.

    Scores are monotonic in the value, so ranking the distinct values yields at most five quintile
    thresholds per measure. Buyers are then compared with those thresholds instead of being ranked.
    """
    buyers = materialize(compute_rfm_measures(orders, report_day))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("revenue"),
    }
    value_counts = (
        buyers.select(
            F.posexplode(F.array(*measures.values())).alias("measure", "value")
        )
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_totals(
        value_counts, [F.asc("measure"), F.asc("value")], {"buyers": F.col("count")}
    )
    # Every buyer appears once per measure, so each measure spans TOP_SCORE buckets.
    bucket = F.expr(f"buyers_before * {TOP_SCORE * len(measures)} div buyers_total")
    thresholds = dict(ranked.groupBy(bucket).agg(F.min("value")).collect())

    def build_score(measure_index: int, measure: Column) -> Column:
        score_cases = [
            F.when(measure >= threshold, bucket_index % TOP_SCORE + 1)
            for bucket_index, threshold in sorted(thresholds.items(), reverse=True)
            if bucket_index // TOP_SCORE == measure_index
        ]
        return F.coalesce(*score_cases, F.lit(1))

    scores = {
        name: build_score(index, measure)
        for index, (name, measure) in enumerate(measures.items())
    }
    return buyers.withColumns({**scores, "revenue": F.col("revenue").cast("double")})


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each signup cohort that buys in its signup month and each later one."""
    cohort_members = (
        get_current_rows(customers, CUSTOMERS, "signup_date")
        .filter(F.isnotnull("signup_date"))
        .select("customer_id", month_start("signup_date").alias("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month_offset = F.months_between("order_month", "cohort_month").cast("int")
    return (
        _aggregate_monthly_revenue(orders)
        .join(cohort_members, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            month_offset.alias("month_offset"),
            "cohort_size",
            "buyers",
            safe_divide(F.col("buyers"), F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def compute_monthly_buyer_lifecycle(orders: DataFrame) -> DataFrame:
    """Aggregate monthly buyer counts and revenue by lifecycle stage.

    A buyer is ``new`` in their first month, ``retained`` if they also bought in the previous month,
    and ``won_back`` after a longer gap.
    """
    previous_order_month = F.lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    lifecycle_stage = (
        F.when(previous_order_month.isNull(), "new")
        .when(F.add_months(previous_order_month, 1) == F.col("order_month"), "retained")
        .otherwise("won_back")
    )
    return (
        _aggregate_monthly_revenue(orders)
        .withColumn("buyer_kind", lifecycle_stage)
        .groupBy("order_month", "buyer_kind")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts transitively linked by shared emails or phone numbers, including past ones.

    Placeholders are ignored: emails must contain ``@`` and phone numbers a non-zero digit.
    """
    accounts = customers.filter(F.isnotnull("customer_id"))
    email = normalize_text("email")
    phone_digits = F.regexp_replace("phone_number", "[^0-9]", "")
    match_keys = F.array(
        F.when(email.contains("@"), email),
        F.when(phone_digits.rlike("[1-9]"), phone_digits),
    )
    contacts = accounts.select(
        F.col("customer_id").alias("a"), F.explode(match_keys).alias("contact")
    )

    # Link accounts to one representative per contact, so the edge count grows only linearly.
    id_bounds = [F.min("a").alias("b"), F.max("a").alias("last")]
    contact_groups = contacts.dropna().groupBy("contact").agg(*id_bounds)
    shared_contacts = contact_groups.filter(F.col("b") != F.col("last"))
    components = materialize(
        connected_components(lookup_join(contacts, shared_contacts, "contact", "inner"))
    )
    clusters = components.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    linked_accounts = lookup_join(components, clusters, "component").withColumnRenamed(
        "vertex", "customer_id"
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def _aggregate_monthly_revenue(orders: DataFrame) -> DataFrame:
    dated_sales = get_sales(orders, "customer_id", "order_date").filter(
        F.isnotnull("order_date")
    )
    month = month_start("order_date").alias("order_month")
    return dated_sales.groupBy("customer_id", month).agg(
        F.sum("revenue").alias("revenue")
    )
