"""Test reports and audits on a small sample dataset against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from hashlib import md5

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.shop_data import B1, B2, B3, write_tables
from tillstone.catalog import JOBS
from tillstone.feeds import ORDERS, PRODUCTS

R1, R2 = "2024-12-25_23-00", "2025-01-01_23-00"
LOADED_AT = {R1: datetime(2024, 12, 25, 23), R2: datetime(2025, 1, 1, 23)}
NOV = date(2024, 11, 1)
DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
NOV_30 = date(2024, 11, 30)
DEC_3 = date(2024, 12, 3)
DEC_24 = date(2024, 12, 24)
DEC_25 = date(2024, 12, 25)
DEC_31 = date(2024, 12, 31)


def table(columns, *rows):
    """Build row dicts from tuples that start with a batch ID, adding ``processed_at``."""
    column_names = ["batch_id", *columns]
    return [
        dict(zip(column_names, row), processed_at=LOADED_AT.get(row[0])) for row in rows
    ]


def key(natural_key):
    return md5(natural_key.encode()).hexdigest()


LINES = [
    ("a.csv", 1, "ProductID,Category,ERPRegion2Code"),
    ("a.csv", 2, "P1,Toys"),
    ("b.csv", 1, ",".join(PRODUCTS.header).lower()),
    ("b.csv", 2, 'P2,"a,b",c,5,3.0,s'),
    ("b.csv", 3, "  "),
    ("b.csv", 4, "P3,n,,5,3,s,"),
    ("c.csv", 1, ",".join(PRODUCTS.header)),
]

SHOP = {
    "raw_customers": table(
        [
            "customer_id",
            "email",
            "phone_number",
            "city",
            "signup_date",
            "last_login_date",
        ],
        (R1, "ann", " Ann@X.example ", "0", "Pune", NOV_30, NOV),
        (R1, "bob", "ann@x.example", "12", "pune", DEC),
        (R2, "bob", None, None, "Pune", DEC),
        (R1, "cy", "none", "+1-2", None, NOV),
        (R1, "di", "none", "0"),
        (R1, None),
    ),
    "raw_products": table(
        PRODUCTS.columns,
        (R1, "kite", " Kite ", "Toys", 10.0, 5, "Zed "),
        (R2, "kite", " Kite ", "Toys", 20.0, 14, "Zed "),
        (R1, "top", "Top", "Toys", 0.0, -1, "Zed"),
        (R1, "map"),
    ),
    "raw_orders": table(
        ORDERS.columns,
        (R1, "o1", "ann", "kite", NOV_30, 1, 10.0, 10.0, "Delivered", "UPI", "Pune"),
        (R1, "o2", "ann", "kite", DEC_24, 2, 10.0, 20.0, "pending", "UPI", "Pune"),
        *[(R2, "o2", "ann", "kite", DEC_25, 2, 10.0, 20.005, " Shipped", "UPI", "Pune")]
        * 2,
        (R2, "o3", "bob", "top", DEC_31, 3, 6.67, 20.01),
        (R1, "o4", "bob", "kite", DEC_3, 1, 10.0, 10.0, "pending", "UPI", "Pune"),
        (R2, "o4", "bob", "kite", DEC_3, 1, 10.0, 10.0, "CANCELLED", "UPI", "Pune"),
        (R2, "o5", " Ann", None, JAN, None, 5.0, 5.0, "pending", "UPI", "Pune"),
        (R1, "o6", "bob", "map", None, 1, 4.0, None, "held"),
        (R1, None, "ann", "kite", DEC_3, 1, 99.0, 99.0),
        (R1, "o7", None, "kite", DEC_3, 1, 99.0, 99.0),
    ),
    "bronze_customers": table(
        ["customer_id", "email", "signup_date"],
        (B1, "ann", "a@x.example", "2024-01-02"),
        (B1, "bob", "", "25/12/2024"),
        *[(B2, "ann", "b@x.example", "1/2/2024")] * 2,
    ),
    "bronze_products": table(
        ["product_id", "price"],
        (B1, "kite", "₹1,200"),
        (B3, "kite", "1200"),
        (B3, "map", "free"),
    ),
    "bronze_orders": table(
        [
            "order_id",
            "customer_id",
            "total_amount",
            "status",
            "product_id",
            "order_date",
        ],
        (B1, "b1", "ann", 1.005, "Pending", "kite", "12/25/2024"),
        (B1, "", "ann", 2.0),
        (B1, "b2", "", 4.0),
        (B2, "b1", "ann", 1.005, " pending", "kite", "2024-12-25"),
        (B2, "b3", "zed", None, "shipped"),
    ),
    "dropped_lines": [
        dict(
            zip(["file_name", "line_no", "line_text"], line),
            line_id=line_id,
            entity="products",
        )
        | {"dropped_at": datetime(2025, 1, 8, 2, 10, 59)}
        for line_id, line in enumerate(LINES)
    ],
}

# For jobs with large results, compare only a subset of the rows or columns.
RESULT_FILTERS = {
    "sales_cube": lambda df: df.filter("rolled_up IN (13, 15)"),
    "check_business_rules": lambda df: df.filter("failures > 0"),
    "parse_loss_audit": lambda df: df.filter("form <> 'missing'"),
    "quality_by_batch": lambda df: df.filter("NOT passed").drop("passed"),
    "quarantine_bad_orders": lambda df: df.select(
        "order_id", "batch_id", "status", "reason"
    ),
    "header_drift_report": lambda df: df.filter("line_id = 0 AND column_no < 5").drop(
        "entity"
    ),
    "csv_scan_by_header": lambda df: df.select(
        "product_id", "category", "stock_quantity"
    ),
}

EXPECTED = {
    "daily_sales": [
        (None, 1, 1, 1, 0.0, 0.0, None, None),
        (NOV_30, 1, 1, 1, 10.0, 10.0, 10.0, 10.0),
        (DEC_25, 1, 1, 2, 20.01, 20.01, 20.01, 30.01),
        (DEC_31, 1, 1, 3, 20.01, 20.01, 40.02, 50.02),
        (JAN, 1, 1, 0, 5.0, 5.0, 25.01, 5.0),
    ],
    "monthly_category_sales": [
        (NOV, "Toys", 1, 1, 10.0, 1.0, None, None),
        (DEC, "Toys", 2, 5, 40.02, 1.0, 10.0, 3.002),
        (JAN, None, 1, 0, 5.0, 1.0, None, None),
    ],
    "sales_cube": [
        (13, None, None, "Pune", None, 4, 2, 50.02),
        (13, None, None, None, None, 1, 1, 5.0),
        (15, None, None, None, None, 5, 3, 55.02),
    ],
    "top_products_by_category": [
        (NOV, "Toys", 1, "kite", "Kite", 1, 1, 10.0),
        (DEC, "Toys", 1, "kite", "Kite", 1, 2, 20.01),
        (DEC, "Toys", 2, "top", "Top", 1, 3, 20.01),
    ],
    "order_status_mix": [
        ("Pune", "UPI", 4, 1, 1, 1, 1, 0, 0.25, 25.01, DEC_25),
        (None, None, 2, 0, 0, 0, 0, 2, 0.0, 0.0, None),
    ],
    "supplier_scorecard": [
        ("Zed", 2, 1, 280.0, 4, 50.02, 0.25),
        (None, 1, 0, 0.0, 1, 0.0, 0.0),
    ],
    "stock_cover": [
        ("kite", "Toys", 14, 2, DEC_25, 196.0),
        ("top", "Toys", -1, 3, DEC_31, 0.0),
        ("map", None, None, 0, None, None),
    ],
    "product_abc_classes": [
        ("kite", 1, 30.01, 30.01 / 50.02, "A"),
        ("top", 2, 20.01, 1.0, "A"),
    ],
    "customer_lifetime_summary": [
        ("ann", 2, 2, 30.01, NOV_30, DEC_25, 0, "Toys"),
        ("bob", 3, 2, 20.01, DEC_31, DEC_31, 30, "Toys"),
        *(
            (customer_id, 0, 0, 0.0, None, None, None, None)
            for customer_id in ("cy", "di")
        ),
    ],
    "rfm_scores": [("ann", 6, 2, 30.01, 1, 3, 3), ("bob", 0, 1, 20.01, 3, 1, 1)],
    "cohort_retention": [
        (NOV, 0, 2, 1, 0.5, 10.0),
        (NOV, 1, 2, 1, 0.5, 20.01),
        (DEC, 0, 1, 1, 1.0, 20.01),
    ],
    "monthly_buyer_flow": [
        (NOV, "new", 1, 10.0),
        (DEC, "new", 1, 20.01),
        (DEC, "retained", 1, 20.01),
        (JAN, "new", 1, 5.0),
    ],
    "customer_identity_clusters": [
        *((customer_id, "ann", 3) for customer_id in ("ann", "bob", "cy")),
        ("di", "di", 1),
    ],
    "orders_at_list_price": [
        ("o1", "kite", NOV_30, 10.0, None, None, None),
        ("o2", "kite", DEC_25, 10.0, R1, 10.0, 1.0),
        ("o3", "top", DEC_31, 6.67, R1, 0.0, None),
        ("o4", "kite", DEC_3, 10.0, None, None, None),
        ("o5", None, JAN, 5.0, None, None, None),
        ("o6", "map", None, 4.0, None, None, None),
    ],
    "revenue_restatements": [
        (R1, None, 1, 0.0, False),
        (R1, NOV, 1, 10.0, False),
        (R1, DEC, 2, 30.0, False),
        (R2, DEC, 0, 10.02, True),
        (R2, JAN, 1, 5.0, False),
    ],
    "order_status_transitions": [
        ("pending", to_status, 1, 1, 7.0, 7) for to_status in ("shipped", "cancelled")
    ],
    "amount_mismatches": [
        ("o2", R2, 2, 10.0, 20.005, 20.0, 0.01, "over"),
        ("o6", R1, 1, 4.0, None, 4.0, None, "missing"),
    ],
    "orphan_ids": [("customers", " Ann", 1, 5.0, R2, R2, "ann")],
    "check_unique": [
        ("dim_customers", "customer_id", "bob", 2),
        ("dim_customers", "customer_key", key("bob"), 2),
        ("dim_products", "product_id", "kite", 2),
        ("dim_products", "product_key", key("kite"), 2),
        *(
            ("fact_orders", "order_key", key(order_id), row_count)
            for order_id, row_count in {
                "o1": 2,
                "o2": 6,
                "o3": 2,
                "o4": 8,
                "o6": 2,
            }.items()
        ),
    ],
    "check_not_null": [
        ("dim_customers", "email", "bob"),
        ("fact_orders", "customer_key", "o5"),
        ("fact_orders", "product_key", "o5"),
        *[("fact_orders", "total_amount", "o6")] * 2,
    ],
    "check_relationships": [
        *[("customer_key", key("bob"), "o3", R2), ("product_key", key("top"), "o3", R2)]
        * 2,
        *[
            ("customer_key", key("bob"), "o4", R1),
            ("customer_key", key("bob"), "o4", R2),
        ]
        * 4,
        *[("customer_key", key("bob"), "o6", R1)] * 2,
    ],
    "quarantine_bad_orders": [
        (None, R1, None, "missing_order_id"),
        ("o7", R1, None, "missing_customer_id"),
        ("o2", R1, "pending", "superseded"),
        ("o2", R2, " Shipped", "superseded"),
        ("o4", R1, "pending", "superseded"),
        ("o5", R2, "pending", "unknown_customer"),
        ("o6", R1, "held", "missing_amount"),
    ],
    "check_business_rules": [
        ("customers", "email_malformed", 4, 2, "cy"),
        ("customers", "phone_placeholder", 4, 2, "ann"),
        ("customers", "login_before_signup", 4, 1, "ann"),
        ("products", "price_not_positive", 3, 1, "top"),
        ("products", "stock_negative", 3, 1, "top"),
        ("orders", "status_unknown", 6, 1, "o6"),
    ],
    "label_spellings": [("city", "pune", 1, "Pune"), ("supplier", "Zed", 1, "Zed ")],
    "feed_freshness": [
        (entity, R2, LOADED_AT[R2], 1405.0, 168.0, True)
        for entity in ("customers", "products", "orders")
    ],
    "order_arrival_delays": [
        (R1, "undated", 1, None),
        (R1, "within_week", 1, 1),
        (R1, "within_month", 2, 25),
        (R2, "within_week", 2, 1),
    ],
    "batch_catalog": [
        (B1, 2, 1, 3, 3, True, False),
        (B2, 2, 0, 2, 2, False, True),
        (B3, 0, 2, 0, 1, False, False),
    ],
    "parse_loss_audit": [
        (B1, "signup_date", "iso", 1, 0.5, "2024-01-02"),
        (B1, "signup_date", "unparsed", 1, 0.5, "25/12/2024"),
        (B1, "price", "decorated", 1, 1.0, "₹1,200"),
        (B1, "order_date", "month_first", 1, 1 / 3, "12/25/2024"),
        (B2, "signup_date", "ambiguous", 2, 1.0, "1/2/2024"),
        (B2, "order_date", "iso", 1, 0.5, "2024-12-25"),
        (B3, "price", "plain", 1, 0.5, "1200"),
        (B3, "price", "unparsed", 1, 0.5, "free"),
    ],
    "layer_reconciliation": [
        (B1, 3, 1, 1, 1, 1, 7.01, 1.01, 1.01),
        (B2, 2, 0, 0, 2, 3, 1.01, 1.01, 2.02),
    ],
    "batch_drift": [
        (B2, "status", B1, 0.5, 0.0, 0.0, 1, 0),
        (B2, "payment_method", B1, 0.0, 1.0, 1.0, 0, 0),
        (B2, "shipping_city", B1, 0.0, 1.0, 1.0, 0, 0),
        (B2, "product_id", B1, 0.5, 0.5, 0.0, 0, 0),
    ],
    "batch_diff": [
        ("customers", B2, "ann", B1, "changed", "email"),
        ("customers", B2, "bob", B1, "removed", None),
        ("products", B3, "map", B1, "added", None),
    ],
    "quality_by_batch": [
        (B1, "dim_customers", "email", "not_null", 2, 1, None),
        (B2, "dim_customers", "customer_key", "unique", 2, 1, 0),
        (B2, "dim_customers", "customer_id", "unique", 2, 1, 0),
        (B2, "fact_orders", "order_key", "unique", 3, 1, 0),
        (B2, "fact_orders", "customer_key", "not_null", 3, 1, 0),
        (B2, "fact_orders", "product_key", "not_null", 3, 3, 0),
        (B2, "fact_orders", "total_amount", "not_null", 3, 1, 0),
    ],
    "header_drift_report": [
        (0, 1, "a.csv", "ProductID", "product_id", "product_id", "ok"),
        (0, 2, "a.csv", "Category", "category", "product_name", "moved"),
        (0, 3, "a.csv", "ERPRegion2Code", "erp_region2_code", "category", "unknown"),
        (0, 4, "a.csv", None, None, "price", "missing"),
    ],
    "csv_scan_strict": [
        ("products", B1, "a.csv", False, 1, 1, 2, False),
        ("products", B1, "b.csv", True, 2, 2, 2, False),
        ("products", B1, "c.csv", True, 0, 0, None, True),
    ],
    "quarantine_corrupt_lines": [
        (1, "products", *LINES[1], 2, "too_few_fields", None),
        (3, "products", *LINES[3], 6, "bad_number", "stock_quantity"),
        (5, "products", *LINES[5], 7, "too_many_fields", None),
    ],
    "csv_scan_by_header": [("P1", "Toys", None), ("P2", "c", None), ("P3", None, 3)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **SHOP)

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return collect_sorted_rows(
            RESULT_FILTERS[name](result_df) if name in RESULT_FILTERS else result_df
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
