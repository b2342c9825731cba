"""Test that the models learn known patterns from small synthetic datasets with edge-case rows."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.shop_data import B1, INF, NAN, make_order, write_tables
from tillstone.defaults import REPORT_DAY, TRAINING_CUTOFF
from tillstone.learning import categories, jobs
from tillstone.runtime import create_local_dataframe

EARLIER = date(2024, 5, 1)
LATER = date(2024, 11, 1)
IGNORED_ORDERS = [
    make_order(None, order_date=EARLIER),
    make_order("no buyer", customer_id=None),
]


@pytest.fixture
def tables(tmp_path):
    def write(orders=(), products=()):
        metadata = {"batch_id": B1, "processed_at": datetime(2025, 1, 8)}
        return write_tables(
            tmp_path,
            raw_orders=[
                metadata | row for row in (*orders, *orders[:3], *IGNORED_ORDERS)
            ],
            raw_products=[metadata | row for row in products],
        )

    return write


def make_purchases(customer_id, order_dates, **overrides):
    return [
        make_order(
            f"{customer_id} {day}", customer_id=customer_id, order_date=day, **overrides
        )
        for day in order_dates
    ]


def test_cancellation_risk_depends_on_payment_method_and_customer(spark, tables):
    def make_settled_order(index, method, is_cancelled, customer_id):
        status = " Cancelled" if is_cancelled else "DELIVERED"
        overrides = {
            "customer_id": customer_id,
            "payment_method": method,
            "status": status,
        }
        return make_order(
            f"{method} {customer_id} {index}", order_date=EARLIER, **overrides
        )

    history = [make_settled_order(n, "COD", n % 2 == 0, f"a{n}") for n in range(100)]
    history += [make_settled_order(n, "UPI", n % 20 == 0, f"b{n}") for n in range(200)]
    history += [make_settled_order(n, "UPI", True, "fickle") for n in range(3)]
    cases = {
        "cash": {"payment_method": "cod "},
        "transfer": {"payment_method": "UPI", "status": "cancelled"},
        "fickle": {"payment_method": "UPI", "customer_id": "fickle"},
        "odd": {"payment_method": "barter", "total_amount": NAN, "quantity": -1},
        "blank": {},
    }
    new_orders = [
        make_order(name, order_date=LATER, **overrides)
        for name, overrides in cases.items()
    ]
    result_df = jobs.cancellation_risk(spark, tables(history + new_orders))
    risk = dict(collect_sorted_rows(result_df.drop("was_cancelled")))
    assert risk.keys() == cases.keys() and all(
        0 < probability < 1 for probability in risk.values()
    )
    assert risk["transfer"] < 0.1 < risk["fickle"] < 0.4 < risk["cash"]


def test_churn_risk_is_high_only_for_inactive_customers(spark, tables):
    weeks = [date(2024, 1, 1) + timedelta(weeks=n) for n in range(50)]
    orders = make_purchases("undated", [None]) + make_purchases(
        "newcomer", [TRAINING_CUTOFF]
    )
    for n in range(15):
        orders += make_purchases(f"loyal {n}", weeks) + make_purchases(
            f"quiet {n}", weeks[: n + 1]
        )
    predictions = collect_sorted_rows(jobs.churn_risk(spark, tables(orders)))
    assert len(predictions) == 30
    for customer_id, _, churned, probability in predictions:
        assert churned == customer_id.startswith("quiet") == (probability > 0.5)


@pytest.mark.parametrize("groups", [1, 2, 5])
def test_segments_match_well_separated_customer_clusters(spark, tables, groups):
    orders = []
    for group in range(groups):
        for member in range(12):
            order_dates = [
                REPORT_DAY - timedelta(4**group + offset) for offset in range(2**group)
            ]
            amount = 20.0**group * (1 + member / 10 if groups == 5 else 1)
            orders += make_purchases(
                f"{group} {member}", order_dates, total_amount=amount
            )
    orders += make_purchases("only in the future", [date(2099, 1, 1)], total_amount=INF)
    actual = {
        (row[0][0], row[-1])
        for row in collect_sorted_rows(jobs.customer_segments(spark, tables(orders)))
    }
    assert actual == {(str(group), group) for group in range(groups)}


def test_recommendations_prefer_purchased_category_until_candidates_run_out(
    spark, tables
):
    toys = [f"toy {n}" for n in range(8)]
    books = [f"book {n}" for n in range(8)]
    products = [{"product_id": name, "category": name[:3]} for name in toys + books]
    purchases = {
        "player": toys[:6],
        "guest": toys + books[1:] + ["unknown"],
        "owns all": toys + books,
    }
    purchases |= {f"reader {n}": books for n in range(5)}
    orders = [
        make_order(
            f"{buyer} {product}",
            customer_id=buyer,
            product_id=product,
            order_date=EARLIER,
        )
        for buyer in purchases
        for product in purchases[buyer]
    ]
    rows = sorted(
        collect_sorted_rows(
            jobs.product_recommendations(spark, tables(orders, products))
        )
    )
    recommendations = {
        buyer: [row[2] for row in rows if row[0] == buyer] for buyer in purchases
    }
    # The first book has one buyer fewer than the others, so it ranks last.
    assert recommendations["player"] == toys[6:] + books[1:] + books[:1]
    assert (recommendations["guest"], recommendations["owns all"]) == (books[:1], [])


@pytest.mark.parametrize(
    "words", [{"Toys": "kite", "Bücher ": "ROMAN"}, {"Toys": "kite"}], ids=len
)
def test_category_is_predicted_from_discriminative_word(spark, tables, words):
    products = [
        {
            "product_id": f"{category}{n}",
            "product_name": f"Fine {word}, no. {n}",
            "category": label,
        }
        for category, word in words.items()
        for n, label in enumerate([*[category] * 30, None])
    ]
    unnamed_products = [
        {"product_id": "nameless"},
        {"product_id": None, "category": "Never"},
    ]
    rows = collect_sorted_rows(
        jobs.category_from_name(spark, tables(products=products + unnamed_products))
    )
    assert {split for _, _, split, _ in rows} == {"train", "test", "unlabelled"}
    for product_id, _, _, predicted in rows:
        assert predicted in words and product_id.startswith((predicted, "nameless"))


def test_two_tight_clusters_of_distinct_customers_yield_five_segments(spark, tables):
    orders = []
    for member in range(60):
        amount = 100.0 ** (2 + member % 2) + member / 100
        orders += make_purchases(f"buyer {member}", [EARLIER], total_amount=amount)
    segments = {
        row[-1]
        for row in collect_sorted_rows(jobs.customer_segments(spark, tables(orders)))
    }
    assert segments == set(range(5))


def test_rarest_of_many_payment_methods_affects_cancellation_risk(spark, tables):
    def make_paid_order(method, suffix, **overrides):
        return make_order(
            f"{method} {suffix}",
            customer_id=str(suffix),
            payment_method=method,
            **overrides,
        )

    delivered_fields = {"order_date": EARLIER, "status": "delivered"}
    history = [
        make_paid_order(f"method {n % 70}", n, **delivered_fields) for n in range(700)
    ]
    history += [
        make_paid_order("rare", -n, order_date=EARLIER, status="cancelled")
        for n in range(1, 9)
    ]
    new_orders = [
        make_paid_order(method, "new", order_date=LATER)
        for method in ("rare", "unseen")
    ]
    result_df = jobs.cancellation_risk(spark, tables(history + new_orders))
    risk = dict(collect_sorted_rows(result_df.drop("was_cancelled")))
    assert risk["unseen new"] < 0.05 and risk["rare new"] > 0.3


def test_recommendations_include_customers_least_purchased_category(spark, tables):
    purchases = {
        "broad": [f"{category}{n}" for category in "abc" for n in range(2)] + ["d0"],
        "odd": ["d1"],
    }
    purchases |= {f"crowd {n}": [f"x{n}" for n in range(12)] for n in range(3)}
    pairs = [(buyer, product) for buyer in purchases for product in purchases[buyer]]
    products = [{"product_id": product, "category": product[0]} for _, product in pairs]
    orders = [
        make_order(f"{b} {p}", customer_id=b, product_id=p, order_date=EARLIER)
        for b, p in pairs
    ]
    recommendations_df = jobs.product_recommendations(spark, tables(orders, products))
    assert ("broad", 1, "d1") in collect_sorted_rows(recommendations_df.drop("score"))


def test_word_seen_once_in_training_determines_category(spark):
    train_rows = [(f"thing{n} thing{n + 1}", "Common") for n in range(500)] + [
        ("Zither", "Rare")
    ]
    train_df = create_local_dataframe(
        spark, train_rows, "product_name string, category string"
    )
    names_df = create_local_dataframe(
        spark, zip(["old zither", "unheard of", None]), "product_name string"
    )
    assert dict(categories.predict(categories.train(train_df), names_df).collect()) == {
        "old zither": "Rare",
        "unheard of": "Common",
        None: "Common",
    }
