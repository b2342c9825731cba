"""Synthetic shop data. Each row is derived from its ID, so generation scales without a shuffle."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import TillstoneError
from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillstone.synthetic.draws import SeededRandom
from tillstone.synthetic.mess import to_messy_bronze, format_mixed_date, inject_nulls

# The values and ranges that the shop's feeds use.
CITIES = (
    "Bangalore",
    "Mumbai",
    "Delhi",
    "Chennai",
    "Hyderabad",
    "Pune",
    "Kolkata",
    "Ahmedabad",
)
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Books",
    "Home & Kitchen",
    "Sports",
    "Beauty",
    "Toys",
    "Grocery",
)
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "COD")
STATUS_SPELLINGS = (
    "delivered",
    "DELIVERED",
    "Delivered",
    "shipped",
    "SHIPPED",
    "cancelled",
    "Cancelled",
    "pending",
    "PENDING",
)
ID_FORMATS = {CUSTOMERS: "CUST_%04d", PRODUCTS: "PROD_%04d", ORDERS: "ORD_%06d"}
PRICE_RANGE = (99, 9999)
STOCK_RANGE = (0, 500)
QUANTITY_RANGE = (1, 5)

# Components for synthetic names, chosen to avoid matching real ones.
_SYLLABLES = (
    "ba",
    "chi",
    "do",
    "fa",
    "gu",
    "ke",
    "lo",
    "mi",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "za",
)
_PRODUCT_ADJECTIVES = (
    "compact",
    "everyday",
    "folding",
    "handmade",
    "light",
    "premium",
    "sturdy",
    "travel",
)
_PRODUCT_NOUNS = (
    "bundle",
    "case",
    "collection",
    "edition",
    "kit",
    "pack",
    "range",
    "set",
)
_COMPANY_SUFFIXES = (" Ltd", " Group", " and Sons", ", Inc")


@dataclass(frozen=True)
class ShopDataGenerator:
    """Generates feed rows in their bronze schema, deterministically for a given ``seed``.

    Order dates fall between ``first_day`` and ``last_day``. Signup dates fall in the three years
    before ``last_day``, and about half of the customers have a login in the final year.
    """

    seed: int = 42
    first_day: date = date(2024, 1, 1)
    last_day: date = date(2024, 12, 31)

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise TillstoneError(f"The first day, {self.first_day}, is after the last")

    def feeds(
        self,
        spark: SparkSession,
        customers: int = 500,
        products: int = 100,
        orders: int = 5000,
    ) -> dict[Feed, DataFrame]:
        """Generate all three feeds with sequential IDs from 1 and valid foreign keys in orders."""

        def generate_ids(feed: Feed, count: int) -> DataFrame:
            return spark.range(1, count + 1).select(_format_id(feed, F.col("id")))

        rng = SeededRandom(self.seed, ORDERS.id)
        order_ids_df = generate_ids(ORDERS, orders).select(
            ORDERS.id,
            _format_id(CUSTOMERS, rng.integer("customer", 1, customers)),
            _format_id(PRODUCTS, rng.integer("product", 1, products)),
        )
        return {
            CUSTOMERS: self.customers(generate_ids(CUSTOMERS, customers)),
            PRODUCTS: self.products(generate_ids(PRODUCTS, products)),
            ORDERS: self.orders(order_ids_df),
        }

    def customers(self, ids_df: DataFrame) -> DataFrame:
        """Generate a customer for each ``customer_id``."""
        rng = SeededRandom(self.seed, CUSTOMERS.id)
        first_name = _random_word(rng, "first name", 3)
        last_name = _random_word(rng, "last name", 4)
        email_local_part = F.concat_ws(
            ".", first_name, last_name, rng.integer("mailbox", 1, 999)
        )
        last_login = rng.day("login", self.last_day - timedelta(365), self.last_day)
        customers_df = ids_df.select(
            CUSTOMERS.id,
            F.initcap(first_name),
            F.initcap(last_name),
            F.concat(email_local_part, F.lit("@mail.example")),
            F.format_string("000%08d", rng.integer("phone", 1, 10**8 - 1)),
            rng.choice("city", CITIES),
            rng.day("signup", self.last_day - timedelta(3 * 365), self.last_day),
            inject_nulls(last_login, rng.one_in("lacks login", 2)),
        )
        return to_messy_bronze(
            customers_df.toDF(*CUSTOMERS.columns), CUSTOMERS, self.seed
        )

    def products(self, ids_df: DataFrame) -> DataFrame:
        """Generate a product for each ``product_id``."""
        rng = SeededRandom(self.seed, PRODUCTS.id)
        brand = _random_word(rng, "brand", 3)
        name_parts = [
            brand,
            rng.choice("quality", _PRODUCT_ADJECTIVES),
            rng.choice("good", _PRODUCT_NOUNS),
        ]
        products_df = ids_df.select(
            PRODUCTS.id,
            F.initcap(F.concat_ws(" ", *name_parts)),
            rng.choice("category", CATEGORIES),
            _random_price_cents(rng) / 100,
            rng.integer("stock", *STOCK_RANGE).cast("int"),
            F.concat(
                F.initcap(_random_word(rng, "supplier", 3)),
                rng.choice("form", _COMPANY_SUFFIXES),
            ),
        )
        return to_messy_bronze(products_df.toDF(*PRODUCTS.columns), PRODUCTS, self.seed)

    def orders(self, ids_df: DataFrame) -> DataFrame:
        """Generate an order for each row of ``order_id``, ``customer_id`` and ``product_id``."""
        rng = SeededRandom(self.seed, ORDERS.id)
        quantity = rng.integer("quantity", *QUANTITY_RANGE)
        order_date = rng.day("date", self.first_day, self.last_day)
        orders_df = ids_df.select(
            ORDERS.id,
            CUSTOMERS.id,
            PRODUCTS.id,
            format_mixed_date(order_date, rng.one_in("date format", 2)),
            quantity.cast("int"),
            _random_price_cents(rng) / 100,
            quantity * _random_price_cents(rng) / 100,
            rng.choice("status", STATUS_SPELLINGS),
            inject_nulls(
                rng.choice("method", PAYMENT_METHODS), rng.one_in("no method", 6)
            ),
            inject_nulls(
                F.initcap(_random_word(rng, "city", 2, "pur")), rng.one_in("no city", 3)
            ),
        )
        return orders_df.toDF(*ORDERS.columns)


def _format_id(feed: Feed, number: Column) -> Column:
    return F.format_string(ID_FORMATS[feed], number).alias(feed.id)


def _random_price_cents(rng: SeededRandom) -> Column:
    low, high = PRICE_RANGE
    return rng.integer("price", low * 100, high * 100)


def _random_word(
    rng: SeededRandom, salt: str, num_syllables: int, suffix: str = ""
) -> Column:
    syllables = (
        rng.choice(f"{salt} {index}", _SYLLABLES) for index in range(num_syllables)
    )
    return F.concat(*syllables, F.lit(suffix))
