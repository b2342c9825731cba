"""The shop's three feeds: their columns, their keys and the rules that tidy them."""

from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillstone.functions.text import snake_case


class FieldType(Enum):
    """What a CSV field holds."""

    TEXT = auto()
    DATE = auto()
    PRICE = auto()
    INT = auto()
    NUMBER = auto()


_BRONZE_TYPES = {FieldType.INT: IntegerType(), FieldType.NUMBER: DoubleType()}
_CLEAN_TYPES = {
    **_BRONZE_TYPES,
    FieldType.DATE: DateType(),
    FieldType.PRICE: DoubleType(),
}


@dataclass(frozen=True, eq=False)
class Feed:
    """One CSV feed and the tables made from it.

    Attributes:
        name: The entity, which also names the feed's folder in every layer.
        fields: The header names in file order, each with its kind. The first is the id.
        required: The columns without which a row is dropped.
        key: The name of the id's surrogate key.
        mart: The dimension or fact table that the feed becomes.
        normalized_in_silver: Columns that cleaning trims and lowercases.
        normalized_in_staging: Columns that staging trims and lowercases.
        trimmed_in_staging: Columns that staging only trims.
    """

    name: str
    fields: dict[str, FieldType]
    required: tuple[str, ...]
    key: str
    mart: str
    normalized_in_silver: tuple[str, ...] = ()
    normalized_in_staging: tuple[str, ...] = ()
    trimmed_in_staging: tuple[str, ...] = ()

    @cached_property
    def kinds(self) -> dict[str, FieldType]:
        """The kind of each column, under its snake_case name."""
        return {snake_case(header): kind for header, kind in self.fields.items()}

    @property
    def header(self) -> list[str]:
        return list(self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def id(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    def columns_of(self, *kinds: FieldType) -> list[str]:
        """The columns of the given kinds, in table order."""
        return [name for name, kind in self.kinds.items() if kind in kinds]

    @property
    def bronze_schema(self) -> StructType:
        """Landed rows: numbers are typed, dates and prices are still text."""
        return self._schema(_BRONZE_TYPES)

    @property
    def clean_schema(self) -> StructType:
        """Rows of the silver and raw layers."""
        return self._schema(_CLEAN_TYPES).add("processed_at", TimestampNTZType())

    def _schema(self, types: dict[FieldType, DataType]) -> StructType:
        schema = StructType()
        for name, kind in self.kinds.items():
            schema.add(name, types.get(kind, StringType()))
        return schema.add("batch_id", StringType())

    def __repr__(self) -> str:
        return f"Feed({self.name})"


# The header names are those that the shop writes in its files.
CUSTOMERS = Feed(
    name="customers",
    fields={
        "CustomerID": FieldType.TEXT,
        "FirstName": FieldType.TEXT,
        "LastName": FieldType.TEXT,
        "Email": FieldType.TEXT,
        "PhoneNumber": FieldType.TEXT,
        "City": FieldType.TEXT,
        "SignupDate": FieldType.DATE,
        "LastLoginDate": FieldType.DATE,
    },
    required=("customer_id",),
    key="customer_key",
    mart="dim_customers",
    normalized_in_staging=("email",),
    trimmed_in_staging=("first_name", "last_name"),
)

PRODUCTS = Feed(
    name="products",
    fields={
        "ProductID": FieldType.TEXT,
        "ProductName": FieldType.TEXT,
        "Category": FieldType.TEXT,
        "Price": FieldType.PRICE,
        "StockQuantity": FieldType.INT,
        "Supplier": FieldType.TEXT,
    },
    required=("product_id",),
    key="product_key",
    mart="dim_products",
    trimmed_in_staging=("product_name", "supplier"),
)

ORDERS = Feed(
    name="orders",
    fields={
        "OrderID": FieldType.TEXT,
        "CustomerID": FieldType.TEXT,
        "ProductID": FieldType.TEXT,
        "OrderDate": FieldType.DATE,
        "Quantity": FieldType.INT,
        "UnitPrice": FieldType.NUMBER,
        "TotalAmount": FieldType.NUMBER,
        "Status": FieldType.TEXT,
        "PaymentMethod": FieldType.TEXT,
        "ShippingCity": FieldType.TEXT,
    },
    required=("order_id", "customer_id"),
    key="order_key",
    mart="fact_orders",
    normalized_in_silver=("status",),
    normalized_in_staging=("status",),
)

DIMENSION_FEEDS = (CUSTOMERS, PRODUCTS)
FEEDS = (*DIMENSION_FEEDS, ORDERS)

# The columns of all feeds together, ids first.
_ID_COLUMNS = (ORDERS.id, CUSTOMERS.id, PRODUCTS.id)
ALL_COLUMNS = (
    *_ID_COLUMNS,
    *(name for feed in FEEDS for name in feed.columns if name not in _ID_COLUMNS),
)

# The statuses that an order passes through, as they read once trimmed and lowercased.
PENDING = "pending"
SHIPPED = "shipped"
DELIVERED = "delivered"
CANCELLED = "cancelled"
STATUSES = (PENDING, SHIPPED, DELIVERED, CANCELLED)
