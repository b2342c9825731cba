"""Builders for small test tables. All names, addresses and corrupt lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed, FieldType
from tillstone.runtime import create_local_dataframe

B1 = "2025-01-08_02-10"
B2 = "2025-01-15_02-05"
B3 = "2025-01-22_02-40"
NAN, INF = float("nan"), float("inf")

SCHEMAS = {
    "dropped_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "entity": pa.string(),
            "file_name": pa.string(),
            "dropped_at": pa.timestamp("us"),
            "line_no": pa.int32(),
            "line_text": pa.string(),
        }
    ),
    **{f"bronze_{feed.name}": to_arrow_schema(feed.bronze_schema) for feed in FEEDS},
    **{f"raw_{feed.name}": to_arrow_schema(feed.clean_schema) for feed in FEEDS},
}

_TEXTS = [
    None,
    "",
    " ",
    "Alpha",
    " Alpha ",
    "alpha",
    "\tBeta",
    "Émile ",
    'a,"b"',
    "c\\",
    "𝒵",
    "Ｚ",
]
_AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.005,
    -0.005,
    1.005,
    2.675,
    10.0,
    20.0,
    -35.5,
    99.994,
    1e9,
    NAN,
    INF,
]
_DAYS = [
    date(2024, 12, 31) - timedelta(n)
    for n in (-3, 0, 1, 6, 7, 27, 28, 60, 95, 200, 366)
]
_EMAILS = [f"é{n or ''}@mail.example" for n in range(70)]
_STATUSES = ["pending", "Shipped", " DELIVERED ", "Cancelled", "cancelled\t", "Held"]
_PRICES = [
    "5",
    "5.0",
    "₹5",
    "-₹5",
    "₹1,23,456.50",
    " 7 ",
    "\t7",
    "1e3",
    ".5",
    "$5",
    "₹",
]
_POOLS = {
    "customer_id": [
        None,
        "",
        "  ",
        " C1",
        "c2",
        *["C1"] * 12,
        *(f"C{n}" for n in range(2, 26)),
    ],
    "product_id": [
        None,
        "",
        "  ",
        "P1 ",
        "p2",
        *["P1"] * 6,
        *(f"P{n}" for n in range(2, 20)),
    ],
    "order_id": [None, "", "  ", *["O1"] * 60, *(f"O{n}" for n in range(2, 300))],
    "email": [None, "", " ", "none", " É@Mail.Example ", *_EMAILS],
    "phone_number": [
        None,
        "",
        "n/a",
        "0000",
        "000-01",
        *(f"+000 {n:02d}" for n in range(90)),
    ],
    "status": [None, "", " ", *_STATUSES],
    "payment_method": [None, "", "UPI", "upi", "COD"],
    "category": [None, "", "Toys", "Toys ", "Books"],
}
_TYPED_POOLS = {
    FieldType.TEXT: _TEXTS,
    FieldType.DATE: [None, date(1970, 1, 1), date(2099, 12, 31), *_DAYS],
    FieldType.PRICE: _AMOUNTS,
    FieldType.INT: [None, -1, 0, 1, 1, 2, 3, 2**31 - 1],
    FieldType.NUMBER: _AMOUNTS,
}
_BRONZE_POOLS = {
    **_TYPED_POOLS,
    FieldType.DATE: [
        *(
            None,
            "",
            "2025-01-02",
            "1/2/2025",
            "01/02/2025",
            "3/3/2025",
            "12/25/2024",
            "2/29/2024",
        ),
        *(
            "2/29/2025",
            "25/12/2024",
            "2025-1-2",
            "1/2/25",
            " 2025-01-02",
            "2025-01-02\n",
        ),
        *("+12025-01-02", "0000-00-00", "2025-01-02 10:30:00", "1500-03-01"),
    ],
    FieldType.PRICE: [None, "", *_PRICES],
}
_CSV_POOLS = {
    **_BRONZE_POOLS,
    FieldType.INT: [
        "",
        "two",
        "3.0",
        " 3",
        "99999999999",
        *["1", "+2", "-3", "007"] * 4,
    ],
    FieldType.NUMBER: ["", "n/a", "1,5", " ", *["1.5", " 2 ", "-1e2", "3.", "+.5"] * 4],
}


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, and missing columns are null."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def add_part(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), part_path)


def make_raw_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return _make_df(spark, feed.clean_schema, rows)


def make_bronze_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return _make_df(spark, feed.bronze_schema, rows)


def make_order(order_id: str | None, batch_id: str = B1, **values: object) -> dict:
    return {"order_id": order_id, "customer_id": "C1", "batch_id": batch_id, **values}


def write_csv_file(
    watched_dir: Path, feed: Feed, batch_id: str, *records: str, name: str = "a.csv"
) -> Path:
    """Write a CSV file with a header row to the batch's partition in a watched directory."""
    path = watched_dir / feed.name / f"batch_id={batch_id}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([",".join(feed.header), *records]) + "\n", encoding="utf-8"
    )
    return path


def write_valid_batch(watched_dir: Path, batch_id: str, *order_ids: str) -> None:
    """Write a complete batch that passes all checks to a watched directory."""
    write_csv_file(
        watched_dir,
        CUSTOMERS,
        batch_id,
        "C1,Ana,Bo,ana@mail.example,0001,Pune,2024-01-05,",
    )
    write_csv_file(
        watched_dir, PRODUCTS, batch_id, 'P1,Kite,Toys,"₹1,200",4,"Zed, Ltd"'
    )
    records = (
        f"{order_id},C1,P1,1/5/2025,2,5,10, Shipped,UPI," for order_id in order_ids
    )
    write_csv_file(watched_dir, ORDERS, batch_id, *records)


def add_parquet(
    root: Path, feed: Feed, batch_id: str, *ids: str | None, name: str = ""
) -> Path:
    """Write a Parquet file containing only the ID column to a layer's batch partition."""
    path = (
        root / feed.name / f"batch_id={batch_id}" / (name or f"{uuid4().hex}.parquet")
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({feed.id: pa.array(ids, pa.string())}), path)
    return path


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all seven tables with nulls, ties, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)
    # The last raw batch is also the first bronze batch, and the latest batch has no orders.
    raw_batches = ["2024-06-01_02-00", "2024-11-01_02-00", "2024-12-25_02-00", B1]
    bronze_batches = {
        CUSTOMERS: [B1, B2, B3],
        PRODUCTS: [B1, B3, "2025-02-01_00-00"],
        ORDERS: [B1, B2, B3],
    }
    tables = {"dropped_lines": _random_dropped_lines(rng)}
    for feed, count in {CUSTOMERS: 40, PRODUCTS: 30, ORDERS: 700}.items():
        tables[f"bronze_{feed.name}"] = _random_rows(
            rng, feed, count, _BRONZE_POOLS, bronze_batches[feed]
        )
        tables[f"raw_{feed.name}"] = _random_rows(
            rng, feed, count, _TYPED_POOLS, raw_batches
        )
    return tables


def _make_df(
    spark: SparkSession, schema: StructType, rows: tuple[dict, ...]
) -> DataFrame:
    rows_with_defaults = [
        {"batch_id": B1, "processed_at": datetime(2025, 1, 1), **row} for row in rows
    ]
    return create_local_dataframe(
        spark,
        [[row.get(name) for name in schema.names] for row in rows_with_defaults],
        schema,
    )


def _random_values(rng: random.Random, feed: Feed, pools: dict) -> dict:
    return {
        name: rng.choice(_POOLS.get(name, pools[field_type]))
        for name, field_type in feed.kinds.items()
    }


def _random_rows(
    rng: random.Random, feed: Feed, count: int, pools: dict, batch_ids: list[str]
) -> list[dict]:
    def generate_row() -> dict:
        batch_id = rng.choice(batch_ids)
        delay = timedelta(hours=rng.choice([2, 3, 30]))
        processed_at = datetime.fromisoformat(batch_id[:10]) + delay
        return {
            **_random_values(rng, feed, pools),
            "batch_id": batch_id,
            "processed_at": processed_at,
        }

    rows = [generate_row() for _ in range(count)]
    # Add near-duplicates that differ in at most one column to exercise every tie-breaker.
    for row in rng.sample(rows, count // 2):
        changed_column = rng.choice([*row, "batch_id", "batch_id"])
        rows.append({**row, changed_column: generate_row()[changed_column]})
    return rows + rng.sample(rows, count // 10)


def _random_csv_line(rng: random.Random, feed: Feed) -> str:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = [
        format_field(value) for value in _random_values(rng, feed, _CSV_POOLS).values()
    ]
    truncated_line = ",".join(fields[:3])
    extra_field_line = ",".join([*fields, ""])
    malformed_lines = [
        "",
        "  ",
        "\t",
        truncated_line,
        extra_field_line,
        "a;b;c",
        ",".join(feed.header),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else ",".join(fields)


def _random_dropped_lines(rng: random.Random) -> list[dict]:
    lines: list[dict] = []

    def add_file(
        entity: str,
        name: str,
        batch_time: datetime,
        numbered_lines: list[tuple[int, str]],
    ) -> None:
        for line_no, text in numbered_lines:
            line = {
                "entity": entity,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            arrival_time = batch_time + timedelta(seconds=rng.randrange(60))
            lines.append({"line_id": len(lines), "dropped_at": arrival_time, **line})

    # The second timestamp falls in the daylight saving time gap in America/New_York.
    batch_times = [
        datetime(2025, 2, 1, 2, 9),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 20, 4),
    ]
    for batch_time, feeds in zip(batch_times, [FEEDS, FEEDS, [PRODUCTS]]):
        add_file("Orders", "notes.csv", batch_time, [(1, "Note,Desk"), (2, "x,y")])
        for feed in feeds:
            header = ",".join(feed.header)
            headers_by_file = {
                "plain.csv": [header],
                "_a b+c%20*é/.csv.gz": [header.upper().replace("ORDERID", '"ORDERID"')],
                "swapped.csv": [
                    ",".join([*feed.header[::-1], "", "ERPRegion2Code", "Ship To"])
                ],
                "marked.csv": ["\N{BYTE ORDER MARK}" + header],
                "two_headers.csv": ["", header],
                "headless.csv": [],
            }
            for name, header_lines in headers_by_file.items():
                records = [
                    (2 + n * 2 // 3, _random_csv_line(rng, feed)) for n in range(12)
                ]
                add_file(
                    feed.name,
                    name,
                    batch_time,
                    [*((1, header_line) for header_line in header_lines), *records],
                )
            add_file(feed.name, "only_header.csv", batch_time, [(1, header)])
    for feed in FEEDS:
        malformed_records = [(2, "\t"), (3, "wide,C1" + ",x" * 21_000)]
        add_file(
            feed.name,
            "wide.csv",
            batch_times[1],
            [(1, ",".join(feed.header)), *malformed_records],
        )
    return lines
