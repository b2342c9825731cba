"""Edge-case tests for column expressions."""

import csv
import hashlib
import io
import random
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from tillstone.functions.clock import (
    format_batch_id,
    batch_id_from_timestamp,
    to_utc_ntz,
    timestamp_literal,
)
from tillstone.functions.csv_line import split_fields
from tillstone.functions.keys import surrogate_key
from tillstone.functions.money import line_total, money
from tillstone.functions.parsing import parse_date, parse_int, parse_number, parse_price
from tillstone.functions.text import normalize_text, snake_case, snake_case_text
from tillstone.runtime import create_local_dataframe, session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(request, spark):
    """Yield a function that maps input values to expression results, with ANSI mode on and off."""

    def evaluate(column_fn, values, sql_type="string"):
        df = create_local_dataframe(spark, zip(values), f"value {sql_type}")
        return dict(
            zip(values, df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist())
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_parse_date_accepts_only_iso_and_month_first_formats(apply):
    valid_dates = {
        "2024-01-15": date(2024, 1, 15),
        "1/5/2024": date(2024, 1, 5),
        "01/05/2024": date(2024, 1, 5),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid_dates = [
        "2024-1-5",
        "15/1/2024",
        "2/30/2024",
        "1/5/24",
        "2024-01-05 10:00:00",
    ]
    invalid_dates += [
        " 2024-01-05",
        "2024-01-05\n",
        "+12024-01-05",
        "0000-01-01",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert apply(parse_date, expected) == expected


def test_parse_price_strips_rupee_symbol_and_grouping_separators(apply):
    expected = {
        "₹499.99": 499.99,
        "₹1,23,456.50": 123456.5,
        "-₹5": -5.0,
        " 1e3 ": 1000.0,
    }
    expected |= dict.fromkeys(["$5", "Rs. 5", "₹", "5/-", "5d", "\t5", "", None])
    assert apply(parse_price, expected) == expected


def test_parse_int_accepts_only_signed_32_bit_integers(apply):
    expected = {"7": 7, "+007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "3.0", " 3", "two", "", None])
    assert apply(parse_int, expected) == expected


def test_numeric_parsing_matches_python_on_short_strings(apply):
    def try_parse(convert, text):
        with suppress(ValueError):
            return convert(text)

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e +-", repeat=length)
    ]
    assert apply(parse_number, texts) == {
        text: try_parse(float, text) for text in texts
    }
    assert apply(parse_int, texts) == {
        text: try_parse(int, text.replace(" ", "x")) for text in texts
    }


def test_normalize_text_lowercases_and_trims_only_spaces(apply):
    expected = {
        " ÉMILE ": "émile",
        "\tA ": "\ta",
        "\xa0A": "\xa0a",
        "  ": "",
        None: None,
    }
    assert apply(normalize_text, expected) == expected


def test_snake_case_is_consistent_for_strings_and_columns(apply):
    expected = {
        "CustomerID": "customer_id",
        "ERPRegion2Code": "erp_region2_code",
        "ORDERID": "orderid",
        "order_id": "order_id",
        "Ship To": "ship _to",
    }
    assert apply(snake_case_text, expected) == expected
    assert {name: snake_case(name) for name in expected} == expected


def test_money_rounds_shortest_decimal_repr_half_away_from_zero(apply):
    expected = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 1e20: Decimal(10**20)}
    expected |= dict.fromkeys([float("nan"), float("inf"), float("-inf"), None])
    assert apply(money, expected, "double") == expected


def test_money_preserves_large_amounts_and_raises_on_overflow(apply):
    assert apply(money, [1e26, -1e35], "double") == {1e26: 10**26, -1e35: -(10**35)}
    with pytest.raises(Exception, match="Too large for exact arithmetic"):
        apply(money, [1e36], "double")


def test_line_total_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    cases = [
        (3, 0.0016666666666666666),
        (3, 0.335),
        (-1, 0.005),
        (2**31 - 1, 1234567.895),
    ]
    cases += [(7, 1.5e26), (-(2**31), 1e26)]
    cases += [
        (rng.randint(-5, 500), rng.random() * 10 ** rng.randint(-3, 14))
        for _ in range(500)
    ]
    df = create_local_dataframe(spark, cases, "quantity int, price double")
    totals = (
        df.select(line_total(F.col("quantity"), F.col("price")))
        .toArrow()[0]
        .to_pylist()
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        assert totals == [
            round(quantity * Decimal(repr(price)), 2) for quantity, price in cases
        ]


def test_split_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(2)
    expected = {
        '"' + '""x,' * 20000 + '",b': ['"x,' * 20000, "b"],
        "": [""],
        ",": ["", ""],
    }
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\é$', k=rng.randint(0, 4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert apply(split_fields, expected) == expected


def test_surrogate_key_distinguishes_null_positions(spark):
    df = create_local_dataframe(
        spark, [("é", None), (None, "é"), ("é", "b")], "a string, b string"
    )
    keys = [row[0] for row in df.select(surrogate_key("a", "b")).collect()]
    assert len(set(keys)) == 3
    assert keys[2] == hashlib.md5("é-b".encode()).hexdigest()


def test_timestamps_are_independent_of_session_time_zone(spark):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30, 59)
    instant = F.timestamp_seconds(
        F.lit(new_york_dst_gap.replace(tzinfo=UTC).timestamp())
    )
    df = spark.range(1).select(
        batch_id_from_timestamp(timestamp_literal(new_york_dst_gap)),
        to_utc_ntz(instant),
    )
    assert tuple(df.first()) == ("2025-03-09_02-30", new_york_dst_gap)
    india_tz = timezone(timedelta(hours=5, minutes=30))
    assert (
        format_batch_id(datetime(2025, 3, 9, 8, 0, tzinfo=india_tz))
        == "2025-03-09_02-30"
    )
