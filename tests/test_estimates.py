"""Check that sketch-based jobs match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import query_rows, collect_sorted_rows
from tillstone.feeds import FEEDS, FieldType
from tillstone.quality.jobs import approx_column_profile, approx_heavy_keys
from tillstone.quality.profiles import find_heavy_hitters
from tillstone.reports.jobs import approx_distinct_buyers, approx_order_value_quantiles


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate > 0) == (
        exact > 0
    )


def test_column_profile(spark, data_dir):
    exact = {}
    for feed in FEEDS:
        for name, field_type in feed.kinds.items():
            is_text = field_type not in (FieldType.INT, FieldType.NUMBER)
            value_expr = f"nullif({name}, '')" if is_text else name
            max_length_expr = f"max(length({value_expr}))" if is_text else "NULL"
            query = f"""
                SELECT batch_id, count(*), count(*) - count({value_expr}), {max_length_expr},
                       count(DISTINCT {value_expr})
                FROM bronze_{feed.name} GROUP BY batch_id"""
            exact |= {
                (feed.name, row[0], name): row[1:]
                for row in query_rows(data_dir, query)
            }

    approx = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_column_profile(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for key, profile in approx.items():
        assert profile[:3] == exact[key][:3] and is_within_tolerance(
            profile[3], exact[key][3]
        ), key


def test_distinct_buyers(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, order_date)::DATE, category, count(*),
               count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM sales)
        LEFT JOIN current_products USING (product_id)
        WHERE order_date IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in query_rows(data_dir, query)}
    approx = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_distinct_buyers(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for key, (order_count, buyer_count) in approx.items():
        assert order_count == exact[key][0] and is_within_tolerance(
            buyer_count, exact[key][1]
        ), key


def test_order_value_quantiles(spark, data_dir):
    query = """
        SELECT order_month, payment_method, list(total_amount ORDER BY total_amount)
        FROM sales WHERE isfinite(total_amount) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query_rows(data_dir, query)}
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_order_value_quantiles(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    for key, (count, min_amount, *quantiles, max_amount) in approx.items():
        amounts = exact[key]
        rank_tolerance = 0.002 * count + 1
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            ), key


def test_finds_heavy_hitters_across_many_partitions(spark):
    value_expr = (
        "CASE WHEN id < 1000 THEN 'front' WHEN id % 3 > 0 THEN string(id) END AS value"
    )
    df = spark.range(0, 100_000, numPartitions=300).selectExpr(value_expr)
    [(_, heavy_hitter, estimate, total)] = collect_sorted_rows(
        find_heavy_hitters(df, ["value"])
    )
    assert (heavy_hitter, total) == ("front", 100_000) and abs(estimate - 1000) <= 250


def test_heavy_keys(spark, data_dir):
    query = """
        SELECT name, value, count(*)
        FROM (UNPIVOT raw_orders ON customer_id, product_id, shipping_city) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query_rows(data_dir, query)}
    [(total,)] = query_rows(data_dir, "SELECT count(*) FROM raw_orders")
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_keys(spark, data_dir))
    }
    assert approx.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, total_rows) in approx.items():
        assert total_rows == total and exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= 0.0025 * total
