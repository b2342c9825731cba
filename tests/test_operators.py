"""Test the shared operators against brute-force implementations and hand-computed results."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, capture_executed_plans, collect_sorted_rows
from tests.shop_data import B1, B2, NAN, make_order, make_raw_df
from tillstone.defaults import RUN_TIME
from tillstone.errors import FailedChecksError
from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, ORDERS, PRODUCTS
from tillstone.operators import checks, star, tallies
from tillstone.operators.components import connected_components
from tillstone.operators.cooccurrence import (
    choose_bitset_basket_count,
    find_top_cooccurrences,
)
from tillstone.operators.joins import as_of_join
from tillstone.operators.ordering import explode_range, with_running_totals, with_rank
from tillstone.operators.versions import get_current_rows, flag_current
from tillstone.quality.orders import find_mismatched_amounts
from tillstone.reports.products import compute_product_affinity
from tillstone.runtime import create_local_dataframe, session_settings
from tillstone.sources.tables import read_all_raw, read_raw

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_current_row_is_greatest_by_batch_then_column_values(spark):
    orders_df = make_raw_df(
        spark,
        ORDERS,
        make_order("newer batch", B1, quantity=9, status="no"),
        make_order("newer batch", B2, quantity=1, status="yes"),
        make_order("null is lowest", quantity=None, status="z"),
        make_order("null is lowest", quantity=-1, status="yes"),
        make_order("nan is highest", unit_price=NAN, status="yes"),
        make_order("nan is highest", unit_price=1e300, status="z"),
        make_order("needs a customer", B2, customer_id=None, status="no"),
        make_order("needs a customer", B1, status="yes"),
        make_order(None),
    )
    assert [
        status
        for _, status in collect_sorted_rows(
            get_current_rows(orders_df, ORDERS, "status")
        )
    ] == ["yes"] * 4


def test_flag_current_keeps_all_rows_and_flags_only_current_rows(spark, awkward_dir):
    orders_df = read_raw(spark, awkward_dir, ORDERS)
    flagged_df = flag_current(orders_df.repartition(5), ORDERS, "wins")
    assert_same_rows(
        collect_sorted_rows(flagged_df.drop("wins")), collect_sorted_rows(orders_df)
    )
    current_df = flagged_df.filter("wins").drop("wins")
    assert_same_rows(
        collect_sorted_rows(current_df),
        collect_sorted_rows(get_current_rows(orders_df, ORDERS)),
    )


def build_marts(raw_dfs):
    staged_dfs = {
        feed: star.apply_staging_rules(df, feed) for feed, df in raw_dfs.items()
    }
    dimensions = {
        feed: star.dimension(staged_dfs[feed], feed, RUN_TIME)
        for feed in DIMENSION_FEEDS
    }
    marts = {**dimensions, ORDERS: star.fact(staged_dfs[ORDERS], dimensions)}
    return {feed.mart: df for feed, df in marts.items()}


def test_fact_fans_out_on_duplicate_dimension_ids_and_keeps_unmatched_orders(spark):
    fact_df = build_marts(
        {
            CUSTOMERS: make_raw_df(spark, CUSTOMERS, *[{"customer_id": "C1"}] * 2),
            PRODUCTS: make_raw_df(spark, PRODUCTS, *[{"product_id": "P1"}] * 3),
            ORDERS: make_raw_df(
                spark,
                ORDERS,
                make_order("known", product_id="P1"),
                make_order("stray", customer_id="c1"),
            ),
        }
    )["fact_orders"]
    assert fact_df.dtypes == create_local_dataframe(spark, [], star.FACT_SCHEMA).dtypes
    result_df = fact_df.select(
        "order_id", F.isnotnull("customer_key"), F.isnotnull("product_key")
    )
    assert collect_sorted_rows(result_df) == [("known", True, True)] * 6 + [
        ("stray", False, False)
    ]


def test_weighted_marts_give_same_check_results_as_full_marts(spark, awkward_dir):
    raw_dfs = read_all_raw(spark, awkward_dir)
    report = collect_sorted_rows(checks.run_checks(build_marts(raw_dfs)))
    assert len(report) == 16
    assert (
        collect_sorted_rows(checks.run_checks(star.build_weighted_marts(raw_dfs)))
        == report
    )


def test_all_declared_checks_run_even_when_some_fail(spark):
    models = {
        "child": create_local_dataframe(
            spark, zip([*"aaabbc", "", None, None]), "ref string"
        ),
        "parent": create_local_dataframe(spark, zip(["a", "a", None]), "id string"),
    }
    declared_checks = [
        checks.Check("child", "ref", checks.UNIQUE),
        checks.Check("child", "ref", checks.NOT_NULL),
        checks.Check("child", "ref", checks.RELATIONSHIPS, ("parent", "id")),
    ]
    assert checks.failed_checks(checks.run_checks(models, declared_checks)) == [
        "child.ref not_null: 2",
        "child.ref relationships: 4",
        "child.ref unique: 2",
    ]
    with pytest.raises(FailedChecksError, match="unique: 2"):
        checks.enforce_checks(models, declared_checks)


@pytest.mark.parametrize("name", ["positive", checks.RELATIONSHIPS])
def test_invalid_check_raises_on_construction(name):
    with pytest.raises(ValueError):
        checks.Check("model", "column", name)


def test_as_of_join_matches_effective_record(spark):
    df = create_local_dataframe(
        spark, [("k", at) for at in (0, 1, 4, 5, 9, None)], "key string, at int"
    )
    history_df = create_local_dataframe(
        spark, [("k", 1), ("k", 5), ("other", 2)], "key string, since int"
    )
    result_df = as_of_join(df, history_df, "key", "at", "since").select("at", "since")
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(None, None), (0, None), (1, 1), (4, 1), (5, 5), (9, 5)],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    rows = sorted(
        (rng.choice([0, 0, rng.randint(-50, 50)]), position) for position in range(500)
    )
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "value int, place int"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = with_running_totals(
            df, [F.asc("value"), F.asc("place")], {"sum": F.col("value")}
        )
    *prefix_sums, total = accumulate((value for value, _ in rows), initial=0)
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(*row, prefix, total) for row, prefix in zip(rows, prefix_sums)],
    )


@pytest.mark.parametrize("size", [0, 500])
def test_ranks_are_consecutive_across_range_partitions_and_ties(spark, size):
    values = random.Random(4).choices([*[0] * 50, *range(-50, 50)], k=size)
    df = create_local_dataframe(spark, zip(values), "value int")
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_rank(df, [F.desc("value")], "rank").select("rank", "value")
    assert_same_rows(
        collect_sorted_rows(ranked_df), list(enumerate(sorted(values, reverse=True)))
    )


def test_explode_range_returns_all_values_across_chunks(spark):
    df = create_local_dataframe(spark, [(5, 5), (10, 9000)], "low int, high int")
    numbers = (
        explode_range(df, F.col("low"), F.col("high"), "n").toArrow()["n"].to_pylist()
    )
    assert sorted(numbers) == [5, *range(10, 9001)]


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected: dict[int, frozenset] = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(expected.get(a, ()), expected.get(b, ()))
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    for vertex, component in collect_sorted_rows(components_df):
        actual[component].add(vertex)
    assert set(map(frozenset, actual.values())) == {
        vertices for vertices in expected.values() if len(vertices) > 1
    }


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"unopened": 0},
        {"unopened": 3, "chunk_size": 4},
        {"unopened": 12, "chunk_size": 7, "part_size": 40},
        {"unopened": 31},
        {"unopened": 32},
        {"unopened": 70, "chunk_size": 7},
    ],
    ids=str,
)
def test_top_cooccurrences_are_exact_regardless_of_tuning(spark, tuning):
    rng = random.Random(5)
    items = [f"i{n:02d}" for n in range(60)]
    weights = [1 / (n + 1) for n in range(60)]
    baskets = [
        set(rng.choices(items, weights, k=rng.choice([1, 3, 8, 25])))
        for _ in range(120)
    ]
    # Add four baskets with every item, plus rare items that appear in no small basket.
    baskets += [{*items, *(f"rare{n}" for n in range(4 + extra))} for extra in range(4)]

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        partners = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n >= 3
        )
        expected += [
            (item, rank, b, -neg_count, item_counts[item], item_counts[b], len(baskets))
            for rank, (neg_count, b) in enumerate(partners[:5], 1)
        ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = create_local_dataframe(
        spark, rows + rows[:50], "basket int, item string"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert_same_rows(
            collect_sorted_rows(find_top_cooccurrences(baskets_df, 5, 3, **tuning)),
            expected,
        )


def test_baskets_are_grouped_in_one_shuffle_with_item_codes_cast_to_int(spark):
    baskets_df = spark.range(60_000).selectExpr("id DIV 3 AS basket", "id % 50 AS item")
    # The items fit under this broadcast threshold, but the baskets do not.
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
    with session_settings(
        spark, {**broadcast_conf, "spark.sql.adaptive.enabled": "false"}
    ):
        plans = capture_executed_plans(
            spark,
            lambda: find_top_cooccurrences(baskets_df, 5, 3, unopened=2).collect(),
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*basket#.*)", plans)
    # One shuffle deduplicates the rows, and one groups them by basket.
    assert (
        sum("item#" in columns or "code#" in columns for columns in shuffle_inputs) == 2
    )
    assert re.search(r"cast\(code#\d+L as int\)", plans)


def test_oversized_part_is_split_and_emits_all_partial_counts():
    def make_record_batch(*other_codes):
        row = {
            "code": 0,
            "part": 0,
            "parts": 1,
            "bits": [0],
            "other_bits": [0] * len(other_codes),
        }
        return pa.RecordBatch.from_pylist([{**row, "others": other_codes}])

    def count_cooccurrences(part_size):
        batches = tallies.tally_arrays(
            1, 2, part_size, [make_record_batch(0, 1, 2), make_record_batch(0, 2, 3)]
        )
        return [
            [(row["other"], row["in_opened"]) for row in batch.to_pylist()]
            for batch in batches
        ]

    assert count_cooccurrences(12) == [[(2, 2)]]
    assert count_cooccurrences(11) == [[(1, 1), (2, 1)], [(2, 1), (3, 1)]]


def test_product_affinity_ignores_duplicate_null_key_and_cancelled_orders(spark):
    def make_purchase(customer, product, **overrides):
        return make_order(
            f"{customer}/{product}",
            customer_id=customer,
            product_id=product,
            **overrides,
        )

    orders = [
        make_purchase(c, p) for c in ("C1", "C2", "", None) for p in ("P1", "", None)
    ]
    extra_orders = [
        make_purchase("C3", "P1"),
        make_purchase("C3", "", status=" Cancelled"),
    ]
    result_df = compute_product_affinity(
        make_raw_df(spark, ORDERS, *orders, *orders, *extra_orders)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("", 1, "P1", 3, 1.0, 1.0), ("P1", 1, "", 3, 0.75, 1.0)],
    )
    assert compute_product_affinity(make_raw_df(spark, ORDERS)).isEmpty()


def test_baskets_use_bitsets_only_when_cheaper():
    sizes = [10_000] * 30 + [5] * 1000
    assert choose_bitset_basket_count(
        sizes, 10_000, sum(size**2 for size in sizes), 5
    ) in range(30, 64)
    assert choose_bitset_basket_count([5] * 1000, 10_000, 25_000, 5) == 0


def test_large_baskets_are_not_expanded_into_pairs(spark):
    # Expanding these baskets would generate 27 billion pairs.
    large_baskets_df = spark.range(30 * 30_000).selectExpr(
        "id % 30 AS basket", "id DIV 30 AS item"
    )
    baskets_df = large_baskets_df.union(
        create_local_dataframe(spark, [(30, 7), (30, 29_999)], large_baskets_df.schema)
    )
    result_df = (
        find_top_cooccurrences(baskets_df, 3, 3)
        .filter("item IN (1, 7)")
        .select("item", "partner", "shared")
    )
    expected = [
        (1, 0, 30),
        (1, 2, 30),
        (1, 3, 30),
        (7, 0, 30),
        (7, 1, 30),
        (7, 29_999, 31),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_mismatched_amounts_reports_large_values_without_overflow(spark):
    amounts = {
        "a": (1.0, 1e26),
        "b": (1e26, 1.0),
        "c": (1.0, 1e300),
        "right": (1e30, 2e30),
    }
    rows = (
        make_order(id_, quantity=2, unit_price=price, total_amount=total)
        for id_, (price, total) in amounts.items()
    )
    result_df = find_mismatched_amounts(make_raw_df(spark, ORDERS, *rows))
    assert collect_sorted_rows(
        result_df.select("order_id", "expected_amount", "difference", "finding")
    ) == [
        ("a", 2.0, 1e26, "over"),
        ("b", 2e26, -2e26, "under"),
        ("c", 2.0, 1e300, "over"),
    ]
