"""Test physical plan properties that affect performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, capture_executed_plans
from tests.shop_data import B1, B2, make_order, make_raw_df, write_tables
from tillstone.catalog import JOBS
from tillstone.defaults import RUN_TIME
from tillstone.errors import TillstoneError
from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, FEEDS, ORDERS, PRODUCTS
from tillstone.operators import joins, star
from tillstone.operators.cleaning import to_silver
from tillstone.operators.sales import get_sales
from tillstone.reports.sales import cube
from tillstone.runtime import estimate_num_buckets, run_concurrently, session_settings
from tillstone.scratch import materialize, run_checkpointed_steps, get_shared_dir
from tillstone.sources.tables import read_bronze, read_raw
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.warehouse import Warehouse
from tillstone.sql import get_job_statement

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("feed", FEEDS)
def test_cleaning_and_staging_avoid_shuffle_and_push_down_filters(
    spark, small_dir, feed
):
    silver_df = to_silver(read_bronze(spark, small_dir, feed), feed, RUN_TIME)
    plan = get_physical_plan(star.apply_staging_rules(silver_df, feed))
    assert "Exchange" not in plan
    assert re.search(rf"PushedFilters: \[.*IsNotNull\({feed.id}\)", plan)


def test_current_rows_apply_group_limit_before_shuffle_and_prune_columns(
    spark, small_dir
):
    plan = get_physical_plan(
        get_sales(read_raw(spark, small_dir, ORDERS), "product_id")
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert "shipping_city" not in plan


def test_staging_one_batch_reads_only_its_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).open()
    warehouse.write_raw(
        ORDERS, make_raw_df(spark, ORDERS, make_order("O1", B1), make_order("O2", B2))
    )
    plan = get_physical_plan(warehouse.publish_staging(ORDERS, B2))
    assert re.search(rf"PartitionFilters: \[[^\]]*{B2}", plan)


def test_hot_key_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    orders_df = spark.range(0, 60000, numPartitions=12).select(
        skewed_id.cast("string").alias("customer_id"),
        F.sha2(F.col("id").cast("string"), 512),
    )
    key_map_df = star.build_key_map(
        spark.range(5000).selectExpr("string(id) AS customer_id"), CUSTOMERS
    )
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = star.lookup_keys(orders_df, {CUSTOMERS: key_map_df})
        assert len(joined_df.collect()) == 60000
    assert "skew=true" in get_physical_plan(joined_df)


def test_bucketed_snapshot_is_joined_without_shuffle(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["id"], bucketed=True)
    table.replace(spark.range(100))
    table.merge(spark.range(90, 110))
    with session_settings(spark, NO_BROADCAST_CONF):
        for df in (table.read(), table.rows_for(spark.range(5))):
            plan_above_snapshot = get_physical_plan(df).partition("Bucketed: true")[0]
            assert "Exchange" not in plan_above_snapshot.rpartition("SortMergeJoin")[2]


@pytest.mark.parametrize(
    "name", [name for name in JOBS if "reports" in JOBS[name].__module__]
)
def test_reports_avoid_python_udfs_and_forced_broadcasts(spark, empty_dir, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(JOBS[name](spark, empty_dir))
    assert not re.search("Python|Broadcast|Cartesian", plan)


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(1)).inputFiles())


def test_checkpointed_steps_clean_up_intermediate_results(spark):
    def get_input_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    def duplicate_rows(df):
        materialized_df = run_concurrently(spark, materialize, [df])[df]
        used_dirs.extend(map(get_input_dir, (df, materialized_df)))
        return df.union(materialized_df)

    initial_df = materialize(spark.range(1))
    used_dirs = []
    assert run_checkpointed_steps(initial_df, [duplicate_rows] * 2).count() == 4
    assert [path.exists() for path in used_dirs] == [True, False, False, False]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(TillstoneError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def count_order_shuffles(spark, job, data_dir):
    """Count a job's shuffles of full order rows with auto-broadcast joins and AQE disabled."""
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        plans = capture_executed_plans(spark, lambda: job(spark, data_dir))
    return len(re.findall(r"\) Exchange\nInput \[\d+\]: .*shipping_city", plans))


def test_current_star_shuffles_orders_for_deduplication_two_joins_and_bucketing(
    spark, small_dir
):
    assert count_order_shuffles(spark, JOBS["current_star_build"], small_dir) == 3


def test_quality_gate_shuffles_all_orders_once_and_current_orders_for_two_joins(
    spark, small_dir
):
    assert count_order_shuffles(spark, JOBS["quarantine_bad_orders"], small_dir) == 3


def test_bucket_count_scales_with_data_size_beyond_shuffle_partitions(spark):
    assert estimate_num_buckets(spark.range(2**33)) == 1024


def test_bucket_count_for_cached_join_uses_sum_of_input_sizes_not_product(spark):
    joined_df = spark.range(10**5).join(spark.range(10**5), "id", "left").persist()
    try:
        assert estimate_num_buckets(joined_df.filter("id > 0")) == estimate_num_buckets(
            spark.range(2 * 10**5)
        )
    finally:
        joined_df.unpersist()


def test_fact_upsert_shuffles_initial_load_and_each_batch_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[make_order("O1", B1)],
        bronze_orders=[make_order("O1", B2)],
    )
    assert count_order_shuffles(spark, JOBS["upsert_fact_orders"], data_dir) == 2


def test_null_product_id_yields_null_product_key(spark):
    dimensions = {
        feed: make_raw_df(spark, feed, {feed.id: "known"}) for feed in DIMENSION_FEEDS
    }
    orders_df = make_raw_df(
        spark, ORDERS, make_order("O1", customer_id="known", product_id=None)
    )
    row = star.get_current_orders_with_keys(orders_df, dimensions).first()
    assert row.customer_key and row.product_key is None


def test_fact_is_unchanged_when_unmatched_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    job = JOBS["upsert_fact_orders"]
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", -1)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, get_job_statement(job))


def generate_orders(spark, count, **columns):
    """Generate orders with unique IDs. ``columns`` are SQL expressions over ``id``; other fields are null."""
    expressions = {"order_id": "id", "customer_id": "id", "product_id": "id", **columns}
    typed_columns = [
        F.expr(expressions.get(field.name, "null"))
        .cast(field.dataType)
        .alias(field.name)
        for field in ORDERS.clean_schema
    ]
    return spark.range(count).select(*typed_columns)


def test_cube_partition_count_scales_linearly_with_order_count(spark):
    def get_num_partitions(num_orders):
        customers_df = make_raw_df(
            spark, CUSTOMERS, {"customer_id": "1"}, {"customer_id": "2"}
        )
        with session_settings(spark, NO_BROADCAST_CONF):
            cube_df = cube(
                generate_orders(spark, num_orders),
                customers_df,
                make_raw_df(spark, PRODUCTS),
            )
            return int(
                re.search(
                    r"hashpartitioning\(customer_id#\d+, (\d+)\)",
                    get_physical_plan(cube_df),
                )[1]
            )

    assert get_num_partitions(2**29) == 2 * get_num_partitions(2**28)


def build_sales_cube(spark, data_dir, **tuning):
    tables = (read_raw(spark, data_dir, feed) for feed in (ORDERS, CUSTOMERS, PRODUCTS))
    return cube(*tables, **tuning)


def test_cube_shuffles_sales_only_for_deduplication_and_dimension_joins(
    spark, awkward_dir
):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        plans = capture_executed_plans(
            spark, lambda: build_sales_cube(spark, awkward_dir).collect()
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: .*customer_id.*payment_method.*", plans
    )
    assert len(shuffle_inputs) == 3
    assert not any("revenue" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("tables", ["awkward_dir", "guest_dir"])
def test_cube_counts_salted_customer_as_one_buyer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with session_settings(spark, NO_BROADCAST_CONF):
        cube_df = build_sales_cube(spark, data_dir, crowd_size=1)
        assert re.search(
            r"hashpartitioning\(customer_id#\d+, slice", get_physical_plan(cube_df)
        )
        assert_matches_sql(cube_df, data_dir, get_job_statement(JOBS["sales_cube"]))


def capture_plans_without_broadcasts(spark, job_name, data_dir):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        return capture_executed_plans(spark, lambda: JOBS[job_name](spark, data_dir))


def test_current_star_derives_surrogate_keys_after_last_order_shuffle(
    spark, awkward_dir
):
    plans = capture_plans_without_broadcasts(spark, "current_star_build", awkward_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: .*shipping_city.*", plans)
    assert shuffle_inputs and not any(
        "order_key" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("feeds", [DIMENSION_FEEDS, DIMENSION_FEEDS[::-1]])
def test_fact_distributes_hot_key_across_partitions(spark, feeds):
    skewed_id_exprs = {feed.id: "if(id % 2 = 0, 0, id)" for feed in feeds}
    orders_df = generate_orders(spark, 20000, **skewed_id_exprs)
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, {**NO_BROADCAST_CONF, **no_aqe_conf}):
        fact_df = star.fact(
            orders_df,
            {feed: materialize(star.build_key_map(orders_df, feed)) for feed in feeds},
        )
        partition_sizes = [
            row["count"]
            for row in fact_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 20000 and max(partition_sizes) < 3000


@pytest.fixture
def guest_dir(tmp_path):
    """Write a skewed dataset in which one customer, whose row is duplicated, places nearly all orders."""
    orders = [
        make_order(f"O{n}", customer_id="guest", product_id=f"P{n % 2}")
        for n in range(400)
    ]
    return write_tables(
        tmp_path,
        raw_orders=[*orders, make_order("stray")],
        raw_customers=[{"customer_id": "guest", "batch_id": B1}] * 2,
        raw_products=[{"product_id": "P0", "batch_id": B1}] * 3,
    )


def assert_handles_guest_skew(spark, job_name, guest_dir):
    plans = capture_plans_without_broadcasts(spark, job_name, guest_dir)
    assert re.search(r"hashpartitioning\(customer_id#\d+, _slice", plans)
    assert_matches_sql(
        JOBS[job_name](spark, guest_dir), guest_dir, get_job_statement(JOBS[job_name])
    )


@pytest.mark.parametrize(
    "name", ["fact_orders", "current_star_build", "quarantine_bad_orders"]
)
def test_salting_hot_customer_key_preserves_order_rows(spark, guest_dir, name):
    assert_handles_guest_skew(spark, name, guest_dir)


def test_salting_hot_customer_key_preserves_failure_counts(spark, guest_dir):
    assert_handles_guest_skew(spark, "quality_suite", guest_dir)


def test_fact_build_and_repair_shuffles_orders_once(spark, guest_dir):
    assert count_order_shuffles(spark, JOBS["repair_late_keys"], guest_dir) == 1


@pytest.mark.parametrize("customer_id", ["id", "if(id % 10 = 0, 0, id)"])
def test_fact_partitions_stay_small_with_too_few_shuffle_partitions(
    spark, monkeypatch, customer_id
):
    # Spark estimates a range at eight bytes per row, so this targets 1,000 orders per partition.
    monkeypatch.setattr("tillstone.runtime._PARTITION_BYTES", 8000)
    orders_df = generate_orders(spark, 40000, customer_id=customer_id)
    ids_df = generate_orders(spark, 100)
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, {**NO_BROADCAST_CONF, **no_aqe_conf}):
        fact_df = star.fact(
            orders_df,
            {feed: star.build_key_map(ids_df, feed) for feed in (PRODUCTS, CUSTOMERS)},
        )
        partition_stats_df = fact_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("customer_key")
        )
        _, partition_sizes, matched_counts = zip(*partition_stats_df.collect())
    assert (sum(partition_sizes), sum(matched_counts)) == (
        40000,
        orders_df.filter("customer_id < 100").count(),
    )
    assert max(partition_sizes) < 3000


def test_salted_join_broadcasts_small_dimension_without_shuffling_orders(spark):
    key_map_df = star.build_key_map(generate_orders(spark, 100), CUSTOMERS)
    joined_df = joins.salted_lookup_join(
        generate_orders(spark, 2**30), key_map_df, "customer_id", {"0": 4}
    )
    plan_above_broadcast, broadcast_node, _ = get_physical_plan(joined_df).partition(
        "BroadcastExchange"
    )
    assert broadcast_node and "Exchange" not in plan_above_broadcast


def test_repair_does_not_reshuffle_fact_when_partitions_outnumber_buckets(
    spark, tmp_path
):
    job = JOBS["repair_late_keys"]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            make_order("O1", customer_id="late"),
            make_order("O2", customer_id="never"),
        ],
        bronze_customers=[{"customer_id": "late", "batch_id": B2}],
    )
    num_partitions = str(spark.sparkContext.defaultParallelism + 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        assert count_order_shuffles(spark, job, data_dir) == 1
        with session_settings(spark, NO_BROADCAST_CONF):
            assert_matches_sql(job(spark, data_dir), data_dir, get_job_statement(job))
