"""Check that the models beat simple baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import query_rows, assert_same_rows, collect_sorted_rows
from tests.shop_data import make_raw_df
from tillstone.defaults import FORECAST_START, TRAINING_CUTOFF
from tillstone.feeds import ORDERS, PRODUCTS
from tillstone.learning import cancellation, categories, churn, forecast, jobs
from tillstone.learning.logistic import LogisticModel
from tillstone.runtime import create_local_dataframe
from tillstone.sources.tables import read_raw
from tillstone.sources.versioned import VersionedTable


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_cancellation_risk_beats_payment_method_baseline(spark, data_dir):
    scored_pdf = (
        jobs.cancellation_risk(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("order_id")
    )
    query = f"""
        SELECT order_id, status, (
            SELECT avg((t.status = 'cancelled')::INT) FROM current_orders t
            WHERE t.status IN ('cancelled', 'delivered') AND t.order_date < '{TRAINING_CUTOFF}'
              AND t.payment_method IS NOT DISTINCT FROM o.payment_method)
        FROM current_orders o WHERE order_date >= '{TRAINING_CUTOFF}'"""
    baseline_pdf = pd.DataFrame(
        query_rows(data_dir, query), columns=["order_id", "status", "rate"]
    )
    assert sorted(scored_pdf.index) == sorted(baseline_pdf.order_id)
    assert scored_pdf.cancel_probability.between(0, 1).all()

    labelled_pdf = (
        baseline_pdf.join(scored_pdf, "order_id")
        .dropna(subset="was_cancelled")
        .fillna({"rate": 0})
    )
    labels = set(zip(labelled_pdf.status, labelled_pdf.was_cancelled))
    assert labels == {("cancelled", True), ("delivered", False)}
    auc_gain = area_under_roc(
        labelled_pdf.cancel_probability, labelled_pdf.was_cancelled
    )
    auc_gain -= area_under_roc(labelled_pdf.rate, labelled_pdf.was_cancelled)
    bias = labelled_pdf.cancel_probability.mean() - labelled_pdf.was_cancelled.mean()
    assert auc_gain >= 0.02 and abs(bias) <= 0.03


def test_saved_cancellation_model_reproduces_scores_without_labels(
    spark, small_dir, tmp_path
):
    scored_df = jobs.cancellation_risk(spark, small_dir, str(tmp_path)).drop(
        "was_cancelled"
    )
    orders_df = read_raw(spark, small_dir, ORDERS)
    products_df = read_raw(spark, small_dir, PRODUCTS)
    features_df = cancellation.order_features(orders_df, products_df)
    holdout_df = features_df.where(F.col("order_date") >= TRAINING_CUTOFF)
    model = cancellation.CancellationModel.load(
        spark, str(tmp_path / "cancellation_model")
    )
    rescored_df = model.score(holdout_df.drop("was_cancelled")).select(
        *scored_df.columns
    )
    assert_same_rows(collect_sorted_rows(rescored_df), collect_sorted_rows(scored_df))


def test_churn_risk_is_comparable_to_recency_and_beats_constant_baseline(
    spark, data_dir
):
    result_df = jobs.churn_risk(spark, data_dir)
    query = f"""
        SELECT customer_id, min(age) FILTER (age > 0) AS recency, NOT bool_or(age BETWEEN -89 AND 0)
        FROM (SELECT customer_id, DATE '{TRAINING_CUTOFF}' - order_date AS age FROM sales)
        GROUP BY customer_id HAVING recency IS NOT NULL"""
    assert_same_rows(
        collect_sorted_rows(result_df.drop("churn_probability")),
        query_rows(data_dir, query),
    )

    scored_pdf = result_df.toArrow().to_pandas()
    risk = scored_pdf.churn_probability
    churned = scored_pdf.churned
    assert risk.between(0, 1).all()
    assert (
        area_under_roc(risk, churned)
        >= area_under_roc(scored_pdf.recency_days, churned) - 0.03
    )
    assert ((risk - churned) ** 2).mean() < churned.var(ddof=0)


def test_churn_risk_is_unchanged_without_post_cutoff_orders(spark, small_dir, tmp_path):
    expected = collect_sorted_rows(
        jobs.churn_risk(spark, small_dir, str(tmp_path)).drop("churned")
    )
    purchase_days_df = churn.get_purchase_days(read_raw(spark, small_dir, ORDERS))
    history_df = purchase_days_df.where(F.col("order_date") < TRAINING_CUTOFF)
    saved_model = LogisticModel.load(spark, str(tmp_path / "churn_model"))
    for model in (saved_model, churn.train(history_df, TRAINING_CUTOFF)):
        assert_same_rows(
            collect_sorted_rows(
                churn.score(model, history_df, TRAINING_CUTOFF).drop("churned")
            ),
            expected,
        )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_segments_have_low_inertia_and_centroids_are_saved(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    result_df = jobs.customer_segments(spark, data_dir, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("segment")),
        query_rows(data_dir, "SELECT * FROM buyer_measures"),
    )

    rfm_pdf = result_df.toArrow().to_pandas()
    log_features = np.log1p(
        rfm_pdf[["recency_days", "frequency", "revenue"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(rfm_pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert sorted(set(rfm_pdf.segment)) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[rfm_pdf.index, rfm_pdf.segment].sum()
        <= 0.35 * scaled_features.size
    )
    assert (squared_distances.argmin(axis=1) == rfm_pdf.segment).mean() >= 0.95

    saved_segments = np.array(
        collect_sorted_rows(VersionedTable(spark, str(tmp_path / "segments")).read())
    )
    assert saved_segments[:, 1].tolist() == rfm_pdf.groupby("segment").size().tolist()
    assert saved_segments[:, 2:5] == pytest.approx(centroids)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "large_dir"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        SELECT DISTINCT customer_id, product_id, order_date < '{TRAINING_CUTOFF}'
        FROM sales SEMI JOIN raw_products USING (product_id) WHERE order_date IS NOT NULL"""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, is_before_cutoff in query_rows(data_dir, query):
        (train_items if is_before_cutoff else test_items)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *rec in sorted(
        collect_sorted_rows(jobs.product_recommendations(spark, data_dir))
    ):
        recs_by_customer[customer].append(rec)

    assert recs_by_customer.keys() == {
        customer
        for customer in train_items
        if len(train_items[customer]) < len(buyer_counts)
    }
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        ranks, products, scores = zip(*recs)
        best_sellers = set(
            islice((p for p in popular_products if p not in train_items[customer]), 10)
        )
        assert list(ranks) == list(range(1, len(best_sellers) + 1))
        assert len(
            {p for p in products if p in buyer_counts} - train_items[customer]
        ) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += not test_items[customer].isdisjoint(products)
        baseline_hits += not test_items[customer].isdisjoint(best_sellers)
    assert tables != "large_dir" or hits > baseline_hits


def test_forecast_beats_trailing_four_week_mean(spark, large_dir):
    query = """
        SELECT category, order_date, sum(units)::BIGINT
        FROM sales JOIN current_products USING (product_id)
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    units = Counter({row[:2]: row[2] for row in query_rows(large_dir, query)})
    rows = collect_sorted_rows(jobs.demand_forecast(spark, large_dir))
    train_categories = {category for category, day in units if day < FORECAST_START}
    forecast_dates = [FORECAST_START + timedelta(offset) for offset in range(28)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, d, units[c, d]) for c in train_categories for d in forecast_dates],
    )

    baseline_means = {
        c: sum(units[c, day - timedelta(28)] for day in forecast_dates) / 28
        for c in train_categories
    }
    total_abs_error = sum(abs(predicted - actual) for _, _, actual, predicted in rows)
    assert min(row[3] for row in rows) >= 0
    assert total_abs_error < sum(
        abs(baseline_means[category] - actual) for category, _, actual, _ in rows
    )


def test_forecast_ignores_future_sales_and_single_outlier(spark):
    steady_sales = [
        ("Toys", FORECAST_START - timedelta(offset), 5, 10) for offset in range(1, 71)
    ]
    ignored_sales = [
        ("Toys", date(2024, 11, 20), 0, 900),
        ("Toys", FORECAST_START, 900, 900),
    ]
    schema = "category string, order_date date, order_count bigint, units bigint"
    forecast_df = forecast.forecast(
        create_local_dataframe(spark, steady_sales + ignored_sales, schema),
        FORECAST_START,
    )
    assert [row[2] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        [10] * 28
    )


def test_category_model_beats_majority_baseline_and_can_be_reloaded(
    spark, large_dir, tmp_path
):
    predictions_df = jobs.category_from_name(spark, large_dir, str(tmp_path))
    query = """
        SELECT product_id, category, CASE WHEN category IS NULL THEN 'unlabelled'
               WHEN md5(product_id) < '3' THEN 'test' ELSE 'train' END
        FROM current_products"""
    assert_same_rows(
        collect_sorted_rows(predictions_df.drop("predicted_category")),
        query_rows(large_dir, query),
    )

    predictions_pdf = predictions_df.toArrow().to_pandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.data_split == split]
        for split in ("train", "test")
    )
    baseline_accuracy = (test_pdf.category == train_pdf.category.mode()[0]).mean()
    assert predictions_pdf.predicted_category.isin(train_pdf.category).all()
    assert (
        test_pdf.category == test_pdf.predicted_category
    ).mean() >= baseline_accuracy + 0.3

    model_df = VersionedTable(spark, str(tmp_path / "category_model")).read()
    null_name_prediction_df = categories.predict(
        model_df, make_raw_df(spark, PRODUCTS, {}).drop("category")
    )
    assert null_name_prediction_df.first().predicted_category in set(train_pdf.category)
