"""Order cancellation risk model.

A logistic regression is fitted on order size features. Per-level effects for payment method,
category and customer are then fitted in that order. Each adjusts the log odds for the residual
left by the previous stages and is shrunk towards zero.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.feeds import CANCELLED, DELIVERED, ORDERS
from tillstone.functions.money import finite_or_null
from tillstone.functions.text import normalize_text
from tillstone.learning.logistic import (
    LogisticModel,
    quantized_log1p,
    fit_level_effects,
    sigmoid,
)
from tillstone.operators.joins import lookup_join
from tillstone.operators.sales import with_category
from tillstone.operators.versions import get_current_rows
from tillstone.scratch import materialize

NUMERIC_FEATURES = ("log_amount", "log_quantity", "has_amount")

# Prior variance of each categorical feature's level effects, on the log-odds scale.
TEXT_FEATURES = {"payment_method": 1.0, "category": 0.1, "customer_id": 0.5}


def order_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build features for each current order. The ``was_cancelled`` label is null until its status is final."""
    current_orders = get_current_rows(orders, ORDERS, *ORDERS.attributes[:-1])
    status = normalize_text("status")
    amount = finite_or_null(
        F.coalesce("total_amount", F.col("quantity") * F.col("unit_price"))
    )
    return with_category(current_orders, products).select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(status.isin(CANCELLED, DELIVERED), status == CANCELLED).alias(
            "was_cancelled"
        ),
        F.coalesce(normalize_text("payment_method"), F.lit("")).alias("payment_method"),
        F.coalesce(normalize_text("category"), F.lit("")).alias("category"),
        quantized_log1p(amount).alias("log_amount"),
        quantized_log1p(F.col("quantity")).alias("log_quantity"),
        F.when(amount > 0, 1.0).otherwise(0.0).alias("has_amount"),
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression plus a table of level effects for each categorical feature."""

    regression: LogisticModel
    effects: dict[str, DataFrame]

    @classmethod
    def train(cls, features: DataFrame) -> "CancellationModel":
        """Train on the cancelled and delivered orders from :func:`order_features`."""
        labelled = features.filter(F.isnotnull("was_cancelled"))
        model = cls(LogisticModel.fit(labelled, "was_cancelled", NUMERIC_FEATURES), {})
        for name, prior_variance in TEXT_FEATURES.items():
            scored = model._with_log_odds(labelled)
            effects = fit_level_effects(
                scored, name, "was_cancelled", F.col("log_odds"), prior_variance
            )
            model.effects[name] = materialize(effects)
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationModel":
        effects = {
            name: spark.read.parquet(f"{path}/{name}_effects") for name in TEXT_FEATURES
        }
        return cls(LogisticModel.load(spark, path), effects)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(spark, path)
        for name, effects in self.effects.items():
            effects.write.parquet(f"{path}/{name}_effects")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``cancel_probability``. Order status is not used in scoring."""
        probability = sigmoid(F.col("log_odds")).alias("cancel_probability")
        return self._with_log_odds(features).select(*features.columns, probability)

    def _with_log_odds(self, features: DataFrame) -> DataFrame:
        scored = features.withColumn("log_odds", self.regression.log_odds())
        for name, effects in self.effects.items():
            adjusted_log_odds = F.col("log_odds") + F.zeroifnull("effect")
            scored = (
                lookup_join(scored, effects, name)
                .withColumn("log_odds", adjusted_log_odds)
                .drop("effect")
            )
        return scored
