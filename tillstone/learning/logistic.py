"""Logistic regression on pre-aggregated, weighted rows.

Features are quantized, and rows with identical features are counted before training. The optimizer
then iterates over a small table of weighted bins, so the input is scanned only once. The model is
a small set of named weights, scored as a plain column expression. Categorical features, which may
have any cardinality, get an effects table from :func:`fit_level_effects` instead.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.runtime import create_local_dataframe
from tillstone.scratch import materialize
from tillstone.sources.filesystem import HadoopFileSystem

_NEWTON_STEPS = 12
_STEPS_PER_LOG_UNIT = 4


def quantized_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)`` rounded to the nearest 0.25, treating null and negative values as 0."""
    return (
        F.rint(F.log1p(F.greatest(value, F.lit(0))) * _STEPS_PER_LOG_UNIT)
        / _STEPS_PER_LOG_UNIT
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression with an intercept and one coefficient per numeric feature."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> "LogisticModel":
        """Fit a model that predicts the boolean ``label_col``. Features and labels must be non-null.

        A pseudo-observation with weight 0.5 is added for each class, so that fitting succeeds even
        on empty or single-class input.
        """
        bins = materialize(
            df.groupBy(*feature_cols, F.col(label_col).cast("double").alias("label"))
            .agg(F.count("*").cast("double").alias("weight"))
            .sortWithinPartitions(*feature_cols, "label")
        )
        prior = create_local_dataframe(
            df.sparkSession,
            [([0.0] * len(feature_cols), label, 0.5) for label in (0.0, 1.0)],
            "features array<double>, label double, weight double",
        )
        encoded = bins.select(
            F.array(*feature_cols).cast("array<double>"), "label", "weight"
        )
        training_data = prior.union(encoded).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
            training_data
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        return cls(**json.loads(spark.read.text(f"{path}/weights.json").first().value))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        HadoopFileSystem(spark).create(f"{path}/weights.json", json.dumps(asdict(self)))

    def log_odds(self) -> Column:
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))


def fit_level_effects(
    df: DataFrame,
    feature_col: str,
    label_col: str,
    log_odds: Column,
    prior_variance: float,
) -> DataFrame:
    """Estimate the additive ``effect`` of each level of ``feature_col`` on ``log_odds``.

    Effects are maximum a posteriori (MAP) estimates, shrunk towards zero by a normal prior with
    variance ``prior_variance``. Rows are binned by log odds rounded to two decimal places, which
    bounds the number of bins per level regardless of its row count.
    """
    bins = df.groupBy(feature_col, F.round(log_odds, 2).alias("log_odds")).agg(
        F.count("*").alias("rows"), F.count_if(label_col).alias("hits")
    )
    levels = bins.groupBy(feature_col).agg(
        F.sum("hits").alias("hits"),
        F.sort_array(F.collect_list(F.struct("log_odds", "rows"))).alias("cells"),
    )

    def newton_step(effect: Column, _iteration: Column) -> Column:
        def sum_probs(power: int) -> Column:
            def add_bin(acc: Column, bin_stats: Column) -> Column:
                return (
                    acc
                    + bin_stats["rows"]
                    * sigmoid(bin_stats["log_odds"] + effect) ** power
                )

            return F.aggregate("cells", F.lit(0.0), add_bin)

        step = (F.col("hits") - sum_probs(1) - effect / prior_variance) / (
            sum_probs(1) - sum_probs(2) + 1 / prior_variance
        )
        return effect + F.tanh(step)

    effect = F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), F.lit(0.0), newton_step
    )
    return levels.select(feature_col, effect.alias("effect"))
