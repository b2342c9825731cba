"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled rows, and the weights are trained on a bounded
sample. In each epoch every shard of the sample runs FTRL from the same state, and Spark averages
the updates (iterative parameter mixing; McDonald, Hall and Mann, 2010). A holdout split of the
sample is then used for temperature scaling. Model size depends only on the number of languages,
and inference is a single pass without a shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.llm.documents import doc_id, sanitized_text
from tillstone.llm.ngrams import NUM_FEATURES, inverse_document_frequencies, tf_idf
from tillstone.llm.softmax import Ftrl, fit_temperature, softmax
from tillstone.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    ship_library,
    slice_batches,
)
from tillstone.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_ROWS_PER_SHARD = 1000
_HOLDOUT_SHARD = -1
_HOLDOUT_MODULUS = 10
_MAX_EXCERPT_WORDS = 8
_EXAMPLES_SCHEMA = "shard int, draw bigint, label int, features binary, values binary"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. ``rows`` maps each feature to its row of ``weights``.

    Each row has one weight per language. All features zeroed by L1 regularisation share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights.take(self.rows.take(features), axis=0)

    def classify(self, text: str) -> tuple[str, float]:
        """Return the most likely language of ``text`` and its calibrated probability."""
        if not self.languages:
            return UNDETERMINED, 0.0
        probs = softmax(
            self.logits(*tf_idf(text, self.idf)).astype(float) / self.temperature
        )
        best = probs.argmax()
        return self.languages[best], float(probs[best])


def fit(
    labelled: DataFrame, max_rows: int = 8000, epochs: int = 3, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a classifier using only the ``text`` and ``lang`` columns of ``labelled``.

    The weights and temperature are fitted on at most ``max_rows`` distinct texts, sampled by hash
    and balanced across languages as far as their sizes allow. Each text is used both in full and
    as a short excerpt, so that scores are also calibrated for texts of only a few words.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), sanitized_text())
    rows = rows.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    rows = rows.withColumn("draw", F.xxhash64("lang", "text"))
    text_hashes = materialize(rows.groupBy("lang", "draw").count())
    lang_stats = text_hashes.groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum("count").alias("rows")
    )
    lang_stats = lang_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    if not lang_stats:
        return LanguageModel((), np.empty(0), np.empty(0), np.empty((0, 0)))

    text_counts = {stats.lang: stats.texts for stats in lang_stats}
    idf = inverse_document_frequencies(rows, sum(stats.rows for stats in lang_stats))
    num_shards = ceil(min(max_rows, sum(text_counts.values())) / _ROWS_PER_SHARD)
    examples = _build_examples(
        rows, _sample_texts(text_hashes, text_counts, max_rows, num_shards), idf
    )
    training = examples.filter(F.col("shard") != _HOLDOUT_SHARD)
    seen_features = np.flatnonzero(idf)
    weights = _train(
        training, seen_features, len(text_counts), num_shards, epochs, optimiser
    )

    active = weights.any(axis=1)
    feature_to_row = np.zeros(NUM_FEATURES, np.int32)
    feature_to_row[seen_features[active]] = np.arange(1, active.sum() + 1)
    model = LanguageModel(
        tuple(text_counts),
        idf,
        feature_to_row,
        np.insert(weights[active], 0, 0, axis=0),
    )
    return _calibrate(model, examples.filter(F.col("shard") == _HOLDOUT_SHARD))


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Classify the full ``text``, returning a struct of ``lang_pred`` and its probability ``score``.

    Null texts and texts with no letters get ``und`` with score 0. Ties resolve to the first
    language by name. Rows are classified independently, so duplicates and other columns have no
    effect.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_pylist()
        predictions = [
            (
                broadcast_model.value.classify(text.as_py())
                if is_classifiable
                else (UNDETERMINED, 0.0)
            )
            for text, is_classifiable in zip(texts, has_letter)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return identify_language(sanitized_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row.

    Rows with null or duplicate ids are included. Empty texts get ``und``, and long texts are not
    truncated. Empty input returns no rows.
    """
    predictions = docs.select(
        doc_id(), predict_language(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    prediction = predict_language(docs.sparkSession, model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )


def _sample_texts(
    text_hashes: DataFrame, text_counts: dict[str, int], max_rows: int, num_shards: int
) -> DataFrame:
    """Sample at most ``max_rows`` texts and return their hash (``draw``), ``label`` and ``shard``."""
    label = (F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1).cast("int")
    num_texts = F.get(F.lit(list(text_counts.values())), label)
    # A hash scaled by its language's text count approximates its rank within that language, so
    # sorting by it interleaves the languages.
    rank = F.shiftrightunsigned("draw", 1).cast("double") * num_texts
    bucket = F.pmod("draw", F.lit(num_shards * _HOLDOUT_MODULUS))
    held_out = (bucket < num_shards) & (num_texts >= 2 * _HOLDOUT_MODULUS)
    shard = F.when(held_out, _HOLDOUT_SHARD).otherwise(bucket % num_shards).cast("int")
    sampled_hashes = text_hashes.orderBy(rank, "draw").limit(max_rows)
    return sampled_hashes.select("draw", label.alias("label"), shard.alias("shard"))


def _build_examples(
    rows: DataFrame, sampled_hashes: DataFrame, idf: np.ndarray
) -> DataFrame:
    def vectorise(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            excerpts = map(_sample_excerpt, texts, batch["draw"].to_pylist())
            for variants in (texts, excerpts):
                vectors = [tf_idf(text, idf) for text in variants]
                yield {name: batch[name] for name in ("shard", "draw", "label")} | {
                    "features": [
                        features.astype("<i4").tobytes() for features, _ in vectors
                    ],
                    "values": [values.astype("<f4").tobytes() for _, values in vectors],
                }

    row_number = F.row_number().over(Window.partitionBy("draw").orderBy("label"))
    sample = (
        rows.join(F.broadcast(sampled_hashes), "draw")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return materialize(map_batches(sample, vectorise, _EXAMPLES_SCHEMA))


def _sample_excerpt(text: str, draw: int) -> str:
    words = text.split()
    start = (draw >> 16) % len(words)
    return " ".join(words[start : start + 1 + (draw >> 8) % _MAX_EXCERPT_WORDS])


def _iter_sparse_vectors(
    examples: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for features, values in zip(examples["features"], examples["values"]):
        yield np.frombuffer(features.as_py(), "<i4"), np.frombuffer(
            values.as_py(), "<f4"
        )


def _train(
    examples: DataFrame,
    seen_features: np.ndarray,
    num_classes: int,
    num_shards: int,
    epochs: int,
    optimiser: Ftrl,
) -> np.ndarray:
    """Train and return the weights for ``seen_features``."""
    sc = examples.sparkSession.sparkContext
    state = np.zeros((2, len(seen_features), num_classes), np.float32)
    for _ in range(epochs):
        broadcast_state = sc.broadcast((seen_features, state))
        train_shard = partial(_run_epoch, optimiser, broadcast_state)
        updates = map_groups(
            examples,
            ["shard"],
            2 * num_shards,
            train_shard,
            "cell bigint, sums float, squares float",
        )
        totals = updates.groupBy("cell").sum("sums", "squares").toArrow()
        indices, *deltas = (column.to_numpy() for column in totals.columns)
        state.reshape(2, -1)[:, indices] += np.array(deltas) / num_shards
        broadcast_state.unpersist()
    return optimiser.weights(state)


def _run_epoch(optimiser: Ftrl, shared: Broadcast, shard: pa.Table) -> Columns:
    seen_features, initial_state = shared.value
    feature_to_row = np.zeros(NUM_FEATURES, np.intp)
    feature_to_row[seen_features] = np.arange(len(seen_features))
    state = initial_state.copy()
    shard = shard.sort_by([("draw", "ascending"), ("values", "ascending")])
    # Sampling favours small hashes in large languages, so only the low bits give an unbiased order.
    shard = shard.take(np.argsort(shard["draw"].to_numpy() & 0xFFFFFF, kind="stable"))
    for label, (features, values) in zip(
        shard["label"].to_pylist(), _iter_sparse_vectors(shard)
    ):
        is_seen = values > 0
        optimiser.learn(
            state, feature_to_row[features[is_seen]], values[is_seen], label
        )
    sums, squares = (state - initial_state).reshape(2, -1)
    indices = np.flatnonzero((sums != 0) | (squares != 0))
    return {"cell": indices, "sums": sums[indices], "squares": squares[indices]}


def _calibrate(model: LanguageModel, held_out: DataFrame) -> LanguageModel:
    def compute_logits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            logits = [model.logits(*vector) for vector in _iter_sparse_vectors(batch)]
            yield {"label": batch["label"], "logits": logits}

    scored = sorted(
        map_batches(
            held_out, compute_logits, "label int, logits array<float>"
        ).collect()
    )
    if not scored:
        return model
    labels, logits = map(np.array, zip(*scored))
    return replace(model, temperature=fit_temperature(logits, labels))
