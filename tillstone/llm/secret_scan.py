"""Detect credentials by pattern matching, and unknown formats by randomness testing.

Every long token is scored with the tests in :mod:`tillstone.llm.randomness`. A corpus contains many
long words and identifiers, some of which look random by chance, so the cutoff is set by the
Benjamini-Hochberg procedure over all tokens in the corpus. Each length band has its own cutoff, so
the many short tokens cannot mask long keys, and high-confidence long keys cannot cause false
positives among short words.

Texts are read once and never shuffled. The cutoffs are computed from a fixed-size histogram.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm.documents import select_id_and_text
from tillstone.llm.randomness import infer_encoding, p_value, run_randomness_tests
from tillstone.llm.spans import (
    SPANS_TYPE,
    Rule,
    apply_rules,
    sort_spans,
    span,
    iter_matching_texts,
)
from tillstone.llm.tasks import Batches, Columns, map_batches, slice_batches
from tillstone.scratch import materialize

_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=]"""

RULES = (
    Rule(
        "assign",
        rf"""(?ai){_ASSIGNMENT} *["']?([A-Za-z0-9+/_.=-]+)""",
        hint=f"(?i){_ASSIGNMENT}",
        accepts=lambda match: len(match[1]) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", "[0-9a-f]{16,}", hint="[0-9a-f]{16}"),
)
BASE_KINDS = tuple(rule.kind for rule in RULES)
RANDOM = "random"

_SCAN_SCHEMA = (
    f"doc_id bigint, spans {SPANS_TYPE}, "
    "tokens array<struct<start: bigint, end: bigint, encoding: string, p_value: double>>"
)
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-30


def scan(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return each row's rule-matched ``spans`` and its ``tokens`` with encodings and p-values.

    A token is a run of at least ``min_length`` base64 symbols. If it is only partly random, such as
    a key with a prefix or at the end of a path, its long alphanumeric parts are tested separately.
    """
    if min_length < 3:
        raise ValueError("The tests need tokens of at least three symbols")
    return map_batches(
        select_id_and_text(docs), partial(_scan_batches, min_length), _SCAN_SCHEMA
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with spans sorted by start and then kind.

    ``assign`` is a long value assigned to a name such as ``password``, ``access`` is an access key
    ID, and ``hex`` is a long hexadecimal number. ``random`` is a token flagged by the randomness
    tests, whether or not it also matches a known pattern.

    Null and empty texts have no spans, and runtime is linear in text length. Rows with a null or
    duplicate ID are scanned normally. Tokens tied at a cutoff are all reported. Other columns are
    ignored, and empty input returns no rows.
    """
    scanned_df = materialize(scan(docs, min_length))
    tokens_df = scanned_df.select(F.explode("tokens").alias("token"))
    cutoffs = _compute_cutoff_levels(tokens_df, false_discovery_rate)
    cutoff_by_band = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<bigint>"),
        F.lit(list(cutoffs.values())).cast("array<bigint>"),
    )
    flagged_tokens = F.filter(
        "tokens",
        lambda token: _p_value_level(token) >= cutoff_by_band[_length_band(token)],
    )
    random_spans = F.transform(
        flagged_tokens, lambda token: span(F.lit(RANDOM), token["start"], token["end"])
    )
    spans = sort_spans(F.concat("spans", random_spans), BASE_KINDS, by_kind=False)
    return scanned_df.select("doc_id", spans.alias("spans"))


def _length_band(token: Column) -> Column:
    return F.floor(F.log2(token["end"] - token["start"] + 0.5))


def _p_value_level(token: Column) -> Column:
    """Bucket the p-value on a log scale, rounding towards 1 to keep Benjamini-Hochberg valid."""
    neg_log_p = -F.log10(F.greatest(token["p_value"], F.lit(_MIN_P_VALUE)))
    return F.floor(neg_log_p * _LEVELS_PER_DECADE)


def _compute_cutoff_levels(tokens_df: DataFrame, fdr: float) -> dict[int, int]:
    """Return the Benjamini-Hochberg cutoff level for each length band that has discoveries."""
    token = F.col("token")
    band_window = Window.partitionBy("band")
    histogram_df = tokens_df.groupBy(
        _length_band(token).alias("band"), _p_value_level(token).alias("level")
    ).count()
    rank = F.sum("count").over(band_window.orderBy(F.desc("level")))
    thresholds_df = histogram_df.withColumn(
        "bound", fdr * rank / F.sum("count").over(band_window)
    )
    significant_df = thresholds_df.filter(
        F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE) <= F.col("bound")
    )
    return dict(significant_df.groupBy("band").agg(F.min("level")).collect())


def _scan_batches(min_length: int, batches: Batches) -> Iterator[Columns]:
    pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    for batch in slice_batches(batches):
        tokens = [[] for _ in range(batch.num_rows)]
        for row, text in iter_matching_texts(batch["text"], pattern):
            for match in re.finditer(pattern, text):
                tokens[row] += _score_token_or_parts(
                    match[0], match.start(), min_length
                )
        spans = apply_rules(RULES, batch["text"])
        yield {"doc_id": batch["doc_id"], "spans": spans, "tokens": tokens}


def _score_token_or_parts(token: str, start: int, min_length: int) -> list[dict]:
    token_score = _score_token(token, start)
    parts = list(re.finditer("[A-Za-z0-9]+", token))
    long_parts = [part for part in parts if min_length <= len(part[0]) < len(token)]
    if not long_parts:
        return [token_score]
    # A long key can make the entire token look random even when the remainder is clearly a path.
    remainder = "".join(part[0] for part in parts if len(part[0]) < min_length)
    remainder_is_structured = (
        len(remainder) >= min_length and _score_token(remainder, start)["p_value"] == 1
    )
    if token_score["p_value"] < 1 and not remainder_is_structured:
        return [token_score]
    return [_score_token(part[0], start + part.start()) for part in long_parts]


def _score_token(token: str, start: int) -> dict:
    encoding = infer_encoding(token)
    return {
        "start": start,
        "end": start + len(token),
        "encoding": encoding and encoding.name,
        "p_value": (
            p_value(run_randomness_tests(token, encoding), len(token))
            if encoding
            else 1.0
        ),
    }
