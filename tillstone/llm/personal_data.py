"""Detect personal data (PII) using regex rules and bootstrapped context patterns.

Emails, IP addresses, card numbers and phone numbers matched by the rules are the *seeds*. The words
around them are lexical *patterns*, and every token that looks like an identifier is an *instance*
of the patterns around it. Confidence propagates over this graph from instances to patterns and back
for a few iterations, as in Snowball (Agichtein and Gravano, 2000). A pattern that mostly occurs
with one kind, such as "call me on _", then detects identifiers in formats that no rule covers.

Each pattern's support is split between the kinds, so a generic context like "the _" is not accepted
for any of them. Texts are read once and never shuffled, and the graph stays in Spark.
"""

import re
from collections.abc import Iterator
from itertools import accumulate

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.documents import select_id_and_text
from tillstone.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    apply_rules,
    sort_spans,
    span,
    iter_matching_texts,
)
from tillstone.llm.tasks import Batches, Columns, map_batches, slice_batches
from tillstone.operators.joins import hide_partitioning, lookup_join
from tillstone.scratch import materialize


def _is_ip_address(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = match[0].replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(match: regex.Match) -> bool:
    return 8 <= sum(map(str.isdigit, match[0])) <= 15


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# The lookbehinds do not affect what matches. They avoid retrying a long run at every position.
RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _is_ip_address,
    ),
    Rule("card", "[0-9](?:[ -]?[0-9]++)++", "[0-9]([ -]?[0-9]){15}", _is_card_number),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number),
)
BASE_KINDS = tuple(rule.kind for rule in RULES)
DISCOVERED_PREFIX = "likely_"

# An identifier is a grouped number or a compound token, and has a digit, at sign or underscore.
_IDENTIFIER_HINT = re.compile("[0-9@_]")
_IDENTIFIER = re.compile(
    r"(?<![\w+(])[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)+(?![\w@])|@?\w++(?:[.@:/+-]\w++)*+"
)
_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_TOKEN = re.compile(r"\w+|[:=#]")
_CONTEXT_CHARS = 64
_CONTEXT_WORDS = 3
_SCAN_SCHEMA = (
    f"doc_id bigint, spans {SPANS_TYPE}, mentions array<struct<"
    "start: bigint, end: bigint, instance: string, seed_kind: string, patterns: array<string>>>"
)
# Pseudo-count of negative instances added to every pattern, so that rare patterns score low.
_PRIOR_NEGATIVES = 1
# An unlabelled instance may be a true positive, so it only partly counts against its pattern.
_UNKNOWN_WEIGHT = 0.25


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, iterations: int = 3
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row of ``docs``, with spans sorted by kind and start.

    The seed kinds are ``email``, ``ip``, ``card`` and ``phone``. They are followed by identifiers
    whose context matches a pattern with at least ``min_confidence``, labelled ``likely_phone`` etc.

    Null and empty texts have no spans, and runtime is linear in text length. Rows with a null or
    duplicate id are treated like any other, but an instance counts only once per pattern, however
    often it occurs. Confidence ties resolve to the last kind by name. Other columns are ignored,
    and empty input returns no rows.
    """
    scanned = materialize(scan(docs).withColumn("row", F.monotonically_increasing_id()))
    patterns = learn_patterns(scanned, min_confidence, iterations)
    candidates = _explode_mention_patterns(scanned, "row").filter(F.isnull("seed_kind"))
    kind = F.concat(F.lit(DISCOVERED_PREFIX), F.col("best.kind"))
    discovered = (
        lookup_join(candidates, patterns, "pattern", "inner")
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("row")
        .agg(
            F.collect_list(span(kind, F.col("start"), F.col("end"))).alias("discovered")
        )
    )
    spans = F.coalesce(F.concat("spans", "discovered"), "spans")
    joined = scanned.join(materialize(discovered), "row", "left")
    return joined.select(
        "doc_id", sort_spans(spans, BASE_KINDS, by_kind=True).alias("spans")
    )


def scan(docs: DataFrame) -> DataFrame:
    """Extract each row's seed ``spans`` and its instance ``mentions`` with their patterns."""
    return map_batches(select_id_and_text(docs), _scan_batches, _SCAN_SCHEMA)


def learn_patterns(
    scanned: DataFrame, min_confidence: float = 0.7, iterations: int = 3
) -> DataFrame:
    """Learn context patterns from the materialized output of :func:`scan`.

    Returns each ``pattern`` that reaches ``min_confidence``, with its ``kind`` and ``confidence``.

    A pattern's confidence for a kind is a weighted mean of its distinct instances' confidence for
    that kind. Seeds have confidence 1, and other instances inherit that of their best accepted
    pattern. Confidence therefore decays with distance from the seeds, which prevents semantic drift.
    """
    if not 0.5 < min_confidence <= 1 or iterations < 1:
        raise ValueError(
            "Confidence must be over a half and at most 1, and iterations at least 1"
        )
    by_edge = _explode_mention_patterns(scanned).groupBy("pattern", "instance")
    edges = materialize(by_edge.agg(F.max("seed_kind").alias("seed_kind")))
    seeds = edges.filter(F.isnotnull("seed_kind")).select(
        "instance", F.lit(1.0).alias("confidence"), F.col("seed_kind").alias("kind")
    )
    instance_labels, total_confidence = seeds, None
    for _ in range(iterations):
        patterns = materialize(_score_patterns(edges, instance_labels, min_confidence))
        previous_total = total_confidence
        total_confidence = patterns.agg(F.sum(_to_decimal("confidence"))).first()[0]
        if total_confidence == previous_total:
            break
        extracted = lookup_join(edges, patterns, "pattern", "inner")
        instance_labels = seeds.unionByName(extracted.select(seeds.columns))
    return patterns


def _explode_mention_patterns(scanned: DataFrame, *passthrough_cols: str) -> DataFrame:
    mentions = scanned.select(*passthrough_cols, F.inline("mentions"))
    return mentions.withColumn("pattern", F.explode("patterns")).drop("patterns")


def _score_patterns(
    edges: DataFrame, instance_labels: DataFrame, min_confidence: float
) -> DataFrame:
    best_labels = instance_labels.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    labelled_edges = hide_partitioning(lookup_join(edges, best_labels, "instance"))
    support_by_kind = [
        F.struct(
            F.sum(
                F.when(F.col("best.kind") == kind, _to_decimal("best.confidence"))
            ).alias("support"),
            F.lit(kind).alias("kind"),
        )
        for kind in BASE_KINDS
    ]
    weight = F.when(F.isnull("best"), _UNKNOWN_WEIGHT).otherwise(1)
    scored = labelled_edges.groupBy("pattern").agg(
        F.greatest(*support_by_kind).alias("best"), F.sum(weight).alias("instances")
    )
    confidence = F.col("best.support").cast("double") / (
        F.col("instances") + _PRIOR_NEGATIVES
    )
    patterns = scored.select("pattern", "best.kind", confidence.alias("confidence"))
    return patterns.filter(F.col("confidence") >= min_confidence)


def _to_decimal(confidence_col: str) -> Column:
    """Cast to decimal so sums are order-independent and results at the threshold are deterministic."""
    return F.col(confidence_col).cast("decimal(7, 6)")


def _scan_batches(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        spans = apply_rules(RULES, batch["text"])
        mentions = [[] for _ in spans]
        for row, text in iter_matching_texts(batch["text"], _IDENTIFIER_HINT.pattern):
            mentions[row] = [
                (
                    start,
                    end,
                    text[start:end].lower(),
                    kind,
                    _extract_context_patterns(text, start, end),
                )
                for kind, start, end in (
                    *spans[row],
                    *_find_non_seed_identifiers(text, spans[row]),
                )
            ]
        yield {"doc_id": batch["doc_id"], "spans": spans, "mentions": mentions}


def _find_non_seed_identifiers(
    text: str, seeds: list[Span]
) -> Iterator[tuple[None, int, int]]:
    seed_mask = bytearray(len(text))
    for _, start, end in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in _IDENTIFIER.finditer(text):
        is_identifier = len(
            match[0]
        ) >= _MIN_IDENTIFIER_CHARS and _IDENTIFIER_HINT.search(match[0])
        if is_identifier and seed_mask.find(1, *match.span()) < 0:
            yield None, *match.span()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the one to three words before a mention, and from one word on each side."""
    preceding_tokens = _CONTEXT_TOKEN.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )
    next_token = _CONTEXT_TOKEN.search(text[end : end + _CONTEXT_CHARS].lower())
    nearest_first = reversed(preceding_tokens[-_CONTEXT_WORDS:])
    patterns = list(
        accumulate(nearest_first, lambda acc, word: f"{word} {acc}", initial="_")
    )[1:]
    return (
        [*patterns, f"{patterns[0]} {next_token[0]}"]
        if patterns and next_token
        else patterns
    )
