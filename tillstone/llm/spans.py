"""Text spans, each with a ``kind``, a ``start`` and an exclusive ``end`` offset in code points."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

Span = tuple[str, int, int]


class Rule(NamedTuple):
    """A regex rule for one span kind: the leftmost, non-overlapping matches that pass ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text containing such a match. It is much
    cheaper to evaluate and lets most texts skip the full search.
    """

    kind: str
    pattern: str
    hint: str
    accepts: Callable[[regex.Match], bool] = bool


def apply_rules(rules: Iterable[Rule], texts: pa.Array) -> list[list[Span]]:
    """Return the matching spans for each text, ordered by rule and then by start."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in rules:
        for row, text in iter_matching_texts(texts, rule.hint):
            matches = filter(rule.accepts, regex.finditer(rule.pattern, text))
            spans[row] += [(rule.kind, *match.span()) for match in matches]
    return spans


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over (row index, text) for the texts that contain a match of an RE2 pattern."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def sort_spans(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Sort spans by (start, kind), or by (kind, start) if ``by_kind``. Unlisted kinds sort last."""

    def with_sort_keys(item: Column) -> Column:
        kind_rank = F.nullifzero(F.array_position(F.lit(list(kinds)), item["kind"]))
        keys = [item["start"], F.coalesce(kind_rank, F.lit(len(kinds) + 1))]
        return F.struct(*(keys[::-1] if by_kind else keys), item.alias("item"))

    return F.sort_array(F.transform(spans, with_sort_keys))["item"]


def summarise_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns with a count per base kind, a hash of the base spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda item: item["kind"].isin(*kinds))

    def format_spans(items: Column) -> Column:
        formatted = F.transform(
            items,
            lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"]),
        )
        return F.array_join(formatted, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
