"""Detect benchmark contamination in documents with approximate string matching.

By the pigeonhole principle, an item that occurs with at most ``k`` edits keeps one of any ``k + 1``
pieces intact. Each item is split into that many pieces, documents are searched for exact pieces,
and only the window around a hit is verified, with the bit-parallel edit distance of Myers (1999).
No occurrence within ``k`` edits is missed. Any split is valid, so pieces avoid starting with an
n-gram that many items share, such as "which of the following", which would trigger verification of
all those items wherever it occurs.

Edit distance is measured in words, ignoring case, punctuation and whitespace. Items are broadcast
to avoid shuffling document text.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, count, islice, pairwise
from math import ceil

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.documents import (
    select_id_and_text,
    unique_column_name,
    sanitized_text,
)
from tillstone.llm.tasks import Batches, Columns, map_batches, slice_batches
from tillstone.operators.joins import lookup_join
from tillstone.operators.ordering import with_running_totals
from tillstone.runtime import union_all
from tillstone.scratch import materialize

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "item_words", "end_word")
MATCHES_SCHEMA = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)

_ANCHOR_WORDS = 3
_COMMON_NGRAM_THRESHOLD = 16
_ITEM_OVERHEAD_BYTES = 16
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Spaces, punctuation and symbols in Latin-1, General Punctuation, CJK and its full-width forms.
_UNICODE_SEPARATORS = (
    "\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\u2000-\u206f\u3000-\u3004\u3008-\u3020"
)
_UNICODE_SEPARATORS += "\uff01-\uff0f\uff1a-\uff20"
# Kana and Han are written without spaces, so each character counts as a word.
_SEPARATOR_OR_CJK_PATTERN = re.compile(
    f"[{_UNICODE_SEPARATORS}]|([\u3040-\u30ff\u3400-\u9fff])"
)
_UTF8_LEAD_BYTES = bytes([0xC2, *range(0xE2, 0xF0)])


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    *,
    min_words: int = 5,
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id``, ``text``) found in it.

    A match allows up to ``floor(error_rate * item_words)`` word insertions, deletions or
    substitutions. ``distance`` is the minimum edit distance, and ``end_word`` is the exclusive word
    offset at which the first occurrence with that distance ends.

    Items shorter than ``min_words`` words would match by chance, so they must equal the whole
    document word for word. Null and empty texts match nothing, and long texts are searched in full.
    Ids are only passed through, so null or duplicate ids get no special handling. Other columns are
    ignored, and if either table is empty there are no matches.

    Items are broadcast about ``block_bytes`` at a time. A larger benchmark takes several passes.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    block_matches = []
    for block in _split_benchmark(benchmark, block_bytes):
        items = docs.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in block.collect()]
        )
        search = partial(_search_batches, items, error_rate, min_words)
        block_matches.append(
            materialize(map_batches(select_id_and_text(docs), search, MATCHES_SCHEMA))
        )
        items.unpersist()
    return union_all(block_matches)


def with_fragments(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return the benchmark items plus fragments of multi-line items, under the same ids.

    Line deduplication removes the inner lines of an item that has leaked into several documents,
    leaving its first and last lines adjacent. The fragments are therefore each individual line and
    the first and last lines joined, provided they have at least ``min_words`` words.
    """
    lines = F.split("text", "\n")
    first_and_last = F.concat_ws("\n", F.element_at(lines, 1), F.element_at(lines, -1))
    fragments = benchmark.filter(F.size(lines) > 1).select(
        "item_id", F.explode(F.array_append(lines, first_and_last)).alias("text")
    )
    has_min_words = F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+")) >= min_words
    return benchmark.select("item_id", "text").union(fragments.filter(has_min_words))


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match, preserving all columns.

    To be safe, a match drops every row with the same id, and null ids are treated as equal.
    """
    join_key = unique_column_name(docs, "key")
    contaminated_ids = matches.select(F.col("doc_id").alias(join_key)).distinct()
    return lookup_join(
        docs, contaminated_ids, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )


def split_words(text: str) -> list[bytes]:
    """Split ``text`` into the normalized words used for edit distance."""
    casefolded = text.casefold()
    encoded = casefolded.encode()
    if any(lead_byte in encoded for lead_byte in _UTF8_LEAD_BYTES):
        encoded = _SEPARATOR_OR_CJK_PATTERN.sub(r" \1 ", casefolded).encode()
    return encoded.translate(_PUNCTUATION_TO_SPACE).split()


def find_best_match(item: Sequence[bytes], words: Sequence[bytes]) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any span of ``words``, and its end offset.

    Each column of the distance matrix is stored as two bit vectors, marking the rows with positive
    and negative vertical deltas. Python's arbitrary-precision integers allow any item length.
    """
    word_masks: dict[bytes, int] = defaultdict(int)
    for row, word in enumerate(item):
        word_masks[word] |= 1 << row
    full_mask = (1 << len(item)) - 1
    last_row = len(item) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _PieceIndex:
    """Inverted index of the pieces of a block of items, keyed by their leading n-gram."""

    def __init__(self, items: list[tuple], error_rate: float, min_words: int) -> None:
        self._ids_of = defaultdict(list)
        for item_id, text in items:
            if words := tuple(split_words(text)):
                self._ids_of[words].append(item_id)
        self._min_words = min_words
        self._items = [words for words in self._ids_of if len(words) >= min_words]
        self._budgets = [
            int(round(len(words) * error_rate, 9)) for words in self._items
        ]
        self._pieces = defaultdict(list)
        for item_index, starts in enumerate(
            _choose_piece_starts(self._items, self._budgets)
        ):
            words = self._items[item_index]
            for start, end in pairwise([*starts, len(words)]):
                piece = words[start:end]
                self._pieces[piece[:_ANCHOR_WORDS]].append(
                    (item_index, start, list(piece))
                )
        self._anchor_sizes = {len(anchor) for anchor in self._pieces}

    def matches(self, words: list[bytes]) -> Iterator[tuple]:
        """Yield the id, edit distance, word count and end offset of each item in ``words``."""
        if len(words) < self._min_words:
            for item_id in self._ids_of.get(tuple(words), ()):
                yield item_id, 0, len(words), len(words)
        for item_index, candidate_starts in self._hits(words).items():
            item = self._items[item_index]
            max_edits = self._budgets[item_index]
            vocabulary, best = set(item), (max_edits + 1, 0)
            for start, end in _merge_candidate_ranges(
                candidate_starts, len(item), max_edits
            ):
                window = words[start:end]
                # Prefilter: most hits are common phrases with too few of the item's words nearby.
                if sum(map(vocabulary.__contains__, window)) >= len(item) - max_edits:
                    distance, match_end = find_best_match(item, window)
                    best = min(best, (distance, start + match_end))
            if best[0] <= max_edits:
                for item_id in self._ids_of[item]:
                    yield item_id, best[0], len(item), best[1]

    def _hits(self, words: list[bytes]) -> dict[int, set[int]]:
        """Return candidate start offsets for each item with an exact piece match in ``words``."""
        candidate_starts = defaultdict(set)
        for size in self._anchor_sizes:
            for offset in compress(
                count(), map(self._pieces.__contains__, _iter_ngrams(words, size))
            ):
                for item_index, start, piece in self._pieces[
                    tuple(words[offset : offset + size])
                ]:
                    if words[offset : offset + len(piece)] == piece:
                        candidate_starts[item_index].add(offset - start)
        return candidate_starts


def _iter_ngrams(words: Sequence[bytes], size: int = _ANCHOR_WORDS) -> Iterator[tuple]:
    return zip(*(islice(words, offset, None) for offset in range(size)))


def _choose_piece_starts(
    items: list[tuple], edit_budgets: list[int]
) -> list[list[int]]:
    """Choose evenly spaced piece offsets for each item, avoiding common n-grams where possible."""
    starts = [
        _sample_evenly(range(len(words)), max_edits + 1)
        for words, max_edits in zip(items, edit_budgets)
    ]
    items_by_anchor = defaultdict(list)
    for item_index, words in enumerate(items):
        for start in starts[item_index]:
            items_by_anchor[words[start : start + _ANCHOR_WORDS]].append(item_index)
    colliding_items = set().union(
        *(
            bucket
            for bucket in items_by_anchor.values()
            if len(bucket) >= _COMMON_NGRAM_THRESHOLD
        )
    )
    ngram_counts = Counter(
        ngram
        for item_index in colliding_items
        for ngram in _iter_ngrams(items[item_index])
    )
    for item_index in colliding_items:
        rare_starts: list[int] = []
        for offset, ngram in enumerate(_iter_ngrams(items[item_index])):
            if ngram_counts[ngram] < _COMMON_NGRAM_THRESHOLD and (
                not rare_starts or offset >= rare_starts[-1] + len(ngram)
            ):
                rare_starts.append(offset)
        if len(rare_starts) > edit_budgets[item_index]:
            starts[item_index] = _sample_evenly(
                rare_starts, edit_budgets[item_index] + 1
            )
    return starts


def _sample_evenly(offsets: Sequence[int], n_samples: int) -> list[int]:
    return [offsets[len(offsets) * step // n_samples] for step in range(n_samples)]


def _merge_candidate_ranges(
    candidate_starts: set[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return the word ranges that may contain an item, merging overlapping ranges."""
    merged: list[list[int]] = []
    for offset in sorted(candidate_starts):
        start = max(0, offset - max_edits)
        end = offset + item_length + max_edits
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    item_bytes = (F.octet_length("text") + _ITEM_OVERHEAD_BYTES).cast("bigint")
    n_blocks = ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        return [items]
    items_with_offsets = with_running_totals(
        items, [F.col("item_id"), F.col("text")], {"bytes": item_bytes}
    )
    block = F.floor(F.col("bytes_before") / block_bytes)
    return [
        items_with_offsets.filter(block == index).select("item_id", "text")
        for index in range(n_blocks)
    ]


def _search_batches(
    items: Broadcast, error_rate: float, min_words: int, batches: Batches
) -> Iterator[Columns]:
    index = _PieceIndex(items.value, error_rate, min_words)
    for batch in slice_batches(batches):
        matches = [
            (doc_id, *match)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            )
            for match in index.matches(split_words(text))
        ]
        if matches:
            yield dict(zip(_MATCH_COLUMNS, zip(*matches)))
