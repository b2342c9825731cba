"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a :class:`TokenTree` whose leaves end at guaranteed pre-token boundaries. An edit
is mapped to the leaves it affects, with enough context to include any boundary it could move. Only
that region is re-encoded, and only its ancestors' sums are updated. The count always equals that of
tokenizing the full edited text.

Trees are an ordinary binary column, meant to be persisted with the texts between cleaning steps.
No operation in this module requires a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm.documents import doc_id, sanitized_text
from tillstone.llm.spans import Rule, apply_rules
from tillstone.llm.tasks import Batches, Columns, map_batches, slice_batches
from tillstone.llm.token_tree import TokenTree
from tillstone.llm.tokenizing import WordEncoder, encoder_for, broadcast_tokenizer

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, text string, token_tree binary, n_tokens bigint, "
    "tokens_before bigint, n_edits bigint, chars_reencoded bigint"
)

Edit = tuple[int, int, str]
Editor = Callable[[pa.RecordBatch], Sequence[Iterable[Edit]]]

_WORDS_PER_LEAF = 8
_MAX_WORDS_PER_LEAF = 64
# A pre-token boundary depends on at most one preceding and two following characters.
_BOUNDARY_CHARS = 2
_SLICE_BYTES = 4 * 1024**2


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens``, and a ``token_tree`` for later edits.

    Null texts are treated as empty and have 0 tokens, and long texts are never truncated. Rows with
    a null or duplicate ID are counted normally. Other columns are ignored, and empty input returns
    no rows.
    """
    counts_df = _edit_and_count(
        docs, lambda batch: [()] * batch.num_rows, None, tokenizer_path
    )
    return counts_df.select("doc_id", "text", "token_tree", "n_tokens")


def apply_edits(
    docs: DataFrame,
    edits: Column,
    tree_col: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply ``edits``, an array of (``start``, ``end``, ``replacement``), and update token counts.

    ``tree_col`` names the column of trees built by an earlier call for the same texts and tokenizer.
    Missing trees are built first. The output matches :func:`count_tokens` on the edited texts, plus
    ``tokens_before``, ``n_edits`` (the number applied) and ``chars_reencoded``.

    Offsets are code points in the original text and are clipped to its bounds. Edits are applied in
    (start, end, replacement) order. If two overlap, the later one is trimmed to the range past the
    earlier one, or skipped if nothing remains. A null replacement deletes the range, and an edit
    with a null offset is ignored.
    """

    def extract_edits(batch: pa.RecordBatch) -> list[list[Edit]]:
        rows = batch["edits"].to_pylist()
        return [
            [(e["start"], e["end"], e["replacement"] or "") for e in row or ()]
            for row in rows
        ]

    valid_edits = F.filter(
        edits.cast(EDITS_TYPE), lambda edit: (edit["start"] + edit["end"]).isNotNull()
    )
    return _edit_and_count(
        docs, extract_edits, tree_col, tokenizer_path, valid_edits.alias("edits")
    )


def mask_matches(
    docs: DataFrame,
    rules: Sequence[Rule],
    tree_col: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Replace each match of ``rules`` with its kind, such as ``[EMAIL]``. See :func:`apply_edits`."""

    def build_mask_edits(batch: pa.RecordBatch) -> list[list[Edit]]:
        spans = apply_rules(rules, batch["text"])
        return [
            [(start, end, f"[{kind.upper()}]") for kind, start, end in row]
            for row in spans
        ]

    return _edit_and_count(docs, build_mask_edits, tree_col, tokenizer_path)


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, covering offsets ``start`` to ``end``, and their edits."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _edit_and_count(
    docs: DataFrame,
    editor: Editor,
    tree_col: str | None,
    tokenizer_path: str | None,
    *extra_cols: Column,
) -> DataFrame:
    stored_tree = F.col(tree_col) if tree_col else F.lit(None).cast("binary")
    input_df = docs.select(
        doc_id(), sanitized_text(), stored_tree.alias("token_tree"), *extra_cols
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_batches(
        input_df, partial(_edit_batches, tokenizer, editor), TOKEN_COUNT_SCHEMA
    )


def _edit_batches(
    tokenizer: Broadcast, editor: Editor, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoder, texts = encoder_for(tokenizer.value), batch["text"].to_pylist()
        trees = list(
            _load_or_build_trees(encoder, texts, batch["token_tree"].to_pylist())
        )
        tokens_before = [tree.tokens for tree in trees]
        edits = [
            _select_disjoint_edits(raw_edits, len(text))
            for raw_edits, text in zip(editor(batch), texts)
        ]
        regions = list(map(_find_edit_regions, trees, edits))
        edited_segments = [
            [
                _splice(text, region.edits, region.start, region.end)
                for region in row_regions
            ]
            for text, row_regions in zip(texts, regions)
        ]
        word_sizes = _measure_words(
            encoder, [segment for segments in edited_segments for segment in segments]
        )
        for row, row_regions in enumerate(regions):
            trees[row] = _update_tree(
                trees[row], row_regions, islice(word_sizes, len(row_regions))
            )
        yield {
            "doc_id": batch["doc_id"],
            "text": [
                _splice(text, row_edits, 0, len(text))
                for text, row_edits in zip(texts, edits)
            ],
            "token_tree": [tree.to_bytes() for tree in trees],
            "n_tokens": [tree.tokens for tree in trees],
            "tokens_before": tokens_before,
            "n_edits": [len(row_edits) for row_edits in edits],
            "chars_reencoded": [
                sum(map(len, segments)) for segments in edited_segments
            ],
        }


def _load_or_build_trees(
    encoder: WordEncoder, texts: list[str], stored_trees: list[bytes | None]
) -> Iterator[TokenTree]:
    word_sizes = _measure_words(
        encoder, [text for text, tree in zip(texts, stored_trees) if tree is None]
    )
    for text, tree_bytes in zip(texts, stored_trees):
        if tree_bytes is None:
            tree = TokenTree.build(
                _group_into_leaves(next(word_sizes), _WORDS_PER_LEAF)
            )
        elif (tree := TokenTree.from_bytes(tree_bytes)).chars != len(text):
            raise ValueError("A text was changed without its token tree")
        yield tree


def _measure_words(encoder: WordEncoder, texts: list[str]) -> Iterator[np.ndarray]:
    """Yield a two-row array for each text: code points per word and tokens per word."""
    words = encoder.measure(pa.array(texts, pa.large_string()))
    sizes = np.stack([words.chars, words.tokens])
    return (sizes[:, start:end] for start, end in pairwise(words.bounds))


def _group_into_leaves(word_sizes: np.ndarray, words_per_leaf: int) -> np.ndarray:
    return np.add.reduceat(
        word_sizes, np.arange(0, word_sizes.shape[1], words_per_leaf), axis=1
    )


def _select_disjoint_edits(edits: Iterable[Edit], length: int) -> list[Edit]:
    clipped = []
    for start, end, replacement in edits:
        start = min(max(start, 0), length)
        clipped.append((start, min(max(end, start), length), replacement))
    disjoint, prev_end = [], 0
    for start, end, replacement in sorted(clipped):
        if start >= prev_end or end > prev_end:
            disjoint.append((max(start, prev_end), end, replacement))
            prev_end = end
    return disjoint


def _find_edit_regions(tree: TokenTree, edits: list[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for start, end, replacement in edits:
        first_leaf, leaf_start, _ = tree.leaf_at(start - _BOUNDARY_CHARS)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_EditRegion(first_leaf, leaf_start))
        regions[-1].last, _, regions[-1].end = tree.leaf_at(end)
        regions[-1].edits.append((start, end, replacement))
    return regions


def _splice(text: str, edits: list[Edit], start: int, end: int) -> str:
    segments = []
    for edit_start, edit_end, replacement in edits:
        segments += (text[start:edit_start], replacement)
        start = edit_end
    return "".join([*segments, text[start:end]])


def _update_tree(
    tree: TokenTree, regions: list[_EditRegion], sizes_by_region: Iterable[np.ndarray]
) -> TokenTree:
    """Distribute each region's new words across its leaves. Only a large insertion adds leaves."""
    oversized_regions = []
    for region, word_sizes in zip(regions, sizes_by_region, strict=True):
        padded_leaves = np.zeros((2, region.last - region.first + 1), np.int64)
        words_per_leaf = word_sizes.shape[1] // padded_leaves.shape[1] + 1
        if words_per_leaf > _MAX_WORDS_PER_LEAF:
            oversized_regions.append(
                (region, _group_into_leaves(word_sizes, _WORDS_PER_LEAF))
            )
        else:
            leaves = _group_into_leaves(word_sizes, words_per_leaf)
            padded_leaves[:, : leaves.shape[1]] = leaves
            tree.overwrite(region.first, padded_leaves)
    if not oversized_regions:
        return tree
    leaf_chunks, next_leaf = [], 0
    for region, leaves in oversized_regions:
        leaf_chunks += (tree.leaves[:, next_leaf : region.first], leaves)
        next_leaf = region.last + 1
    leaves = np.hstack([*leaf_chunks, tree.leaves[:, next_leaf:]])
    return TokenTree.build(leaves[:, leaves[0] > 0])
