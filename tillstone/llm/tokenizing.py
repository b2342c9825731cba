"""Byte-level BPE tokenization that encodes each distinct word in a batch only once.

A byte-level tokenizer first splits a text into pre-tokens and never merges across them. A space
before a visible character always starts a pre-token, so a text can be split there into *words*,
each made of whole pre-tokens, whose concatenated token ids equal those of the text. Long runs
without spaces, as in Chinese or CSV, are also split where a delimiter follows a letter or digit.

Token ids match the output of ``tokenizers`` for the JSON file. Ordinary words take a fast path
through ``tiktoken``, which is loaded with the same vocabulary and merges three times as fast.
"""

import json
import os
import re
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstone.llm.tasks import lengths_to_offsets, concat_ranges, split_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# ASCII, kana and Han that are alphanumeric in every Unicode version, and clause delimiters.
_KNOWN_ALNUM_PATTERN = "[0-9A-Za-z\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5]"
_DELIMITERS = '\n\r\t!",./:;?\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f'
_MAX_ORDINARY_BYTES = 256


class WordSizes(NamedTuple):
    """Character and token counts per word. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    chars: np.ndarray
    tokens: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file for use with :func:`encoder_for`.

    Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that takes texts as they stand"
        )
    config.update(truncation=None, padding=None)
    return spark.sparkContext.broadcast(json.dumps(config))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "WordEncoder":
    """Return the encoder, cached per process so that it is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


class WordEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` on non-null text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger, self._token_bytes = _build_tiktoken_encoding(
            config["model"], self._added
        )

        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        # Added tokens are extracted first, so a space before one belongs to the preceding text.
        self._starts_word[[token.encode()[0] for token in self._added]] = False
        self._starts_word &= not any(" " in token for token in self._added)
        delimiter_pattern = "".join(
            f"[{char}]|" for char in _DELIMITERS if char not in "".join(self._added)
        )
        self._clause_end = re.compile(
            rf"(?<={_KNOWN_ALNUM_PATTERN})(?={delimiter_pattern}\Z)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        word_sizes = self.measure(texts)
        return np.diff(lengths_to_offsets(word_sizes.tokens)[word_sizes.bounds])

    def measure(self, texts: pa.Array) -> WordSizes:
        """Return the code point and token counts of each word."""
        bounds, distinct_words, word_indices = self._split(texts)
        char_counts = pc.utf8_length(distinct_words.view(pa.large_string())).to_numpy()
        _, _, lengths = self._encode_words(distinct_words)
        return WordSizes(bounds, char_counts[word_indices], lengths[word_indices])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        bounds, distinct_words, word_indices = self._split(texts)
        ids, starts, lengths = self._encode_words(distinct_words)
        lengths = lengths[word_indices]
        return (
            ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[bounds],
        )

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return per-text word offsets, the distinct words, and each word's dictionary index."""
        data, offsets = _get_bytes_and_offsets(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split_point[spaces] = self._starts_word[data[spaces + 1]]
        # Do not split at a text's last byte: the byte after it belongs to the next text.
        is_split_point[offsets - 1] = False
        is_split_point[offsets] = True
        splits = self._with_clause_ends(data, np.flatnonzero(is_split_point))
        words = split_bytes(data, splits).dictionary_encode()
        return (
            np.searchsorted(splits, offsets),
            words.dictionary,
            words.indices.to_numpy(),
        )

    def _with_clause_ends(self, data: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Add split points at clause delimiters in words longer than ``_MAX_ORDINARY_BYTES``."""
        extra_splits = []
        for i in np.flatnonzero(np.diff(splits) > _MAX_ORDINARY_BYTES):
            clauses = self._clause_end.split(
                str(data[splits[i] : splits[i + 1]], "utf-8")
            )
            sizes = [len(clause.encode()) for clause in clauses if clause]
            extra_splits.extend(splits[i] + lengths_to_offsets(sizes)[1:-1])
        return (
            np.insert(splits, np.searchsorted(splits, extra_splits), extra_splits)
            if extra_splits
            else splits
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the start and length of each word's slice."""
        is_ordinary = self._is_ordinary(words)
        fallback_words = words.filter(~is_ordinary).view(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            fallback_words, add_special_tokens=False
        )
        id_chunks = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        starts, lengths = np.zeros((2, len(words)), np.int64)
        lengths[~is_ordinary] = [len(ids) for ids in id_chunks]
        fallback_bounds = lengths_to_offsets(lengths[~is_ordinary])
        starts[~is_ordinary] = fallback_bounds[:-1]

        if is_ordinary.any():
            # Each word starts at a split point, so encoding them together cannot merge across words.
            data, offsets = _get_bytes_and_offsets(words.filter(is_ordinary))
            id_chunks.append(
                self._merger.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
            )
            bounds = np.searchsorted(
                lengths_to_offsets(self._token_bytes[id_chunks[-1]]), offsets
            )
            starts[is_ordinary], lengths[is_ordinary] = fallback_bounds[-1] + bounds[
                :-1
            ], np.diff(bounds)
        return np.concatenate(id_chunks or [np.empty(0, np.uint32)]), starts, lengths

    def _is_ordinary(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that are short, start at a split point and have no added token."""
        data, offsets = _get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        mask = (
            (sizes >= 2) & (sizes <= _MAX_ORDINARY_BYTES) & (self._merger is not None)
        )
        starts = offsets[:-1][mask]
        mask[mask] = (data[starts] == ord(" ")) & self._starts_word[data[starts + 1]]
        for token in self._added:
            mask &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        return mask


def _build_tiktoken_encoding(
    model: dict, added_tokens: list[str]
) -> tuple[tiktoken.Encoding | None, np.ndarray]:
    """Return a ``tiktoken`` encoding for the vocabulary and the byte length of each token.

    The encoding is ``None`` if the token ids do not follow merge order.
    """
    vocabulary = model["vocab"]
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    codepoint_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
    byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    merged_ids = (
        vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    if not all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids)):
        return None, byte_lengths
    encoding = tiktoken.Encoding(
        "bpe", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, byte_lengths


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
